"""The campaign funnel maintained over an event stream.

Events arrive as a stream (a folder of Parquet files that keeps growing); the
KPI table is static.  Each micro-batch is reduced by the same skew-safe plan as
the batch funnel (window filter, per consumer-and-campaign counts, join to the
KPI weights) and its per-campaign counts are added to the running totals.
Late rows are never dropped: there is no event-time watermark here.

The KPI weights are computed once per run, checkpointed into the shared folder
and kept hash-partitioned by consumer id, so micro-batches neither re-scan the
KPIs nor shuffle the weights again.
With ``dedup=True`` repeated deliveries are dropped by ``event_id`` across the
whole stream; the seen ids live in the query's state store (a RocksDB state
store provider keeps that state off the heap on large streams).
"""

from __future__ import annotations

import datetime as dt
from contextlib import nullcontext

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.functions.timestamps import epoch_millis
from campaignlens.operators.filters import filter_window
from campaignlens.operators.joins import kpi_multiplicity
from campaignlens.plans.funnels import (
    DEFAULT_END,
    DEFAULT_HI,
    DEFAULT_LO,
    DEFAULT_START,
    PAIR_KEYS,
    pair_counts,
    weighted_sums,
)
from campaignlens.schemas import EVENT_SCHEMA, FUNNEL_COLUMNS, FUNNEL_SCHEMA
from campaignlens.streaming.results import latest_version, write_batch
from campaignlens.streaming.state import state_partitions
from campaignlens.tables import shared_dir

Instant = str | dt.datetime | dt.date


def read_event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Campaign events as a stream from a folder of Parquet files, in file arrival order."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_weights(kpis: DataFrame, lo: float, hi: float, kpi_col: str = "kpi1") -> DataFrame:
    """KPI weights for a stream: computed once, hash-partitioned and sorted by consumer id, kept.

    The checkpoint cuts the lineage to the KPI scan; the persisted copy keeps
    the hash partitioning of the session's shuffle partition count, so each
    micro-batch shuffles only its own events and joins them to the weights
    without moving the weights again.  The hint keeps that join from collecting
    one of its sides on the driver in every micro-batch.
    """
    spark = kpis.sparkSession
    shared_dir(spark)
    try:
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        n = 200
    weights = kpi_multiplicity(kpis, lo, hi, kpi_col).checkpoint(eager=True)
    weights = weights.repartition(n, "consumer_id").sortWithinPartitions("consumer_id")
    weights = weights.persist(StorageLevel.MEMORY_AND_DISK)
    weights.count()
    return weights.hint("merge")


def add_to_totals(spark: SparkSession, counts: DataFrame, result_path: str, batch_id: int) -> None:
    """Add one batch's per-campaign counts to the totals of the last committed batch."""
    previous = latest_version(spark, result_path, before=batch_id)
    combined = counts if previous is None else previous.unionByName(counts)
    totals = combined.groupBy("campaign_name").agg(*[F.sum(c).cast("long").alias(c) for c in FUNNEL_COLUMNS])
    write_batch(totals, result_path, batch_id)


def start_streaming_funnel(
    events: DataFrame,
    kpis: DataFrame,
    result_path: str,
    checkpoint_path: str,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
    dedup: bool = False,
    dedup_horizon: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming funnel; the running totals land in ``result_path``.

    With ``dedup=True`` every event id seen in the window is remembered, so a copy is
    dropped however late it comes; the state grows with the number of distinct events.
    ``dedup_horizon`` (such as ``"7 days"``) bounds that state instead: ids are
    kept for that long after their ``received_at``, and since a copy repeats the
    arrival time of the first delivery, a copy later than the horizon is dropped
    as late.  That is exact as long as first deliveries themselves reach the
    stream no more than the horizon out of arrival order.
    """
    # A copy repeats the event's time, so events outside the window need no place in the state.
    stream = filter_window(events, start, end)
    if dedup and dedup_horizon:
        stream = (
            stream.withColumn("_arrival", F.timestamp_millis(epoch_millis("received_at")))
            .withWatermark("_arrival", dedup_horizon)
            .dropDuplicatesWithinWatermark(["event_id"])
            .drop("_arrival")
        )
    elif dedup:
        stream = stream.dropDuplicates(["event_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        pairs = pair_counts(batch, PAIR_KEYS)
        counts = weighted_sums(pairs, weights, ["campaign_name"], FUNNEL_COLUMNS)
        add_to_totals(batch.sparkSession, counts, result_path, batch_id)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(events.sparkSession) if dedup else nullcontext():
        weights = stream_weights(kpis, lo, hi)
        return writer.start()


def funnel_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The current running funnel (empty before the first batch)."""
    latest = latest_version(spark, result_path)
    if latest is None:
        return spark.createDataFrame([], FUNNEL_SCHEMA)
    return latest.select("campaign_name", *FUNNEL_COLUMNS)
