"""Daily per-campaign funnel over the event stream with event-time windows and a lateness limit.

Events are grouped by (one-day event-time window, consumer, campaign) under a
watermark on ``event_ts``; a day is emitted once the watermark passes its end,
and rows later than the lateness limit are dropped.  All groups of a closed day
leave the state store in the same micro-batch, so that batch joins them to the
KPI weights and writes the finished day's per-campaign counts - the join and
the final sum never see raw event rows, only one row per consumer and campaign.

Rows whose event time lies after their arrival time by more than a day are
clock errors (a year such as 2037); they are set aside before the watermark so
they cannot push it forward and make every real event late.
``start_clock_errors`` writes them to a table of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens.functions.timestamps import epoch_millis
from campaignlens.operators.flags import code_counts
from campaignlens.plans.funnels import DEFAULT_HI, DEFAULT_LO, weighted_sums
from campaignlens.schemas import FUNNEL_COLUMNS
from campaignlens.streaming.funnel import stream_weights
from campaignlens.streaming.results import all_versions, write_batch
from campaignlens.streaming.state import state_partitions

DEFAULT_LATENESS = "3 days"
CLOCK_SKEW = "1 day"


def is_plausible(clock_skew: str = CLOCK_SKEW) -> Column:
    """Whether an event has a time that does not lie after its arrival by more than the clock skew."""
    latest = F.col("received_at") + F.expr(f"INTERVAL {clock_skew}")
    return F.coalesce(F.col("event_ts") <= latest, F.lit(False))


def start_clock_errors(
    events: DataFrame, path: str, checkpoint_path: str, clock_skew: str = CLOCK_SKEW, available_now: bool = True
) -> StreamingQuery:
    """Append the events that the daily funnel sets aside, unchanged, to a Parquet table."""
    writer = events.where(~is_plausible(clock_skew)).writeStream.format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_pairs(events: DataFrame, lateness: str = DEFAULT_LATENESS, clock_skew: str = CLOCK_SKEW) -> DataFrame:
    """Per (day, consumer, campaign) funnel counts, emitted when the day closes.

    Watermarks need an instant, so the wall-clock time is read as UTC; one-day
    windows then start at wall-clock midnight whatever the session zone.
    """
    timed = events.where(is_plausible(clock_skew)).withColumn("_event_time", F.timestamp_millis(epoch_millis("event_ts")))
    timed = timed.withWatermark("_event_time", lateness)
    return timed.groupBy(F.window("_event_time", "1 day").alias("day"), "consumer_id", "campaign_name").agg(
        *code_counts()
    )


def start_daily_funnel(
    events: DataFrame,
    kpis: DataFrame,
    result_path: str,
    checkpoint_path: str,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    lateness: str = DEFAULT_LATENESS,
    clock_skew: str = CLOCK_SKEW,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily funnel; each closed day is appended to ``result_path`` once."""
    def on_batch(closed: DataFrame, batch_id: int) -> None:
        day_number = F.floor(F.unix_millis(F.col("day.start")) / 86_400_000).cast("int")
        pairs = closed.withColumn("event_day", F.date_from_unix_date(day_number)).drop("day")
        counts = weighted_sums(pairs, weights, ["campaign_name", "event_day"], FUNNEL_COLUMNS)
        write_batch(counts, result_path, batch_id)

    writer = (
        daily_pairs(events, lateness, clock_skew)
        .writeStream.outputMode("append")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with state_partitions(events.sparkSession):
        weights = stream_weights(kpis, lo, hi)
        return writer.start()


def closed_days(spark: SparkSession, result_path: str) -> DataFrame:
    """Every day emitted so far: ``campaign_name, event_day`` and the four counts."""
    out = all_versions(spark, result_path)
    if out is None:
        return spark.createDataFrame(
            [],
            "campaign_name string, event_day date, targeted bigint, converted bigint, cg bigint, "
            "cg_converted bigint",
        )
    return out.select("campaign_name", "event_day", *FUNNEL_COLUMNS)
