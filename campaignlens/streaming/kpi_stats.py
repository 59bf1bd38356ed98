"""KPI range statistics maintained over a stream of KPI rows.

A global streaming aggregation in complete mode: Spark keeps the mergeable
buffers (count, sum, min, max, and the mean and squared-deviation sums behind
the population stdev) in the checkpointed state store, so a restart resumes
without loss or double counting and batch sizes change the result only by
floating-point rounding.  Every batch writes the full one-row result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from campaignlens.operators.aggregates import stat_columns
from campaignlens.operators.filters import filter_kpi_range
from campaignlens.plans.funnels import DEFAULT_HI, DEFAULT_LO
from campaignlens.schemas import KPI_SCHEMA
from campaignlens.streaming.results import latest_version, write_batch


def read_kpi_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """KPI rows as a stream from a folder of Parquet files."""
    reader = spark.readStream.schema(KPI_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_streaming_kpi_stats(
    kpis: DataFrame,
    result_path: str,
    checkpoint_path: str,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    kpi_col: str = "kpi1",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the running statistics; each batch rewrites the one-row result."""
    stats = filter_kpi_range(kpis, lo, hi, kpi_col).agg(*stat_columns(kpi_col))
    writer = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, result_path, batch_id))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_stats(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest running statistics row."""
    latest = latest_version(spark, result_path)
    if latest is None:
        return spark.createDataFrame(
            [(0, None, None, None, None, None)],
            "n bigint, total double, minimum double, maximum double, mean double, stdev double",
        )
    return latest
