"""Joining campaign events to consumer KPIs.

Two shapes:

* ``kpi_multiplicity`` + a join of pre-aggregated events: the funnels only need
  how many qualifying KPI rows each consumer has, so events are first reduced
  per (consumer, campaign) and the join sees at most one row per pair.  A
  consumer holding a large share of all events is then combined map-side
  before any shuffle, and never skews the join.
* ``skew_join``: when every matching pair must be returned, keys that hold
  more than ``hot_rows`` rows on the large side are spread over several salted
  tasks, and the few matching rows of the other side are copied to each salt.
  Cold keys take the ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.labels import in_range
from campaignlens.tables import shared_dir

# Rows of one key that one task should handle at most before the key is salted.
DEFAULT_HOT_ROWS = 2_000_000
# The most hot keys that are sent to every task.  The threshold rises with the
# table so that there are never more.
MOST_HOT_KEYS = 1_000_000


def kpi_multiplicity(kpis: DataFrame, lo: float, hi: float, kpi_col: str = "kpi1") -> DataFrame:
    """``consumer_id, m``: the number of KPI rows of each consumer with ``lo <= kpi <= hi``.

    An event joins every qualifying KPI row of its consumer, so its weight in a
    count is ``m``.
    """
    return kpis.where(in_range(kpi_col, lo, hi)).groupBy("consumer_id").agg(F.count(F.lit(1)).alias("m"))


def qualifying_consumers(kpis: DataFrame, lo: float, hi: float, kpi_col: str = "kpi1") -> DataFrame:
    """Distinct consumer ids with at least one KPI row in range."""
    return kpis.where(in_range(kpi_col, lo, hi)).select("consumer_id").distinct()


def hot_keys(big: DataFrame, key: str, hot_rows: int) -> DataFrame:
    """Keys with more than ``hot_rows`` rows and the number of salts each one needs."""
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > F.lit(hot_rows)).select(
        key, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias("_salts")
    )


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    most_hot_keys: int = MOST_HOT_KEYS,
) -> DataFrame:
    """Inner equi-join on ``key`` that splits hot keys of ``big`` across tasks.

    The salt of a ``big`` row is a hash of the whole row, so a re-run task
    after a lost executor sends every row to the same salt again.
    """
    spark = big.sparkSession
    shared_dir(spark)
    hot_rows = max(hot_rows, big.count() // most_hot_keys)
    hot = hot_keys(big, key, hot_rows).checkpoint(eager=True)
    if hot.isEmpty():
        return big.join(small, key, "inner")
    hot_b = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = big.join(hot_b, key, "left").withColumn(
        "_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(row_hash, F.col("_salts")))
    ).drop("_salts")
    small_salted = small.join(hot_b, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    return big_salted.join(small_salted, [key, "_salt"], "inner").drop("_salt")


def join_consumers(
    events: DataFrame,
    kpis: DataFrame,
    kpi_cols: tuple[str, ...] = ("kpi1", "kpi2"),
    hot_rows: int = DEFAULT_HOT_ROWS,
) -> DataFrame:
    """Attach KPI columns to each event by exact consumer id, one row per matching pair.

    Events without a KPI row are dropped; a consumer with two KPI rows doubles
    its events.
    """
    small = kpis.select("consumer_id", *kpi_cols)
    joined = skew_join(events, small, "consumer_id", hot_rows)
    return joined.select(*events.columns, *kpi_cols)
