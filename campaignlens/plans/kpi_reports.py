"""KPI reports: range statistics, slab reports, segments and data-quality summaries.

The range predicate is applied before any derived column is computed, so it
reaches the Parquet scan; the aggregations are single ``agg`` calls that Spark
runs partial-then-final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.labels import in_range, segment_flag, slab_label, slab_text
from campaignlens.operators.aggregates import group_stats, project, stats_to_rows, summary_stats
from campaignlens.operators.filters import filter_kpi_range
from campaignlens.plans.funnels import DEFAULT_HI, DEFAULT_LO, slab_memberships
from campaignlens.tables import Tables, cache_table, run_sql

KPI_COLUMNS = ["kpi1", "kpi2", "kpi3", "kpi4"]
# Ranges of the multi-slab report.
REPORT_SLABS: list[tuple[float, float]] = [(0.0, 10.0), (10.0, 50.0), (50.0, 100.0), (100.0, 10000000.0)]


def kpi_range_stats(
    kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI, kpi_col: str = "kpi1"
) -> DataFrame:
    """Count, sum, min, max, mean and population stdev of a KPI over rows in range; one row."""
    return summary_stats(filter_kpi_range(kpis, lo, hi, kpi_col), kpi_col)


def kpi_stats_rows(kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """The six range statistics as ``(position, stat, value)`` rows, as the statistics job writes them."""
    return stats_to_rows(kpi_range_stats(kpis, lo, hi))


def segment_labels(kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI, kpi_col: str = "kpi1") -> DataFrame:
    """In-range rows tagged with ``segment_id`` 1 and their slab label.

    Out-of-range rows have segment 0 and no label, so dropping unlabelled rows
    keeps exactly the range; the range filter runs first so it is pushed down.
    """
    tagged = filter_kpi_range(kpis, lo, hi, kpi_col).select(
        "consumer_id",
        F.col(kpi_col).alias("kpi1"),
        segment_flag(kpi_col, lo, hi).alias("segment_id"),
        slab_label(kpi_col, lo, hi).alias("slab"),
    )
    return tagged.where(F.col("slab").isNotNull())


def kpi_slab_report(kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """Labelled statistics of the in-range slab, sorted by segment; at most one row."""
    labelled = segment_labels(kpis, lo, hi)
    report = group_stats(labelled, ["segment_id", "slab"], "kpi1")
    return report.orderBy("segment_id")


def kpi_segment_stats(kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI) -> DataFrame:
    """Statistics for the in-range segment (1) and everything else (0), nulls in segment 0."""
    return group_stats(
        kpis.select(segment_flag("kpi1", lo, hi).alias("segment_id"), "kpi1"),
        ["segment_id"],
        "kpi1",
        with_stdev=True,
    )


def kpi_multi_slab_report(kpis: DataFrame, ranges: Sequence[tuple[float, float]] = REPORT_SLABS) -> DataFrame:
    """Slab report for several ranges from one scan; a value on a shared bound counts in both."""
    members = slab_memberships(kpis, ranges).withColumnRenamed("kpi", "kpi1")
    return group_stats(members, ["segment_id", "slab"], "kpi1").orderBy("segment_id")


def kpi_column_stats(kpis: DataFrame, columns: Sequence[str] = KPI_COLUMNS) -> DataFrame:
    """Whole-table statistics of every KPI column in one pass, one row per column."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.sum(c).alias(f"{c}__total"),
            F.min(c).alias(f"{c}__minimum"),
            F.max(c).alias(f"{c}__maximum"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_pop(c).alias(f"{c}__stdev"),
        ]
    wide = kpis.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("kpi"),
                F.col("rows").alias("rows"),
                (F.col("rows") - F.col(f"{c}__n")).alias("nulls"),
                F.col(f"{c}__n").alias("n"),
                F.col(f"{c}__total").alias("total"),
                F.col(f"{c}__minimum").alias("minimum"),
                F.col(f"{c}__maximum").alias("maximum"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__stdev").alias("stdev"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def kpi_duplicate_consumers(kpis: DataFrame, columns: Sequence[str] = KPI_COLUMNS) -> DataFrame:
    """Consumers with more than one KPI row, with how many distinct KPI tuples they carry."""
    per_tuple = kpis.groupBy("consumer_id", *columns).agg(F.count(F.lit(1)).alias("_rows"))
    per_consumer = per_tuple.groupBy("consumer_id").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_consumer.where(F.col("rows") > 1)


SLAB_REPORT_QUERY = """
SELECT segment_id, slab, COUNT(*) AS n, SUM(kpi1) AS total, MIN(kpi1) AS minimum,
       MAX(kpi1) AS maximum, AVG(kpi1) AS mean
FROM (SELECT kpi1, 1 AS segment_id, :label AS slab
      FROM {table}
      WHERE kpi1 >= :lo AND kpi1 <= :hi) labelled
GROUP BY segment_id, slab
ORDER BY segment_id
"""


def kpi_slab_sql(
    spark: SparkSession,
    kpis: DataFrame,
    lo: float = DEFAULT_LO,
    hi: float = DEFAULT_HI,
    table: str = "consumer_kpis",
) -> DataFrame:
    """The slab report as a named-table SQL query over a cached table, bounds bound as parameters.

    The range and its label are passed as typed parameters, never pasted into
    the SQL text.
    """
    if not table.isidentifier():
        raise ValueError(f"not a table name: {table!r}")
    cached = cache_table(kpis, table)
    args = {"lo": float(lo), "hi": float(hi), "label": slab_text(lo, hi)}
    return run_sql(spark, SLAB_REPORT_QUERY.format(table=table), {table: cached}, args)


def kpis_in_range(kpis: DataFrame, lo: float = DEFAULT_LO, hi: float = DEFAULT_HI, kpi_col: str = "kpi1") -> DataFrame:
    """Rows whose KPI lies in the inclusive range, all columns, repeats kept."""
    return kpis.where(in_range(kpi_col, lo, hi))


# ---------------------------------------------------------------------------
# The reports over the tables of one folder, with the standard parameters.


def run_kpi_range_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, min, max, mean and population stdev of kpi1 in 10-50."""
    return kpi_range_stats(Tables(spark, folder).kpis)


def run_kpi_stats_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The kpi1 range statistics as six (position, stat, value) rows."""
    return kpi_stats_rows(Tables(spark, folder).kpis)


def run_kpi_slab_report(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled 10.0 - 50.0 slab report of kpi1."""
    return kpi_slab_report(Tables(spark, folder).kpis)


def run_kpi_segment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """kpi1 statistics inside (segment 1) and outside (segment 0) the 10-50 range."""
    return kpi_segment_stats(Tables(spark, folder).kpis)


def run_kpi_multi_slab_report(spark: SparkSession, folder: str) -> DataFrame:
    """The slab report for four kpi1 ranges at once."""
    return kpi_multi_slab_report(Tables(spark, folder).kpis)


def run_kpi_column_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table statistics of every KPI column."""
    return kpi_column_stats(Tables(spark, folder).kpis)


def run_kpi_duplicate_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers with more than one KPI row and how many distinct KPI tuples they have."""
    return kpi_duplicate_consumers(Tables(spark, folder).kpis)


def run_filter_kpi_range(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows with kpi1 in 10-50."""
    return filter_kpi_range(Tables(spark, folder).kpis, DEFAULT_LO, DEFAULT_HI)


def run_segment_labels(spark: SparkSession, folder: str) -> DataFrame:
    """In-range KPI rows tagged with their segment flag and slab label."""
    return segment_labels(Tables(spark, folder).kpis)


def run_kpi_slab_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The slab report as named-table SQL with bound range parameters over a cached table."""
    return kpi_slab_sql(spark, Tables(spark, folder).kpis)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).

KPI_RANGE_STATS_SQL = """
SELECT CAST(COUNT(kpi1) AS BIGINT) AS n, SUM(kpi1) AS total, MIN(kpi1) AS minimum, MAX(kpi1) AS maximum,
       AVG(kpi1) AS mean, STDDEV_POP(kpi1) AS stdev
FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0
"""

KPI_STATS_ROWS_SQL = f"""
WITH s AS ({KPI_RANGE_STATS_SQL})
SELECT 0 AS position, 'count' AS stat, CAST(n AS DOUBLE) AS value FROM s
UNION ALL SELECT 1, 'sum', total FROM s
UNION ALL SELECT 2, 'min', minimum FROM s
UNION ALL SELECT 3, 'max', maximum FROM s
UNION ALL SELECT 4, 'mean', mean FROM s
UNION ALL SELECT 5, 'stdev', stdev FROM s
"""

KPI_SLAB_REPORT_SQL = """
SELECT 1 AS segment_id, '10.0 - 50.0' AS slab, CAST(COUNT(*) AS BIGINT) AS n, SUM(kpi1) AS total,
       MIN(kpi1) AS minimum, MAX(kpi1) AS maximum, AVG(kpi1) AS mean
FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0
HAVING COUNT(*) > 0
"""

KPI_SEGMENT_STATS_SQL = """
SELECT CASE WHEN kpi1 BETWEEN 10.0 AND 50.0 THEN 1 ELSE 0 END AS segment_id,
       CAST(COUNT(*) AS BIGINT) AS n, SUM(kpi1) AS total, MIN(kpi1) AS minimum, MAX(kpi1) AS maximum,
       AVG(kpi1) AS mean, STDDEV_POP(kpi1) AS stdev
FROM consumer_kpis
GROUP BY 1
"""

KPI_MULTI_SLAB_REPORT_SQL = """
WITH slabs(segment_id, lo, hi, slab) AS (VALUES (1, 0.0, 10.0, '0.0 - 10.0'), (2, 10.0, 50.0, '10.0 - 50.0'),
       (3, 50.0, 100.0, '50.0 - 100.0'), (4, 100.0, 10000000.0, '100.0 - 10000000.0'))
SELECT s.segment_id, s.slab, CAST(COUNT(*) AS BIGINT) AS n, SUM(k.kpi1) AS total, MIN(k.kpi1) AS minimum,
       MAX(k.kpi1) AS maximum, AVG(k.kpi1) AS mean
FROM consumer_kpis k JOIN slabs s ON k.kpi1 BETWEEN s.lo AND s.hi
GROUP BY s.segment_id, s.slab
"""

KPI_COLUMN_STATS_SQL = " UNION ALL ".join(
    f"""
SELECT '{c}' AS kpi, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls,
       CAST(COUNT({c}) AS BIGINT) AS n, SUM({c}) AS total, MIN({c}) AS minimum, MAX({c}) AS maximum,
       AVG({c}) AS mean, STDDEV_POP({c}) AS stdev
FROM consumer_kpis"""
    for c in KPI_COLUMNS
)

KPI_DUPLICATE_CONSUMERS_SQL = """
SELECT consumer_id, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (kpi1, kpi2, kpi3, kpi4)) AS BIGINT) AS distinct_rows
FROM consumer_kpis GROUP BY consumer_id HAVING COUNT(*) > 1
"""

FILTER_KPI_RANGE_SQL = """
SELECT consumer_id, kpi1, kpi2, kpi3, kpi4 FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0
"""

SEGMENT_LABELS_SQL = """
SELECT consumer_id, kpi1, 1 AS segment_id, '10.0 - 50.0' AS slab
FROM consumer_kpis WHERE kpi1 BETWEEN 10.0 AND 50.0
"""


PROJECT_SQL = "SELECT consumer_id, CAST(kpi1 AS FLOAT) AS kpi FROM consumer_kpis"


def run_project(spark: SparkSession, folder: str) -> DataFrame:
    """The consumer id and the first KPI as a 32-bit float named ``kpi``, as the funnel needs them."""
    return project(Tables(spark, folder).kpis, {"consumer_id": ("consumer_id", "string"), "kpi": ("kpi1", "float")})
