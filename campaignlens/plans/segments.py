"""Data-driven consumer segments: KPI deciles, decile slabs and k-means clusters.

Quantiles come from Spark's approximate percentile sketch (bounded rank error,
merged across tasks).  K-means runs Lloyd's rounds as one aggregation per round
over the cached points; only the k centres travel to the driver between rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.tables import Tables

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
# Rank error of the percentile sketch is at most rows / accuracy.
QUANTILE_ACCURACY = 10_000

# Starting centres (kpi1, kpi2) of the four k-means segments, clusters 1 to 4.
KMEANS_START: list[tuple[float, float]] = [(10.0, 10.0), (30.0, 30.0), (60.0, 20.0), (20.0, 80.0)]
KMEANS_MAX_ROUNDS = 50
KMEANS_BOUNDS = (0.0, 1000.0)


def approx_quantiles(
    df: DataFrame, col: str, probabilities: Sequence[float] = DECILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``p, value``: approximate quantiles of a column over its non-null values, repeats counted."""
    qs = F.percentile_approx(F.col(col), F.array(*[F.lit(float(p)) for p in probabilities]), accuracy)
    one = df.where(F.col(col).isNotNull()).agg(qs.alias("q"))
    rows = F.array(
        *[F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias("value")) for i, p in enumerate(probabilities)]
    )
    return one.select(F.inline(rows))


def quantile_slabs(df: DataFrame, col: str, cuts: Sequence[float]) -> DataFrame:
    """Split rows at increasing cut points: slab 1 is ``<= cut 1``, the last is ``> last cut``.

    One row per non-empty slab with ``n``, ``minimum``, ``maximum`` and ``mean``.
    """
    c = F.col(col)
    slab: Column = F.lit(len(cuts) + 1)
    for i in range(len(cuts), 0, -1):
        slab = F.when(c <= F.lit(float(cuts[i - 1])), F.lit(i)).otherwise(slab)
    return (
        df.where(c.isNotNull())
        .select(slab.alias("slab"), c.alias("_v"))
        .groupBy("slab")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("_v").alias("minimum"),
            F.max("_v").alias("maximum"),
            F.avg("_v").alias("mean"),
        )
    )


def kpi_quantile_slabs(kpis: DataFrame, col: str = "kpi1") -> DataFrame:
    """Ten slabs of a KPI at its approximate deciles.

    The nine cut points are one small aggregate brought to the driver and put
    back into the plan as literals.
    """
    cuts = [r["value"] for r in approx_quantiles(kpis, col).orderBy("p").collect()]
    if any(v is None for v in cuts):
        cuts = []
    return quantile_slabs(kpis, col, cuts)


def _nearest(centres: Sequence[tuple[float, float]], x: Column, y: Column) -> Column:
    """Number (1-based) of the nearest centre; ties go to the lower number.

    The first position of the smallest squared distance, so equal distances
    resolve to the lowest cluster number.
    """
    d = F.array(*[(x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)) for cx, cy in centres])
    return F.array_position(d, F.array_min(d)).cast("int")


def kmeans(
    points: DataFrame,
    x_col: str,
    y_col: str,
    start: Sequence[tuple[float, float]],
    max_rounds: int = KMEANS_MAX_ROUNDS,
) -> DataFrame:
    """Lloyd's k-means on two columns from fixed starting centres.

    Each round assigns points to the nearest centre and moves every centre to
    the mean of its points (an empty cluster keeps its centre).  It stops when
    no assignment changes or after ``max_rounds``.  Returns one row per cluster
    with its final centre and the points assigned in the last round.

    A round is one aggregation over the cached points, grouped by cluster and
    combined map-side, so only k rows per task are shuffled and k rows reach the
    driver.  The centres enter each round's plan as literals; the work per round
    stays inside the JVM, which is what counts when the points are many.
    """
    spark = points.sparkSession
    pts = points.select(F.col(x_col).alias("_x"), F.col(y_col).alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    x, y = F.col("_x"), F.col("_y")
    centres = [(float(a), float(b)) for a, b in start]
    previous: list[tuple[float, float]] | None = None
    counts = {i: 0 for i in range(1, len(centres) + 1)}
    try:
        for _ in range(max_rounds):
            assign = _nearest(centres, x, y)
            changed = F.lit(0) if previous is None else (assign != _nearest(previous, x, y)).cast("int")
            stats = (
                pts.select(assign.alias("c"), x, y, changed.alias("_changed"))
                .groupBy("c")
                .agg(
                    F.count(F.lit(1)).alias("n"),
                    F.avg("_x").alias("mx"),
                    F.avg("_y").alias("my"),
                    F.sum("_changed").alias("ch"),
                )
                .collect()
            )
            counts = {i: 0 for i in range(1, len(centres) + 1)}
            moved = list(centres)
            changes = 0
            for r in stats:
                counts[r["c"]] = r["n"]
                moved[r["c"] - 1] = (r["mx"], r["my"])
                changes += r["ch"]
            if previous is not None and changes == 0:
                centres = moved
                break
            previous, centres = centres, moved
    finally:
        pts.unpersist()
    rows = [(i, centres[i - 1][0], centres[i - 1][1], counts[i]) for i in range(1, len(centres) + 1)]
    return spark.createDataFrame(rows, "cluster int, center_kpi1 double, center_kpi2 double, n bigint")


def kpi_kmeans_segments(
    kpis: DataFrame,
    start: Sequence[tuple[float, float]] = KMEANS_START,
    bounds: tuple[float, float] = KMEANS_BOUNDS,
    max_rounds: int = KMEANS_MAX_ROUNDS,
) -> DataFrame:
    """Four consumer segments by (kpi1, kpi2), from rows with both KPIs inside ``bounds``."""
    lo, hi = bounds
    pts = kpis.where(F.col("kpi1").between(lo, hi) & F.col("kpi2").between(lo, hi))
    return kmeans(pts, "kpi1", "kpi2", start, max_rounds)


# ---------------------------------------------------------------------------
# The queries over the tables of one folder.


def run_approx_kpi_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of kpi1."""
    return approx_quantiles(Tables(spark, folder).kpis, "kpi1")


def run_kpi_quantile_slabs(spark: SparkSession, folder: str) -> DataFrame:
    """Ten kpi1 slabs cut at the approximate deciles."""
    return kpi_quantile_slabs(Tables(spark, folder).kpis)


def run_kpi_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four k-means segments of (kpi1, kpi2) from fixed starting centres."""
    return kpi_kmeans_segments(Tables(spark, folder).kpis)
