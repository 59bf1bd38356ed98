"""Approximate nearest neighbours by largest inner product, from several shifted space-filling curves.

Each ordering projects the vectors at random to a few dimensions, shifts them and sorts them
along a Hilbert curve, so that near vectors mostly lie near each other in some ordering.
Spark range-partitions the orderings.  A query is compared with the vectors within a window
around its own place in every ordering, and the best of all windows are merged.

The window is as wide as the vectors need: a bounded set of queries is searched exactly
first, and the window is set so that the wanted share of their true neighbours lies inside
it in at least one ordering.  Vectors without any structure so need wide windows.

Equal vectors form a class that is searched once; a class stands for its smallest ids, so
that a very common vector costs no more than a rare one.

Vectors of unequal length are made comparable by one more component that brings every
candidate to the length of the longest; among such vectors the largest inner product with a
query is the nearest one.

Results by case: vectors that are null, empty or zero, or hold null, NaN or infinite components
take no part; only vectors with equally many components are compared; ties go to the smaller
id; fewer than ``k`` candidates give fewer rows; a table without rows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.vectors import as_rows, finite_vectors
from campaignlens.tables import read_table, stored


@dataclass(frozen=True)
class CurveRules:
    """Orderings and the bits of their keys, the wanted recall and how many queries measure it, and rows in a block."""

    orderings: int = 8
    axes: int = 7
    bits: int = 9
    recall: float = 0.97
    measured: int = 256
    block_rows: int = 8192


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points with whole coordinates below ``2**bits``.

    From the highest bit down, the coordinates are turned into those of the sub-cube that
    the curve passes at that point; the Gray code of the turned bits gives the place.
    """
    points = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        below = bit - 1
        for axis in points:
            high = (axis & bit) != 0
            swap = np.where(high, 0, (points[0] ^ axis) & below)
            points[0] ^= np.where(high, below, swap)
            axis ^= swap
        bit >>= 1
    points = np.bitwise_xor.accumulate(points, axis=0)
    flips, bit = np.zeros_like(points[0]), top
    while bit > 1:
        flips ^= np.where((points[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    points ^= flips
    keys = np.zeros(points.shape[1], np.int64)
    for place in range(bits - 1, -1, -1):
        for axis in points:
            keys = (keys << 1) | ((axis >> place) & 1)
    return keys


def curve_keys(rows: np.ndarray, ordering: int, rules: CurveRules) -> np.ndarray:
    """The keys of unit vectors in one ordering, each with a projection and a shift of its own."""
    rng = np.random.default_rng((ordering, rows.shape[1]))
    axes = min(rules.axes, rows.shape[1])
    basis, _ = np.linalg.qr(rng.normal(size=(rows.shape[1], axes)))
    spread = np.tanh(rows @ basis * np.sqrt(rows.shape[1] / 2)) / 2 + 0.5
    cells = ((spread + rng.random(axes)) / 2 * (1 << rules.bits)).astype(np.int64)
    return hilbert_keys(np.clip(cells, 0, (1 << rules.bits) - 1), rules.bits)


def classes_of(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, class_id) of every row, and (id, vector) of the smallest id of each set of equal vectors."""
    names = [F.xxhash64("vector").alias("name_a"), F.xxhash64(F.lit(1), "vector").alias("name_b")]
    named = vectors.select("id", *names)
    first = named.groupBy("name_a", "name_b").agg(F.min("id").alias("class_id"))
    members = stored(named.join(first, ["name_a", "name_b"]).select("id", "class_id"), "vector-classes")
    return members, vectors.join(members.where("id = class_id").select("id"), "id", "left_semi")


def placed(classes: DataFrame, longest: float, rules: CurveRules) -> DataFrame:
    """(id, asked, dim, ordering, place): the place of each class, and of each query, in every ordering.

    A query has a place of its own, as it is not stretched to the longest vector.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, asked = batch.column(1).to_numpy(), batch.column(3).to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                rows = as_rows(batch.column(2).filter(pa.array(dims == dim)), int(dim))
                ids, is_asked = batch.column(0).to_numpy()[dims == dim], asked[dims == dim]
                size = np.linalg.norm(rows, axis=1)
                rest = np.sqrt(np.maximum(longest**2 - size**2, 0))
                stretched = np.column_stack((rows, rest)) / longest
                plain = np.column_stack((rows / size[:, None], np.zeros(len(rows))))[is_asked]
                points = np.concatenate((stretched, plain))
                for ordering in range(rules.orderings):
                    columns = (
                        np.concatenate((ids, ids[is_asked])),
                        np.repeat([False, True], [len(ids), is_asked.sum()]),
                        np.full(len(points), dim, np.int32),
                        np.full(len(points), ordering, np.int32),
                        curve_keys(points, ordering, rules),
                    )
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "asked", "dim", "ordering", "key"])

    found = classes.select("id", "dim", "vector", "asked").mapInArrow(keys, "id long, asked boolean, dim int, ordering int, key long")
    order = ["dim", "ordering", "key", "id", "asked"]
    ranged = found.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "curve-order")
    part = F.shiftright("at", 33)
    sizes = ranged.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    return ranged.join(F.broadcast(starts), part == F.col("part")).select("id", "asked", "dim", "ordering", place.alias("place"))


def best_products(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple]:
    """(query ids, ids, scores) of the ``k`` best rows for each query, ties by smaller id."""
    spare = min(len(ids), k + 8)
    for begin in range(0, len(asked), 512):
        part = queries[begin : begin + 512]
        rough = part @ rows.T
        top = np.argpartition(-rough, spare - 1, axis=1)[:, :spare]
        for query, vector, near in zip(asked[begin : begin + 512], part, top, strict=True):
            scores = (rows[near] * vector).sum(axis=1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield np.full(len(best), query), ids[near][best], scores[best]


def _as_table(found: list[tuple]) -> pa.Table:
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return pa.table(dict(zip(["query_id", "id", "score"], map(np.concatenate, zip(empty, *found, strict=True)), strict=True)))


FOUND = "query_id long, id long, score double"


def _top(found: DataFrame, k: int, id_col: str = "id") -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def exact_neighbours(classes: DataFrame, k: int, most: int) -> DataFrame:
    """The true ``k`` best classes of ``most`` queries, chosen by a hash of their ids."""
    chosen = classes.where("asked").orderBy(F.xxhash64("id"), "id").limit(most).select("id", "dim", "vector").collect()
    by_dim: dict[int, list] = {}
    for row in chosen:
        by_dim.setdefault(row.dim, []).append(row)
    asked = {dim: (np.array([r.id for r in rows]), np.array([r.vector for r in rows])) for dim, rows in by_dim.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for dim in np.intersect1d(dims, list(asked)):
                part = batch.filter(pa.array(dims == dim))
                rows = as_rows(part.column(2), int(dim))
                yield from _as_table(list(best_products(*asked[int(dim)], part.column(0).to_numpy(), rows, k))).to_batches()

    return _top(classes.select("id", "dim", "vector").mapInArrow(search, FOUND), k)


def window_for(places: DataFrame, truth: DataFrame, recall: float) -> int:
    """The distance within which the wanted share of true neighbours lies in at least one ordering."""
    own = places.where("asked").select(F.col("id").alias("query_id"), "ordering", F.col("place").alias("own"))
    pairs = truth.select("query_id", "id").join(F.broadcast(own), "query_id")
    far = pairs.join(places.where("not asked"), ["id", "ordering"]).groupBy("query_id", "id")
    nearest = far.agg(F.min(F.abs(F.col("place") - F.col("own"))).alias("far"))
    found = nearest.agg(F.percentile("far", recall)).first()[0]
    return int(np.ceil(found)) if found is not None else 0


def search_windows(classes: DataFrame, places: DataFrame, window: int, k: int, rules: CurveRules) -> DataFrame:
    """The best ``k`` classes that any window of each query holds."""
    rows = F.lit(rules.block_rows)
    first = F.greatest(F.floor((F.col("place") - window) / rows), F.lit(0))
    blocks = F.explode(F.sequence(first, F.floor((F.col("place") + window) / rows))).alias("block")
    vectors = classes.select("id", "vector")
    asked = places.where("asked").select("id", "dim", "ordering", blocks).join(vectors, "id")
    held = places.where("not asked").select("id", "dim", "ordering", F.floor(F.col("place") / rows).alias("block"))
    held = held.join(vectors, "id")

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return _as_table([])
        dim = queries["dim"][0].as_py()
        sides = [(side["id"].to_numpy(), as_rows(side["vector"], dim)) for side in (queries, candidates)]
        return _as_table(list(best_products(*sides[0], *sides[1], k)))

    keys = ["dim", "ordering", "block"]
    found = asked.toDF(*asked.columns).groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)
    return _top(found.groupBy("query_id", "id").agg(F.max("score").alias("score")), k)


def near_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    rules: CurveRules = CurveRules(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, <id_col>, score``: up to ``k`` nearest rows found for every row that satisfies ``is_query``."""
    usable = finite_vectors(vectors.withColumn("_asked", is_query), vector_col)
    usable = usable.where(F.exists(vector_col, lambda x: x != 0))
    rows = usable.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col("_asked").alias("asked"))
    members, firsts = classes_of(rows)
    queries = rows.where("asked").select("id").join(members, "id")
    asked = queries.select(F.col("class_id").alias("id")).distinct().withColumn("asked", F.lit(True))
    classes = firsts.select("id", F.size("vector").alias("dim"), "vector").join(asked, "id", "left").fillna(False, ["asked"])
    classes = stored(classes, "vector-firsts")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = classes.agg(F.max(F.sqrt(square))).first()[0] or 1.0
    places = stored(placed(classes, longest, rules), "curve-places")
    window = window_for(places, exact_neighbours(classes, k + 1, rules.measured), rules.recall)
    found = search_windows(classes, places, window, k + 1, rules)
    of_class = Window.partitionBy("class_id").orderBy("id")
    smallest = members.withColumn("n", F.row_number().over(of_class)).where(F.col("n") <= k + 1)
    near = found.withColumnRenamed("id", "class_id").join(smallest.select("class_id", "id"), "class_id")
    near = _top(near.select("query_id", "id", "score"), k + 1).drop("rank")
    named = queries.select(F.col("id").alias("asked_id"), F.col("class_id").alias("query_id"))
    out = named.join(near, "query_id").where("asked_id <> id").select(F.col("asked_id").alias("query_id"), "id", "score")
    return _top(out, k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def run_curve_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth embedding of a folder."""
    return near_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
