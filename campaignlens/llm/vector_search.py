"""Exact search for the largest inner products, skipping candidates by their distances to pivots.

Components are scaled and floored to whole numbers, so scores are exact.  Every vector
carries its distances to a fixed number of pivot vectors.  For a query q and a candidate x
the largest |d(q, p) - d(x, p)| over the pivots p is a lower bound on d(q, x) and so gives an
upper bound on their inner product.  Candidates are scored in the order of that bound
until no later one can enter the best ``k``.

Queries and candidates meet in the cells of a grid of blocks of bounded size, so no task
holds more than one block of each.

Results by case: null vectors, vectors holding null, NaN or infinity, and empty vectors take
no part; only vectors of equal length are compared; ties go to the smaller id; fewer than
``k`` candidates give fewer rows; a table without rows gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.tables import read_table, stored

Pivots = dict[int, tuple[np.ndarray, np.ndarray]]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, dim, vector) with components floor(scale * x); vectors that take no part are left out."""
    values = F.col(vector_col).cast("array<double>")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(values.isNotNull() & (F.size(values) > 0) & ~broken)
    whole = F.transform(values, lambda x: F.floor(x * scale))
    return usable.select(F.col(id_col).cast("long").alias("id"), F.size(values).alias("dim"), whole.alias("vector"))


def _rows(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    if len(a) and len(b) and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float64), b.astype(np.float64)
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(vectors: DataFrame, count: int) -> Pivots:
    """Up to ``count`` vectors of each length, picked by a hash of their ids."""
    order = Window.partitionBy("dim").orderBy(F.xxhash64("id"), "id")
    sample = vectors.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(64)).alias("part")).agg(
        F.min_by(F.struct("id", "vector"), F.xxhash64("id")).alias("v")
    )
    rows = sample.select("dim", "v.*").withColumn("n", F.row_number().over(order)).where(F.col("n") <= count).collect()
    found: dict[int, list] = {}
    for r in rows:
        found.setdefault(r.dim, []).append((r.id, r.vector))
    return {dim: (np.array([i for i, _ in v]), np.array([x for _, x in v])) for dim, v in found.items()}


def with_pivot_distances(vectors: DataFrame, pivots: Pivots) -> DataFrame:
    """Add ``distances``, the distance to each pivot of the same length."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(1).to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                far = _distances(_rows(part.column(2), int(dim)), pivots[int(dim)][1])
                lists = pa.ListArray.from_arrays(np.arange(len(far) + 1, dtype=np.int32) * far.shape[1], far.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "distances"])

    return vectors.mapInArrow(measure, "id long, dim int, vector array<long>, distances array<double>")


def search_cell(queries: pa.Table, candidates: pa.Table, pivots: Pivots, k: int) -> pa.Table:
    """The best ``k`` candidates of one block for each query of another."""
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if queries.num_rows and candidates.num_rows:
        dim = queries["dim"][0].as_py()
        pivot_ids, pivot_rows = pivots[dim]
        ids, rows = candidates["id"].to_numpy(), _rows(candidates["vector"], dim)
        asked, vectors = queries["id"].to_numpy(), _rows(queries["vector"], dim)
        far, near = _rows(candidates["distances"], len(pivot_ids)), _rows(queries["distances"], len(pivot_ids))
        norm, known = (rows.astype(np.float64) ** 2).sum(axis=1), _products(vectors, pivot_rows)
        for i, query in enumerate(asked):
            gap = np.abs(far - near[i]).max(axis=1)
            own = (vectors[i].astype(np.float64) ** 2).sum()
            bound = (own + norm - gap * gap) / 2
            bound += 1 + 1e-9 * (own + norm)
            others = np.sort(known[i][pivot_ids != query])[::-1]
            least = others[k - 1] if len(others) >= k else -np.inf
            order = np.flatnonzero((bound >= least) & (ids != query))
            order = order[np.argsort(-bound[order], kind="stable")]
            best, scores, at, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 64
            while at < len(order) and (len(best) < k or bound[order[at]] >= scores[-1]):
                more = order[at : at + step]
                best = np.concatenate((best, ids[more]))
                scores = np.concatenate((scores, _products(vectors[i : i + 1], rows[more])[0]))
                top = np.lexsort((best, -scores))[:k]
                best, scores, at, step = best[top], scores[top], at + step, step * 2
            out.append((np.full(len(best), query), best, scores))
    columns = [np.concatenate([x[j] for x in out]) if out else np.zeros(0, np.int64) for j in range(3)]
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns, strict=True)))


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: int = 256,
    pivots: int = 32,
    block_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """For each vector that satisfies ``is_query``: the ``k`` other vectors with the largest inner product."""
    whole = whole_vectors(vectors.select(id_col, vector_col), id_col, vector_col, scale)
    chosen = choose_pivots(whole, pivots)
    table = stored(with_pivot_distances(whole, chosen), "pivot-table")
    asked = table.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    across, down = -(-table.count() // block_rows) or 1, -(-asked.count() // block_rows) or 1
    mark = F.xxhash64("id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.withColumn("row", F.pmod(mark, F.lit(down)).cast("int")).withColumn("column", every(across))
    right = table.withColumn("column", F.pmod(mark, F.lit(across)).cast("int")).withColumn("row", every(down))
    cell = ["dim", "row", "column"]

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return search_cell(queries, candidates, chosen, k)

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding of a folder."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
