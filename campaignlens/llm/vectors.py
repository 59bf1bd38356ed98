"""Small helpers for tables of vectors: Arrow lists as arrays, and cells in which blocks of two tables meet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_rows(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """A column of lists of ``dim`` numbers as one array with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of an array as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def finite_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has components that are all finite, with the vector as doubles."""
    values = F.col(vector_col).cast("array<double>")
    broken = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where((F.size(values) > 0) & ~broken).withColumn(vector_col, values)


def block_count(rows: int, most: int) -> int:
    """How many blocks of at most about ``most`` rows a table needs, one at least."""
    return max(1, -(-rows // most))


def every(count: int) -> Column:
    """One row for each number from 0 up to ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def in_cells(left: DataFrame, right: DataFrame, down: int, across: int, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Both tables with columns ``row`` and ``column``, such that any two rows of them meet in exactly one cell.

    The tables may come from one another: the first gets columns of its own.
    """
    mark = F.xxhash64(id_col)
    left = left.toDF(*left.columns)
    left = left.withColumn("row", F.pmod(mark, F.lit(down)).cast("int")).withColumn("column", every(across))
    right = right.withColumn("column", F.pmod(mark, F.lit(across)).cast("int")).withColumn("row", every(down))
    return left, right
