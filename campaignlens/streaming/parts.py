"""Stream state kept for parts of many keys at a time.

A call for every consumer costs far more than the few rows it brings.  Keys are therefore
dealt by a hash into a fixed number of parts, and the state of a part is one small table.
A checkpoint belongs to this number of parts.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = 256


def part_of(*columns: str) -> Column:
    """The part to which the values of some columns belong."""
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).alias("part")


def packed(rows: pd.DataFrame) -> bytes:
    """A table as bytes, for a binary column of the state."""
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pd.DataFrame:
    """The table that ``packed`` turned into bytes."""
    return pa.ipc.open_stream(data).read_pandas()
