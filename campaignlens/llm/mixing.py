"""Interleave sources so that every stretch of the training stream holds its target mix.

Each source is cut into blocks of equal text size.  The k-th block of a source with share
w of the stream may start at slot k / w and must end by slot (k + 1) / w; taking the
released block with the earliest deadline first meets every deadline, so no source is ever
a whole block ahead of or behind its share, however long the stream.  Releases and deadlines
come from the exact weights, in whole numbers.  Blocks are dealt one after the other, which
takes a few microseconds for each 64 kB of text, and their slots are written to a table.

No document is dropped or repeated: when a source ends, the others go on in proportion to
their weights.  Sources without a weight follow after the weighted ones, in proportion to
their size.

Results by case: null is a source of its own; null and empty texts count one character;
a table without rows gives no rows; repeated rows all stay.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.running import with_running
from campaignlens.tables import new_output_dir, read_table

Source = str | None
PLAN_ROWS = 250_000
PLAN_SCHEMA = pa.schema([("of", pa.string()), *((n, pa.int64()) for n in ("at", "phase", "release", "deadline", "slot"))])


def whole_shares(weights: Mapping[Source, float]) -> dict[Source, int]:
    """Whole numbers in exactly the proportion of the weights."""
    exact = {s: Fraction(w) for s, w in weights.items()}
    scale = lcm(*(w.denominator for w in exact.values()))
    return {s: int(w * scale) for s, w in exact.items()}


def plan_blocks(blocks: Mapping[Source, int], weights: Mapping[Source, float]) -> Iterator[tuple]:
    """(source, block, phase, release, deadline, slot) of every block, by slot.

    A phase ends when a source has no block left, so there are at most as many as sources.
    """
    done, start, phase = dict.fromkeys(blocks, 0), 0, 0
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        shares = whole_shares({s: weights[s] for s in left if weights.get(s, 0) > 0} or {s: blocks[s] for s in left})
        total, slot, ended = sum(shares.values()), 0, False
        waiting = [(0, -(-total // share), str(s), 0, s) for s, share in shares.items()]
        heapq.heapify(waiting)
        ready: list = []
        while not ended:
            while waiting and waiting[0][0] <= slot:
                release, deadline, name, k, s = heapq.heappop(waiting)
                heapq.heappush(ready, (deadline, name, k, release, s))
            deadline, name, k, release, s = heapq.heappop(ready)
            yield s, done[s], phase, start + release, start + deadline, start + slot
            done[s] += 1
            slot += 1
            ended = done[s] == blocks[s]
            k += 1
            heapq.heappush(waiting, (k * total // shares[s], -(-(k + 1) * total // shares[s]), name, k, s))
        start, phase = start + slot, phase + 1


def stored_plan(spark: SparkSession, blocks: Mapping[Source, int], weights: Mapping[Source, float]) -> DataFrame:
    """The plan as a table, written in parts so that the driver never holds all of it."""
    path, rows = new_output_dir(spark, "block-slots"), plan_blocks(blocks, weights)
    part = list(islice(rows, PLAN_ROWS))
    while True:
        columns = zip(*part, strict=True) if part else [[]] * len(PLAN_SCHEMA)
        arrays = [pa.array(c, f.type) for c, f in zip(columns, PLAN_SCHEMA, strict=True)]
        spark.createDataFrame(pa.Table.from_arrays(arrays, schema=PLAN_SCHEMA)).write.mode("append").parquet(path)
        if not (part := list(islice(rows, PLAN_ROWS))):
            return spark.read.parquet(path)


def schedule(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    block_chars: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: its source, block, the block's release and deadline, and its slot in the stream.

    Without ``weights`` each source weighs the square root of its size, which lifts small
    sources.  Only the sizes of the sources reach the driver.  ``before`` orders the
    documents within a source, and so within a slot.
    """
    spark = docs.sparkSession
    stored = new_output_dir(spark, "source-sizes")
    size = F.greatest(F.coalesce(F.length(text_col), F.lit(1)), F.lit(1)).cast("long")
    docs.select(F.col(id_col), F.col(source_col).cast("string").alias("source"), size.alias("size")).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    placed = with_running(sizes, "source", [id_col, "size"], F.col("size"), "before")
    placed = placed.withColumn("block", F.expr(f"before div {int(block_chars)}"))
    totals = {r[0]: r[1] for r in sizes.groupBy("source").agg(F.sum("size")).collect()}
    blocks = {s: -(-n // block_chars) for s, n in totals.items()}
    if weights is None:
        weights = {s: n**0.5 for s, n in totals.items()}
    plan = stored_plan(spark, blocks, weights).withColumn("phase", F.col("phase").cast("int"))
    mine = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
    return placed.join(plan, mine).select(id_col, "source", "block", "phase", "release", "deadline", "slot", "before")


def mix_sources(docs: DataFrame, weights: Mapping[Source, float] | None = None, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents with all their columns, in the order of the mixed stream."""
    order = schedule(docs, weights, id_col=id_col, **options).dropDuplicates([id_col])
    order = order.select(F.col(id_col).alias("slot__id"), F.col("slot").alias("slot__"), F.col("before").alias("slot__before"))
    joined = docs.join(order, docs[id_col].eqNullSafe(order["slot__id"]), "left")
    return joined.orderBy("slot__", "slot__before").select(*[joined[f"`{c}`"] for c in docs.columns])


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document of a folder in a stream that mixes its sources."""
    return schedule(read_table(spark, folder, "documents"))
