"""Reversible removal of lines that other documents hold already.

An index keeps, for every line key, how many documents hold it and the smallest of their
ids, with the (key, document) references behind those counts.  Beside this exact table,
each shard of the key space has cuckoo filters, a few bytes for each key.  New documents
are first tested against the filters: only keys that may be known are joined with the exact
table, all others are appended.  Deleting documents lowers the counts and takes keys without
references out of the filters, so the index is as if they had never been added.

A key is a line without white space at its ends and with A-Z lower-cased.  Shorter keys
than ``min_chars`` code points are left alone.

Results by case: a null or empty text is one empty line and becomes an empty text; a table
without rows gives no rows; rows with a repeated id count as one document; other columns
are passed on untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from campaignlens.llm.texts import blocks, keyed, line_spans, lower_ascii, mix, span_hashes, word_spans
from campaignlens.tables import read_table, stored

SLOTS = 4
LINES_A_SHARD = 1_000_000
KEY = ["key_a", "key_b"]


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two possible buckets and can be removed again."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """A filter holding every given key, at most about 80 % full."""
        size = 1 << max(0, int(np.ceil(np.log2(max(1, len(hashes)) / SLOTS / 0.8))))
        while True:
            made = cls(np.zeros((size, SLOTS), np.uint16))
            if made._fill(hashes):
                return made
            size *= 2

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        return (hashes & np.uint64(len(self.table) - 1)).astype(np.int64), marks

    def _other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _fill(self, hashes: np.ndarray) -> bool:
        bucket, marks = self._places(hashes)
        rng = np.random.default_rng(1)
        for _ in range(500):
            if not len(bucket):
                return True
            order = np.argsort(bucket, kind="stable")
            bucket, marks = bucket[order], marks[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            taken = self.table[bucket] != 0
            free = SLOTS - taken.sum(axis=1)
            fits = rank < free
            slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(bucket)), np.minimum(rank, SLOTS - 1)]
            self.table[bucket[fits], slot[fits]] = marks[fits]
            swap = rank == free
            place = rng.integers(0, SLOTS, int(swap.sum()))
            moved = self.table[bucket[swap], place]
            self.table[bucket[swap], place] = marks[swap]
            marks[swap] = moved
            bucket, marks = self._other(bucket[~fits], marks[~fits]), marks[~fits]
        return False

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each key may be held; never false for a held key."""
        bucket, marks = self._places(hashes)
        found = (self.table[bucket] == marks[:, None]).any(axis=1)
        return found | (self.table[self._other(bucket, marks)] == marks[:, None]).any(axis=1)

    def remove(self, hashes: np.ndarray) -> None:
        """Take out keys that the filter holds."""
        bucket, marks = self._places(hashes)
        left = self._clear(bucket, marks)
        self._clear(self._other(bucket, marks)[left], marks[left])

    def _clear(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Empty one slot for each mark in its bucket; returns the positions of marks that were not there."""
        order = np.lexsort((marks, bucket))
        bucket, marks = bucket[order], marks[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (marks[1:] != marks[:-1])
        at = np.arange(len(order))
        rank = at - np.maximum.accumulate(np.where(new, at, 0))
        same = self.table[bucket] == marks[:, None]
        mine = same & (np.cumsum(same, axis=1) == rank[:, None] + 1)
        found = mine.any(axis=1)
        self.table[bucket[found], mine[found].argmax(axis=1)] = 0
        return order[~found]


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    """(row, two hashes of the key, line number in the block) of each line with a long enough key, and all line spans."""
    starts, ends, _ = word_spans(data, offsets)
    line_start, line_end, first = line_spans(data, offsets)
    low, high = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    at = np.flatnonzero(low < high)
    begin, end = starts[low[at]], ends[high[at] - 1]
    inner = np.flatnonzero((data & 0xC0) == 0x80)
    chars = end - begin - (np.searchsorted(inner, end) - np.searchsorted(inner, begin))
    at, begin, end = at[chars >= min_chars], begin[chars >= min_chars], end[chars >= min_chars]
    plain = lower_ascii(data)
    row = np.searchsorted(first, at, "right") - 1
    return row, span_hashes(plain, begin, end), span_hashes(~plain, begin, end), at, line_start, line_end, first


def line_references(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """(id, key_a, key_b) for each different line key of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in blocks(batch.column(1)):
                row, a, b, *_ = line_keys(data, offsets, min_chars)
                _, once = np.unique(keyed(a, row), return_index=True)
                ids = batch.column(0).take(pa.array(row[once] + begin))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x[once].view(np.int64)) for x in (a, b))], ["id", *KEY])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(find, f"id {kind}, key_a long, key_b long")


def _by_shard(keys: DataFrame, shards: int) -> GroupedData:
    return keys.withColumn("shard", F.pmod("key_b", F.lit(shards))).groupBy("shard")


def _filters_of(keys: DataFrame, shards: int) -> DataFrame:
    """Filters (shard, filter) for keys that are new although an older filter seemed to hold them."""

    def build(keys: pa.Table) -> pa.Table:
        made = CuckooFilter.of(keys["key_a"].to_numpy().view(np.uint64))
        return pa.table({"shard": keys["shard"][:1], "filter": pa.array([made.dump()])})

    return _by_shard(keys, shards).applyInArrow(build, "shard long, filter binary")


@dataclass(frozen=True)
class LineIndex:
    """References (id, key), exact counts by key, and the filters of each shard; each change returns a new index.

    ``keys`` names beside each count the filter that holds the key, since another filter may
    seem to hold it as well and must not be touched when the key goes.  Filters are numbered
    by insertion.
    """

    references: DataFrame
    keys: DataFrame
    filters: DataFrame
    shards: int | None
    next_filter: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, id_type: str = "bigint", shards: int | None = None) -> LineIndex:
        """Unless given, ``shards`` follows the number of lines of the first insertion; give it when far more will follow."""
        return cls(
            spark.createDataFrame([], f"id {id_type}, key_a long, key_b long"),
            spark.createDataFrame([], f"key_a long, key_b long, n_docs long, keeper {id_type}, held_by int"),
            spark.createDataFrame([], "shard long, number int, filter binary"),
            shards,
        )

    @property
    def counts(self) -> DataFrame:
        """(key, n_docs, keeper): how many documents hold each key, and the smallest of their ids."""
        return self.keys.drop("held_by")

    def _tested(self, counts: DataFrame, shards: int) -> DataFrame:
        """Counts of new keys with ``known`` (may be in the index), and one row for the new filter of each shard."""

        def test(keys: pa.Table, filters: pa.Table) -> pa.Table:
            hashes = keys["key_a"].to_numpy().view(np.uint64)
            known = np.zeros(len(hashes), dtype=bool)
            for data in filters["filter"].to_pylist():
                known |= CuckooFilter.load(data).has(hashes)
            keys = keys.append_column("known", pa.array(known)).append_column("filter", pa.nulls(len(known), pa.binary()))
            if known.all():
                return keys
            made = {name: pa.nulls(1, keys[name].type) for name in keys.column_names}
            made |= {"shard": pa.array([keys["shard"][0].as_py()]), "filter": pa.array([CuckooFilter.of(hashes[~known]).dump()])}
            return pa.concat_tables([keys, pa.table(made)])

        kind = counts.schema["keeper"].dataType.simpleString()
        schema = f"key_a long, key_b long, n_docs long, keeper {kind}, shard long, known boolean, filter binary"
        return _by_shard(counts, shards).cogroup(self.filters.groupBy("shard")).applyInArrow(test, schema)

    def insert(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> LineIndex:
        """Add documents whose ids the index does not hold yet."""
        new = stored(line_references(docs, id_col, text_col, min_chars).dropDuplicates(["id", *KEY]), "line-references")
        partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = self.shards or max(partitions, -(-new.count() // LINES_A_SHARD))
        counts = new.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("id").alias("keeper"))
        tested = stored(self._tested(counts, shards), "line-tests")
        mine, extra = F.lit(self.next_filter), F.lit(self.next_filter + 1)
        fresh = tested.where("filter is null and not known").withColumn("held_by", mine).select(self.keys.columns)
        maybe = tested.where("filter is null and known").withColumn("held_by", F.lit(None).cast("int")).select(self.keys.columns)
        met = self.keys.join(maybe.select(KEY), KEY, "left_semi").select(self.keys.columns).union(maybe).groupBy(*KEY)
        met = met.agg(F.sum("n_docs").alias("n_docs"), F.min("keeper").alias("keeper"), F.max("held_by").alias("held_by"))
        met = stored(met.withColumn("held_by", F.coalesce("held_by", extra)), "line-met")
        rest = self.keys.join(maybe.select(KEY), KEY, "left_anti").select(self.keys.columns)
        filters = self.filters.union(tested.where("filter is not null").select("shard", mine, "filter"))
        filters = filters.union(_filters_of(met.where(F.col("held_by") == extra), shards).select("shard", extra, "filter"))
        return LineIndex(self.references.union(new), rest.union(fresh).union(met), filters, shards, self.next_filter + 2)

    def delete(self, ids: DataFrame) -> LineIndex:
        """Take documents out again, given by their ids in the first column."""
        if self.shards is None:
            return self
        ids = ids.select(F.col(ids.columns[0]).alias("id")).distinct()
        gone = self.references.join(ids, "id", "left_semi").select(KEY).distinct()
        left = stored(self.references.join(ids, "id", "left_anti"), "line-references")
        now = left.join(gone, KEY, "left_semi").groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.min("id").alias("keeper"))
        touched = self.keys.join(gone, KEY, "left_semi").select(*KEY, "held_by").join(now, KEY, "left")
        touched = stored(touched.select(self.keys.columns), "line-touched")
        keys = self.keys.join(gone, KEY, "left_anti").select(self.keys.columns).union(touched.where("n_docs is not null"))

        def remove(keys: pa.Table, filters: pa.Table) -> pa.Table:
            hashes, held_by, out = keys["key_a"].to_numpy().view(np.uint64), keys["held_by"].to_numpy(), []
            for number, data in zip(filters["number"].to_pylist(), filters["filter"].to_pylist(), strict=True):
                held = CuckooFilter.load(data)
                held.remove(hashes[held_by == number])
                out.append(held.dump())
            return filters.select(["shard", "number"]).append_column("filter", pa.array(out, pa.binary()))

        lost = _by_shard(touched.where("n_docs is null").select(*KEY, "held_by"), self.shards)
        filters = lost.cogroup(self.filters.groupBy("shard")).applyInArrow(remove, self.filters.schema)
        return LineIndex(left, stored(keys, "line-counts"), stored(filters, "line-filters"), self.shards, self.next_filter)

    def repeated(self) -> DataFrame:
        """(id, keys): the line keys that each document must lose, since a smaller id holds them."""
        shared = self.counts.where("n_docs > 1").select(*KEY, "keeper")
        lost = self.references.join(shared, KEY).where("id <> keeper")
        return lost.groupBy("id").agg(F.collect_list("key_a").alias("keys"))


def without_repeated_lines(
    docs: DataFrame, index: LineIndex, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10
) -> DataFrame:
    """The documents without the lines that the index gives to a smaller id, and ``n_lines`` and ``n_dropped``."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    at = docs.columns.index(text_col)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(len(names))
            texts, counts, drops = [], [], []
            for begin, end, data, offsets in blocks(batch.column(at)):
                row, a, _, line, line_start, line_end, first = line_keys(data, offsets, min_chars)
                part = keys.slice(begin, end - begin)
                owner = pc.list_parent_indices(part).to_numpy(zero_copy_only=False)
                lost = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                out = line[np.isin(keyed(a, row), keyed(lost, owner))]
                keep = np.ones(len(line_start), dtype=bool)
                keep[out] = False
                counts.append(np.diff(first))
                drops.append(np.bincount(np.searchsorted(first, out, "right") - 1, minlength=end - begin))
                for i in range(end - begin):
                    if drops[-1][i]:
                        kept = np.flatnonzero(keep[first[i] : first[i + 1]]) + first[i]
                        texts.append(b"\n".join(data[line_start[k] : line_end[k]].tobytes() for k in kept).decode())
                    else:
                        texts.append(data[offsets[i] : offsets[i + 1]].tobytes().decode())
            if batch.num_rows:
                columns = batch.columns[: len(names)]
                columns[at] = pa.array(texts, pa.string())
                columns += [pa.array(np.concatenate(x).astype(np.int64)) for x in (counts, drops)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "n_lines", "n_dropped"])

    schema = docs.toDF(*names).schema.add("n_lines", "long").add("n_dropped", "long")
    lost = index.repeated().withColumnRenamed("id", "lost_id")
    joined = docs.toDF(*names).join(lost, F.col(names[docs.columns.index(id_col)]) == F.col("lost_id"), "left")
    return joined.select(*names, "keys").mapInArrow(strip, schema).toDF(*docs.columns, "n_lines", "n_dropped")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Index all documents and remove from each the lines that a smaller id holds.

    The documents are indexed in two halves.  Lines of the second half that the filters of
    the first rule out are appended without a join.
    """
    index = LineIndex.empty(docs.sparkSession, docs.schema[id_col].dataType.simpleString())
    half = F.pmod(F.xxhash64(id_col), F.lit(2))
    for turn in range(2):
        index = index.insert(docs.where(half == turn), id_col, text_col, min_chars)
    return without_repeated_lines(docs, index, id_col, text_col, min_chars)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after, and a digest of the remaining text, of every document of a folder."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
