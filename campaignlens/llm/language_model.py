"""Score documents with a stupid-backoff n-gram model of the corpus they belong to.

Documents are dealt into blocks of a few megabytes.  Each block sends its distinct n-grams
with their counts to the shard that owns their hash; the shard adds up the count table and
returns the totals to the block, where they are joined with the n-grams of each document
and summed.  A very frequent n-gram so costs one entry for each block, not one for each
document.

The longest n-grams are by far the most numerous.  One that occurs in another document can
only be made of shorter ones that do, so they are sent in a second turn, and only where
both n-grams one word shorter were found elsewhere.

A document's own n-grams are taken out of the counts before it is scored.  Text that occurs
nowhere else therefore backs off to shorter n-grams and scores low, copied text high.

Results by case: null, empty and blank texts have no words and a null score; a table
without rows gives no rows; repeated rows are documents of their own; columns other than
the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.texts import blocks, keyed, lower_ascii, span_hashes, window_hashes, word_spans
from campaignlens.tables import read_table

BLOCK_BYTES = 8 << 20


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first, so that the alike high bytes take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def pack_gaps(ordered: np.ndarray) -> bytes:
    """Rising numbers by the gaps between them."""
    return pack(np.diff(ordered, prepend=np.uint64(0)))


def unpack_gaps(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


def compressed_texts(texts: DataFrame) -> DataFrame:
    """(id, text) with the texts compressed one by one, as they are shuffled whole."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [writer.compress(text.as_py().encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "text"])

    return texts.mapInArrow(compress, f"id {texts.schema['id'].dataType.simpleString()}, text binary")


def plain_texts(packed: pa.ChunkedArray) -> pa.Array:
    reader = zstandard.ZstdDecompressor()
    return pa.array([reader.decompress(text.as_py()).decode() for text in packed], pa.large_string())


def _grams(texts: pa.ChunkedArray, order: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for n = 1..order the last word's position and hash of every n-gram."""
    words, rows = [], []
    for begin, _, data, offsets in blocks(plain_texts(texts)):
        starts, ends, first = word_spans(data, offsets)
        words.append(span_hashes(lower_ascii(data), starts, ends))
        rows.append(np.repeat(np.arange(len(offsets) - 1), np.diff(first)) + begin)
    word, row = np.concatenate(words), np.concatenate(rows)
    found = []
    for n in range(1, order + 1):
        hashes = window_hashes(word, n)
        last = np.arange(len(hashes)) + n - 1
        whole = row[last] == row[last - n + 1]
        found.append((last[whole], hashes[whole]))
    return row, found


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def sent_grams(block: int, grams: dict[int, np.ndarray], shards: int) -> pa.Table:
    """One row for each order and shard: the block's distinct n-grams, sorted, and their counts."""
    out: dict[str, list] = {"block": [], "n": [], "shard": [], "grams": [], "counts": []}
    for n, hashes in grams.items():
        distinct, counts = np.unique(hashes, return_counts=True)
        cuts = np.searchsorted(_shard_of(distinct, shards), np.arange(shards + 1))
        for shard in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[shard], cuts[shard + 1])
            row = (block, n, int(shard), pack_gaps(distinct[part]), pack(counts[part].astype(np.uint32)))
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table({name: pa.array(v, kind) for (name, v), kind in zip(out.items(), kinds, strict=True)})


def shard_totals(parts: pa.Table) -> pa.Table:
    """The corpus count of every n-gram that a block sent, in the block's order."""
    sent = [unpack_gaps(x) for x in parts["grams"].to_pylist()]
    counts = np.concatenate([unpack(x, np.uint32) for x in parts["counts"].to_pylist()])
    _, which = np.unique(np.concatenate(sent), return_inverse=True)
    totals = np.bincount(which, weights=counts)[which].astype(np.int64)
    cuts = np.cumsum([len(x) for x in sent])[:-1]
    answers = [pack(x) for x in np.split(totals, cuts)]
    return parts.select(["block", "n", "shard"]).append_column("totals", pa.array(answers, pa.binary()))


def found_elsewhere(row: np.ndarray, grams: list, answers: pa.Table, orders: range, longest: int) -> np.ndarray:
    """For each order and word, how often the n-gram that ends there occurs in other documents."""
    totals: dict[int, list] = {n: [] for n in orders}
    for n, _, data in sorted(zip(*(answers[c].to_pylist() for c in ("n", "shard", "totals")), strict=True)):
        totals[n].append(unpack(data, np.int64))
    counts = np.zeros((len(grams) + 1, len(row)))
    for n in orders:
        last, hashes = grams[n - 1]
        if n == longest and n > 1:
            last, hashes = worth_sending(counts[n - 1], last, hashes)
        if len(hashes):
            which = np.unique(hashes, return_inverse=True)[1]
            _, own, times = np.unique(keyed(hashes, row[last]), return_inverse=True, return_counts=True)
            counts[n, last] = np.concatenate(totals[n])[which] - times[own]
    return counts


def worth_sending(shorter: np.ndarray, last: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of which both parts one word shorter occur in other documents."""
    both = (shorter[last] > 0) & (shorter[last - 1] > 0)
    return last[both], hashes[both]


def score_block(block: pa.Table, answers: pa.Table, order: int, words_in_corpus: int, backoff: float) -> pa.Table:
    """The mean log score of the words of each document of a block."""
    row, grams = _grams(block["text"], order)
    elsewhere = found_elsewhere(row, grams, answers, range(1, order + 1), order)
    size = np.bincount(row, minlength=block.num_rows)
    rest = np.maximum(words_in_corpus - size[row], 1)
    score = np.log(np.maximum(elsewhere[1], 1) / rest) + (order - 1) * np.log(backoff)
    used = np.minimum(elsewhere[1], 1)
    context = np.zeros_like(score)
    for n in range(2, order + 1):
        context[1:] = elsewhere[n - 1, :-1]
        seen = elsewhere[n] > 0
        score[seen] = np.log(elsewhere[n, seen] / np.maximum(context[seen], elsewhere[n, seen])) + (order - n) * np.log(backoff)
        used[seen] = n
    total = np.bincount(row, weights=score, minlength=block.num_rows)
    depth = np.bincount(row, weights=used, minlength=block.num_rows)
    some = np.maximum(size, 1)
    empty = size == 0
    return pa.table({
        "id": block["id"],
        "n_words": pa.array(size.astype(np.int64)),
        "score": pa.array(total / some, mask=empty),
        "mean_order": pa.array(depth / some, mask=empty),
    })


def score_documents(
    docs: DataFrame, order: int = 3, backoff: float = 0.4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: words, mean log score of a word, and the mean length of the n-grams found elsewhere."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spaces = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    size, words = texts.agg(F.sum(F.octet_length("text")), F.sum(spaces)).first()
    count, words = -(-(size or 0) // BLOCK_BYTES) or 1, int(words or 0)
    shards = max(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = compressed_texts(texts).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    kind = docs.schema[id_col].dataType.simpleString()

    def send_short(block: pa.Table) -> pa.Table:
        grams = _grams(block["text"], max(1, order - 1))[1]
        return sent_grams(block["block"][0].as_py(), {n: hashes for n, (_, hashes) in enumerate(grams, 1)}, shards)

    def send_long(block: pa.Table, answers: pa.Table) -> pa.Table:
        row, grams = _grams(block["text"], order)
        shorter = found_elsewhere(row, grams, answers, range(1, order), order)[order - 1]
        return sent_grams(block["block"][0].as_py(), {order: worth_sending(shorter, *grams[-1])[1]}, shards)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return score_block(block, answers, order, words, backoff)

    sent, answer = "block long, n int, shard long, grams binary, counts binary", "block long, n int, shard long, totals binary"
    blocks_of = dealt.groupBy("block")
    totals = blocks_of.applyInArrow(send_short, sent).groupBy("n", "shard").applyInArrow(shard_totals, answer)
    if order > 1:
        longest = blocks_of.cogroup(totals.groupBy("block")).applyInArrow(send_long, sent)
        totals = totals.union(longest.groupBy("n", "shard").applyInArrow(shard_totals, answer))
    scored = blocks_of.cogroup(totals.groupBy("block")).applyInArrow(score, f"id {kind}, n_words long, score double, mean_order double")
    return scored.withColumnRenamed("id", id_col)


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder scored by the n-grams of all others."""
    return score_documents(read_table(spark, folder, "documents"))
