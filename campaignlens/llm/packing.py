"""Pack tokenized documents into fixed-length sequences with almost no padding.

Documents longer than a sequence are cut into full pieces and one shorter first piece.
The packing is planned on the number of pieces of each length, which is a short table
whatever the size of the corpus: sums of one, two or three lengths that exactly fill the
gap beside a longer piece are used up under the counts still available, then the rest is
packed best-fit.  Each piece then finds its place from its rank among pieces of its length.

The order of the documents can be kept: pieces of each length are then used up in that order
and the sequences are numbered by the place of their first piece.

Results by case: a null or empty text is a piece holding only the end-of-text id; a table
without rows gives no pieces; repeated rows are packed one by one; columns other than the
id and the text are ignored.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.running import with_running
from campaignlens.llm.texts import blocks, is_space, span_hashes, word_spans
from campaignlens.tables import read_table, stored

# The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that the vocabulary's tokenizer reads as one token, wherever it stands.
ADDED_TOKENS = {"<|endoftext|>": 50256}
CACHED_WORDS = 1_500_000
# A table's row order is cut into stretches of so many rows, numbered through all its files.
STRETCH_ROWS = 4096
STRETCHES_OF_FILE = 1 << 20
FILES_OF_PART = 1 << 16
PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"


def _has_wide_space(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows holding white space outside ASCII, which can join the white space around a word."""
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    a, b = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
    c = data[np.minimum(lead + 2, len(data) - 1)]
    wide = (a == 0xC2) & ((b == 0x85) | (b == 0xA0))
    wide |= (a == 0xE1) & (b == 0x9A) & (c == 0x80)
    wide |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    wide |= (a == 0xE2) & (b == 0x81) & (c == 0x9F)
    wide |= (a == 0xE3) & (b == 0x80) & (c == 0x80)
    return np.unique(np.searchsorted(offsets, lead[wide], "right") - 1)


def _has_added_token(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows that hold the text of an added token."""
    text, found = data.tobytes(), []
    for token in ADDED_TOKENS:
        at = text.find(token.encode())
        while at >= 0:
            row = int(np.searchsorted(offsets, at, "right")) - 1
            found.append(row)
            at = text.find(token.encode(), at + 1)
    return np.array(found, np.int64)


class WordEncoder:
    """Token ids of texts, encoding each different word once.

    The tokenizer never merges across the start of white space, so a text's ids are those
    of its words, each with the white space before it.  Known words are kept as sorted
    hashes with the place of their ids in one array.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.tokenizer = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=ADDED_TOKENS)
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode words given by their spans; those that begin with white space and end without it in one go."""
        sizes = ends - starts
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        joined = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)]
        space = is_space()
        alone = ~space[data[starts]] | space[data[ends - 1]]
        alone[_has_wide_space(joined, bounds)] = True
        length, parts = np.zeros(len(hashes), np.int64), []
        together = np.flatnonzero(~alone)
        text = joined[np.repeat(~alone, sizes)].tobytes().decode()
        ids = np.array(self.tokenizer.encode_ordinary(text), np.uint32)
        last = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(sizes[together]), "left") + 1
        length[together] = np.diff(last, prepend=0)
        parts.append(ids)
        for i in np.flatnonzero(alone):
            parts.append(np.array(self.tokenizer.encode_ordinary(joined[bounds[i] : bounds[i + 1]].tobytes().decode()), np.uint32))
            length[i] = len(parts[-1])
        order = np.concatenate((together, np.flatnonzero(alone)))
        begin = np.zeros(len(hashes), np.int64)
        begin[order] = len(self.ids) + np.cumsum(length[order]) - length[order]
        self.ids = np.concatenate((self.ids, *parts))
        merged = np.concatenate((self.hashes, hashes))
        order = np.argsort(merged, kind="stable")
        self.hashes = merged[order]
        self.begin = np.concatenate((self.begin, begin))[order]
        self.length = np.concatenate((self.length, length))[order]

    def encode_block(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of each text of a block."""
        space = is_space()
        _, ends, _ = word_spans(data, offsets)
        filled = np.flatnonzero(np.diff(offsets))
        tails = offsets[filled + 1][space[data[offsets[filled + 1] - 1]]]
        cuts = np.sort(np.concatenate((ends, tails)))
        starts = np.concatenate(([0], cuts[:-1])) if len(cuts) else cuts
        unit = np.searchsorted(cuts, offsets, "right")
        words, sample, which = np.unique(span_hashes(data, starts, cuts), return_index=True, return_inverse=True)
        if len(self.hashes) > CACHED_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, words)
        new = at == len(self.hashes)
        new[~new] = self.hashes[at[~new]] != words[~new]
        if new.any():
            self.learn(words[new], data, starts[sample[new]], cuts[sample[new]])
            at = np.searchsorted(self.hashes, words)
        at = at[which]
        sizes = self.length[at]
        shift = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.arange(shift[-1]) + np.repeat(self.begin[at] - shift[:-1], sizes)]
        bounds = shift[unit]
        odd = {*_has_wide_space(data, offsets).tolist(), *_has_added_token(data, offsets).tolist()}
        for i in range(len(offsets) - 1):
            if i in odd:
                text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                yield np.array(self.tokenizer.encode(text, allowed_special="all"), np.uint32)
            else:
                yield ids[bounds[i] : bounds[i + 1]]


@cache
def word_encoder(ranks: bytes) -> WordEncoder:
    """One encoder for each Python process, so that its known words serve all tasks that run there."""
    return WordEncoder(ranks)


def token_pieces(
    docs: DataFrame,
    ranks: bytes,
    capacity: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: document id, piece number, tokens before it, length and checksum (and the ids)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(ranks)
        for batch in batches:
            for first, _, data, offsets in blocks(batch.column(1)):
                rows, pieces, starts, lengths, sums, kept = [], [], [], [], [], []
                for i, ids in enumerate(encoder.encode_block(data, offsets)):
                    ids = np.append(ids, np.uint32(end_id))
                    at = 0
                    while at < len(ids):
                        rest = len(ids) - at
                        size = (rest % capacity or capacity) if at == 0 and rest > capacity else min(rest, capacity)
                        part = ids[at : at + size]
                        rows.append(first + i)
                        pieces.append(len(pieces) and at and pieces[-1] + 1)
                        starts.append(at)
                        lengths.append(size)
                        sums.append(zlib.crc32(part.astype("<u4").tobytes()))
                        if with_ids:
                            kept.append(part.astype(np.int32))
                        at += size
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (starts, lengths, sums)]
                columns += [pa.array(kept, pa.list_(pa.int32()))] if with_ids else []
                names = [id_col, "piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {PIECE_SCHEMA}" + (", ids array<int>" if with_ids else "")
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def _exact_fill(counts: np.ndarray, gap: int, parts: int) -> tuple[int, ...] | None:
    """``parts`` available lengths that sum to ``gap``, preferring those that can be used most often."""
    if gap < parts:
        return None
    if parts == 1:
        return (gap,) if counts[gap] else None
    if parts == 2:
        a = np.arange(1, gap // 2 + 1)
        uses = np.minimum(counts[a], counts[gap - a])
        uses[a * 2 == gap] //= 2
        best = int(np.argmax(uses))
        return (gap - best - 1, best + 1) if uses[best] else None
    for a in np.flatnonzero(counts[: gap - 1])[::-1]:
        counts[a] -= 1
        rest = _exact_fill(counts, gap - int(a), 2)
        counts[a] += 1
        if rest:
            return (int(a), *rest)
    return None


def plan_packing(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that share a sequence and how often each is used, for counts by length.

    Exact fills of up to three pieces are tried first.  They can use up short pieces that the
    rest would need, so plans with fewer kinds of exact fills are made too, and the plan with
    the fewest sequences counts.
    """
    plans = [_plan(counts, capacity, most) for most in (3, 2, 1, 0)]
    return min(plans, key=lambda plan: sum(often for _, often in plan))


def _plan(counts: np.ndarray, capacity: int, most_parts: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan with exact fills of up to ``most_parts`` pieces, then best fit.

    Every pattern uses up at least one length, so there are at most about ``2 * capacity``.
    """
    counts = counts.astype(np.int64).copy()
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        often = int((counts[lengths] // times).min())
        counts[lengths] -= often * times
        plan.append((pattern, often))

    if counts[capacity]:
        use((capacity,))
    for parts in range(1, most_parts + 1):
        for length in range(capacity - 1, 0, -1):
            while counts[length]:
                counts[length] -= 1
                fill = _exact_fill(counts, capacity - length, parts)
                counts[length] += 1
                if not fill:
                    break
                use((length, *fill))
    while counts.any():
        left, pattern, free = counts.copy(), [], capacity
        while free and (fits := np.flatnonzero(left[: free + 1])).size:
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            free -= int(fits[-1])
        use(tuple(pattern))
    return plan


def place_pieces(pieces: DataFrame, capacity: int = 1024, id_col: str = "doc_id", in_order: bool = False) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    With ``in_order`` the pieces of each length are ranked by ``stretch``, ``row`` and ``piece``.
    """
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    used, base, slots = np.zeros(capacity + 1, np.int64), 0, []
    for pattern, often in plan_packing(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, int(used[length]), int(used[length]) + often, base - int(used[length]), offset))
            used[length] += often
            offset += length
        base += often
    places = spark.createDataFrame(
        slots, "slot_length long, rank_from long, rank_to long, shift long, offset long"
    )
    if in_order:
        ranked = with_running(pieces, "length", ["row", "piece"], F.lit(1), "rank__", "stretch")
    else:
        ranked = with_running(pieces, "length", [id_col, "piece", "start", "ids_crc32"], F.lit(1), "rank__")
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank__") >= F.col("rank_from")) & (F.col("rank__") < F.col("rank_to"))
    # At most a few slots for each length up to the capacity, whatever the size of the corpus.
    placed = ranked.join(F.broadcast(places), fits)
    return placed.withColumn("sequence_id", F.col("rank__") + F.col("shift")).select(*pieces.columns, "sequence_id", "offset")


def sequences(placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack documents: one row per piece with its place.

    The pieces are written once to the shared folder, since the plan needs their counts first.
    """
    return place_pieces(stored(token_pieces(docs, ranks, capacity, end_id, with_ids=with_ids), "token-pieces"), capacity)


def pack_in_order(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Like ``pack_documents``, with sequences that follow the row order of a stored table.

    ``docs`` must be read from files that one Spark write made, since the order of the rows
    is that of the numbered files and of the rows within them.
    """
    file = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long") * FILES_OF_PART
    file += F.coalesce(F.regexp_extract("_metadata.file_name", r"-c(\d+)\.", 1).try_cast("long"), F.lit(0))
    row = F.col("_metadata.row_index")
    stretch = file * STRETCHES_OF_FILE + F.floor(row / STRETCH_ROWS)
    placed = F.struct("doc_id", stretch.alias("stretch"), row.alias("row")).alias("doc")
    pieces = token_pieces(docs.select(placed, "text"), ranks, capacity, end_id, "doc", with_ids=with_ids)
    pieces = stored(pieces.select("doc.*", *pieces.columns[1:]), "token-pieces")
    # The ids are left out until every place is known, so they are shuffled once.
    key = ["stretch", "row", "piece"]
    places = stored(place_pieces(pieces.drop("ids"), capacity, in_order=True), "token-places")
    first = places.where("offset = 0").select(*key, F.col("sequence_id").alias("planned"), F.lit(0).alias("stream"))
    first = with_running(first, "stream", ["row", "piece"], F.lit(1), "number", "stretch").select("planned", "number")
    places = places.join(first, places["sequence_id"] == first["planned"])
    places = places.select(*key, F.col("number").alias("sequence_id"), "offset")
    return pieces.join(places, key).select("doc_id", *pieces.columns[3:], "sequence_id", "offset")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A byte-level vocabulary as ranks, from a folder that defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), read_ranks())
