"""Mine phrases whose words occur together far more often than chance would have it.

Counting every run of two to five words exactly would need a counter for each of them, though
nearly all are rare.  So frequent runs are found first with Misra-Gries summaries.  Runs are
dealt by their hash, and each partition keeps a summary with more counters than its share of
all runs divided by the wanted count; then no run that reaches the count can be lost.  A
second pass over the dealt runs counts the survivors exactly.

The summaries take words and pairs first.  A longer run can only be frequent if each pair in
it is, so the rest of the runs is left out before the shuffle.  Each frequent run remembers one
text that holds it, and only there are its words read.  Both tests look into bit maps of fixed
size; a full one would let more runs through, never fewer.

Results by case: null and empty texts have no words; a null language counts as ``und``; words
are joined by one space, whatever stood between them; a table without rows gives no rows;
repeated rows count again; columns other than the text and the language are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.texts import blocks, lower_ascii, mix, span_hashes, window_hashes, word_spans
from campaignlens.tables import read_table, stored

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
NO_LANGUAGE = "und"
#: ``bitmap_construct_agg`` of Spark makes bit maps of this many bits.
SLICE_BITS = 32768


@dataclass(frozen=True)
class PhraseRules:
    """Longest phrase, least count, phrases to return per language, and the bits of a map of runs.

    A task hashes about ``words_at_once`` words at a time and sums up about ``runs_in_task`` runs.
    """

    words: int = 5
    least: int = 100
    top: int = 2000
    map_bits: int = 27
    words_at_once: int = 2_000_000
    runs_in_task: int = 10_000_000


class Summary:
    """A Misra-Gries summary of (key, count) rows: no key that occurs ``least`` times or more is ever lost.

    When there are more keys than counters, the count of the first key too many is taken off all
    counters, and those at zero are dropped.  Should the sum taken off ever come to reach
    ``least``, the summary takes more counters instead.
    """

    def __init__(self, least: int, counters: int) -> None:
        self.least, self.counters, self.taken_off = least, counters, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, which = np.unique(np.concatenate((self.keys, keys)), return_inverse=True)
        self.counts = np.bincount(which, np.concatenate((self.counts, counts)), len(self.keys)).astype(np.int64)
        while len(self.keys) > self.counters:
            extra = len(self.keys) - self.counters
            off = int(np.partition(self.counts, extra - 1)[extra - 1])
            if self.taken_off + off >= self.least:
                self.counters *= 2
                continue
            self.taken_off += off
            rest = self.counts > off
            self.keys, self.counts = self.keys[rest], self.counts[rest] - off

    def survivors(self) -> np.ndarray:
        """The keys that may have reached ``least``."""
        return self.keys[self.counts + self.taken_off >= self.least]


def _word_table() -> np.ndarray:
    """Byte values with every mark that ends a piece turned into a line feed."""
    table = np.arange(256, dtype=np.uint8)
    table[list(BREAKS)] = 10
    return table


@dataclass(frozen=True)
class Words:
    """The words of some texts: row, piece and hash of each, the mark of its text, and all words with one space after each.

    Hashes differ between languages.  The mark of a text depends on its words alone.
    """

    row: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray
    mark: np.ndarray
    spaced: np.ndarray
    at: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words within a piece."""
        hashes = window_hashes(self.hashes, length)
        whole = np.flatnonzero(self.piece[: len(hashes)] == self.piece[length - 1 :][: len(hashes)])
        return whole, hashes[whole]

    def phrases(self, first: np.ndarray, length: int) -> pa.StringArray:
        """The runs of ``length`` words that begin at these words, as text."""
        sizes = self.at[first + length] - 1 - self.at[first]
        ends = np.cumsum(sizes)
        place = np.arange(int(sizes.sum())) + np.repeat(self.at[first] - ends + sizes, sizes)
        offsets = pa.py_buffer(np.append(0, ends).astype(np.int32))
        return pa.StringArray.from_buffers(len(first), offsets, pa.py_buffer(self.spaced[place]))


def words_of(languages: pa.Array, texts: pa.Array) -> Iterator[Words]:
    """The words of a few texts at a time."""
    named = languages.fill_null(NO_LANGUAGE).dictionary_encode()
    names = pa.array(named.dictionary, pa.large_string())
    _, offsets, data = names.buffers()
    offsets = np.frombuffer(offsets, np.int64)[names.offset : names.offset + len(names) + 1]
    salts = span_hashes(np.frombuffer(data or b"", np.uint8), offsets[:-1], offsets[1:])
    salt_of = salts[named.indices.to_numpy()] if len(names) else salts
    for begin, _, data, offsets in blocks(texts):
        clean = _word_table()[lower_ascii(data)]
        starts, ends, first = word_spans(clean, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first)) + begin
        breaks = np.concatenate(([0], np.cumsum(clean == 10)))
        words = mix(span_hashes(clean, starts, ends) + mix(~salt_of[row]))
        lengths = ends - starts + 1
        at = np.cumsum(lengths) - lengths
        spaced = np.full(int(lengths.sum()), 32, np.uint8)
        place = np.arange(len(spaced)) - np.repeat(at, lengths)
        inside = place < np.repeat(lengths - 1, lengths)
        spaced[inside] = clean[(place + np.repeat(starts, lengths))[inside]]
        totals = np.append(np.uint64(0), np.cumsum(mix(words)))
        mark = mix(totals[first[1:]] - totals[first[:-1]])[row - begin]
        yield Words(row, breaks[starts] + row, words, mark, spaced, np.append(at, len(spaced)))


class RunMap:
    """A bit for each value that the first bits of a run's hash can take."""

    def __init__(self, bits: int, slices: dict[int, bytes]) -> None:
        self.shift = np.uint64(64 - bits)
        self.bytes = np.zeros((1 << bits) // 8, np.uint8)
        for number, data in slices.items():
            at = (number - 1) * SLICE_BITS // 8
            self.bytes[at : at + len(data)] = np.frombuffer(data, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes >> self.shift
        return (self.bytes[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def run_map(keys: DataFrame, bits: int) -> RunMap:
    """The bit map of a column of hashes; its size is fixed, whatever the number of rows."""
    bit = F.shiftrightunsigned(keys.columns[0], 64 - bits) + 1
    slices = keys.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    return RunMap(bits, {row.slice: bytes(row.bits) for row in slices.toLocalIterator()})


def distinct_runs(waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]]) -> Iterator[pa.RecordBatch]:
    """(key, n, mark) of the runs that wait for each length, which are taken out."""
    for parts in waiting.values():
        hashes, marks = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64),) * 2
        parts.clear()
        keys, one, counts = np.unique(hashes, return_index=True, return_counts=True)
        columns = keys.view(np.int64), counts.astype(np.int32), marks[one].view(np.int64)
        for begin in range(0, len(keys), 1 << 19):
            yield pa.RecordBatch.from_arrays([pa.array(c[begin : begin + (1 << 19)]) for c in columns], ["key", "n", "mark"])


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The batches joined to tables of ``rows`` rows or little more."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= rows:
            yield pa.Table.from_batches(waiting)
            waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def frequent_runs(docs: DataFrame, lengths: range, pairs: RunMap | None, mass: int, rules: PhraseRules) -> DataFrame:
    """(key, f, mark): hash and exact count of the runs that occur ``rules.least`` times or more, and a text that holds each."""
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), mass // rules.runs_in_task)
    counters = max(10_000, 2 * mass // parts // rules.least)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {length: [] for length in lengths}
        size = 0
        for batch in batches:
            for words in words_of(batch.column(0), batch.column(1)):
                missing = None if pairs is None else np.append(0, np.cumsum(~pairs.holds(window_hashes(words.hashes, 2))))
                for length in lengths:
                    first, hashes = words.runs(length)
                    if missing is not None:
                        possible = missing[first + length - 1] == missing[first]
                        first, hashes = first[possible], hashes[possible]
                    waiting[length].append((hashes, words.mark[first]))
                size += len(words.hashes)
                if size > rules.words_at_once:
                    yield from distinct_runs(waiting)
                    size = 0
        yield from distinct_runs(waiting)

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = list(gathered(batches, 1 << 20))
        summary = Summary(rules.least, counters)
        for runs in dealt:
            summary.add(runs["key"].to_numpy(), runs["n"].to_numpy())
        keys = summary.survivors()
        counts, marks = np.zeros(len(keys), np.int64), np.full(len(keys), np.iinfo(np.int64).max)
        for runs in dealt if len(keys) else []:
            key = runs["key"].to_numpy()
            place = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            known = keys[place] == key
            place = place[known]
            counts += np.bincount(place, runs["n"].to_numpy()[known], len(keys)).astype(np.int64)
            np.minimum.at(marks, place, runs["mark"].to_numpy()[known])
        enough = counts >= rules.least
        yield pa.RecordBatch.from_arrays([pa.array(c[enough]) for c in (keys, counts, marks)], ["key", "f", "mark"])

    dealt = docs.mapInArrow(counted, "key long, n int, mark long").repartition(parts, "key")
    return stored(dealt.mapInArrow(frequent, "key long, f long, mark long"), "frequent-runs")


def phrase_counts(docs: DataFrame, frequent: DataFrame, rules: PhraseRules) -> DataFrame:
    """``lang, phrase, words, f`` of the frequent runs, each read from the text that its mark names."""
    places = run_map(frequent.select(F.col("key").bitwiseXOR(F.col("mark"))), rules.map_bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in words_of(batch.column(0), batch.column(1)):
                for length in range(1, rules.words + 1):
                    first, hashes = words.runs(length)
                    here = places.holds(hashes ^ words.mark[first])
                    keys, one = np.unique(hashes[here], return_index=True)
                    first = first[here][one]
                    for begin in range(0, len(keys), 100_000):
                        part = slice(begin, begin + 100_000)
                        languages = batch.column(0).take(pa.array(words.row[first[part]]))
                        sizes = pa.array(np.full(len(languages), length, np.int32))
                        columns = [pa.array(keys[part].view(np.int64)), languages, words.phrases(first[part], length), sizes]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "lang", "phrase", "words"])

    texts = docs.mapInArrow(read, "key long, lang string, phrase string, words int").dropDuplicates(["key"])
    return texts.join(frequent, "key").select("lang", "phrase", "words", "f")


def collocations(counts: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score the phrases of a table of exact counts and return the best of each language.

    Every cut of a phrase into two parts compares its count with what the parts' own counts
    would give by chance; the lowest score holds.  A phrase that only ever occurs inside one
    longer phrase is left out.  Decimals keep the products exact.
    """
    words = F.split("phrase", " ", -1)

    def part(first: str, length: str) -> Column:
        return F.array_join(F.slice("w", F.expr(first), F.expr(length)), " ")

    candidates = counts.where("words > 1").withColumn("w", words)
    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "words - k").alias("right"))
    single = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    scored = cuts.join(single, ["lang", "left"]).join(single.toDF("lang", "right", "r"), ["lang", "right"]).join(totals, "lang")
    score = F.expr("(1000BD * cast(a AS decimal(16,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(16,0)) * cast(r AS decimal(16,0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")
    scored = scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "cut.*")
    inner = candidates.where("words > 2").select("lang", "f", "words", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
    inner = inner.select("lang", "f", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("lang", part("at", "size").alias("phrase")).agg(F.max("f").alias("longer"))
    free = scored.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language that chance explains least.

    ``a`` is the phrase's count, ``l`` and ``r`` are those of its two parts at the lowest-scoring
    cut, and ``n`` is the number of words in the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    totals = stored(texts.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(WORD)).cast("long")).alias("n")), "word-totals")
    mass = int(totals.agg(F.sum("n")).first()[0] or 0)
    frequent = frequent_runs(texts, range(1, 3), None, 2 * mass, rules)
    if rules.words > 2:
        pairs = run_map(frequent.select("key"), rules.map_bits)
        frequent = frequent.union(frequent_runs(texts, range(3, rules.words + 1), pairs, (rules.words - 2) * mass, rules))
    return collocations(stored(phrase_counts(texts, frequent, rules), "phrase-counts"), totals, rules.top)


def run_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The two thousand strongest phrases of each language among all documents of a folder."""
    return mine_phrases(read_table(spark, folder, "documents"))
