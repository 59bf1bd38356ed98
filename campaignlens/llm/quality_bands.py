"""Quality rules from compression: reject texts that compress far too well or hardly at all.

A text's zstandard ratio (compressed bytes over bytes) falls with its length, so the
limits belong to bands of length.  Below the lower limit a text repeats itself; above
the upper one it is noise such as encoded binary data.  The same test on fixed chunks
finds texts of which a large part is repetitive or noise.  The last chunk ends with the text
and counts for the bytes that no earlier chunk holds, so every byte is tested once.

Results by case: a null or empty text has no words and fails the base rules; a table
without rows gives no rows; repeated rows are judged one by one; other columns are
ignored by ``quality_stats`` and passed on untouched by ``keep_good``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from campaignlens.llm.texts import blocks, keyed, line_spans, span_hashes, window_hashes, word_spans
from campaignlens.tables import read_table


@dataclass(frozen=True)
class Band:
    """Allowed ratios for texts of at least ``min_bytes`` bytes (up to the next band)."""

    min_bytes: int
    lowest: float
    highest: float


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    Prose in alphabetic scripts lies between about 0.6 and 0.9 below 300 bytes and
    between 0.38 and 0.5 above 10,000; the bands leave a wide margin on both sides.
    Below 100 bytes the ratio says nothing about noise, so only repetition counts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    window_words: int = 8
    bands: tuple[Band, ...] = (
        Band(0, 0.40, float("inf")),
        Band(100, 0.40, 1.00),
        Band(300, 0.36, 0.85),
        Band(1_000, 0.32, 0.75),
        Band(3_000, 0.29, 0.75),
        Band(10_000, 0.26, 0.75),
    )
    chunk_bytes: int = 4096
    max_bad_chunks: float = 0.25
    zstd_level: int = 3

    def in_band(self, size: int, ratio: float) -> bool:
        band = max((b for b in self.bands if b.min_bytes <= size), key=lambda b: b.min_bytes)
        return band.lowest <= ratio <= band.highest


SYMBOLS = b"#*$%&|<>"

STATS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, bad_chunks double, base_failed boolean, kept boolean"
)


def _per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(rows, weights=weights, minlength=count).astype(np.int64)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys that equal an earlier one in sorted order, and of all keys that occur twice or more."""
    order = np.argsort(keys)
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    later = np.concatenate(([False], same)) if len(keys) else same
    shared = later | np.concatenate((same, [False])) if len(keys) else same
    return order[later], order[shared]


def block_counts(data: np.ndarray, offsets: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text of a block."""
    n = len(offsets) - 1
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    word_row = np.repeat(np.arange(n), n_words)
    continuation = np.searchsorted(offsets, np.flatnonzero((data & 0xC0) == 0x80), "right") - 1
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS)] = True
    symbols = np.searchsorted(offsets, np.flatnonzero(symbol[data]), "right") - 1

    line_start, line_end, first_line = line_spans(data, offsets)
    line_row = np.repeat(np.arange(n), np.diff(first_line))
    worded = np.searchsorted(starts, line_start) < np.searchsorted(starts, line_end)
    line_start, line_end, line_row = line_start[worded], line_end[worded], line_row[worded]
    again, _ = _repeats(keyed(span_hashes(data, line_start, line_end), line_row))

    windows = window_hashes(span_hashes(data, starts, ends), window)
    at = np.arange(len(windows))
    whole = at + window <= first[1:][word_row[: len(windows)]]
    at = at[whole]
    _, shared = _repeats(keyed(windows[whole], word_row[at]))
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, at[shared], 1)
    np.add.at(edges, at[shared] + window, -1)
    covered = np.cumsum(edges)[:-1] > 0
    return {
        "n_words": n_words,
        "word_chars": _per_row(word_row, n, ends - starts) - _per_row(continuation, n),
        "n_symbols": _per_row(symbols, n),
        "n_dup_lines": _per_row(line_row[again], n),
        "n_repeat_words": _per_row(word_row[covered], n),
    }


def judge(column: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """Every column of ``STATS_SCHEMA`` for a column of texts."""
    parts: dict[str, list[np.ndarray]] = {}
    for _, _, data, offsets in blocks(column):
        compressor = zstandard.ZstdCompressor(level=rules.zstd_level)
        found = block_counts(data, offsets, rules.window_words)
        n = len(offsets) - 1
        ratio, bad, fits = np.ones(n), np.zeros(n), np.ones(n, dtype=bool)
        for i in range(n):
            text = data[offsets[i] : offsets[i + 1]]
            size = len(text)
            if not size:
                continue
            ratio[i] = len(compressor.compress(text)) / size
            fits[i] = rules.in_band(size, ratio[i])
            if fits[i] and size > rules.chunk_bytes:
                for k in range(0, size, rules.chunk_bytes):
                    end = min(k + rules.chunk_bytes, size)
                    chunk = text[end - rules.chunk_bytes : end]
                    if not rules.in_band(len(chunk), len(compressor.compress(chunk)) / len(chunk)):
                        bad[i] += (end - k) / size
        found["ratio"], found["bad_chunks"] = ratio, bad
        found["base_failed"] = (found["n_words"] < rules.min_words) | (
            100 * found["n_repeat_words"] > rules.max_repeat_percent * found["n_words"]
        )
        found["kept"] = ~found["base_failed"] & fits & (bad <= rules.max_bad_chunks)
        for name, values in found.items():
            parts.setdefault(name, []).append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def quality_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: its id, its counts and compression ratios, and whether the rules keep it."""

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = judge(batch.column(1), rules)
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], [id_col, *found])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(stats, f"`{id_col}` {kind}, {STATS_SCHEMA}")


def keep_good(docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that the rules keep, with all their columns, in one pass without a shuffle."""
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(judge(batch.column(at), rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def run_quality_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of every document of a folder."""
    return quality_stats(read_table(spark, folder, "documents"))
