"""Splitting and hashing the words and lines of many UTF-8 texts at once with numpy.

The functions work on a *block*: the bytes of some neighbouring rows of an Arrow
column and the offsets at which each row begins.  White space is the ASCII set
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
LINE_FEED = 10
_PERIOD = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)


def is_space() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """A random odd number for each byte value, and powers of one odd number."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    powers = np.full(_PERIOD, _ODD, dtype=np.uint64)
    powers[0] = 1
    return values, np.cumprod(powers)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all bits."""
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> _SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> _SHIFT)


def blocks(column: pa.Array, target: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) of about ``target`` bytes; null counts as empty.

    A text longer than ``target`` is a block of its own, so no text is ever cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of a block, and the first word of each row (one more entry than rows)."""
    inside = ~is_space()[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    after = before.copy()
    after[:-1] = inside
    after[-1] = False
    cuts = offsets[1:-1]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the lines of a block (an empty row has one empty line), and the first line of each row."""
    feeds = np.flatnonzero(data == LINE_FEED)
    row = np.searchsorted(offsets, feeds, "right") - 1
    first = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    starts = np.empty(len(feeds) + len(offsets) - 1, dtype=np.int64)
    ends = np.empty_like(starts)
    starts[first[:-1]] = offsets[:-1]
    starts[np.arange(len(feeds)) + row + 1] = feeds + 1
    ends[first[1:] - 1] = offsets[1:]
    ends[np.arange(len(feeds)) + row] = feeds
    return starts, ends, first


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span; spans must be in order and must not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    values, powers = _tables()
    lengths = ends - starts
    total = int(lengths.sum())
    first = np.cumsum(lengths) - lengths
    small = np.int32 if len(data) < 2**31 else np.int64
    at = np.arange(total, dtype=small)
    place = at - np.repeat(first.astype(small), lengths)
    if total < len(data):
        at = place + np.repeat(starts.astype(small), lengths)
    terms = values[data[at] if total < len(data) else data]
    terms *= powers[place & small(_PERIOD - 1)]
    hashes = np.zeros(len(starts), np.uint64)
    filled = lengths > 0
    if total:
        hashes[filled] = np.add.reduceat(terms, first[filled])
    return mix(hashes + lengths.astype(np.uint64) * _FOLD)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` neighbouring words of a block, also across its rows."""
    count = max(0, len(words) - size + 1)
    hashes = words[:count]
    for i in range(1, size):
        hashes = mix(hashes * _FOLD + words[i : i + count])
    return hashes


def keyed(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes made different for each row, so that equal values are equal within one row."""
    return mix(hashes + (rows.astype(np.uint64) + np.uint64(1)) * _ODD)
