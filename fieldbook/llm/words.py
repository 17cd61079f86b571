"""Words of Arrow text columns as byte spans and 64-bit hashes.

Word rules here separate words by ASCII bytes only, so UTF-8 text can be cut
without decoding it.  Everything is computed with NumPy over a whole slice of
rows; working memory follows ``SLICE_BYTES`` (or the longest single document),
not the size of a partition.

Hashes are polynomial in the bytes (or in the word hashes, for windows of
words) modulo 2**64 and then mixed.  Among n different strings the chance of
any two sharing a hash is about n * n / 2**65.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BLOCK = 1 << 20
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    v = np.asarray(values, np.uint64).copy()
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_class(separators) -> np.ndarray:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return inside


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

#: Words between white space (space and 0x09-0x0D).
SPACED = _byte_class([0x20, *range(0x09, 0x0E)])
#: Words of letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_class([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Words:
    """Words of some rows: ``first[r]:first[r + 1]`` are those of row r."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its row."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))


def release_memory() -> None:
    """Give freed memory back to the system; Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` text bytes, or one longer row."""
    release_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0)
                          .to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end
    release_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, and each row's bounds in them; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray):
    """Starts, ends and per-row first index of the runs of ``inside`` bytes."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    kept = inside[data]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins = kept.copy()
    begins[1:] &= ~kept[:-1]
    begins[cuts] = kept[cuts]
    stops = kept.copy()
    stops[:-1] &= ~kept[1:]
    stops[cuts - 1] = kept[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


_POWERS = _powers(_BYTE_BASE, _BLOCK + 1)
_INVERSES = _powers(_inverse(_BYTE_BASE), _BLOCK + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A hash of each span's bytes; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        size = int(ends[j - 1]) - base
        powers, inverses = _POWERS, _INVERSES
        if size > _BLOCK:
            powers, inverses = _powers(_BYTE_BASE, size + 1), _powers(_inverse(_BYTE_BASE), size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base:base + size]] * powers[:size], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * inverses[at]
        i = j
    return mix(out)


def words_of(column: pa.Array, inside: np.ndarray = SPACED, fold: bool = False) -> Words:
    """All words of a text column; ``fold`` makes A-Z equal to a-z in the hashes."""
    data, bounds = text_bytes(column)
    starts, ends, first = find_spans(data, bounds, inside)
    hashes = span_hashes(data, starts, ends, FOLDED_VALUES if fold else BYTE_VALUES)
    return Words(data, starts, ends, first, hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``width`` consecutive items from each position that has that many left.

    Rows are ignored: keep only the positions whose row has room for the window.
    """
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    done, length = hashes, 1
    for bit in bin(width)[3:]:
        n = len(done) - length
        done = done[:n] * np.uint64(pow(int(_WORD_BASE), length, 1 << 64)) + done[length:]
        length *= 2
        if bit == "1":
            done = done[:-1] * _WORD_BASE + hashes[length:length + len(done) - 1]
            length += 1
    return mix(done)
