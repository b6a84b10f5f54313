"""Vectorised text helpers for Arrow batches inside Spark tasks.

Texts are handled as UTF-8 bytes. White space is the six ASCII characters
``\\t \\n \\v \\f \\r`` and blank; a word is a longest run of other bytes. Null texts count
as empty. Work is done on blocks of a few megabytes, so memory does not grow with
the size of an Arrow batch; only a single text longer than a block is held whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Letters, digits and all bytes beyond ASCII: for words without their punctuation.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Odd 64-bit multipliers that keep the places of combined hashes apart.
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
#: Masks that keep the first 0 to 8 bytes of a little-endian word.
_FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column without nulls' contents, and the offsets of its rows."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slice record batches so that each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = np.diff(text_bytes(batch.column(column))[1])
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """The words of a block of texts: their places in its bytes, rows and 64-bit hashes."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray | None
    counts: np.ndarray

    def text(self, i: int) -> str:
        return self.raw[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def words(column: pa.Array, lower: bool = False, hashed: bool = True, letters: np.ndarray = _WORD) -> Words:
    """Find all words of a string column, runs of bytes marked in ``letters``; ``lower`` turns A-Z into a-z first."""
    raw, offsets = text_bytes(column)
    if lower:
        raw = _LOWER[raw]
    inside = letters[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    rows_at = offsets[:-1][np.diff(offsets) > 0]
    first[rows_at] = inside[rows_at]  # a text starts a word even if the one before it ended in one
    last[rows_at[1:] - 1] = inside[rows_at[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(start, offsets))
    row = np.repeat(np.arange(len(column)), counts)
    return Words(raw, start, end, row, word_hashes(raw, start, end) if hashed else None, counts)


def word_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of spans of bytes, read eight bytes at a time."""
    if not len(start):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    length = end - start
    out = mix((eight[start] & _FIRST[np.minimum(length, 8)]) + length.astype(np.uint64) * _ODD[0])
    more, at = np.flatnonzero(length > 8), 8
    while len(more):
        left = length[more] - at
        out[more] = mix(out[more] * _ODD[1] + (eight[start[more] + at] & _FIRST[np.minimum(left, 8)]))
        more, at = more[left > 8], at + 8
    return out


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has; a shorter text is one run."""
    h, n, counts = found.hash, len(found.hash), found.counts
    begin = np.cumsum(counts) - counts
    total = h * _ODD[0]
    for k in range(1, size):
        total[: max(0, n - k)] += h[k:] * _ODD[k % len(_ODD)] * np.uint64(2 * k + 1)
    total = mix(total)
    keep = np.ones(n, bool)
    for k in range(1, size):
        keep[(begin + counts - k)[counts > k]] = False
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        code = counts[i : i + 1].astype(np.uint64)
        for k in range(begin[i], begin[i] + counts[i]):
            code = mix(code * _ODD[1] + h[k])
            keep[k] = k == begin[i]
        total[begin[i]] = code[0]
    return total[keep], np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)


_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n, kept for the next block."""
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.multiply.accumulate(np.append(np.uint64(1), np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)))
    return _powers[base][:n]


def inverse_powers(n: int) -> np.ndarray:
    return _power(pow(_BASE, -1, 1 << 64), n)


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, modulo 2**64: one array answers for every span."""
    return np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(raw))))


def span_hashes(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans, wherever they lie: equal bytes have equal hashes."""
    return mix((prefixes[end] - prefixes[start]) * inverse_powers(len(prefixes))[start])
