"""Document fingerprints from prefix polynomial hashes.

One array of prefix hashes per text answers whether any two spans are equal in constant
time (``PrefixHashes.equal``), and by binary search how far two texts agree from given
places on (``common_extension``). Hashes are taken modulo two primes: modulo a power of two,
texts exist that differ everywhere and still collide, whatever the base.

A fingerprint reads the hashes of all spans of ``SPAN`` bytes off that array and keeps the
``KEPT`` smallest ones. Two fingerprints estimate the share of spans that their texts have
in common (Dice's coefficient), wherever these lie, so an inserted line does no harm.
Equal texts have equal fingerprints. A text shorter than a span is one span; a null text
counts as empty, has no span, and is like other empty texts only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.arrays import blocks, mix, text_bytes

SPAN = 24
KEPT = 64


#: Primes below 2^31, so that products of two remainders fit 64 bits, and a base for each.
PRIMES = ((2_147_483_647, 1_000_003_219), (2_147_483_629, 1_234_567_891))
_powers: dict[tuple[int, int], np.ndarray] = {}


def _power(base: int, prime: int, n: int) -> np.ndarray:
    """``base ** i`` modulo ``prime`` for i below n, kept for the next text."""
    known = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(known) < n:
        known = np.append(known, known * np.uint64(pow(base, len(known), prime)) % np.uint64(prime))
    _powers[base, prime] = known
    return known[:n]


def prefix_hashes(raw: np.ndarray) -> np.ndarray:
    """Two rows of hashes, one for each prime, of all prefixes of some bytes."""
    codes, out = raw.astype(np.uint64) + np.uint64(1), np.zeros((2, len(raw) + 1), np.uint64)
    for k, (prime, base) in enumerate(PRIMES):
        # Remainders below 2^31 can be summed over 2^33 bytes before they overflow.
        out[k, 1:] = np.cumsum(codes * _power(base, prime, len(raw)) % np.uint64(prime)) % np.uint64(prime)
    return out


def span_hashes(prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """62-bit hashes of spans: equal bytes have equal hashes, wherever they lie."""
    both = np.zeros(len(start), np.uint64)
    for row, (prime, base) in zip(prefixes, PRIMES):
        p = np.uint64(prime)
        shift = _power(pow(base, -1, prime), prime, prefixes.shape[1])[start]
        both = both << np.uint64(31) | (row[end] + p - row[start]) % p * shift % p
    return both


class PrefixHashes:
    """Span queries on one text, by places in its UTF-8 bytes."""

    def __init__(self, text: str):
        raw = np.frombuffer(text.encode(), np.uint8)
        self.size, self.prefixes = len(raw), prefix_hashes(raw)

    def span(self, start: int, length: int) -> int:
        return int(span_hashes(self.prefixes, np.array([start]), np.array([start + length]))[0])

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        return self.span(start, length) == other.span(other_start, length)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many bytes agree from the two places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low


def fingerprints(column: pa.Array) -> list[str]:
    """Hexadecimal: the smallest distinct span hashes in order, 32 bits each."""
    raw, offsets = text_bytes(column)
    prefixes = prefix_hashes(raw)
    out = []
    starts = np.arange(max(0, len(raw) - SPAN + 1))
    hashes = mix(span_hashes(prefixes, starts, starts + SPAN)) >> np.uint64(32)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a < SPAN:
            own = mix(span_hashes(prefixes, np.array([a]), np.array([b])))[: b - a] >> np.uint64(32)
        else:
            own = hashes[a : b - SPAN + 1]
            if len(own) > 8 * KEPT:  # enough of the smallest, unless most are repeats
                least = np.unique(np.partition(own, 4 * KEPT)[: 4 * KEPT])
                own = least if len(least) >= KEPT else own
            own = np.unique(own)[:KEPT]
        out.append(own.astype(">u4").tobytes().hex())
    return out


def common_starts(ones: pa.Array, twos: pa.Array) -> np.ndarray:
    """How many bytes the texts of each pair share from their start on: one binary search for all pairs at once."""
    (raw, at), (other, other_at) = text_bytes(ones), text_bytes(twos)
    prefixes, other_prefixes = prefix_hashes(raw), prefix_hashes(other)
    low, high = np.zeros(len(ones), np.int64), np.minimum(np.diff(at), np.diff(other_at))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = span_hashes(prefixes, at[:-1], at[:-1] + middle) == span_hashes(other_prefixes, other_at[:-1], other_at[:-1] + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def likeness(one: str, two: str) -> float:
    """Estimated share of common spans, 0 to 1."""
    if one == two:
        return 1.0
    a, b = ({x[i : i + 8] for i in range(0, len(x), 8)} for x in (one, two))
    least = sorted(a | b)[:KEPT]
    jaccard = sum(x in a and x in b for x in least) / max(1, len(least))
    return 2 * jaccard / (1 + jaccard)


def _columns(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in names)


def add_fingerprints(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add the fingerprint of the string column ``text`` as the column ``out``."""
    names = [c for c in df.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in names), pa.array(fingerprints(block.column(text)), pa.string())], [*names, out])

    return df.select(*names).mapInArrow(run, f"{_columns(df, names)}, `{out}` string")


def add_likeness(df: DataFrame, one: str, two: str, out: str) -> DataFrame:
    """Add the likeness of two fingerprint columns, null if one is null."""
    names = [c for c in df.columns if c != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(one).to_pylist(), batch.column(two).to_pylist())
            values = [None if a is None or b is None else likeness(a, b) for a, b in pairs]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(values, pa.float64())], [*names, out])

    return df.select(*names).mapInArrow(run, f"{_columns(df, names)}, `{out}` double")
