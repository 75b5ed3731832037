"""Whole batches of texts as numpy arrays of words and word hashes.

The Python parts of this package work on Arrow batches.  Here a batch's UTF-8
buffer becomes word boundaries and 64-bit word hashes with a fixed number of
array operations, whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The white space that ends a word: space, tab, newline, \x0B, \x0C, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character that is not a letter, for words made of letters alone.
NON_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Text bytes handled at a time; the arrays below need about 40 times as much.
SLICE_BYTES = 1_000_000

_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them is a fair hash."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(4)
def _power_table(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[:1] = 1
    return np.cumprod(p, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the table for one slice of text is kept."""
    usual = 2 * SLICE_BYTES
    return _power_table(base, usual)[:n] if n <= usual else _power_table.__wrapped__(base, n)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of codes[start:end] for each span: equal spans, equal hashes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    inverse = _powers(_BASE_INVERSE, len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of several texts: byte spans, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than there are texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all runs of ``n`` words within one text, and their hashes."""
        owner = np.repeat(np.arange(len(self.counts)), self.counts)
        at = np.arange(max(0, len(self.starts) - n + 1))
        at = at[owner[at] == owner[at + n - 1]] if len(at) else at
        return at, span_hashes(self.hashes, at, at + n)


def split_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = False, kinds: np.ndarray | None = None) -> Words:
    """Split each text at the separator bytes; null counts as empty.

    ``kinds`` may give each byte value a kind; words are then also parted between two
    bytes of different kinds, but never beside a byte of kind 0.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    size = int(bounds[-1] - bounds[0])
    data = np.frombuffer(raw, np.uint8, size, int(bounds[0])) if size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    gap = np.zeros(256, bool)
    gap[list(separators)] = True
    inside = ~gap[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    if kinds is not None:
        kind = kinds[data]
        parted = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0))
        begins[parted + 1] = stops[parted] = True
    # A text's edges also bound words, as the buffer has nothing between two texts.
    edges = bounds[(bounds > 0) & (bounds < size)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(_BYTE_CODES[data], starts, ends)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(text)).fill_null(0)
        part = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
