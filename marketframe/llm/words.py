"""Words of a batch of texts as numpy arrays.

Texts arrive in Arrow batches, whose bytes lie end to end in one buffer; words are
found and hashed over that buffer at once, without a Python object per word. A
word is a maximal run of characters other than space and the ASCII control
characters from tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers: a polynomial in an odd base can be divided by its powers
# modulo 2**64, which turns differences of running sums into hashes.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at a time, so that the tables of powers stay in the cache.
_SPAN = 1 << 17

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE, _SPAN), _powers(_INVERSE, _SPAN)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all of them."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range ``data[starts[i]:ends[i]]``, ranges in order."""
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        size = int(ends[j - 1]) - base
        up, down = (_UP, _DOWN) if size <= _SPAN else (_powers(_BASE, size), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        # An empty range may begin where the block ends; its sum is 0 whatever the power.
        hashes[i:j] = (sums[last] - sums[first]) * down[np.minimum(first, len(down) - 1)]
        i = j
    return mix(hashes + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of ``texts`` consecutive texts.

    ``data`` holds the bytes of all texts, ``bounds`` where each text starts and the
    last one ends. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``d`` has the words
    ``first[d]`` to ``first[d + 1] - 1``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(self.texts), self.counts)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of an Arrow string array; a null text has none.

    With ``lower``, the letters A to Z count as a to z.
    """
    texts = pc.fill_null(texts, "")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_IS_SPACE[data], out=inside[1:-1])
    # A word also starts where a text starts, and ends where one ends.
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, places)`` of the windows of ``length`` words that lie in one text."""
    size = max(0, len(hashes) - length + 1)
    rolled = hashes[:size].copy()
    for k in range(1, length):
        rolled *= _SHINGLE_BASE
        rolled += hashes[k : k + size]
    whole = np.ones(size, bool)
    for k in range(1, length):
        cut = first[1:-1] - k
        whole[cut[(cut >= 0) & (cut < size)]] = False
    places = np.flatnonzero(whole)
    return mix(rolled[places]), places


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts have about ``max_bytes`` bytes.

    A longer text stands in a slice of its own, whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        upto = np.cumsum(sizes, dtype=np.int64)
        i = 0
        while i < batch.num_rows:
            before = upto[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(upto, before + max_bytes, "right")))
            yield batch.slice(i, j - i)
            i = j
