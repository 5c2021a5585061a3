"""Periodic runs: stretches of words that repeat one phrase four times or more.

The words of a few megabytes of texts are compressed by pair replacement: frequent
neighbours become one symbol, round by round, until no pair occurs twice, and what is
left is joined in twos. A run lies inside some symbol and crosses the boundary between
its two halves, so each symbol's boundary is searched once, and the runs found there
are carried over to every place where the symbol stands. A run that a symbol cuts off
is part of a longer one found in a larger symbol, and only the longest of them stay.

Of a run with four periods at least two lie on one side of the boundary, which
therefore touches a square (a phrase said twice). Squares are found by comparing rolling
hashes, over all boundaries at once. Equal hashes count as equal words: two moduli
together make a mistake less likely than one in 2**90 for each comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.llm.words import Words, find_words, mix, slices

MIN_PERIODS = 4
MIN_WORDS = 6
# Comparisons made at a time.
_CHUNK = 1 << 20
_PRIME = np.uint64((1 << 31) - 1)
_BASES = (0x9E3779B97F4A7C15, 1_103_515_245)

RUN = T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")])


def _modular_powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    done = 1
    while done < count:
        step = np.uint64(pow(base, done, int(_PRIME)))
        more = min(done, count - done)
        powers[done : done + more] = powers[:more] * step % _PRIME
        done += more
    return powers


class Stretches:
    """Tells whether two stretches of a sequence are equal, for many pairs at once."""

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        values = mix(symbols.astype(np.uint64) + np.uint64(1))
        self.wide = np.full(size + 1, _BASES[0], np.uint64)
        self.wide[0] = 1
        np.multiply.accumulate(self.wide, out=self.wide)
        self.narrow = _modular_powers(_BASES[1], size + 1)
        self.wide_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values * self.wide[:size], out=self.wide_sums[1:])
        self.narrow_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values % _PRIME * self.narrow[:size] % _PRIME, out=self.narrow_sums[1:])

    def repeat(self, start: np.ndarray, length: np.ndarray, apart: np.ndarray) -> np.ndarray:
        """Whether ``length`` symbols from ``start`` are those ``apart`` places later."""
        end, later, last = start + length, start + apart, start + length + apart
        sums = self.wide_sums
        equal = (sums[end] - sums[start]) * self.wide[apart] == sums[last] - sums[later]
        rest = np.flatnonzero(equal)
        sums = self.narrow_sums
        here = (sums[end[rest]] - sums[start[rest]]) % _PRIME * self.narrow[apart[rest]] % _PRIME
        equal[rest] = here == (sums[last[rest]] - sums[later[rest]]) % _PRIME
        return equal

    def reach(self, start: np.ndarray, apart: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
        """How many symbols from ``start`` on (``step`` 1) or before it (-1), at most
        ``limit``, equal those ``apart`` places later."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.repeat(start if step > 0 else start - middle, middle, apart)
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low


@dataclass
class Runs:
    """Intervals ``start`` to ``end - 1`` with a ``period`` each, in equally long arrays."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @classmethod
    def joined(cls, parts: list[Runs]) -> Runs:
        none = np.zeros(0, np.int64)
        return cls(*(np.concatenate([none, *(getattr(p, f) for p in parts)]) for f in ("start", "end", "period")))

    def take(self, rows: np.ndarray) -> Runs:
        return Runs(self.start[rows], self.end[rows], self.period[rows])

    def maximal(self) -> Runs:
        """Those that lie in no other one of their period, by start and period."""
        order = np.lexsort((-self.end, self.start, self.period))
        found = self.take(order)
        reach = found.period * (int(found.end.max(initial=0)) + 1) + found.end
        new = np.ones(len(reach), bool)
        new[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
        found = found.take(np.flatnonzero(new))
        return found.take(np.lexsort((found.period, found.start)))


def _boundary_runs(
    text: Stretches, symbols: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, Runs]:
    """The runs at the boundary ``middle`` of each stretch ``start`` to ``end - 1``, cut off
    at its ends, with the number of the stretch."""
    owners, found = [], []
    for side in (1, -1):
        room = (end - middle if side > 0 else middle - start) // 2
        room = np.minimum(room, (end - start) // MIN_PERIODS)
        room[end - start < MIN_WORDS] = 0
        upto = np.cumsum(room)
        i = 0
        while i < len(room):
            before = upto[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(upto, before + _CHUNK, "right")))
            owner = np.repeat(np.arange(i, j), room[i:j])
            period = np.arange(1, len(owner) + 1) - np.repeat(upto[i:j] - room[i:j] - before, room[i:j])
            i = j
            square = middle[owner] if side > 0 else middle[owner] - 2 * period
            likely = np.flatnonzero(symbols[square] == symbols[square + period])
            owner, period, square = owner[likely], period[likely], square[likely]
            likely = np.flatnonzero(text.repeat(square, period, period))
            owner, period, square = owner[likely], period[likely], square[likely]
            # A stretch's shortest square comes first. Longer ones inside its run only
            # repeat its period; the others have a run of their own.
            while len(owner):
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                o, p, s = owner[first], period[first], square[first]
                low = s - text.reach(s, p, s - start[o], -1)
                high = s + p + text.reach(s, p, end[o] - s - p, 1)
                long = np.flatnonzero(high - low >= np.maximum(MIN_WORDS, MIN_PERIODS * p))
                owners.append(o[long])
                found.append(Runs(low[long], high[long], p[long]))
                covered = high - middle[o] if side > 0 else middle[o] - low
                left = 2 * period > np.repeat(covered, np.diff(np.append(first, len(owner))))
                left[first] = False
                owner, period, square = owner[left], period[left], square[left]
    return np.concatenate([np.zeros(0, np.int64), *owners]), Runs.joined(found)


def _frequent_pairs(symbols: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(places, kinds)``: where to join a symbol with the next one, and the pair's number.

    A pair that occurs more than once goes where it is more frequent (by powers of two)
    than the pairs that overlap it; equally frequent ones are ordered by a hash.
    """
    inside = np.flatnonzero(texts[1:] == texts[:-1])
    pairs = symbols[inside] * (int(symbols.max(initial=0)) + 1) + symbols[inside + 1]
    kinds, counts = np.unique(pairs, return_inverse=True, return_counts=True)[1:]
    rank = np.frexp(counts.astype(np.float64))[1].astype(np.uint64) << np.uint64(40)
    rank |= mix(np.arange(len(counts), dtype=np.uint64)) >> np.uint64(24)
    rank[counts < 2] = 0
    weight, kind = np.zeros(len(symbols) + 1, np.uint64), np.zeros(len(symbols), np.int64)
    weight[inside + 1], kind[inside] = rank[kinds], kinds
    here = weight[1:]
    peak = (here > 0) & (here >= weight[:-1]) & (here >= np.append(weight[2:], np.uint64(0)))
    # Neighbouring peaks overlap (as in "a a a a"): every other one is joined.
    places = np.flatnonzero(peak)
    fresh = np.append(True, np.diff(places) > 1)[: len(places)]
    offset = np.arange(len(places)) - np.maximum.accumulate(np.where(fresh, np.arange(len(places)), 0))
    places = places[offset % 2 == 0]
    return places, kind[places]


def _halves(texts: np.ndarray) -> np.ndarray:
    """Every other place of each text that another one follows."""
    first = np.searchsorted(texts, texts)
    even = (np.arange(len(texts)) - first) % 2 == 0
    return np.flatnonzero(even[:-1] & (texts[1:] == texts[:-1]))


def find_runs(symbols: np.ndarray, first: np.ndarray) -> Runs:
    """The maximal runs in the texts ``symbols[first[i]:first[i + 1]]``, by start and period.

    A run's period is its smallest one; it spans at least four periods and six symbols.
    """
    words = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    text = Stretches(words)
    symbol, texts = words, np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.arange(len(words))
    parts, frequent = [], True
    while True:
        end = np.append(start[1:], len(words))
        if frequent:
            places, kinds = _frequent_pairs(symbol, texts)
            frequent = len(places) > 0
        if not frequent:
            places = _halves(texts)
            kinds = np.arange(len(places))
            if not len(places):
                break
        # The first place of each kind of pair stands for all of them.
        order = np.argsort(kinds, kind="stable")
        sorted_kinds = kinds[order]
        heads = np.flatnonzero(np.append(True, sorted_kinds[1:] != sorted_kinds[:-1]))
        sizes = np.diff(np.append(heads, len(order)))
        model = places[order[heads]]
        owner, found = _boundary_runs(text, words, start[model], start[model + 1], end[model + 1])
        copies = sizes[owner]
        within = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        copy = start[places[order[np.repeat(heads[owner], copies) + within]]]
        shift = copy - np.repeat(start[model[owner]], copies)
        parts.append(
            Runs(
                np.repeat(found.start, copies) + shift,
                np.repeat(found.end, copies) + shift,
                np.repeat(found.period, copies),
            )
        )
        joined = symbol.copy()
        joined[places[order]] = int(symbol.max()) + 1 + np.repeat(np.arange(len(heads)), sizes)
        stay = np.ones(len(symbol), bool)
        stay[places + 1] = False
        symbol, texts, start = joined[stay], texts[stay], start[stay]
    return Runs.joined(parts).maximal()


def _collapsed(found: Words, runs: Runs) -> pa.Array:
    """Each text's words joined by one space, without those that a run repeats."""
    size = len(found.starts)
    repeats = np.bincount(runs.start + runs.period, minlength=size + 1)
    repeats = repeats - np.bincount(runs.end, minlength=size + 1)
    kept = np.flatnonzero(np.cumsum(repeats)[:size] == 0)
    starts, ends, owners = found.starts[kept], found.ends[kept], found.owners()[kept]
    followed = np.append(owners[1:] == owners[:-1], False)[: len(kept)]
    upto = np.concatenate([[0], np.cumsum(ends - starts + followed)])
    out = np.full(upto[-1], ord(" "), np.uint8)
    letters = np.ones(len(out), bool)
    letters[upto[1:][followed] - 1] = False
    inside = np.bincount(starts, minlength=len(found.data) + 1) - np.bincount(ends, minlength=len(found.data) + 1)
    out[letters] = found.data[np.cumsum(inside)[:-1] > 0]
    bounds = upto[np.searchsorted(owners, np.arange(found.texts + 1))].astype(np.int32)
    return pa.StringArray.from_buffers(found.texts, pa.py_buffer(bounds), pa.py_buffer(out))


def describe(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """``(n_words, runs, collapsed)`` of each text."""
    found = find_words(texts)
    runs = find_runs(found.hashes(), found.first)
    owners = np.searchsorted(found.first, runs.start, "right") - 1
    flat = [runs.start - found.first[owners], runs.end - runs.start, runs.period]
    fields = [pa.field(f.name, pa.int64(), False) for f in RUN]
    bounds = np.searchsorted(owners, np.arange(found.texts + 1)).astype(np.int32)
    values = pa.StructArray.from_arrays([pa.array(a, pa.int64()) for a in flat], fields=fields)
    return pa.array(found.counts, pa.int64()), pa.ListArray.from_arrays(bounds, values), _collapsed(found, runs)


def periodic_runs(documents: DataFrame, keep_columns: list[str]) -> DataFrame:
    """``keep_columns`` of every document with its number of words, runs and collapsed text.

    ``runs`` holds ``start`` (number of the first word, from 0), ``length`` and ``period``
    in words, by start and period. A run is as long as its period allows, spans at least
    four periods and six words, and its period is the smallest one. ``collapsed`` is the
    text's words joined by one space, each run keeping only its first period. A null or
    empty text has no words, no runs and an empty collapsed text. Repeated rows are kept;
    columns of ``documents`` outside ``keep_columns`` may have any name.
    """
    schema = T.StructType(
        [
            *documents.select(*keep_columns).schema,
            T.StructField("n_words", T.LongType(), False),
            T.StructField("runs", T.ArrayType(RUN, False), False),
            T.StructField("collapsed", T.StringType(), False),
        ]
    )
    arrow = to_arrow_schema(schema)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = [batch.column(c) for c in keep_columns] + list(describe(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
            )

    read = documents.select(*dict.fromkeys([*keep_columns, "text"]))
    return read.mapInArrow(described, schema)
