"""Quality rules on repetition inside a text.

Rolling hashes of word n-grams of several lengths and hashes of lines tell which
stretches of a text occur more than once; the rules bound the share of the text's
characters that such stretches cover. Texts are measured where they are read: no
shuffle, and whole texts, in numpy over a few megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.llm.words import Words, find_words, hash_spans, mix, slices, windows

# Largest share of a text's characters that later copies of n-grams of each length
# may cover, and the largest share in repeated lines. Longer repeats weigh more; one
# repeated sentence in an otherwise sound short text stays within the limits.
NGRAM_LIMITS = {5: 0.20, 6: 0.19, 7: 0.18, 8: 0.17, 9: 0.16, 10: 0.15}
LINE_LIMIT = 0.20
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = [*(f"repeated_{n}_grams" for n in NGRAM_LIMITS), "repeated_lines"]


def _later_copies(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(repeated, later)``: what occurs twice or more in its text, and what has an
    equal one before it there."""
    keys = mix(hashes ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    np.equal(keys[order[1:]], keys[order[:-1]], out=same[1 : len(keys)])
    repeated, later = np.empty(len(keys), bool), np.empty(len(keys), bool)
    later[order] = same[:-1]
    repeated[order] = same[:-1] | same[1:]
    return repeated, later


def _covered(places: np.ndarray, length: int, words: int) -> np.ndarray:
    """Which words lie in a window of ``length`` words that starts at one of ``places``."""
    opened = np.bincount(places, minlength=words + 1)
    closed = np.bincount(places + length, minlength=words + 1)
    return np.cumsum(opened - closed)[:words] > 0


def _sum_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return upto[first[1:]] - upto[first[:-1]]


def _lines(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, owners)`` of the lines that hold a word."""
    breaks = np.flatnonzero(found.data == 10)
    starts = np.union1d(breaks + 1, found.bounds[:-1])
    ends = np.append(starts[1:], len(found.data))
    # A line ends before its line break; the last line of a text may have none.
    ends = ends - np.isin(ends - 1, breaks)
    held = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[held], ends[held]
    return starts, ends, np.searchsorted(found.bounds, starts, "right") - 1


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and shares of each text: the columns :data:`_COUNTS` and :data:`_SHARES`."""
    found = find_words(texts)
    hashes, owners, total = found.hashes(), found.owners(), len(found.starts)
    # Characters are the bytes that do not continue a UTF-8 sequence.
    letters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80, dtype=np.int64)])
    lengths = letters[found.ends] - letters[found.starts]
    chars = _sum_by_text(lengths, found.first)
    at_least_one = np.maximum(chars, 1)

    marks = np.zeros(256, bool)
    marks[list(SYMBOLS.encode())] = True
    out = {
        "n_words": found.counts,
        "word_chars": chars,
        "n_symbols": _sum_by_text(marks[found.data], found.bounds),
    }

    starts, ends, line_owners = _lines(found)
    _, later = _later_copies(hash_spans(found.data, starts, ends), line_owners)
    out["n_dup_lines"] = np.bincount(line_owners[later], minlength=found.texts)
    line_letters = np.concatenate([[0], np.cumsum(lengths)])
    in_line = line_letters[np.searchsorted(found.starts, ends)] - line_letters[np.searchsorted(found.starts, starts)]
    repeated_lines = np.bincount(line_owners[later], in_line[later], found.texts) / at_least_one

    for n in sorted({*NGRAM_LIMITS, REPEAT_WINDOW}):
        rolled, places = windows(hashes, found.first, n)
        repeated, later = _later_copies(rolled, owners[places])
        if n == REPEAT_WINDOW:
            out["n_repeat_words"] = _sum_by_text(_covered(places[repeated], n, total), found.first)
        if n in NGRAM_LIMITS:
            inside = _covered(places[later], n, total)
            out[f"repeated_{n}_grams"] = _sum_by_text(lengths * inside, found.first) / at_least_one
    out["repeated_lines"] = repeated_lines
    return out


def _measured(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        found = measure(batch.column("text"))
        columns = [
            pa.array(found[f.name]).cast(f.type) if f.name in found else batch.column(f.name) for f in schema
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def base_failed() -> Column:
    """Too short a text, or one whose words mostly stand in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def breaks_a_rule() -> Column:
    """Whether repeated n-grams or lines cover more of the text than the limits allow."""
    broken = F.col("repeated_lines") > LINE_LIMIT
    for n, limit in NGRAM_LIMITS.items():
        broken = broken | (F.col(f"repeated_{n}_grams") > limit)
    return broken


def apply_rules(documents: DataFrame, keep_columns: list[str]) -> DataFrame:
    """``keep_columns`` of every document with its measures, ``base_failed`` and ``kept``.

    The measures are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    eight-word windows that occur more than once) and the share of characters in
    later copies of n-grams and lines. A null or empty text has no words and is not
    kept. Columns of ``documents`` outside ``keep_columns`` may have any name.
    """
    kept = documents.select(*keep_columns).schema
    added = [T.StructField(c, T.LongType()) for c in _COUNTS]
    added += [T.StructField(c, T.DoubleType()) for c in _SHARES]
    schema = T.StructType([*kept, *added])
    arrow = to_arrow_schema(schema)
    read = documents.select(*dict.fromkeys([*keep_columns, "text"]))
    return (
        read.mapInArrow(lambda batches: _measured(batches, arrow), schema)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~breaks_a_rule())
    )
