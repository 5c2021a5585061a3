"""Classifiers and text predicates."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(text: str | Column) -> Column:
    """Lower-cases ASCII letters only; every other character is kept as is."""
    return F.translate(_col(text), string.ascii_uppercase, string.ascii_lowercase)


def contains_phrase(text: str | Column, phrase: str) -> Column:
    """True when ``phrase`` occurs literally in ``text``, ignoring ASCII case.

    No character of the phrase is a wildcard; NULL text gives NULL (a failed
    filter).
    """
    needle = phrase.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return F.instr(ascii_lower(text), needle) > 0


def regime_label(change: str | Column) -> Column:
    """``'hike'`` for a positive change, ``'cut'`` for a negative one, else ``'flat'``.

    A zero or NULL change (the first period of a series) is ``'flat'``.
    """
    c = _col(change)
    return F.when(c > 0, "hike").when(c < 0, "cut").otherwise("flat")
