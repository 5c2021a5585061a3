"""Period labels and date distances used to group and export results."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_label(date: str | Column) -> Column:
    """Four-digit year of a date as text, e.g. ``'2020'``."""
    return F.date_format(_col(date), "yyyy")


def month_label(date: str | Column) -> Column:
    """Year and month of a date as ``'yyyy-MM'`` text."""
    return F.date_format(_col(date), "yyyy-MM")


def iso_label(date: str | Column) -> Column:
    """ISO ``'yyyy-MM-dd'`` text of a date."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def age_days(since: str | Column, as_of: _dt.date) -> Column:
    """Whole days from ``since`` to ``as_of``; negative when ``since`` is later."""
    return F.date_diff(F.lit(as_of), _col(since))
