"""Parsing of landed text into typed values.

Vendors deliver dates and numbers as text with junk in them. Spark's ANSI mode
throws on a bad cast, casts 'NaN' to NaN and reads numbers with surrounding
spaces, so each parser first checks the whole text against an explicit pattern
and only then uses a ``try_`` conversion. Anything that does not match becomes
NULL; NaN and infinities never come out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: the Spark pattern and the regular
# expression the whole text must match (four-digit year, two-digit month and day).
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
    ("yyyyMMdd", r"^[0-9]{8}\z"),
)

# A plain decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


# The parsers take a column by its name in SQL, such as ``date`` or ``record.date``. Given as
# SQL text, a whole expression is one call to Spark; put together from columns it is dozens,
# which takes longer than to parse the rows of a small load.


def parse_date_sql(text: str, formats=DATE_FORMATS) -> str:
    """The Spark SQL of :func:`parse_date`."""

    def parsed(fmt: str) -> str:
        # A cast reads the standard layout several times as fast as a pattern does.
        return f"try_cast({text} AS DATE)" if fmt == "yyyy-MM-dd" else f"try_to_date({text}, '{fmt}')"

    branches = [
        f"CASE WHEN {text} RLIKE r'{pattern}' AND substring({text}, 1, 4) <> '0000' THEN {parsed(fmt)} END"
        for fmt, pattern in formats
    ]
    return f"coalesce({', '.join(branches)})"


def parse_number_sql(text: str) -> str:
    """The Spark SQL of :func:`parse_number`."""
    # The pattern admits digits only, so NaN cannot pass; a huge exponent can
    # still overflow to infinity.
    value = f"CASE WHEN {text} RLIKE r'{NUMBER_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    return f"CASE WHEN abs({value}) < double('Infinity') THEN {value} END"


def parse_date(text: str, formats=DATE_FORMATS) -> Column:
    """Date from text in the first of ``formats`` that matches the whole text.

    Impossible calendar dates (``2021-02-30``, ``0000-00-00``, any date in
    year 0000, which the calendar does not have), empty text, words, padded
    text and NULL give NULL.
    """
    return F.expr(parse_date_sql(text, formats))


def parse_iso_date(text: str) -> Column:
    """Date from strict ``yyyy-MM-dd`` text, else NULL."""
    return parse_date(text, DATE_FORMATS[:1])


def parse_number(text: str) -> Column:
    """Double from decimal text; junk, empty, NaN and infinite values give NULL."""
    return F.expr(parse_number_sql(text))


# DuckDB forms of the two parsers, used by the reference SQL of the operators.


def duckdb_parse_date(expr: str) -> str:
    """DuckDB SQL that parses ``expr`` like :func:`parse_date`."""
    layouts = (
        ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
        ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
        ("[0-9]{8}", "%Y%m%d"),
    )
    branches = " ".join(
        f"WHEN regexp_full_match({expr}, '{rx}') AND substr({expr}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({expr}, '{fmt}') AS DATE)"
        for rx, fmt in layouts
    )
    return f"(CASE {branches} END)"


def duckdb_parse_iso_date(expr: str) -> str:
    """DuckDB SQL that parses strict ``yyyy-MM-dd`` text."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND substr({expr}, 1, 4) <> '0000' "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)"
    )


def duckdb_parse_number(expr: str) -> str:
    """DuckDB SQL that parses ``expr`` like :func:`parse_number`."""
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{NUMBER_PATTERN[1:-2]}') "
        f"AND NOT isinf(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END)"
    )
