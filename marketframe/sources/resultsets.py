"""Vendor result sets: an error code, field names and rows of text.

A successful result set (error code ``'0'``) becomes one row per data row, each value
under the name of its field, whatever the order and number of the fields. Answers to all
kinds of requests share one table: their usual fields are columns, and any other field
stands in a map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.fetchlog import SUCCESS

# Field names of the vendor's answers about bars, instruments and industries.
FIELDS = (
    "date",
    "code",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "code_name",
    "ipoDate",
    "outDate",
    "type",
    "status",
    "updateDate",
    "industry",
    "industryClassification",
)


def _value(name: str | Column) -> Column:
    """The value under ``name``: the first field of that name, null if there is none."""
    return F.get("_row", F.array_position("_fields", name).cast("int") - 1)


def resultset_rows(resultsets: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Rows of all successful result sets.

    ``resultsets`` has ``result_id, run_id, code, request, attempt, error_code, fields
    ARRAY<STRING>, rows ARRAY<ARRAY<STRING>>``. The result has

    - ``result_id, run_id, request``, and the code asked for as ``asked_code``;
    - ``pos``, the row's 0-based position in its result set;
    - ``counts``: a request that was sent again after a success has several answers, of
      which the first successful one (by attempt, then ``result_id``) counts, as in the
      request log;
    - a text column for each name in ``fields``, null where the answer lacks the field;
    - ``other_fields``, a map of all remaining fields, null if there are none.

    Rows shorter than the field names end in nulls. Answers without rows give none.
    """
    answered = resultsets.where(F.col("error_code") == SUCCESS)
    first = answered.groupBy("run_id", "code", "request").agg(
        F.min_by("result_id", F.struct("attempt", "result_id")).alias("result_id")
    )
    counted = answered.join(first.select("result_id", F.lit(True).alias("counts")), "result_id", "left")
    others = F.array_except(F.array_compact("fields"), F.array(*map(F.lit, fields)))
    rows = counted.select(
        "result_id",
        "run_id",
        "request",
        F.col("code").alias("asked_code"),
        F.coalesce("counts", F.lit(False)).alias("counts"),
        F.col("fields").alias("_fields"),
        others.alias("_others"),
        F.posexplode("rows").alias("pos", "_row"),
    )
    rest = F.map_from_arrays("_others", F.transform("_others", _value))
    return rows.select(
        "result_id",
        "run_id",
        "request",
        "asked_code",
        "pos",
        "counts",
        *[_value(name).alias(name) for name in fields],
        F.when(F.size("_others") > 0, rest).alias("other_fields"),
    )


def looked_up_instruments(resultsets: DataFrame) -> DataFrame:
    """``code, code_name, ipoDate, industry, latest_total_market_value`` per looked-up code.

    Name and listing date come from the code's first row about the instrument, the industry
    from its first row about industries, runs and answers in order. A lookup that never
    succeeded or gave no row leaves nulls; the market value is never looked up.
    """
    rows = resultset_rows(resultsets).where("counts")
    at = F.struct("run_id", "result_id", "pos")
    basic, industry = F.col("request") == "basic", F.col("request") == "industry"
    found = rows.where(basic | industry).groupBy(F.col("asked_code").alias("code")).agg(
        F.min_by(F.struct("code_name", "ipoDate"), F.when(basic, at)).alias("basic"),
        F.min_by("industry", F.when(industry, at)).alias("industry"),
    )
    asked = resultsets.where(basic | industry).select("code").distinct()
    return asked.join(found, "code", "left").select(
        "code",
        "basic.code_name",
        "basic.ipoDate",
        "industry",
        F.lit(None).cast("string").alias("latest_total_market_value"),
    )


# Reference SQL (DuckDB) over the vendor's answers registered as a view; the tests compare
# the operators above with it.
RESULTSET_ROWS_SQL = f"""
WITH answered AS (SELECT * FROM vendor_results WHERE error_code = '0'),
first AS (
  SELECT arg_min(result_id, attempt * 1000000000000 + result_id) AS result_id
  FROM answered GROUP BY run_id, code, request
),
lines AS (
  SELECT *, unnest(rows) AS line, CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS pos FROM answered
)
SELECT result_id, run_id, request, code AS asked_code, pos,
       result_id IN (SELECT result_id FROM first) AS counts,
       {", ".join(f"line[list_position(fields, '{f}')] AS {f}" for f in FIELDS)},
       NULL AS other_fields
FROM lines
"""
