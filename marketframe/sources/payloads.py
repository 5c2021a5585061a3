"""Landed macro-series payloads: JSON documents with an ``observations`` array.

Each payload row carries its series id; the JSON is parsed on the executors with
``from_json`` against a fixed schema and flattened with ``posexplode``, so one
payload is one task's worth of work however many payloads land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.coerce import (
    duckdb_parse_iso_date,
    duckdb_parse_number,
    parse_iso_date,
    parse_number,
)

OBSERVATION = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("value", T.StringType())]
)
# Elements are kept as text at first, so that one that is no object costs only itself.
PAYLOAD = T.StructType([T.StructField("observations", T.ArrayType(T.StringType()))])


def _parsed(payloads: DataFrame) -> DataFrame:
    # The parser stops at the end of the first object. As the only element of an array, a
    # payload must be one object and nothing more.
    elements = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(PAYLOAD), {"mode": "PERMISSIVE"})
    return payloads.withColumn("_all", elements).withColumn(
        "_obs", F.when(F.size("_all") == 1, F.col("_all")[0]["observations"])
    )


def payload_observations(payloads: DataFrame) -> DataFrame:
    """One typed row per element of every payload's ``observations`` array.

    Columns: ``payload_id, pos`` (0-based), ``series_id`` (from the payload row),
    ``fetched_at``, ``date`` (strict ``yyyy-MM-dd``, else NULL) and ``value``
    (``'.'`` and other non-numeric text give NULL). An empty array gives no rows.
    """
    return _parsed(payloads).select(
        "payload_id",
        "series_id",
        "fetched_at",
        F.posexplode("_obs").alias("pos", "_text"),
    ).withColumn("_o", F.from_json("_text", OBSERVATION)).select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "series_id",
        "fetched_at",
        parse_iso_date("_o.date").alias("date"),
        parse_number("_o.value").alias("value"),
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not a JSON object with an ``observations`` array."""
    return _parsed(payloads).where(F.col("_obs").isNull()).select(
        "payload_id", "run_id", "series_id", "fetched_at"
    )


def observations_from_json(payloads: DataFrame) -> DataFrame:
    """``(payload_id, pos, series_id, date, value)`` for every observation."""
    return payload_observations(payloads).select("payload_id", "pos", "series_id", "date", "value")


# Reference SQL (DuckDB) over the payload table registered as a view; the tests
# compare the operators with it.

OBSERVATIONS_SQL = f"""
WITH parsed AS (
  SELECT payload_id, series_id, fetched_at,
         from_json(json_extract(payload, '$.observations'),
                   '[{{"date": "VARCHAR", "value": "VARCHAR"}}]') AS obs
  FROM macro_payloads
  WHERE json_valid(payload) AND json_type(payload, '$.observations') = 'ARRAY'
), items AS (
  SELECT payload_id, series_id, fetched_at,
         generate_subscripts(obs, 1) - 1 AS pos, unnest(obs) AS o
  FROM parsed
)
SELECT payload_id, CAST(pos AS INTEGER) AS pos, series_id, fetched_at,
       {duckdb_parse_iso_date('o.date')} AS date, {duckdb_parse_number('o.value')} AS value
FROM items
"""

OBSERVATIONS_FROM_JSON_SQL = (
    f"SELECT payload_id, pos, series_id, date, value FROM ({OBSERVATIONS_SQL})"
)
