"""Schemas of the stored tables.

Parquet enforces no keys, so the operators that write these tables (dedup and
upsert) are the ones that keep them unique:

- ``stock_price``: one row per ``(code, date)``.
- ``stock_info``: one row per ``code``.
- ``macro_data``: one row per ``(date, series_id)``, dates are month ends.
- ``update_log``: one audit row per load, ``id`` increasing with time.
- ``data_quality``: one finding per ``(check_name, code, date)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_MEASURES = ("open", "high", "low", "close", "volume")

STOCK_PRICE = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_MEASURES]
    + [T.StructField("adj_close", T.DoubleType())]
)

STOCK_INFO = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("list_date", T.DateType()),
        T.StructField("market_cap", T.DoubleType()),
    ]
)

MACRO_DATA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

UPDATE_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("run_time", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("inserted_rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)

DATA_QUALITY = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("issue_value", T.DoubleType()),
        T.StructField("detail", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

STOCK_PRICE_COLUMNS = tuple(f.name for f in STOCK_PRICE.fields)
STOCK_INFO_COLUMNS = tuple(f.name for f in STOCK_INFO.fields)
MACRO_DATA_COLUMNS = tuple(f.name for f in MACRO_DATA.fields)
