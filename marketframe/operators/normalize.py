"""From landed feeds to the typed stored tables.

Landed bars arrive as text, repeated across refresh runs and within a run. The
landing order is the ``seq`` column assigned when a line lands, so "first" and
"last" are always decided by ``seq``, never by the physical row order a shuffle
happens to leave behind.

Repeats are removed with aggregates rather than windows: ``max_by(measure, seq)``
per ``(code, date)`` is a hash aggregate with a map-side partial step, so a key
delivered by every run is combined before the shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.coerce import (
    duckdb_parse_date,
    duckdb_parse_number,
    parse_date,
    parse_date_sql,
    parse_number,
    parse_number_sql,
)
from marketframe.schemas import PRICE_MEASURES, STOCK_INFO_COLUMNS, STOCK_PRICE_COLUMNS


def coerced_dates(feed: DataFrame) -> DataFrame:
    """``seq``, the raw ``date_text`` and its parsed ``date`` for every landed bar."""
    return feed.select("seq", F.col("date").alias("date_text"), parse_date("date").alias("date"))


def coerced_numbers(feed: DataFrame) -> DataFrame:
    """``seq`` and the five parsed measures for every landed bar."""
    return feed.select("seq", *[parse_number(c).alias(c) for c in PRICE_MEASURES])


def typed_bars(feed: DataFrame) -> DataFrame:
    """Landed bars with a parsed date and measures; the code is kept exactly as landed."""
    measures = [f"{parse_number_sql(c)} AS {c}" for c in PRICE_MEASURES]
    return feed.selectExpr("seq", "run_id", "origin", "code", f"{parse_date_sql('date')} AS date", *measures)


def _keyed(bars: DataFrame) -> DataFrame:
    return bars.where("code IS NOT NULL AND date IS NOT NULL")


def keyed_dates(feed: DataFrame, *others: str) -> DataFrame:
    """``code`` and parsed ``date`` of the landed bars that have both, repeats included,
    with the columns ``others``."""
    return _keyed(feed.selectExpr(*others, "code", f"{parse_date_sql('date')} AS date"))


def latest_landed_keys(feed: DataFrame) -> DataFrame:
    """The ``seq`` of the last landed row per ``(code, parsed date)``."""
    typed = feed.select("seq", "code", parse_date("date").alias("date"))
    return _keyed(typed).groupBy("code", "date").agg(F.max("seq").alias("seq")).select(
        "seq", "code", "date"
    )


def rejected_bars(feed: DataFrame) -> DataFrame:
    """Landed rows that normalisation drops, with the missing key as ``reason``."""
    reason = F.when(F.col("code").isNull(), "code").when(parse_date("date").isNull(), "date")
    return feed.select("seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def normalize_prices(feed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The typed price table from landed bars.

    Dates and numbers are parsed, rows without a code or a parsable date are
    dropped, and per ``(code, date)`` the row with the highest ``seq`` wins with
    all of its values, NULLs included. ``adj_close`` copies ``close``: the feed
    is unadjusted. With ``within`` (for example ``["run_id"]``) each group of
    those columns is normalised on its own and the columns are kept.
    """
    bars = _keyed(typed_bars(feed))
    keyed = bars.groupBy(*within, "code", "date")
    if isinstance(feed.schema["seq"].dataType, T.StructType):
        # A landing order of several parts is long: one copy a row, not one a measure.
        latest = keyed.agg(F.max_by(F.struct(*PRICE_MEASURES), "seq").alias("_last"))
        latest = latest.select(*within, "code", "date", "_last.*")
    else:
        latest = keyed.agg(*[F.expr(f"max_by({c}, seq) AS {c}") for c in PRICE_MEASURES])
    return latest.selectExpr(*within, *STOCK_PRICE_COLUMNS[:-1], "close AS adj_close")


def first_landed_records(instrument_feed: DataFrame) -> DataFrame:
    """``seq`` and ``run_id`` of the first landed instrument record of each code."""
    return instrument_feed.groupBy("code").agg(
        F.min("seq").alias("seq"), F.min_by("run_id", "seq").alias("run_id")
    )


def share_universe(watchlist: DataFrame) -> DataFrame:
    """Codes of the watched shares."""
    return watchlist.where(F.col("kind") == "share").select("code")


def normalize_instruments(instrument_feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One typed attribute row per watched share.

    Attributes come from the code's first landed record, even when its fields are
    NULL and a later record has values; watched codes without records keep NULLs
    and records of unwatched codes are dropped.
    """
    return (
        share_universe(watchlist)
        .join(_first_records(instrument_feed, "code"), "code", "left")
        .select("code", "rec.*")
        .select(*STOCK_INFO_COLUMNS)
    )


def _first_records(instrument_feed: DataFrame, *keys: str) -> DataFrame:
    """``rec``, the typed attributes of the first landed record per ``keys``."""
    attributes = F.struct(
        F.col("code_name").alias("name"),
        "industry",
        parse_date("ipoDate").alias("list_date"),
        parse_number("latest_total_market_value").alias("market_cap"),
    )
    return instrument_feed.groupBy(*keys).agg(F.min_by(attributes, "seq").alias("rec"))


def instruments_by_run(instrument_feed: DataFrame, watchlist: DataFrame, runs: DataFrame) -> DataFrame:
    """What :func:`normalize_instruments` gives for each run alone, with its ``run_id``.

    Every run submits a row per watched share, so the size of the result is that of
    the loads it stands for.
    """
    ids = runs.agg(F.collect_set("run_id").alias("run_ids"))
    wanted = share_universe(watchlist).join(F.broadcast(ids)).select("code", F.explode("run_ids").alias("run_id"))
    return wanted.join(_first_records(instrument_feed, "run_id", "code"), ["run_id", "code"], "left").select(
        "run_id", "code", "rec.*"
    )


def delivered_instruments(instrument_feed: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The typed attributes of the watched shares that ``instrument_feed`` has records of,
    each share's first record counting."""
    delivered = share_universe(watchlist).distinct().join(_first_records(instrument_feed, "code"), "code")
    return delivered.select("code", "rec.*").select(*STOCK_INFO_COLUMNS)


def latest_instruments(submitted: DataFrame) -> DataFrame:
    """Per code, the row of the last run that submitted it."""
    latest = submitted.groupBy("code").agg(
        F.max_by(F.struct(*[c for c in STOCK_INFO_COLUMNS if c != "code"]), "run_id").alias("rec")
    )
    return latest.select("code", "rec.*").select(*STOCK_INFO_COLUMNS)


def attach_attributes(watchlist: DataFrame, instrument_store: DataFrame) -> DataFrame:
    """Stored attributes of every watched share; codes without attributes keep NULLs."""
    return (
        watchlist.where(F.col("kind") == "share")
        .select("code")
        .join(instrument_store, "code", "left")
        .select(*STOCK_INFO_COLUMNS)
    )


def union_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Bag union of stored (rank 0) and incoming (rank 1) bars; repeats are kept."""
    cols = list(STOCK_PRICE_COLUMNS)
    return (
        stored.select(F.lit(0).alias("source_rank"), *cols)
        .unionByName(incoming.select(F.lit(1).alias("source_rank"), *cols))
    )


def select_slice(
    bars: DataFrame,
    codes: DataFrame,
    start: _dt.date,
    end: _dt.date,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Bars of the codes in ``codes`` dated within ``[start, end]``, without ``exclude``.

    The date range and the exclusion are plain filters, so they reach the
    Parquet scan; the code list is a semi join.
    """
    sliced = bars.where(F.col("date").between(F.lit(start), F.lit(end)))
    if exclude:
        sliced = sliced.where(~F.col("code").isin(list(exclude)))
    return sliced.join(codes.select("code"), "code", "left_semi").select(
        *bars.columns
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.
# It states what each operator above returns; the tests compare the two.

PARSED_BARS_SQL = f"""
SELECT seq, run_id, origin, code, date AS date_text, {duckdb_parse_date('date')} AS date,
       {duckdb_parse_number('open')} AS open, {duckdb_parse_number('high')} AS high,
       {duckdb_parse_number('low')} AS low, {duckdb_parse_number('close')} AS close,
       {duckdb_parse_number('volume')} AS volume
FROM bar_feed
"""

COERCE_DATES_SQL = f"SELECT seq, date_text, date FROM ({PARSED_BARS_SQL})"

COERCE_NUMBERS_SQL = f"SELECT seq, open, high, low, close, volume FROM ({PARSED_BARS_SQL})"

NORMALIZE_PRICES_SQL = f"""
SELECT code, date, open, high, low, close, volume, close AS adj_close
FROM (
  SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) AS rn
  FROM ({PARSED_BARS_SQL}) WHERE code IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""

DROP_INCOMPLETE_SQL = f"""
SELECT seq, CASE WHEN code IS NULL THEN 'code' ELSE 'date' END AS reason
FROM ({PARSED_BARS_SQL}) WHERE code IS NULL OR date IS NULL
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT max(seq) AS seq, code, date FROM ({PARSED_BARS_SQL})
WHERE code IS NOT NULL AND date IS NOT NULL GROUP BY code, date
"""

DEDUP_KEEP_FIRST_SQL = """
SELECT code, seq, run_id FROM (
  SELECT code, seq, run_id, row_number() OVER (PARTITION BY code ORDER BY seq) AS rn
  FROM instrument_feed
) WHERE rn = 1
"""

NORMALIZE_INSTRUMENTS_SQL = f"""
WITH first_record AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY seq) AS rn FROM instrument_feed
  ) WHERE rn = 1
)
SELECT w.code, f.code_name AS name, f.industry,
       {duckdb_parse_date('f.ipoDate')} AS list_date,
       {duckdb_parse_number('f.latest_total_market_value')} AS market_cap
FROM watchlist w LEFT JOIN first_record f ON f.code = w.code
WHERE w.kind = 'share'
"""

UNIVERSE_LEFT_JOIN_SQL = """
SELECT w.code, s.name, s.industry, s.list_date, s.market_cap
FROM watchlist w LEFT JOIN instrument_store s ON s.code = w.code
WHERE w.kind = 'share'
"""

UNION_BARS_SQL = f"""
SELECT 0 AS source_rank, code, date, open, high, low, close, volume, adj_close FROM price_store
UNION ALL
SELECT 1 AS source_rank, * FROM ({NORMALIZE_PRICES_SQL})
"""


def select_slice_sql(start, end, exclude: str) -> str:
    """Reference SQL of :func:`select_slice` with the watchlist as the code list."""
    return f"""
SELECT p.* FROM price_store p
WHERE p.code IN (SELECT code FROM watchlist) AND p.code <> '{exclude}'
  AND p.date BETWEEN DATE '{start}' AND DATE '{end}'
"""
