"""Return and price analytics over the stored price table.

Returns divide with ``try_divide``, so a zero base gives NULL instead of an ANSI
error, and NULL prices propagate to NULL returns.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import contains_phrase
from marketframe.functions.periods import age_days, iso_label, month_label, year_label

# The column that keeps the month of each daily return.
MONTH_BUCKET = "_month"


def _ret(value: str, previous: str):
    return F.try_divide(F.col(value) - F.col(previous), F.col(previous))


def daily_returns_with_bars(bars: DataFrame, benchmark: str) -> DataFrame:
    """Stored bars of every code but ``benchmark`` with their daily return ``ret``.

    ``ret`` compares ``adj_close`` with the code's previous stored bar however
    far back; it is NULL on a code's first bar, for NULL prices and after a zero
    close. The month (``_month``) stays as a column.
    """
    # A code has at most one bar per trading day, so its history is a small window.
    earlier = F.lag("adj_close").over(Window.partitionBy("code").orderBy("date"))
    return (
        bars.where(F.col("code") != benchmark)
        .withColumn("_prev", earlier)
        .withColumn(MONTH_BUCKET, F.trunc("date", "month"))
        .withColumn("ret", _ret("adj_close", "_prev"))
        .drop("_prev")
    )


def daily_returns(bars: DataFrame, benchmark: str) -> DataFrame:
    """``(code, date, ret)`` for every stored bar of every code but ``benchmark``."""
    return daily_returns_with_bars(bars, benchmark).select("code", "date", "ret")


def monthly_return_volatility(bars: DataFrame, benchmark: str) -> DataFrame:
    """Mean and population standard deviation of each share's daily returns per month.

    A return belongs to its own bar's month, even when it spans a gap or a month
    boundary; months without a non-null return have no row. The aggregate is
    keyed by the same month bucket as the return window, so it adds no shuffle.
    """
    rets = daily_returns_with_bars(bars, benchmark).where(F.col("ret").isNotNull())
    return rets.groupBy("code", MONTH_BUCKET).agg(
        F.avg("ret").alias("avg_daily_return"), F.stddev_pop("ret").alias("volatility")
    ).select("code", month_label(MONTH_BUCKET).alias("ym"), "avg_daily_return", "volatility")


def annual_returns(bars: DataFrame) -> DataFrame:
    """Calendar-year return of every code from its own first to its own last bar.

    One aggregate finds both endpoints (``min_by`` and ``max_by`` on the date);
    an endpoint with a NULL price or a zero first price gives NULL, a single bar
    gives 0.
    """
    yearly = bars.groupBy("code", year_label("date").alias("year")).agg(
        F.min_by("adj_close", "date").alias("_first"),
        F.max_by("adj_close", "date").alias("_last"),
    )
    return yearly.select("code", "year", _ret("_last", "_first").alias("annual_return"))


def annual_excess_returns(bars: DataFrame, info: DataFrame, benchmark: str) -> DataFrame:
    """Each share's annual return beside the benchmark's for the same year.

    The benchmark side has one row per year and the name side one row per code;
    both are joined on the small side, which adaptive execution broadcasts once
    their size is known.
    """
    annual = annual_returns(bars)
    shares = annual.where(F.col("code") != benchmark)
    # One row per year: bounded by the calendar, so broadcast.
    bench = F.broadcast(
        annual.where(F.col("code") == benchmark).select(
            "year", F.col("annual_return").alias("hs300_return")
        )
    )
    names = info.select("code", "name")
    return (
        shares.join(bench, "year", "left")
        .join(names, "code", "left")
        .select(
            "code",
            "name",
            "year",
            "annual_return",
            "hs300_return",
            (F.col("annual_return") - F.col("hs300_return")).alias("excess_return"),
        )
    )


def annual_price_volume(bars: DataFrame) -> DataFrame:
    """Mean ``adj_close`` and total volume per code and year, the benchmark included."""
    return bars.groupBy("code", year_label("date").alias("year")).agg(
        F.avg("adj_close").alias("avg_close"), F.sum("volume").alias("total_volume")
    )


def yield_spread(macro: DataFrame, long_leg: str, short_leg: str) -> DataFrame:
    """Long minus short yield on every date of the macro table.

    Every stored date appears, with NULL where a leg is missing; the legs are
    picked inside one aggregate, so the table is scanned once.
    """
    def leg(series_id: str):
        return F.max(F.when(F.col("series_id") == series_id, F.col("value")))

    return macro.groupBy("date").agg(
        (leg(long_leg) - leg(short_leg)).alias("spread_10_2")
    )


def listing_age(info: DataFrame, as_of: _dt.date) -> DataFrame:
    """Days and 365-day years from listing to ``as_of`` for every instrument."""
    days = age_days("list_date", as_of)
    return info.select("code", days.alias("age_days"), (days / 365.0).alias("age_years"))


def seasoned_industry_screen(
    info: DataFrame, phrase: str, as_of: _dt.date, years: int
) -> DataFrame:
    """Instruments whose industry contains ``phrase`` and that listed at least
    ``years`` 365-day years before ``as_of``. NULL industries or dates fail."""
    return info.where(
        contains_phrase("industry", phrase) & (age_days("list_date", as_of) >= 365 * years)
    ).select("code", "name", "industry", "list_date")


def period_labels(bars: DataFrame) -> DataFrame:
    """Year, year-month and ISO date labels of every stored bar."""
    return bars.select(
        "code",
        "date",
        year_label("date").alias("year"),
        month_label("date").alias("ym"),
        iso_label("date").alias("date_text"),
    )


# Reference SQL (DuckDB) over the tables registered as views under their names.
# It states what each operator above returns, with the catalogue's parameters;
# the tests compare the two.


def daily_return_sql(benchmark: str, bars: str = "price_store") -> str:
    return f"""
SELECT code, date, (adj_close - prev) / NULLIF(prev, 0) AS ret
FROM (
  SELECT code, date, adj_close, lag(adj_close) OVER (PARTITION BY code ORDER BY date) AS prev
  FROM {bars} WHERE code <> '{benchmark}'
)
"""


def monthly_return_volatility_sql(benchmark: str) -> str:
    return f"""
SELECT code, strftime(date, '%Y-%m') AS ym, avg(ret) AS avg_daily_return,
       stddev_pop(ret) AS volatility
FROM ({daily_return_sql(benchmark)}) WHERE ret IS NOT NULL GROUP BY 1, 2
"""


ANNUAL_RETURN_SQL = """
SELECT code, year, (last_close - first_close) / NULLIF(first_close, 0) AS annual_return
FROM (
  SELECT code, strftime(date, '%Y') AS year,
         arg_min_null(adj_close, date) AS first_close, arg_max_null(adj_close, date) AS last_close
  FROM price_store GROUP BY 1, 2
)
"""


def annual_excess_return_sql(benchmark: str) -> str:
    return f"""
WITH a AS ({ANNUAL_RETURN_SQL})
SELECT a.code, i.name, a.year, a.annual_return, b.annual_return AS hs300_return,
       a.annual_return - b.annual_return AS excess_return
FROM a
LEFT JOIN a AS b ON b.code = '{benchmark}' AND b.year = a.year
LEFT JOIN instrument_store i ON i.code = a.code
WHERE a.code <> '{benchmark}'
"""


ANNUAL_PRICE_VOLUME_SQL = """
SELECT code, strftime(date, '%Y') AS year, avg(adj_close) AS avg_close, sum(volume) AS total_volume
FROM price_store GROUP BY 1, 2
"""


def yield_spread_sql(long_leg: str, short_leg: str) -> str:
    return f"""
SELECT date, max(CASE WHEN series_id = '{long_leg}' THEN value END)
           - max(CASE WHEN series_id = '{short_leg}' THEN value END) AS spread_10_2
FROM macro_store GROUP BY date
"""


def listing_age_sql(as_of) -> str:
    return f"""
SELECT code, CAST(DATE '{as_of}' - list_date AS INTEGER) AS age_days,
       (DATE '{as_of}' - list_date) / 365.0 AS age_years
FROM instrument_store
"""


def seasoned_industry_screen_sql(phrase: str, as_of, years: int) -> str:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return f"""
SELECT code, name, industry, list_date FROM instrument_store
WHERE strpos(translate(industry, '{upper}', '{lower}'), translate('{phrase}', '{upper}', '{lower}')) > 0
  AND DATE '{as_of}' - list_date >= {365 * years}
"""


PERIOD_LABELS_SQL = """
SELECT code, date, strftime(date, '%Y') AS year, strftime(date, '%Y-%m') AS ym,
       strftime(date, '%Y-%m-%d') AS date_text
FROM price_store
"""
