"""Risk measures: annual beta and maximum drawdown, and rolling volatility.

The annual measures are computed inside ``(code, year)`` groups, so a long
history is split by year and the aggregate that follows each window reuses its
partitioning; the rolling measure windows fixed-size blocks of each history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.periods import year_label
from marketframe.operators.windows import previous_value, row_positions, trailing_blocks


def _all_daily_returns(bars: DataFrame) -> DataFrame:
    with_prev = previous_value(
        bars.select("code", "date", "adj_close"),
        keys=["code"],
        order="date",
        value="adj_close",
        out="_prev",
        bucket=F.trunc("date", "month"),
    )
    return with_prev.select(
        "code",
        "date",
        F.try_divide(F.col("adj_close") - F.col("_prev"), F.col("_prev")).alias("ret"),
    )


def annual_beta(bars: DataFrame, benchmark: str) -> DataFrame:
    """Beta of each share's daily returns against the benchmark's, per calendar year.

    Only dates on which both returns are known count. ``beta`` is the population
    covariance over the benchmark's population variance (NULL when that is 0);
    ``n_obs`` is the number of paired returns. The benchmark side has one row
    per trading day, a size bounded by the calendar.
    """
    rets = _all_daily_returns(bars).where(F.col("ret").isNotNull())
    # One row per benchmark trading day: bounded by the calendar, so broadcast.
    bench = F.broadcast(
        rets.where(F.col("code") == benchmark).select("date", F.col("ret").alias("_bench"))
    )
    pairs = rets.where(F.col("code") != benchmark).join(bench, "date")
    return pairs.groupBy("code", year_label("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.try_divide(F.covar_pop("ret", "_bench"), F.var_pop("_bench")).alias("beta"),
    )


def annual_max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of ``adj_close`` within each code's year.

    The peak is the highest close of the year up to and including the bar;
    ``max_drawdown`` is the most negative ``close / peak - 1`` (0 when the year
    never falls below its peak, NULL without known closes).
    """
    by_year = bars.select("code", "date", "adj_close", year_label("date").alias("year"))
    running = Window.partitionBy("code", "year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdowns = by_year.withColumn(
        "_dd", F.try_divide(F.col("adj_close"), F.max("adj_close").over(running)) - 1
    )
    return drawdowns.groupBy("code", "year").agg(F.min("_dd").alias("max_drawdown"))


# Reference SQL (DuckDB) over the price table registered as a view.


def annual_beta_sql(benchmark: str) -> str:
    return f"""
WITH r AS (
  SELECT code, date, (adj_close - lag(adj_close) OVER w) / NULLIF(lag(adj_close) OVER w, 0) AS ret
  FROM price_store WINDOW w AS (PARTITION BY code ORDER BY date)
), b AS (SELECT date, ret AS bench FROM r WHERE code = '{benchmark}' AND ret IS NOT NULL)
SELECT r.code, strftime(r.date, '%Y') AS year, count(*) AS n_obs,
       covar_pop(r.ret, b.bench) / NULLIF(var_pop(b.bench), 0) AS beta
FROM r JOIN b USING (date)
WHERE r.code <> '{benchmark}' AND r.ret IS NOT NULL
GROUP BY 1, 2
"""


ANNUAL_MAX_DRAWDOWN_SQL = """
SELECT code, year, min(adj_close / NULLIF(peak, 0) - 1) AS max_drawdown
FROM (
  SELECT code, strftime(date, '%Y') AS year, adj_close,
         max(adj_close) OVER (PARTITION BY code, strftime(date, '%Y') ORDER BY date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM price_store
)
GROUP BY code, year
"""


def rolling_volatility(
    bars: DataFrame,
    benchmark: str,
    window: int = 20,
    periods_per_year: int = 252,
    block_rows: int = 256,
) -> DataFrame:
    """Annualised volatility of each share's last ``window`` daily returns.

    For every share bar with a known daily return: the sample standard deviation
    of the code's last ``window`` known returns ending at that bar, times
    ``sqrt(periods_per_year)``; NULL until ``window`` returns exist. Returns are
    numbered per code with a two-level count and windowed inside blocks of
    ``block_rows`` positions (each block also holding the previous block's
    last ``window - 1`` returns), so no task holds a whole history.
    """
    rets = _all_daily_returns(bars).where((F.col("code") != benchmark) & F.col("ret").isNotNull())
    numbered = row_positions(rets, ["code"], "date", F.trunc("date", "month"))
    blocked = trailing_blocks(numbered, "_pos", window, block_rows)
    frame = Window.partitionBy("code", "_block").orderBy("_pos").rowsBetween(-(window - 1), 0)
    scale = float(periods_per_year) ** 0.5
    windowed = blocked.select(
        "code",
        "date",
        "_home",
        F.count("ret").over(frame).alias("_n"),
        F.stddev_samp("ret").over(frame).alias("_sd"),
    )
    return windowed.where("_home").select(
        "code",
        "date",
        F.when(F.col("_n") == window, F.col("_sd") * scale).alias("volatility"),
    )


def rolling_volatility_sql(benchmark: str, window: int = 20, periods_per_year: int = 252) -> str:
    return f"""
WITH r AS (
  SELECT code, date, (adj_close - lag(adj_close) OVER w) / NULLIF(lag(adj_close) OVER w, 0) AS ret
  FROM price_store WHERE code <> '{benchmark}' WINDOW w AS (PARTITION BY code ORDER BY date)
)
SELECT code, date,
       CASE WHEN count(ret) OVER t = {window}
            THEN stddev_samp(ret) OVER t * sqrt({periods_per_year}) END AS volatility
FROM r WHERE ret IS NOT NULL
WINDOW t AS (PARTITION BY code ORDER BY date ROWS BETWEEN {window - 1} PRECEDING AND CURRENT ROW)
"""
