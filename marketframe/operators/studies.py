"""Studies that combine the stored tables: a watchlist index, industries under rate
cycles, inversions of the yield curve, macro series that lead the market, and values that
a full reload would restate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.periods import month_label
from marketframe.operators.normalize import share_universe
from marketframe.operators.quality import price_anomalies
from marketframe.operators.returns import daily_returns, monthly_return_volatility, yield_spread


def _level(ret: str) -> Column:
    """The running product of ``1 + ret`` by date, NULL counting as no change."""
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return F.product(1 + F.coalesce(F.col(ret), F.lit(0.0))).over(upto)


def watchlist_index(bars: DataFrame, watchlist: DataFrame, benchmark: str, threshold: float) -> DataFrame:
    """Mean daily return of the watched shares and its level, beside the benchmark's.

    Returns flagged as price anomalies are left out, since prices are unadjusted. The
    levels run over the output dates, whose number the trading calendar bounds.
    """
    flagged = price_anomalies(bars, benchmark, threshold).select("code", "date")
    returns = daily_returns(bars, benchmark).where(F.col("ret").isNotNull())
    watched = returns.join(share_universe(watchlist), "code", "left_semi").join(
        flagged, ["code", "date"], "left_anti"
    )
    index = watched.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_shares"), F.avg("ret").alias("index_return")
    )
    own = daily_returns(bars.where(F.col("code") == benchmark), "").select(
        "date", F.col("ret").alias("benchmark_return")
    )
    return index.join(own, "date", "left").select(
        "date",
        "n_shares",
        "index_return",
        _level("index_return").alias("index_level"),
        "benchmark_return",
        _level("benchmark_return").alias("benchmark_level"),
    )


def industry_rate_cycles(
    bars: DataFrame, info: DataFrame, macro: DataFrame, benchmark: str, rate: str
) -> DataFrame:
    """Mean daily return and volatility of each industry's share-months, by whether the
    policy rate rose, fell or stayed in the month. White space in labels is ignored."""
    rates = macro.where(F.col("series_id") == rate)
    change = F.col("value") - F.lag("value").over(Window.orderBy("date"))
    cycle = F.when(change > 0, "hike").when(change < 0, "cut").otherwise("flat")
    months = (
        rates.select("date", month_label("date").alias("ym"), cycle.alias("cycle_type"))
        .groupBy("ym")
        .agg(F.max_by("cycle_type", "date").alias("cycle_type"))
    )
    label = F.regexp_replace("industry", r"(?U)\s+", "")
    industries = info.where(F.col("industry").isNotNull()).select("code", label.alias("industry"))
    return (
        monthly_return_volatility(bars, benchmark)
        .join(months, "ym")
        .join(industries, "code")
        .groupBy("industry", "cycle_type")
        .agg(
            F.avg("avg_daily_return").alias("avg_daily_return"),
            F.avg("volatility").alias("volatility"),
            F.count_distinct("code").alias("n_shares"),
            F.count(F.lit(1)).alias("n_share_months"),
        )
    )


def curve_inversions(macro: DataFrame, long_leg: str, short_leg: str, unemployment: str) -> DataFrame:
    """Spells of a negative yield spread, and unemployment at their start and at its peak
    in the 6th to the 18th month after the month they began in."""
    by_date = Window.orderBy("date")
    spreads = yield_spread(macro, long_leg, short_leg).where(F.col("spread_10_2").isNotNull())
    # Dates that are not inverted number the spells between them.
    spells = (
        spreads.withColumn("_spell", F.count_if(F.col("spread_10_2") >= 0).over(by_date))
        .where(F.col("spread_10_2") < 0)
        .groupBy("_spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_obs"),
            F.min("spread_10_2").alias("min_spread"),
        )
    )
    jobless = macro.where(F.col("series_id") == unemployment).select(F.col("date").alias("_on"), "value")
    after = F.months_between(F.trunc("_on", "month"), F.trunc("start_date", "month"))
    # A spell meets the values of the calendar years that its window can touch.
    year = F.explode(F.sequence(F.year("start_date"), F.year("start_date") + 2))
    met = spells.withColumn("_year", year).join(
        jobless.withColumn("_year", F.year("_on")), "_year", "left"
    )
    measures = ["start_date", "end_date", "n_obs", "min_spread"]
    return (
        met.groupBy(*measures)
        .agg(
            F.max(F.when(F.col("_on") == F.col("start_date"), F.col("value"))).alias("unrate_start"),
            F.max(F.when(after.between(6, 18), F.col("value"))).alias("unrate_peak"),
        )
        .withColumn("unrate_rise", F.col("unrate_peak") - F.col("unrate_start"))
    )


def macro_lead_lag(macro: DataFrame, bars: DataFrame, benchmark: str, longest: int) -> DataFrame:
    """Correlation of each series' monthly change with the benchmark's return 0 to
    ``longest`` months later, over the ``n_months`` for which both are known.

    A month's value is its last one; changes and returns refer to the last month with one,
    however far back.
    """
    month = F.trunc("date", "month")
    before = F.lag("value").over(Window.partitionBy("series_id").orderBy("month"))
    values = macro.groupBy("series_id", month.alias("month")).agg(F.max_by("value", "date").alias("value"))
    changes = values.select("series_id", "month", (F.col("value") - before).alias("change")).where("change is not null")

    closes = bars.where(F.col("code") == benchmark).groupBy(month.alias("month"))
    closes = closes.agg(F.max_by("adj_close", "date").alias("close"))
    moved = F.try_divide("close", F.lag("close").over(Window.orderBy("month"))) - 1
    # A row per calendar month, so one ordered window and a broadcast will do.
    returns = closes.select("month", moved.alias("ret")).where("ret is not null")

    lags = F.explode(F.sequence(F.lit(0), F.lit(longest))).alias("lag")
    pairs = changes.select("series_id", "month", "change", lags)
    pairs = pairs.withColumn("month", F.add_months("month", F.col("lag"))).join(F.broadcast(returns), "month")
    varies = (F.min("change") < F.max("change")) & (F.min("ret") < F.max("ret"))
    # corr() itself fails on pairs whose changes or returns are all equal.
    spread = F.stddev_pop("change") * F.stddev_pop("ret")
    correlation = F.when(varies, F.try_divide(F.covar_pop("change", "ret"), spread))
    return pairs.groupBy("series_id", "lag").agg(
        F.count(F.lit(1)).alias("n_months"), correlation.alias("correlation")
    )


def restated_values(
    stored: DataFrame, reloaded: DataFrame, table: str, id_column: str, fields: Sequence[str]
) -> DataFrame:
    """One row per stored key and measure whose value differs in ``reloaded``.

    ``reloaded`` holds the rows that a reload would write; stored keys without one stay as
    they are. Rows meet once, and only measures that differ become rows of their own.
    """
    keys = [F.col(id_column).alias("id"), "date"]
    both = stored.select(*keys, F.struct(*fields).alias("stored")).join(
        reloaded.select(*keys, F.struct(*fields).alias("reloaded")), ["id", "date"]
    )
    changes = [
        F.struct(F.lit(f).alias("field"), F.col("stored")[f].alias("stored"), F.col("reloaded")[f].alias("reloaded"))
        for f in fields
    ]
    differs = F.filter(F.array(*changes), lambda c: ~c["stored"].eqNullSafe(c["reloaded"]))
    return both.select(F.lit(table).alias("table_name"), "id", "date", F.inline(differs))


def macro_lead_lag_sql(benchmark: str, longest: int) -> str:
    """Reference SQL (DuckDB) of :func:`macro_lead_lag`, over the tables as views."""
    return f"""
WITH v AS (
  SELECT series_id, date_trunc('month', date) AS month, arg_max_null(value, date) AS value
  FROM macro_store GROUP BY ALL
), changes AS (
  SELECT series_id, month, value - lag(value) OVER (PARTITION BY series_id ORDER BY month) AS change FROM v
), c AS (
  SELECT date_trunc('month', date) AS month, arg_max_null(adj_close, date) AS close
  FROM price_store WHERE code = '{benchmark}' GROUP BY ALL
), returns AS (
  SELECT month, close / nullif(lag(close) OVER (ORDER BY month), 0) - 1 AS ret FROM c
)
SELECT series_id, CAST(lag AS INTEGER) AS lag, count(*) AS n_months,
       CASE WHEN min(change) < max(change) AND min(ret) < max(ret) THEN corr(change, ret) END AS correlation
FROM changes, range({longest + 1}) r(lag) JOIN returns ON true
WHERE returns.month = changes.month + to_months(CAST(lag AS INTEGER)) AND change IS NOT NULL AND ret IS NOT NULL
GROUP BY series_id, lag
"""
