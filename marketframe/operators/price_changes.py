"""How stored prices came about: splits and typos, versions of a bar, and trading halts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.normalize import normalize_prices
from marketframe.operators.quality import missing_days, trading_calendar, zero_volume
from marketframe.schemas import PRICE_MEASURES, STOCK_PRICE_COLUMNS

# A close this far outside its bar's range is a typo, and an open this far outside the
# previous bar's range is a split.
LOW, HIGH = 0.8, 1.2


def _known(price: str) -> Column:
    return F.when((F.col(price) > 0) & ~F.isnan(price), F.col(price))


def adjusted_prices(bars: DataFrame, benchmark: str) -> DataFrame:
    """``bars`` with usable ``adj_close``, and the ``split_factor`` of each split.

    A share's bar is a split if its open leaves the range of the previous trading day's bar
    by more than a fifth. Its factor, open over previous close, scales all earlier closes.
    A close outside its own bar's range by more than a fifth is a typo and has no adjusted
    value. Nothing follows from prices that are null or not above 0. The benchmark's bars
    are the trading days; it has neither splits nor typos.
    """
    by_date = Window.partitionBy("code").orderBy("date")
    is_share = F.col("code") != benchmark
    wrong = (_known("close") > HIGH * _known("high")) | (_known("close") < LOW * _known("low"))
    sound = F.when(~(is_share & F.coalesce(wrong, F.lit(False))), _known("close"))
    previous = F.struct(
        F.col("date").alias("date"), sound.alias("close"), _known("low").alias("low"), _known("high").alias("high")
    )
    # One row with an element per trading day: bounded by the calendar.
    calendar = F.broadcast(trading_calendar(bars, benchmark).agg(F.collect_list("date").alias("_days")))
    before = F.col("_before")
    jumped = (_known("open") < LOW * before["low"]) | (_known("open") > HIGH * before["high"])
    skipped = F.exists("_days", lambda day: (day > before["date"]) & (day < F.col("date")))
    factor = F.when(is_share & jumped & ~skipped, F.col("open") / before["close"])
    later = Window.partitionBy("code").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    following = F.coalesce(F.product(F.coalesce("split_factor", F.lit(1.0))).over(later), F.lit(1.0))
    return (
        bars.withColumns({"_sound": sound, "_before": F.lag(previous).over(by_date)})
        .join(calendar)
        .withColumn("split_factor", factor)
        .withColumn("adj_close", F.col("_sound") * following)
        .select(*STOCK_PRICE_COLUMNS, "split_factor")
    )


def price_history(feed: DataFrame) -> DataFrame:
    """Every version of every landed bar, with the runs ``from_run`` and ``to_run`` between
    which it held (``to_run`` null for the newest).

    A version begins with the run that delivers a bar for the first time or with other
    values than the last run that delivered it.
    """
    delivered = normalize_prices(feed, within=["run_id"]).withColumn("values", F.struct(*PRICE_MEASURES))
    by_run = Window.partitionBy("code", "date").orderBy("run_id")
    # The first delivery has no earlier run, which tells it from a bar whose values are all null.
    changed = F.lag("run_id").over(by_run).isNull() | ~F.lag("values").over(by_run).eqNullSafe(F.col("values"))
    versions = delivered.withColumn("changed", changed).where("changed")
    return versions.select(
        "code", "date", F.col("run_id").alias("from_run"), F.lead("run_id").over(by_run).alias("to_run"), *PRICE_MEASURES
    )


def trading_halts(bars: DataFrame, benchmark: str) -> DataFrame:
    """Each longest stretch of trading days on which a share did not trade, and its move after.

    A share is idle on trading days without a bar inside its span, and on those with zero or
    unknown volume. ``close_before`` and ``close_after`` are its adjusted closes on the
    trading days around the halt, null where it has no bar; so is ``resume_date``.
    """
    # The calendar holds one row per trading day, so one ordered window numbers it.
    calendar = trading_calendar(bars, benchmark).withColumn("place", F.row_number().over(Window.orderBy("date")))
    calendar = F.broadcast(calendar)
    idle = missing_days(bars, benchmark).union(zero_volume(bars, benchmark)).select("code", "date").distinct()
    # Places less their rank stay the same as long as days follow each other.
    rank = F.row_number().over(Window.partitionBy("code").orderBy("place"))
    halts = (
        idle.join(calendar, "date")
        .withColumn("halt", F.col("place") - rank)
        .groupBy("code", "halt")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count(F.lit(1)).alias("n_days"),
            (F.min("place") - 1).alias("place_before"),
            (F.max("place") + 1).alias("place_after"),
        )
    )
    closes = bars.where(F.col("code") != benchmark).join(calendar, "date").select("code", "place", "date", "adj_close")
    before = closes.select("code", F.col("place").alias("place_before"), F.col("adj_close").alias("close_before"))
    after = closes.select(
        "code", F.col("place").alias("place_after"), F.col("date").alias("resume_date"), F.col("adj_close").alias("close_after")
    )
    return (
        halts.join(before, ["code", "place_before"], "left")
        .join(after, ["code", "place_after"], "left")
        .select(
            "code",
            "start_date",
            "end_date",
            "n_days",
            "close_before",
            "resume_date",
            "close_after",
            (F.try_divide("close_after", "close_before") - 1).alias("resume_return"),
        )
    )


# Reference SQL (DuckDB) over the tables registered as views under their names; the tests
# compare the operators above with it.


def adjusted_prices_sql(benchmark: str) -> str:
    return f"""
WITH known AS (
  SELECT *, CASE WHEN open > 0 THEN open END AS o, CASE WHEN high > 0 THEN high END AS h,
         CASE WHEN low > 0 THEN low END AS l, CASE WHEN close > 0 THEN close END AS c,
         code = '{benchmark}' AS is_index
  FROM price_store
), sound AS (
  SELECT *, CASE WHEN is_index OR NOT coalesce(c > {HIGH} * h OR c < {LOW} * l, false) THEN c END AS s FROM known
), paired AS (
  SELECT *, lag(date) OVER w AS pd, lag(s) OVER w AS ps, lag(l) OVER w AS pl, lag(h) OVER w AS ph
  FROM sound WINDOW w AS (PARTITION BY code ORDER BY date)
), factored AS (
  SELECT *, CASE WHEN NOT is_index AND (o < {LOW} * pl OR o > {HIGH} * ph) AND NOT EXISTS (
    SELECT 1 FROM price_store b WHERE b.code = '{benchmark}' AND b.date > paired.pd AND b.date < paired.date
  ) THEN o / ps END AS split_factor FROM paired
), later AS (
  SELECT a.code, a.date, product(b.split_factor) AS factor
  FROM factored a JOIN factored b ON a.code = b.code AND b.date > a.date AND b.split_factor IS NOT NULL
  GROUP BY a.code, a.date
)
SELECT f.code, f.date, open, high, low, close, volume, s * coalesce(factor, 1) AS adj_close, split_factor
FROM factored f LEFT JOIN later ON later.code = f.code AND later.date = f.date
"""


def price_history_sql(run_bars_sql: str) -> str:
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM b.{c}" for c in PRICE_MEASURES)
    return f"""
WITH b AS ({run_bars_sql}),
earlier AS (
  SELECT b.code, b.date, b.run_id, max(e.run_id) AS last_run FROM b
  LEFT JOIN b e ON e.code = b.code AND e.date = b.date AND e.run_id < b.run_id GROUP BY ALL
), versions AS (
  SELECT b.* FROM b JOIN earlier x USING (code, date, run_id)
  LEFT JOIN b p ON p.code = b.code AND p.date = b.date AND p.run_id = x.last_run
  WHERE p.run_id IS NULL OR NOT ({same})
)
SELECT code, date, run_id AS from_run,
       (SELECT min(n.run_id) FROM versions n WHERE n.code = v.code AND n.date = v.date AND n.run_id > v.run_id) AS to_run,
       {", ".join(PRICE_MEASURES)}
FROM versions v
"""


def trading_halts_sql(benchmark: str, missing_sql: str, zero_sql: str) -> str:
    return f"""
WITH cal AS (
  SELECT date, lag(date) OVER (ORDER BY date) AS prev, lead(date) OVER (ORDER BY date) AS next
  FROM (SELECT DISTINCT date FROM price_store WHERE code = '{benchmark}')
), idle AS (
  SELECT code, date, prev, next FROM (
    SELECT code, date FROM ({missing_sql}) UNION SELECT code, date FROM ({zero_sql})
  ) JOIN cal USING (date)
), starts AS (
  SELECT code, date, prev FROM idle i WHERE NOT EXISTS (SELECT 1 FROM idle p WHERE p.code = i.code AND p.date = i.prev)
), ends AS (
  SELECT code, date, next FROM idle i WHERE NOT EXISTS (SELECT 1 FROM idle n WHERE n.code = i.code AND n.date = i.next)
), halts AS (
  SELECT s.code, s.date AS start_date, s.prev, min(e.date) AS end_date, arg_min_null(e.next, e.date) AS next
  FROM starts s JOIN ends e ON e.code = s.code AND e.date >= s.date GROUP BY s.code, s.date, s.prev
)
SELECT h.code, start_date, end_date,
       (SELECT count(*) FROM cal WHERE date BETWEEN start_date AND end_date) AS n_days,
       b.adj_close AS close_before, a.date AS resume_date, a.adj_close AS close_after,
       a.adj_close / nullif(b.adj_close, 0) - 1 AS resume_return
FROM halts h
LEFT JOIN price_store b ON b.code = h.code AND b.date = h.prev
LEFT JOIN price_store a ON a.code = h.code AND a.date = h.next
"""
