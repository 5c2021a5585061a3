"""Interest-rate regimes and exchange-rate moves.

The policy rate and the exchange rate are paired by date; each month is labelled
hike, cut or flat by the sign of the rate change, consecutive equal labels form
runs (gaps and islands), and the exchange-rate change is averaged per run and
then per regime, so that every run weighs the same.

All windows are partitioned by the ``pair`` column: a pair has one row per
month, so its sequence is bounded by the calendar, and many pairs run in
parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.labels import regime_label

PAIR = "pair"


def series_pair(macro: DataFrame, rate_series: str, fx_series: str) -> DataFrame:
    """One row per date on which both series are stored, NULL values kept.

    The value columns are named after the lower-cased series ids, and ``pair``
    names the pair.
    """
    rate_col, fx_col = rate_series.lower(), fx_series.lower()
    rate = macro.where(F.col("series_id") == rate_series).select(
        "date", F.col("value").alias(rate_col)
    )
    fx = macro.where(F.col("series_id") == fx_series).select("date", F.col("value").alias(fx_col))
    return rate.join(fx, "date").select(
        F.lit(f"{rate_series}/{fx_series}").alias(PAIR), "date", rate_col, fx_col
    )


def _ordered(keys=(PAIR,)):
    return Window.partitionBy(*keys).orderBy("date")


def period_changes(pairs: DataFrame, rate_col: str, fx_col: str) -> DataFrame:
    """Adds ``rate_diff`` (first difference) and ``fx_change`` (relative change).

    Both compare with the previous paired date however far back; they are NULL
    on the first row and for NULL inputs, and ``fx_change`` is NULL after a zero
    exchange rate.
    """
    w = _ordered()
    return pairs.withColumn("rate_diff", F.col(rate_col) - F.lag(rate_col).over(w)).withColumn(
        "fx_change", F.try_divide(F.col(fx_col), F.lag(fx_col).over(w)) - 1
    )


def regime_labels(changes: DataFrame) -> DataFrame:
    """Adds ``cycle_type``: hike, cut, or flat for a zero or NULL rate change."""
    return changes.withColumn("cycle_type", regime_label("rate_diff"))


def regime_islands(labelled: DataFrame) -> DataFrame:
    """Adds ``group_key``, numbering maximal runs of equal labels from 1 in date order."""
    w = _ordered()
    starts = F.when(F.lag("cycle_type").over(w).eqNullSafe(F.col("cycle_type")), 0).otherwise(1)
    running = _ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return labelled.withColumn("_start", starts).withColumn(
        "group_key", F.sum("_start").over(running).cast("bigint")
    ).drop("_start")


def regime_detail(macro: DataFrame, rate_series: str, fx_series: str) -> DataFrame:
    """Paired months with changes, labels and run numbers."""
    rate_col, fx_col = rate_series.lower(), fx_series.lower()
    pairs = series_pair(macro, rate_series, fx_series)
    return regime_islands(regime_labels(period_changes(pairs, rate_col, fx_col)))


def regime_runs(detail: DataFrame) -> DataFrame:
    """One row per hike or cut run: span, mean exchange-rate change and length."""
    return (
        detail.where(F.col("cycle_type").isin("hike", "cut"))
        .groupBy(PAIR, "group_key", "cycle_type")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.avg("fx_change").alias("avg_fx_change"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )


def regime_summary(runs: DataFrame) -> DataFrame:
    """Unweighted mean of the run means per regime (each run weighs the same)."""
    return runs.groupBy(PAIR, "cycle_type").agg(F.avg("avg_fx_change").alias("avg_fx_change"))


def regime_analysis(
    macro: DataFrame, rate_series: str, fx_series: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The detail rows, the run table and the regime summary of one pair."""
    detail = regime_detail(macro, rate_series, fx_series)
    runs = regime_runs(detail)
    return detail, runs, regime_summary(runs)


# Reference SQL (DuckDB) over the macro table registered as a view; the tests
# compare the operators above with it.


def series_pair_sql(rate_series: str, fx_series: str) -> str:
    rate_col, fx_col = rate_series.lower(), fx_series.lower()
    return f"""
SELECT r.date, r.value AS {rate_col}, x.value AS {fx_col}
FROM macro_store r JOIN macro_store x ON x.date = r.date AND x.series_id = '{fx_series}'
WHERE r.series_id = '{rate_series}'
"""


def period_changes_sql(rate_series: str, fx_series: str) -> str:
    rate_col, fx_col = rate_series.lower(), fx_series.lower()
    return f"""
SELECT date, {rate_col}, {fx_col},
       {rate_col} - lag({rate_col}) OVER w AS rate_diff,
       {fx_col} / NULLIF(lag({fx_col}) OVER w, 0) - 1 AS fx_change
FROM ({series_pair_sql(rate_series, fx_series)}) WINDOW w AS (ORDER BY date)
"""


def regime_detail_sql(rate_series: str, fx_series: str) -> str:
    return f"""
WITH labelled AS (
  SELECT *, CASE WHEN rate_diff > 0 THEN 'hike' WHEN rate_diff < 0 THEN 'cut' ELSE 'flat' END AS cycle_type
  FROM ({period_changes_sql(rate_series, fx_series)})
), starts AS (
  SELECT *, CASE WHEN lag(cycle_type) OVER (ORDER BY date) = cycle_type THEN 0 ELSE 1 END AS run_start
  FROM labelled
)
SELECT * EXCLUDE (run_start),
       CAST(sum(run_start) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS BIGINT) AS group_key
FROM starts
"""


def regime_runs_sql(rate_series: str, fx_series: str) -> str:
    return f"""
SELECT group_key, cycle_type, min(date) AS start_date, max(date) AS end_date,
       avg(fx_change) AS avg_fx_change, count(*) AS n_obs
FROM ({regime_detail_sql(rate_series, fx_series)})
WHERE cycle_type IN ('hike', 'cut') GROUP BY group_key, cycle_type
"""


def regime_summary_sql(rate_series: str, fx_series: str) -> str:
    return f"""
SELECT cycle_type, avg(avg_fx_change) AS avg_fx_change
FROM ({regime_runs_sql(rate_series, fx_series)}) GROUP BY cycle_type
"""
