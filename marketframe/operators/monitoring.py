"""Which watched shares are behind the market, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.fetchlog import download_outcomes
from marketframe.operators.incremental import latest_dates
from marketframe.operators.normalize import share_universe
from marketframe.operators.quality import trading_calendar

ATTRIBUTES = ("name", "industry", "list_date")


def watchlist_status(
    watchlist: DataFrame, bars: DataFrame, instruments: DataFrame, attempts: DataFrame, benchmark: str
) -> DataFrame:
    """One row per watched share: how far its bars are behind and how its downloads went.

    ``days_behind`` counts the trading days after ``latest_date`` (all of them without bars),
    ``failed_runs`` the failed downloads since the last success, ``missing_attributes`` the
    unknown ones of name, industry and listing date. ``state`` is ``current``,
    ``not requested``, ``download failed`` or ``behind``, whichever applies first.
    """
    outcomes = download_outcomes(attempts, benchmark)
    succeeded = F.when(F.col("status") == "success", F.col("run_id"))
    failed = F.when(F.col("status") == "failed", F.col("run_id"))
    downloads = outcomes.groupBy("code").agg(
        F.max("run_id").alias("last_run"),
        F.max_by(F.struct("status", "message"), "run_id").alias("last"),
        F.max(succeeded).alias("last_success"),
        F.collect_list(failed).alias("failures"),
    )
    since = F.filter("failures", lambda run: F.col("last_success").isNull() | (run > F.col("last_success")))
    unknown = sum(F.col(c).isNull().cast("int") for c in ATTRIBUTES)
    # One row with an element per trading day: bounded by the calendar.
    calendar = F.broadcast(trading_calendar(bars, benchmark).agg(F.collect_list("date").alias("days")))
    behind = F.filter("days", lambda day: F.col("latest_date").isNull() | (day > F.col("latest_date")))
    state = (
        F.when(F.col("latest_date").isNotNull() & (F.col("days_behind") == 0), "current")
        .when(F.col("last_run").isNull(), "not requested")
        .when(F.col("last_status") == "failed", "download failed")
        .otherwise("behind")
    )
    return (
        share_universe(watchlist)
        .join(latest_dates(bars), "code", "left")
        .join(downloads, "code", "left")
        .join(instruments.select("code", unknown.alias("unknown")), "code", "left")
        .join(calendar)
        .select(
            "code",
            "latest_date",
            F.size(behind).cast("long").alias("days_behind"),
            "last_run",
            F.col("last.status").alias("last_status"),
            F.col("last.message").alias("last_message"),
            F.coalesce(F.when(F.col("failures").isNotNull(), F.size(since)), F.lit(0)).cast("long").alias("failed_runs"),
            F.coalesce("unknown", F.lit(len(ATTRIBUTES))).alias("missing_attributes"),
        )
        .withColumn("state", state)
    )


def watchlist_status_sql(benchmark: str, download_log_sql: str) -> str:
    """Reference SQL (DuckDB) of :func:`watchlist_status`, over the tables as views."""
    return f"""
WITH log AS ({download_log_sql}),
cal AS (SELECT DISTINCT date FROM price_store WHERE code = '{benchmark}'),
rows AS (
  SELECT w.code, (SELECT max(date) FROM price_store p WHERE p.code = w.code) AS latest_date,
         (SELECT max(run_id) FROM log WHERE log.code = w.code) AS last_run,
         (SELECT max(run_id) FROM log WHERE log.code = w.code AND status = 'success') AS last_success,
         coalesce((SELECT (name IS NULL)::INT + (industry IS NULL)::INT + (list_date IS NULL)::INT
                   FROM instrument_store i WHERE i.code = w.code), 3) AS missing_attributes
  FROM watchlist w WHERE kind = 'share'
), counted AS (
  SELECT r.*, (SELECT count(*) FROM cal WHERE r.latest_date IS NULL OR date > r.latest_date) AS days_behind,
         (SELECT count(*) FROM log WHERE log.code = r.code AND status = 'failed'
            AND (r.last_success IS NULL OR run_id > r.last_success)) AS failed_runs
  FROM rows r
)
SELECT c.code, latest_date, days_behind, last_run, log.status AS last_status, log.message AS last_message,
       failed_runs, missing_attributes,
       CASE WHEN latest_date IS NOT NULL AND days_behind = 0 THEN 'current' WHEN last_run IS NULL THEN 'not requested'
            WHEN log.status = 'failed' THEN 'download failed' ELSE 'behind' END AS state
FROM counted c LEFT JOIN log ON log.code = c.code AND log.run_id = c.last_run
"""
