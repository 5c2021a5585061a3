"""Quality checks on the stored price table.

Three checks report findings ``(code, date, issue_value)``:

- price anomaly: a daily move above the threshold that cannot be a one-price bar;
- zero volume: a share bar with zero or missing volume;
- missing day: a benchmark trading day inside a share's own span without a bar.

The expected trading days are a range join of each share's span with the
benchmark calendar. It is run as an equi-join on the calendar month followed by
a range filter, so its cost follows the size of its output instead of codes
times calendar days. Missing days do not need them: they lie between neighbouring bars.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.returns import daily_returns_with_bars

# Check names and the fixed detail text stored with each finding.
PRICE_ANOMALY = "price_anomaly"
ZERO_VOLUME = "zero_volume"
MISSING_DAY = "date_missing_against_hs300"
CHECK_DETAILS = {
    PRICE_ANOMALY: "Absolute daily return > 20% (excluding one-price bars)",
    ZERO_VOLUME: "Volume equals 0, likely suspension or data issue",
    MISSING_DAY: "Missing trading day compared with HS300 calendar",
}
# A code has one bar a trading day, so partitions by code can be held near this size.
BARS_PER_TASK = 500_000
FINDING_COLUMNS = ("check_name", "code", "date", "issue_value", "detail", "created_at")


def sorting_tasks(bars: DataFrame) -> int:
    """The number of tasks of which each sorts about :data:`BARS_PER_TASK` of ``bars``."""
    return bars.count() // BARS_PER_TASK + 1


def _dealt(bars: DataFrame, tasks: int | None) -> DataFrame:
    """``bars`` with the bars of each code together, in ``tasks`` partitions if more than one.

    Spark joins partitions by their compressed size. A few columns of bars compress so well
    that a task would sort many millions of them.
    """
    return bars.repartition(tasks, "code") if tasks and tasks > 1 else bars


def price_anomalies(bars: DataFrame, benchmark: str, threshold: float, tasks: int | None = None) -> DataFrame:
    """Share bars whose absolute daily return is strictly above ``threshold``.

    A bar is flagged only when at least one of the pairs open/high, high/low,
    low/close is known and differs (three-valued logic), so one-price bars and
    bars whose unknown prices could hide one are left out.
    """
    differs = (
        (F.col("open") != F.col("high"))
        | (F.col("high") != F.col("low"))
        | (F.col("low") != F.col("close"))
    )
    # Compared before the bars are sorted by code, so the sort holds no prices but one.
    slim = bars.select("code", "date", "adj_close", differs.alias("differs"))
    r = daily_returns_with_bars(_dealt(slim, tasks), benchmark)
    return r.where(F.col("ret").isNotNull() & (F.abs("ret") > threshold) & F.col("differs")).select(
        "code", "date", F.col("ret").alias("issue_value")
    )


def zero_volume(bars: DataFrame, benchmark: str) -> DataFrame:
    """Share bars with zero or NULL volume; ``issue_value`` is the stored volume."""
    return bars.where(
        (F.col("code") != benchmark) & (F.coalesce(F.col("volume"), F.lit(0.0)) == 0)
    ).select("code", "date", F.col("volume").alias("issue_value"))


def active_ranges(bars: DataFrame, benchmark: str) -> DataFrame:
    """First and last stored bar date of every code but ``benchmark``."""
    return (
        bars.where(F.col("code") != benchmark)
        .groupBy("code")
        .agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))
    )


def trading_calendar(bars: DataFrame, benchmark: str) -> DataFrame:
    """The distinct dates on which ``benchmark`` has a bar."""
    return bars.where(F.col("code") == benchmark).select("date").distinct()


def expected_trading_days(bars: DataFrame, benchmark: str) -> DataFrame:
    """``(code, date)`` for every calendar date within each share's span, inclusive.

    Each span is exploded into the calendar months it touches (at most twelve a
    year), joined to the calendar on the month, then cut to the exact span.
    """
    spans = active_ranges(bars, benchmark).withColumn(
        "_month",
        F.explode(
            F.sequence(
                F.trunc("min_date", "month"),
                F.trunc("max_date", "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ),
    )
    # One row per benchmark trading day: bounded by the calendar, so broadcast.
    calendar = F.broadcast(
        trading_calendar(bars, benchmark).withColumn("_month", F.trunc("date", "month"))
    )
    return (
        spans.join(calendar, "_month")
        .where(F.col("date").between(F.col("min_date"), F.col("max_date")))
        .select("code", "date")
    )


def missing_days(bars: DataFrame, benchmark: str, tasks: int | None = None) -> DataFrame:
    """Trading days within a share's span on which it has no stored bar.

    Each bar is compared with the one before it, and the trading days between the two are
    the missing ones, so only gaps give rows.
    """
    before = F.lag("date").over(Window.partitionBy("code").orderBy("date"))
    apart = (
        _dealt(bars.select("code", "date"), tasks)
        .where(F.col("code") != benchmark)
        .select("code", "date", before.alias("before"))
        .where(F.date_diff("date", "before") > 1)
    )
    months = F.sequence(F.trunc("before", "month"), F.trunc("date", "month"), F.expr("INTERVAL 1 MONTH"))
    # A row per month of trading days: bounded by the calendar, so broadcast.
    calendar = trading_calendar(bars, benchmark).groupBy(F.trunc("date", "month").alias("month"))
    calendar = F.broadcast(calendar.agg(F.collect_list("date").alias("days")))
    between = F.filter("days", lambda day: (day > F.col("before")) & (day < F.col("date")))
    return (
        apart.withColumn("month", F.explode(months))
        .join(calendar, "month")
        .select("code", F.explode(between).alias("date"), F.lit(None).cast("double").alias("issue_value"))
    )


def quality_findings(
    bars: DataFrame, benchmark: str, threshold: float, run_time: _dt.datetime
) -> DataFrame:
    """The findings of all three checks with their check name, detail and time.

    The bars are counted first, so that a task sorts about :data:`BARS_PER_TASK` of them
    however large the table is.
    """
    tasks = sorting_tasks(bars)
    checks = {
        PRICE_ANOMALY: price_anomalies(bars, benchmark, threshold, tasks),
        ZERO_VOLUME: zero_volume(bars, benchmark),
        MISSING_DAY: missing_days(bars, benchmark, tasks),
    }
    parts = [
        df.select(
            F.lit(name).alias("check_name"),
            "code",
            "date",
            "issue_value",
            F.lit(CHECK_DETAILS[name]).alias("detail"),
            F.lit(run_time).alias("created_at"),
        )
        for name, df in checks.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def findings_summary(findings: DataFrame) -> DataFrame:
    """Number of findings per check; checks without findings are absent."""
    return findings.groupBy("check_name").agg(F.count(F.lit(1)).alias("cnt"))


# Reference SQL (DuckDB) over the tables registered as views under their names;
# ``bars`` names the price table checked. The tests compare the operators with it.


def active_ranges_sql(benchmark: str, bars: str = "price_store") -> str:
    return f"""
SELECT code, min(date) AS min_date, max(date) AS max_date
FROM {bars} WHERE code <> '{benchmark}' GROUP BY code
"""


def expected_trading_days_sql(benchmark: str, bars: str = "price_store") -> str:
    return f"""
WITH calendar AS (SELECT DISTINCT date FROM {bars} WHERE code = '{benchmark}'),
     spans AS ({active_ranges_sql(benchmark, bars)})
SELECT s.code, c.date FROM spans s JOIN calendar c ON c.date BETWEEN s.min_date AND s.max_date
"""


def missing_days_sql(benchmark: str, bars: str = "price_store") -> str:
    return f"""
SELECT e.code, e.date, CAST(NULL AS DOUBLE) AS issue_value
FROM ({expected_trading_days_sql(benchmark, bars)}) e
WHERE NOT EXISTS (SELECT 1 FROM {bars} p WHERE p.code = e.code AND p.date = e.date)
"""


def zero_volume_sql(benchmark: str, bars: str = "price_store") -> str:
    return f"""
SELECT code, date, volume AS issue_value FROM {bars}
WHERE code <> '{benchmark}' AND coalesce(volume, 0) = 0
"""


def price_anomalies_sql(benchmark: str, threshold: float, bars: str = "price_store") -> str:
    return f"""
SELECT p.code, p.date, p.ret AS issue_value
FROM (
  SELECT *, (adj_close - lag(adj_close) OVER w) / NULLIF(lag(adj_close) OVER w, 0) AS ret
  FROM {bars} WHERE code <> '{benchmark}'
  WINDOW w AS (PARTITION BY code ORDER BY date)
) p
WHERE p.ret IS NOT NULL AND abs(p.ret) > {threshold}
  AND (p.open <> p.high OR p.high <> p.low OR p.low <> p.close)
"""


def quality_findings_sql(benchmark: str, threshold: float, run_time, bars: str = "price_store") -> str:
    stamp = run_time.strftime("%Y-%m-%d %H:%M:%S")
    checks = {
        PRICE_ANOMALY: price_anomalies_sql(benchmark, threshold, bars),
        ZERO_VOLUME: zero_volume_sql(benchmark, bars),
        MISSING_DAY: missing_days_sql(benchmark, bars),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS check_name, code, date, issue_value, '{CHECK_DETAILS[name]}' AS detail, "
        f"TIMESTAMP '{stamp}' AS created_at FROM ({sql})"
        for name, sql in checks.items()
    )


def findings_summary_sql(findings_sql: str) -> str:
    return f"SELECT check_name, count(*) AS cnt FROM ({findings_sql}) GROUP BY check_name"
