"""High-water marks, increments and keyed upserts.

The only state an incremental load keeps is the latest stored date per key. It
is computed as one aggregate and joined to the incoming rows; the marks are
never collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.operators.timeseries import bounded_forward_fill, month_end_resample


def latest_dates(stored: DataFrame, key: str = "code", date: str = "date") -> DataFrame:
    """``(key, latest_date)``: the greatest stored date of every key."""
    return stored.groupBy(key).agg(F.max(date).alias("latest_date"))


def above_marks(incoming: DataFrame, marks: DataFrame, date: str = "date") -> DataFrame:
    """Incoming bars strictly after their code's mark in ``marks`` (``code,
    latest_date``), and all bars of codes without a mark."""
    return (
        incoming.join(marks, "code", "left")
        .where(f"latest_date IS NULL OR {date} > latest_date")
        .selectExpr(*incoming.columns)
    )


def new_bars_only(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming bars strictly after their code's latest stored date, and all bars of
    codes never stored. Back-fills and corrections at or before the mark are dropped."""
    return above_marks(incoming, latest_dates(stored))


def late_bars(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming back-fills that an incremental load drops.

    Dates at or before the code's mark that the stored table does not have;
    corrections of stored dates are not listed.
    """
    marks = latest_dates(stored)
    candidates = (
        incoming.select("code", "date")
        .join(marks, "code")
        .where(F.col("date") <= F.col("latest_date"))
    )
    # Only stored rows in the years the candidates fall in can match them; the
    # year list is bounded by the calendar, so it is broadcast.
    years = F.broadcast(candidates.select(F.year("date").alias("_year")).distinct())
    nearby = stored.select("code", "date").join(years, F.year("date") == F.col("_year"), "left_semi")
    return candidates.join(nearby, ["code", "date"], "left_anti").select(
        "code", "date", "latest_date"
    )


def resume_points(
    series: DataFrame, stored: DataFrame, default: _dt.date, lookback_months: int = 0
) -> DataFrame:
    """Per series id in ``series``, the day after its latest stored date, else ``default``.

    With ``lookback_months`` the resume point moves back to the first day of the
    month that many months earlier, so the latest stored months are resampled and
    filled again (restated) from the observations now landed.
    """
    marks = latest_dates(stored, key="series_id")
    after = F.date_add("latest_date", 1)
    if lookback_months:
        after = F.add_months(F.trunc(after, "month"), -lookback_months)
    return (
        series.select("series_id")
        .distinct()
        .join(marks, "series_id", "left")
        .select("series_id", F.coalesce(after, F.lit(default)).alias("resume_date"))
    )


def macro_increment(usable: DataFrame, resume: DataFrame, limit: int) -> DataFrame:
    """Month-end rows to upsert from observations on or after each series' resume date.

    Over those observations alone, per series: the month-end resample, then the
    bounded fill over the series' own rows; rows still NULL are dropped. Months
    before the resume point are never restated.
    """
    fresh = usable.join(resume, "series_id").where(F.col("date") >= F.col("resume_date"))
    monthly = bounded_forward_fill(month_end_resample(fresh.drop("resume_date")), limit)
    return monthly.where(F.col("value").isNotNull()).select("date", "series_id", "value")


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    bucket: Column | None = None,
) -> DataFrame:
    """Insert or replace by ``keys``: every incoming row, plus the stored rows whose
    key has no incoming row. Incoming values replace stored ones, NULLs included.

    ``incoming`` must hold one row per key (the normalising operators ensure it);
    then the result has unique keys and upserting the same rows again changes
    nothing.

    ``bucket`` is an optional coarse function of the keys, such as the year of
    the date. Stored rows in buckets the incoming rows do not touch pass
    through without a shuffle; only the touched buckets are joined with the
    incoming keys.
    """
    cols = stored.columns
    keys = list(keys)
    if bucket is None:
        kept = stored.join(incoming.select(*keys), keys, "left_anti")
        return kept.select(*cols).unionByName(incoming.select(*cols))
    touched = incoming.select(bucket.alias("_bucket")).distinct()
    tagged = stored.withColumn("_bucket", bucket)
    untouched = tagged.join(touched, "_bucket", "left_anti")
    candidates = tagged.join(touched, "_bucket", "left_semi")
    kept = candidates.join(incoming.select(*keys), keys, "left_anti")
    return (
        untouched.select(*cols)
        .unionByName(kept.select(*cols))
        .unionByName(incoming.select(*cols))
    )


def calendar_year(date: str = "date") -> Column:
    """The bucket of :func:`upsert` for tables keyed by a date: its year."""
    return F.year(date)


# Reference SQL (DuckDB) over the tables registered as views under their names;
# the tests compare the operators above with it.

LATEST_DATES_SQL = "SELECT code, max(date) AS latest_date FROM price_store GROUP BY code"


def resume_points_sql(default: _dt.date) -> str:
    return f"""
SELECT p.series_id, coalesce(CAST(m.latest + INTERVAL 1 DAY AS DATE), DATE '{default}') AS resume_date
FROM (SELECT DISTINCT series_id FROM macro_payloads) p
LEFT JOIN (SELECT series_id, max(date) AS latest FROM macro_store GROUP BY series_id) m USING (series_id)
"""


def new_bars_only_sql(incoming_sql: str) -> str:
    return f"""
WITH incoming AS ({incoming_sql}),
     marks AS (SELECT code, max(date) AS latest FROM price_store GROUP BY code)
SELECT incoming.* FROM incoming LEFT JOIN marks USING (code)
WHERE marks.latest IS NULL OR incoming.date > marks.latest
"""


def late_bars_sql(incoming_sql: str) -> str:
    return f"""
WITH incoming AS ({incoming_sql}),
     marks AS (SELECT code, max(date) AS latest FROM price_store GROUP BY code)
SELECT incoming.code, incoming.date, marks.latest AS latest_date
FROM incoming JOIN marks USING (code)
WHERE incoming.date <= marks.latest
  AND NOT EXISTS (SELECT 1 FROM price_store p WHERE p.code = incoming.code AND p.date = incoming.date)
"""


def upsert_sql(stored: str, incoming_sql: str, keys) -> str:
    match = " AND ".join(f"i.{k} = s.{k}" for k in keys)
    return f"""
WITH incoming AS ({incoming_sql})
SELECT s.* FROM {stored} s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE {match})
UNION ALL
SELECT * FROM incoming
"""
