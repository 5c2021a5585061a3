"""Macro series: month-end resampling, bounded filling and panels.

Series stay in long form ``(series_id, date, value)`` so that every window is
partitioned by series. Month spines are built from month starts and labelled
with ``last_day``, so 29 February is a month end in leap years and stepping a
month never drifts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.operators.windows import bounded_fill


def _one_month():
    return F.expr("INTERVAL 1 MONTH")


def usable_observations(observations: DataFrame) -> DataFrame:
    """One observation per ``(series_id, date)``: the one of the latest fetch.

    Rows without a date are dropped. A repeated date keeps the row from the
    payload with the latest ``fetched_at``, then the higher ``payload_id``, then
    the higher position, even when its value is NULL.
    """
    order = F.struct("fetched_at", "payload_id", "pos")
    return (
        observations.where(F.col("date").isNotNull())
        .groupBy("series_id", "date")
        .agg(F.max_by("value", order).alias("value"))
    )


def month_end_resample(observations: DataFrame) -> DataFrame:
    """Last non-null value per series and calendar month, labelled with the month end.

    Every month from the month of a series' first observation to that of its last
    one gets a row (observations with NULL values count for the span); months
    without a non-null value are NULL.
    """
    months = F.trunc("date", "month")
    spans = observations.groupBy("series_id").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    spine = spans.select(
        "series_id",
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), _one_month())).alias(
            "_month"
        ),
    )
    last_values = observations.groupBy("series_id", months.alias("_month")).agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("date"))).alias("value")
    )
    return spine.join(last_values, ["series_id", "_month"], "left").select(
        F.last_day("_month").alias("date"), "series_id", "value"
    )


def bounded_forward_fill(series: DataFrame, limit: int) -> DataFrame:
    """Fills NULL values from the latest non-null value at most ``limit`` rows back.

    Fills count rows of the same series in date order and never cross series.
    """
    return series.withColumn("value", bounded_fill("value", ["series_id"], "date", limit))


def align_wide(series: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """One row per date any of ``series_ids`` has, one column per series.

    A series without rows gets an all-NULL column. Fails when none of the series
    has rows.
    """
    chosen = series.where(F.col("series_id").isin(list(series_ids)))
    if chosen.isEmpty():
        raise ValueError(f"none of the series {list(series_ids)} has observations")
    return (
        chosen.groupBy("date")
        .pivot("series_id", list(series_ids))
        .agg(F.first("value"))
        .select("date", *series_ids)
    )


def unpivot_long(wide: DataFrame, id_column: str = "date") -> DataFrame:
    """Wide panel to ``(date, series_id, value)`` rows, one per non-null cell.

    Every column but ``id_column`` is a series, whatever their order.
    """
    series_columns = [c for c in wide.columns if c != id_column]
    if not series_columns:
        return wide.select(
            F.col(id_column).alias("date"),
            F.lit(None).cast("string").alias("series_id"),
            F.lit(None).cast("double").alias("value"),
        ).where(F.lit(False))
    # Columns are taken by position: names may hold dots or differ only in case.
    places = [f"_{i}" for i in range(len(wide.columns))]
    cells = [
        F.struct(F.lit(name).alias("series_id"), F.col(place).cast("double").alias("value"))
        for place, name in zip(places, wide.columns, strict=True)
        if name != id_column
    ]
    date = F.col(places[wide.columns.index(id_column)]).alias("date")
    return (
        wide.toDF(*places)
        .select(date, F.explode(F.array(*cells)).alias("cell"))
        .select("date", "cell.series_id", "cell.value")
        .where(F.col("value").isNotNull())
    )


def monthly_panel(series: DataFrame, limit: int) -> DataFrame:
    """Raw and clean values of every series on the shared panel dates.

    Panel dates are the union of all series' month ends. On each panel date a
    series' clean value is its raw value or, when that is NULL or absent, the
    latest non-null raw value among the ``limit`` preceding panel dates. A fill
    can run past a series' last month and skips months no series spans.

    Instead of crossing series with dates, each non-null value is offered to the
    next ``limit`` panel positions and every ``(series, position)`` keeps its
    nearest offer, so the work follows the number of values. Only rows with a
    clean value are returned.
    """
    dates = series.select("date").distinct()
    # The panel calendar holds one row per month end, so numbering it in one
    # ordered window is bounded by the calendar, not by the data.
    calendar = F.broadcast(dates.withColumn("_pos", F.row_number().over(Window.orderBy("date"))))
    values = series.where(F.col("value").isNotNull()).join(calendar, "date")
    offers = values.select(
        "series_id",
        "value",
        F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("_dist"),
        "_pos",
    ).withColumn("_pos", F.col("_pos") + F.col("_dist"))
    nearest = offers.groupBy("series_id", "_pos").agg(
        F.min_by(F.struct("value", "_dist"), "_dist").alias("_best")
    )
    return nearest.join(calendar, "_pos").select(
        "series_id",
        "date",
        F.when(F.col("_best._dist") == 0, F.col("_best.value")).alias("raw_value"),
        F.col("_best.value").alias("clean_value"),
    )


# Reference SQL (DuckDB); ``observations_sql`` yields ``(payload_id, pos,
# series_id, fetched_at, date, value)``. The tests compare the operators with it.


def usable_observations_sql(observations_sql: str) -> str:
    return f"""
SELECT series_id, date, value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY series_id, date ORDER BY fetched_at DESC, payload_id DESC, pos DESC) AS rn
  FROM ({observations_sql}) WHERE date IS NOT NULL
) WHERE rn = 1
"""


def month_end_resample_sql(observations_sql: str) -> str:
    return f"""
WITH usable AS ({usable_observations_sql(observations_sql)}),
spans AS (
  SELECT series_id, date_trunc('month', min(date)) AS m0, date_trunc('month', max(date)) AS m1
  FROM usable GROUP BY series_id
), spine AS (
  SELECT series_id, CAST(unnest(generate_series(m0, m1, INTERVAL 1 MONTH)) AS DATE) AS m FROM spans
), month_values AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS m,
         arg_max(value, date) FILTER (WHERE value IS NOT NULL) AS value
  FROM usable GROUP BY 1, 2
)
SELECT CAST(last_day(spine.m) AS DATE) AS date, spine.series_id, month_values.value
FROM spine LEFT JOIN month_values USING (series_id, m)
"""


def bounded_forward_fill_sql(series_sql: str, limit: int) -> str:
    return f"""
SELECT date, series_id, coalesce(value, last_value(value IGNORE NULLS) OVER (
  PARTITION BY series_id ORDER BY date ROWS BETWEEN {limit} PRECEDING AND 1 PRECEDING)) AS value
FROM ({series_sql})
"""


def align_wide_sql(series_sql: str, series_ids) -> str:
    ids = ", ".join(f"'{s}'" for s in series_ids)
    cols = ", ".join(f"max(CASE WHEN series_id = '{s}' THEN value END) AS {s}" for s in series_ids)
    return f"SELECT date, {cols} FROM ({series_sql}) WHERE series_id IN ({ids}) GROUP BY date"


def monthly_panel_sql(series_sql: str, limit: int) -> str:
    return f"""
WITH s AS ({series_sql}),
grid AS (
  SELECT i.series_id, d.date FROM (SELECT DISTINCT series_id FROM s) i, (SELECT DISTINCT date FROM s) d
), filled AS (
  SELECT g.series_id, g.date, s.value AS raw_value,
         coalesce(s.value, last_value(s.value IGNORE NULLS) OVER (
           PARTITION BY g.series_id ORDER BY g.date
           ROWS BETWEEN {limit} PRECEDING AND 1 PRECEDING)) AS clean_value
  FROM grid g LEFT JOIN s ON s.series_id = g.series_id AND s.date = g.date
)
SELECT * FROM filled WHERE clean_value IS NOT NULL
"""


def unpivot_long_sql(table: str) -> str:
    return f"SELECT date, series_id, value FROM {table} WHERE value IS NOT NULL"
