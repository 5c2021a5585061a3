"""Exports of the stored tables and panels as headered CSV caches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.operators.timeseries import align_wide, monthly_panel
from marketframe.plans.store import Workspace
from marketframe.sources.csv_cache import read_csv_typed, write_csv

RAW_PANEL_FILE = "fred_macro_monthly_raw.csv"
CLEAN_PANEL_FILE = "fred_macro_monthly_clean.csv"


def panel_schema(series_ids: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField("date", T.DateType())]
        + [T.StructField(s, T.DoubleType()) for s in series_ids]
    )


def export_macro_panels(
    ws: Workspace, resampled: DataFrame, series_ids: Sequence[str], limit: int
) -> DataFrame:
    """Writes the raw and clean wide month-end panels of ``series_ids`` as CSV.

    The raw panel is the aligned month-end values; the clean panel has one row
    per raw-panel date with each series' clean value from the monthly panel
    computed over these series only (NULL where it gives none). Returns the
    clean panel read back from its file.
    """
    chosen = resampled.where(F.col("series_id").isin(list(series_ids)))
    raw = align_wide(chosen, series_ids)
    clean_long = monthly_panel(chosen, limit)
    clean_wide = (
        clean_long.groupBy("date").pivot("series_id", list(series_ids)).agg(F.first("clean_value"))
    )
    clean = raw.select("date").join(clean_wide, "date", "left").select("date", *series_ids)
    write_csv(raw, ws.path(RAW_PANEL_FILE))
    write_csv(clean, ws.path(CLEAN_PANEL_FILE))
    return read_csv_typed(ws.spark, ws.path(CLEAN_PANEL_FILE), panel_schema(series_ids))
