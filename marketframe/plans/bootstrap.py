"""First load: build the stored tables from the landings, log the loads, check quality."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.normalize import normalize_instruments, normalize_prices
from marketframe.operators.timeseries import month_end_resample, monthly_panel, usable_observations
from marketframe.plans.quality import run_quality_report
from marketframe.plans.store import Workspace, append_load_log, load_entries, write_all
from marketframe.schemas import MACRO_DATA_COLUMNS, STOCK_INFO_COLUMNS, STOCK_PRICE, STOCK_PRICE_COLUMNS
from marketframe.sources.csv_cache import read_macro_cache
from marketframe.sources.market_cache import read_market_cache
from marketframe.sources.payloads import payload_observations

MACRO_NOTE = "initial load"
CACHE_NOTE = "initial load from cache"


def macro_panel_rows(payloads: DataFrame, limit: int, require_observations: bool = True) -> DataFrame:
    """Clean month-end rows ``(date, series_id, value)`` of every landed series.

    Fails when no series has observations, unless ``require_observations`` is
    off (a first load may start without macro data).
    """
    resampled = month_end_resample(usable_observations(payload_observations(payloads)))
    if require_observations and resampled.isEmpty():
        raise ValueError("no series has observations")
    panel = monthly_panel(resampled, limit)
    return panel.select("date", "series_id", F.col("clean_value").alias("value"))


def _metric(name: str, value) -> DataFrame:
    return value.select(F.lit(name).alias("metric"), F.col("n").cast("bigint").alias("value"))


def _count(df: DataFrame) -> DataFrame:
    return df.groupBy().agg(F.count(F.lit(1)).alias("n"))


def bootstrap_load(
    ws: Workspace,
    tables: dict[str, DataFrame],
    benchmark: str,
    threshold: float,
    run_time: _dt.datetime,
    limit: int = 0,
    with_checks: bool = True,
) -> DataFrame:
    """Writes ``stock_price``, ``stock_info`` and ``macro_data`` from the landings.

    ``tables`` holds ``bar_feed, instrument_feed, watchlist, load_log`` and either
    ``macro_payloads`` or, with month-end values at hand, ``macro_data``. One log row is appended per loaded table (macro only when it has
    rows) and, with checks on, the stored findings are replaced. Returns one row
    per metric: the row counts of the written tables (``macro_rows`` absent when
    empty) and ``dq_<check>`` finding counts (absent for checks without findings).
    Rerunning on the same landings writes the same tables and metrics.
    """
    t = tables
    if "macro_data" in t:
        macro_rows = t["macro_data"]
    else:
        macro_rows = macro_panel_rows(t["macro_payloads"], limit, require_observations=False)
    written = write_all(
        ws,
        {
            "stock_price": normalize_prices(t["bar_feed"]).select(*STOCK_PRICE_COLUMNS),
            "stock_info": normalize_instruments(t["instrument_feed"], t["watchlist"]).select(
                *STOCK_INFO_COLUMNS
            ),
            "macro_data": macro_rows.select(*MACRO_DATA_COLUMNS),
        },
    )
    prices, info, macro = written["stock_price"], written["stock_info"], written["macro_data"]
    has_macro = not macro.isEmpty()

    loads = ([("macro_data", macro, MACRO_NOTE)] if has_macro else []) + [
        ("stock_price", prices, CACHE_NOTE),
        ("stock_info", info, CACHE_NOTE),
    ]
    append_load_log(ws, t["load_log"], load_entries(ws.spark, loads), run_time)

    metrics = [_metric("stock_price_rows", _count(prices)), _metric("stock_info_rows", _count(info))]
    if has_macro:
        metrics.append(_metric("macro_rows", _count(macro)))
    if with_checks:
        _, summary = run_quality_report(ws, prices, benchmark, threshold, run_time)
        metrics.append(
            summary.select(
                F.concat(F.lit("dq_"), "check_name").alias("metric"),
                F.col("cnt").cast("bigint").alias("value"),
            )
        )
    return functools.reduce(DataFrame.unionByName, metrics)


def load_from_cache(
    ws: Workspace,
    market_folder: str,
    macro_path: str,
    watchlist: DataFrame,
    load_log: DataFrame,
    benchmark: str,
    threshold: float,
    run_time: _dt.datetime,
) -> DataFrame:
    """The first load from cached CSV files alone; returns the written price table.

    The index file's lines count as landed before those of the share file. An absent
    macro file gives no macro rows and no log row for them.
    """
    cache = read_market_cache(ws.spark, market_folder)
    landed = [
        cache[name].withColumn("seq", F.struct(F.lit(place).alias("file"), "line"))
        for place, name in enumerate(("index_bars", "share_bars"))
    ]
    unknown = F.lit(None).cast("string")
    bars = landed[0].unionByName(landed[1]).withColumn("run_id", unknown).withColumn("origin", unknown)
    tables = {
        "bar_feed": bars,
        "instrument_feed": cache["instruments"].withColumnRenamed("line", "seq"),
        "watchlist": watchlist,
        "load_log": load_log,
        "macro_data": read_macro_cache(ws.spark, macro_path),
    }
    bootstrap_load(ws, tables, benchmark, threshold, run_time)
    return ws.read("stock_price", STOCK_PRICE)
