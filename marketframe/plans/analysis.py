"""The analysis run: the five queries and the regime analysis, each written as a table."""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.regimes import regime_analysis
from marketframe.operators.returns import (
    annual_excess_returns,
    annual_price_volume,
    monthly_return_volatility,
    seasoned_industry_screen,
    yield_spread,
)
from marketframe.plans.store import Workspace, write_all

DETAIL_COLUMNS = ("date", "fedfunds", "dexchus", "rate_diff", "fx_change", "cycle_type", "group_key")


def analysis_results(
    bars: DataFrame,
    info: DataFrame,
    macro: DataFrame,
    *,
    benchmark: str,
    as_of: _dt.date,
    phrase: str,
    years: int,
    long_leg: str,
    short_leg: str,
    rate_series: str,
    fx_series: str,
) -> dict[str, DataFrame]:
    """The analysis results by name, all lazy."""
    detail, _, summary = regime_analysis(macro, rate_series, fx_series)
    rate_col, fx_col = rate_series.lower(), fx_series.lower()
    return {
        "yield_spread": yield_spread(macro, long_leg, short_leg),
        "annual_price_volume": annual_price_volume(bars),
        "seasoned_industry_screen": seasoned_industry_screen(info, phrase, as_of, years),
        "monthly_return_volatility": monthly_return_volatility(bars, benchmark),
        "annual_excess_return": annual_excess_returns(bars, info, benchmark),
        "regime_analysis": detail.select(
            "date", rate_col, fx_col, "rate_diff", "fx_change", "cycle_type", "group_key"
        ),
        "regime_summary": summary.select("cycle_type", "avg_fx_change"),
    }


def analysis_run(ws: Workspace, results: dict[str, DataFrame]) -> DataFrame:
    """Writes each result under ``analysis/<name>``, replacing earlier output, and
    returns ``(result, n)``. A result without rows is still written with its columns."""
    written = write_all(ws, {f"analysis/{name}": df for name, df in results.items()})
    counts = [
        written[f"analysis/{name}"]
        .groupBy()
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
        .select(F.lit(name).alias("result"), "n")
        for name in results
    ]
    return functools.reduce(DataFrame.unionByName, counts)
