"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

The SQL was written independently of the DataFrame code; both run over the
whole tables of a folder, once at sf0.01 and once over the odd tables (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from marketframe.plans import catalog
from tests.conftest import assert_same_rows, duck, folder

JOBS = [
    "coerce_dates",
    "coerce_numbers",
    "normalize_prices",
    "drop_incomplete",
    "dedup_keep_last",
    "dedup_keep_first",
    "normalize_instruments",
    "universe_left_join",
    "union_bars",
    "select_slice",
    "annual_price_volume",
    "seasoned_industry_screen",
    "monthly_return_volatility",
    "daily_return",
    "annual_return",
    "annual_excess_return",
    "listing_age",
    "period_labels",
    "yield_spread",
    "ordered_result",
    "head_tail",
    "active_ranges",
    "expected_trading_days",
    "dq_missing_days",
    "dq_price_anomaly",
    "dq_zero_volume",
    "quality_report",
    "dq_summary",
    "quality_replace",
    "observations_from_json",
    "resultset_to_rows",
    "month_end_resample",
    "bounded_forward_fill",
    "macro_align_wide",
    "macro_monthly_panel",
    "macro_panel_export",
    "series_pair",
    "period_changes",
    "regime_label",
    "regime_islands",
    "regime_analysis",
    "regime_runs",
    "regime_summary",
    "latest_dates",
    "macro_resume_points",
    "new_bars_only",
    "late_bars_ignored",
    "upsert_prices",
    "upsert_instruments",
    "upsert_macro",
    "incremental_prices",
    "incremental_macro",
    "update_log_append",
    "daily_refresh",
    "download_log",
    "source_fallback",
    "table_counts",
    "csv_cache_sink",
    "bootstrap_load",
    "analysis_run",
    "annual_beta",
    "annual_max_drawdown",
    "table_roundtrip",
    "rolling_volatility",
    "bootstrap",
    "refresh",
    "adjusted_prices",
    "price_history",
    "trading_halts",
    "watchlist_status",
    "macro_lead_lag",
    "clustered_daily_return",
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, job, where):
    path = folder(where)
    sql = getattr(catalog, f"{job.upper()}_SQL")
    assert_same_rows(getattr(catalog, job)(spark, path), duck(path), sql)
