"""The catalogue of jobs, each a function of ``(spark, folder)``.

``folder`` holds the landed and stored tables as ``<name>.parquet`` datasets.
Every job reads them whole, runs with the default parameters of
:mod:`marketframe.params` and returns a DataFrame; jobs that write tables do so
in a fresh workspace under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketframe import params as P
from marketframe.operators import fetchlog, incremental, monitoring, normalize, ordering, price_changes
from marketframe.operators import quality, regimes, returns, risk, studies, timeseries
from marketframe.plans import analysis as analysis_plan
from marketframe.plans import bootstrap as bootstrap_plan
from marketframe.plans import download, exports
from marketframe.plans import refresh as refresh_plan
from marketframe.plans.quality import run_quality_report
from marketframe import schemas
from marketframe.plans.store import Workspace, append_load_log, declare_tables, load_entries, write_clustered
from marketframe.schemas import STOCK_PRICE, STOCK_PRICE_COLUMNS
from marketframe.session import new_workspace
from marketframe.sources import csv_cache, payloads, resultsets
from marketframe.sources import tables as tables_source
from marketframe.sources.tables import PROJECT_TABLES, count_rows, read_table
from marketframe.sources.tables import table_counts as count_tables


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _workspace(spark: SparkSession, job: str) -> Workspace:
    return Workspace(spark, new_workspace(spark, job))


def _resampled(spark: SparkSession, folder: str) -> DataFrame:
    obs = payloads.payload_observations(_t(spark, folder, "macro_payloads"))
    return timeseries.month_end_resample(timeseries.usable_observations(obs))


# Normalisation of the landed feeds.


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Landed date text parsed with the explicit format list."""
    return normalize.coerced_dates(_t(spark, folder, "bar_feed"))


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Landed numeric text parsed to doubles, junk to NULL."""
    return normalize.coerced_numbers(_t(spark, folder, "bar_feed"))


def normalize_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The typed price table from all landed bars."""
    return normalize.normalize_prices(_t(spark, folder, "bar_feed"))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars dropped for a missing code or date, with the reason."""
    return normalize.rejected_bars(_t(spark, folder, "bar_feed"))


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """The last landed row per (code, date)."""
    return normalize.latest_landed_keys(_t(spark, folder, "bar_feed"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed instrument record per code."""
    return normalize.first_landed_records(_t(spark, folder, "instrument_feed"))


def normalize_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """One typed attribute row per watched share."""
    return normalize.normalize_instruments(
        _t(spark, folder, "instrument_feed"), _t(spark, folder, "watchlist")
    )


def universe_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Stored attributes of every watched share."""
    return normalize.attach_attributes(
        _t(spark, folder, "watchlist"), _t(spark, folder, "instrument_store")
    )


def union_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars and normalised landed bars, tagged by source rank."""
    return normalize.union_bars(
        _t(spark, folder, "price_store"), normalize.normalize_prices(_t(spark, folder, "bar_feed"))
    )


def select_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bars of the watched codes in 2020, the benchmark left out."""
    return normalize.select_slice(
        _t(spark, folder, "price_store"),
        _t(spark, folder, "watchlist"),
        P.SLICE_START,
        P.SLICE_END,
        exclude=[P.BENCHMARK],
    )


# Analytics over the stored tables.


def annual_price_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Mean close and total volume per code and year."""
    return returns.annual_price_volume(_t(spark, folder, "price_store"))


def seasoned_industry_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Financial-services instruments listed at least ten years ago."""
    return returns.seasoned_industry_screen(
        _t(spark, folder, "instrument_store"), P.FINANCE_PHRASE, P.AS_OF, P.SEASONED_YEARS
    )


def monthly_return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population standard deviation of daily returns per share and month."""
    return returns.monthly_return_volatility(_t(spark, folder, "price_store"), P.BENCHMARK)


def daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily simple return of every share."""
    return returns.daily_returns(_t(spark, folder, "price_store"), P.BENCHMARK)


def clustered_daily_return(spark: SparkSession, folder: str) -> DataFrame:
    """Daily returns over the price table stored in buckets by code, which needs no shuffle."""
    ws = _workspace(spark, "clustered_daily_return")
    bars = write_clustered(ws, "stock_price", _t(spark, folder, "price_store"), "code", "date", P.PRICE_BUCKETS)
    return returns.daily_returns(bars, P.BENCHMARK)


def annual_return(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year return of every code, the benchmark included."""
    return returns.annual_returns(_t(spark, folder, "price_store"))


def annual_excess_return(spark: SparkSession, folder: str) -> DataFrame:
    """Each share's annual return against the benchmark's, with its name."""
    return returns.annual_excess_returns(
        _t(spark, folder, "price_store"), _t(spark, folder, "instrument_store"), P.BENCHMARK
    )


def listing_age(spark: SparkSession, folder: str) -> DataFrame:
    """Days and 365-day years since listing."""
    return returns.listing_age(_t(spark, folder, "instrument_store"), P.AS_OF)


def period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Year, year-month and ISO labels of every stored bar."""
    return returns.period_labels(_t(spark, folder, "price_store"))


def yield_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year minus two-year yield on every stored date."""
    return returns.yield_spread(
        _t(spark, folder, "macro_store"), P.SPREAD_LONG_LEG, P.SPREAD_SHORT_LEG
    )


def ordered_result(spark: SparkSession, folder: str) -> DataFrame:
    """The annual price and volume table sorted by code and year, with positions."""
    return ordering.number_sorted(annual_price_volume(spark, folder), ["code", "year"])


def head_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The five earliest and five latest yield-spread rows."""
    return ordering.head_and_tail(yield_spread(spark, folder), "date", 5)


def annual_beta(spark: SparkSession, folder: str) -> DataFrame:
    """Beta of each share's daily returns against the benchmark's, per year."""
    return risk.annual_beta(_t(spark, folder, "price_store"), P.BENCHMARK)


def annual_max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Largest fall from the running peak close within each code's year."""
    return risk.annual_max_drawdown(_t(spark, folder, "price_store"))


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Annualised volatility of each share's last 20 daily returns, per bar."""
    return risk.rolling_volatility(_t(spark, folder, "price_store"), P.BENCHMARK)


# Quality checks.


def active_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """First and last stored bar date of every share."""
    return quality.active_ranges(_t(spark, folder, "price_store"), P.BENCHMARK)


def expected_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark trading days within each share's span."""
    return quality.expected_trading_days(_t(spark, folder, "price_store"), P.BENCHMARK)


def dq_missing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days inside a share's span without a stored bar."""
    bars = _t(spark, folder, "price_store")
    return quality.missing_days(bars, P.BENCHMARK, quality.sorting_tasks(bars))


def dq_price_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Share bars with a daily move above 20% that cannot be one-price bars."""
    bars = _t(spark, folder, "price_store")
    return quality.price_anomalies(bars, P.BENCHMARK, P.ANOMALY_THRESHOLD, quality.sorting_tasks(bars))


def dq_zero_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Share bars with zero or missing volume."""
    return quality.zero_volume(_t(spark, folder, "price_store"), P.BENCHMARK)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All findings of the three checks, stored in place of earlier ones."""
    stored, _ = run_quality_report(
        _workspace(spark, "quality_report"),
        _t(spark, folder, "price_store"),
        P.BENCHMARK,
        P.ANOMALY_THRESHOLD,
        P.RUN_TIME,
    )
    return stored


def dq_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of findings per check."""
    _, summary = run_quality_report(
        _workspace(spark, "dq_summary"),
        _t(spark, folder, "price_store"),
        P.BENCHMARK,
        P.ANOMALY_THRESHOLD,
        P.RUN_TIME,
    )
    return summary


def quality_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The findings table after two reports in a row: only the second run's rows."""
    ws = _workspace(spark, "quality_replace")
    bars = _t(spark, folder, "price_store")
    run_quality_report(ws, bars, P.BENCHMARK, P.ANOMALY_THRESHOLD, P.RUN_TIME)
    second = P.RUN_TIME.replace(day=P.RUN_TIME.day + 1)
    stored, _ = run_quality_report(ws, bars, P.BENCHMARK, P.ANOMALY_THRESHOLD, second)
    return stored


# Macro series.


def _set_aside_payloads(spark: SparkSession, folder: str, job: str) -> None:
    rejected = payloads.rejected_payloads(_t(spark, folder, "macro_payloads"))
    _workspace(spark, job).write("rejected_payloads", rejected)


def observations_from_json(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per observation of every landed payload.

    Payloads without an observations array are set aside in ``rejected_payloads``.
    """
    _set_aside_payloads(spark, folder, "observations_from_json")
    return payloads.observations_from_json(_t(spark, folder, "macro_payloads"))


def month_end_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Last non-null value per series and month, labelled with the month end."""
    return _resampled(spark, folder)


def bounded_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end values filled from at most two rows back."""
    return timeseries.bounded_forward_fill(_resampled(spark, folder), P.FILL_LIMIT)


def macro_align_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The six core series side by side on month ends."""
    return timeseries.align_wide(_resampled(spark, folder), P.CORE_SERIES)


def macro_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean month-end values of every series on the shared panel dates."""
    _set_aside_payloads(spark, folder, "macro_monthly_panel")
    resampled = _resampled(spark, folder)
    if resampled.isEmpty():
        raise ValueError("no series has observations")
    return timeseries.monthly_panel(resampled, P.FILL_LIMIT)


def macro_panel_export(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean wide panels of the core series written as CSV; the clean one read back."""
    return exports.export_macro_panels(
        _workspace(spark, "macro_panel_export"), _resampled(spark, folder), P.CORE_SERIES, P.FILL_LIMIT
    )


def series_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Policy rate and exchange rate paired by date."""
    pairs = regimes.series_pair(_t(spark, folder, "macro_store"), P.POLICY_RATE, P.EXCHANGE_RATE)
    return pairs.drop(regimes.PAIR)


def period_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rate differences and exchange-rate changes between paired dates."""
    pairs = regimes.series_pair(_t(spark, folder, "macro_store"), P.POLICY_RATE, P.EXCHANGE_RATE)
    rate, fx = P.POLICY_RATE.lower(), P.EXCHANGE_RATE.lower()
    return regimes.period_changes(pairs, rate, fx).drop(regimes.PAIR)


def _detail(spark: SparkSession, folder: str) -> DataFrame:
    return regimes.regime_detail(_t(spark, folder, "macro_store"), P.POLICY_RATE, P.EXCHANGE_RATE)


def regime_label(spark: SparkSession, folder: str) -> DataFrame:
    """Hike, cut or flat label of every paired month."""
    return _detail(spark, folder).select("date", "rate_diff", "cycle_type")


def regime_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Run numbers of consecutive equal labels."""
    return _detail(spark, folder).select("date", "cycle_type", "group_key")


def regime_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Paired months with changes, labels and run numbers.

    The runs and the summary are written as tables of their own.
    """
    ws = _workspace(spark, "regime_analysis")
    runs = ws.write("regime_runs", regimes.regime_runs(_detail(spark, folder)))
    ws.write("regime_summary", regimes.regime_summary(runs))
    return _detail(spark, folder).select(*analysis_plan.DETAIL_COLUMNS)


def regime_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Hike and cut runs with span, mean exchange-rate change and length."""
    return regimes.regime_runs(_detail(spark, folder)).drop(regimes.PAIR)


def regime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean exchange-rate change per regime, each run weighing the same."""
    runs = regimes.regime_runs(_detail(spark, folder))
    return regimes.regime_summary(runs).drop(regimes.PAIR)


# High-water marks, increments and upserts.


def latest_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The latest stored bar date per code."""
    return incremental.latest_dates(_t(spark, folder, "price_store"))


def macro_resume_points(spark: SparkSession, folder: str) -> DataFrame:
    """First date to request per landed series."""
    return incremental.resume_points(
        _t(spark, folder, "macro_payloads"), _t(spark, folder, "macro_store"), P.DEFAULT_RESUME_DATE
    )


def new_bars_only(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars strictly newer than their code's stored mark."""
    return incremental.new_bars_only(
        normalize.normalize_prices(_t(spark, folder, "bar_feed")), _t(spark, folder, "price_store")
    )


def late_bars_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Landed back-fills at or before their code's mark that an increment drops."""
    return incremental.late_bars(
        normalize.normalize_prices(_t(spark, folder, "bar_feed")), _t(spark, folder, "price_store")
    )


def _upsert(spark: SparkSession, job: str, stored: DataFrame, incoming: DataFrame, keys, bucket=None):
    ws = _workspace(spark, job)
    staged = ws.write("incoming", incoming)
    ws.write("rows_submitted", count_rows({job: staged}))
    return ws.write("table", incremental.upsert(stored, staged, keys, bucket))


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after upserting all normalised landed bars."""
    incoming = normalize.normalize_prices(_t(spark, folder, "bar_feed"))
    return _upsert(
        spark,
        "upsert_prices",
        _t(spark, folder, "price_store"),
        incoming,
        ["code", "date"],
        incremental.calendar_year(),
    ).select(*STOCK_PRICE_COLUMNS)


def upsert_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The instrument table after upserting the normalised instrument records."""
    incoming = normalize.normalize_instruments(
        _t(spark, folder, "instrument_feed"), _t(spark, folder, "watchlist")
    )
    return _upsert(
        spark, "upsert_instruments", _t(spark, folder, "instrument_store"), incoming, ["code"]
    )


def upsert_macro(spark: SparkSession, folder: str) -> DataFrame:
    """The macro table after upserting the clean monthly panel."""
    incoming = bootstrap_plan.macro_panel_rows(_t(spark, folder, "macro_payloads"), P.FILL_LIMIT)
    return _upsert(
        spark,
        "upsert_macro",
        _t(spark, folder, "macro_store"),
        incoming,
        ["date", "series_id"],
        incremental.calendar_year(),
    )


def update_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after appending this run's price and instrument loads."""
    ws = _workspace(spark, "update_log_append")
    new_bars = incremental.new_bars_only(
        normalize.normalize_prices(_t(spark, folder, "bar_feed")), _t(spark, folder, "price_store")
    )
    instruments = normalize.normalize_instruments(
        _t(spark, folder, "instrument_feed"), _t(spark, folder, "watchlist")
    )
    entries = load_entries(
        spark,
        [
            ("stock_price", new_bars, refresh_plan.CACHE_NOTE),
            ("stock_info", instruments, refresh_plan.INFO_NOTE),
        ],
    )
    return append_load_log(ws, _t(spark, folder, "load_log"), entries, P.RUN_TIME)


# Studies over several stored tables.


def watchlist_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily index of the watched shares beside the benchmark."""
    return studies.watchlist_index(
        _t(spark, folder, "price_store"),
        _t(spark, folder, "watchlist"),
        P.BENCHMARK,
        P.ANOMALY_THRESHOLD,
    )


def industry_rate_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Returns and volatility of each industry in months of rising, falling and flat rates."""
    return studies.industry_rate_cycles(
        _t(spark, folder, "price_store"),
        _t(spark, folder, "instrument_store"),
        _t(spark, folder, "macro_store"),
        P.BENCHMARK,
        P.POLICY_RATE,
    )


def curve_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Spells of an inverted yield curve and the unemployment that followed."""
    return studies.curve_inversions(
        _t(spark, folder, "macro_store"), P.SPREAD_LONG_LEG, P.SPREAD_SHORT_LEG, "UNRATE"
    )


def restated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stored prices and month-end values that a full reload would change."""
    measures = [c for c in STOCK_PRICE_COLUMNS if c not in ("code", "date")]
    bars = normalize.normalize_prices(_t(spark, folder, "bar_feed"))
    months = bootstrap_plan.macro_panel_rows(_t(spark, folder, "macro_payloads"), P.FILL_LIMIT)
    prices = studies.restated_values(_t(spark, folder, "price_store"), bars, "stock_price", "code", measures)
    macro = studies.restated_values(_t(spark, folder, "macro_store"), months, "macro_data", "series_id", ["value"])
    return prices.union(macro)


def macro_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each macro series' change with the benchmark's return up to 18 months later."""
    return studies.macro_lead_lag(
        _t(spark, folder, "macro_store"), _t(spark, folder, "price_store"), P.BENCHMARK, P.LONGEST_LAG
    )


def adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table with splits evened out and mistyped closes removed."""
    return price_changes.adjusted_prices(_t(spark, folder, "price_store"), P.BENCHMARK)


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every landed bar and the runs between which it held."""
    return price_changes.price_history(_t(spark, folder, "bar_feed"))


def trading_halts(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of trading days on which a share did not trade, and its move after them."""
    return price_changes.trading_halts(_t(spark, folder, "price_store"), P.BENCHMARK)


def watchlist_status(spark: SparkSession, folder: str) -> DataFrame:
    """How far each watched share is behind the market, and how its downloads went."""
    names = ("watchlist", "price_store", "instrument_store", "fetch_attempts")
    return monitoring.watchlist_status(*(_t(spark, folder, name) for name in names), P.BENCHMARK)


# The vendor request log.


def download_log(spark: SparkSession, folder: str) -> DataFrame:
    """One download outcome per share and run."""
    return fetchlog.download_outcomes(_t(spark, folder, "fetch_attempts"), P.BENCHMARK)


def source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """The landed bars of the source each run used."""
    chosen = fetchlog.choose_source(
        _t(spark, folder, "bar_feed"), _t(spark, folder, "fetch_attempts"), P.BENCHMARK
    )
    return chosen.select("seq", "run_id", "source")


def resultset_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all successful vendor answers, each value under its field's name."""
    return resultsets.resultset_rows(_t(spark, folder, "vendor_results"))


def vendor_download(spark: SparkSession, folder: str) -> DataFrame:
    """The market cache files written from the vendor's answers, read back."""
    cache = new_workspace(spark, "vendor_download")
    download.download_market(
        _t(spark, folder, "vendor_results"), _t(spark, folder, "fetch_attempts"), P.BENCHMARK, cache
    )
    return download.cached_records(spark, cache)


def instrument_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One raw instrument row per code from its first successful lookups."""
    return fetchlog.instrument_profile(
        _t(spark, folder, "instrument_feed"), _t(spark, folder, "fetch_attempts")
    )


# Sinks and table jobs.


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every landed and stored table."""
    return count_tables(spark, folder)


def csv_cache_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The price table written as a headered CSV cache and read back."""
    ws = _workspace(spark, "csv_cache_sink")
    path = ws.path("stock_price.csv")
    csv_cache.write_csv(_t(spark, folder, "price_store").select(*STOCK_PRICE_COLUMNS), path)
    return csv_cache.read_csv_typed(spark, path, STOCK_PRICE)


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The five stored tables declared in a workspace (seeded from the folder's
    stored tables, findings empty), scanned back typed; one row count per table."""
    scans = declare_tables(
        _workspace(spark, "table_roundtrip"),
        {
            "stock_price": (schemas.STOCK_PRICE, _t(spark, folder, "price_store")),
            "stock_info": (schemas.STOCK_INFO, _t(spark, folder, "instrument_store")),
            "macro_data": (schemas.MACRO_DATA, _t(spark, folder, "macro_store")),
            "update_log": (schemas.UPDATE_LOG, _t(spark, folder, "load_log")),
            "data_quality": (schemas.DATA_QUALITY, None),
        },
    )
    return tables_source.count_rows(scans)


def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in PROJECT_TABLES}


def bootstrap_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load from the landings with quality checks; one row per metric."""
    return bootstrap_plan.bootstrap_load(
        _workspace(spark, "bootstrap_load"),
        _all_tables(spark, folder),
        P.BENCHMARK,
        P.ANOMALY_THRESHOLD,
        P.RUN_TIME,
        P.FILL_LIMIT,
    )


def bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """First load from the landings without quality checks; one row per metric."""
    return bootstrap_plan.bootstrap_load(
        _workspace(spark, "bootstrap"),
        _all_tables(spark, folder),
        P.BENCHMARK,
        P.ANOMALY_THRESHOLD,
        P.RUN_TIME,
        P.FILL_LIMIT,
        with_checks=False,
    )


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The load log after the daily refresh: the stored rows, then the macro load
    and each run's price load and instrument refresh."""
    ws = _workspace(spark, "refresh")
    refresh_plan.daily_refresh(
        ws, _all_tables(spark, folder), P.BENCHMARK, P.RUN_TIME, P.DEFAULT_RESUME_DATE, P.FILL_LIMIT
    )
    return ws.read("update_log", schemas.UPDATE_LOG).select(*schemas.UPDATE_LOG.fieldNames())


def incremental_macro(spark: SparkSession, folder: str) -> DataFrame:
    """The macro table after the incremental macro load."""
    return refresh_plan.incremental_macro(
        _workspace(spark, "incremental_macro"),
        _t(spark, folder, "macro_store"),
        _t(spark, folder, "macro_payloads"),
        _t(spark, folder, "load_log"),
        P.RUN_TIME,
        P.DEFAULT_RESUME_DATE,
        P.FILL_LIMIT,
    )


def incremental_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after loading all landed bars as one delivery."""
    t = _all_tables(spark, folder)
    return refresh_plan.incremental_prices(
        _workspace(spark, "incremental_prices"),
        t["bar_feed"],
        t["price_store"],
        t["instrument_feed"],
        t["watchlist"],
        t["instrument_store"],
        t["load_log"],
        P.RUN_TIME,
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The price table after applying every landed run in order."""
    return refresh_plan.daily_refresh(
        _workspace(spark, "daily_refresh"),
        _all_tables(spark, folder),
        P.BENCHMARK,
        P.RUN_TIME,
        P.DEFAULT_RESUME_DATE,
        P.FILL_LIMIT,
    )


def analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The five queries and the regime analysis written as tables; rows per result."""
    results = analysis_plan.analysis_results(
        _t(spark, folder, "price_store"),
        _t(spark, folder, "instrument_store"),
        _t(spark, folder, "macro_store"),
        benchmark=P.BENCHMARK,
        as_of=P.AS_OF,
        phrase=P.FINANCE_PHRASE,
        years=P.SEASONED_YEARS,
        long_leg=P.SPREAD_LONG_LEG,
        short_leg=P.SPREAD_SHORT_LEG,
        rate_series=P.POLICY_RATE,
        fx_series=P.EXCHANGE_RATE,
    )
    return analysis_plan.analysis_run(_workspace(spark, "analysis_run"), results)



# Reference SQL (DuckDB) of the jobs above, with the same parameters, over the
# tables of the folder registered as views under their names. Each constant
# states what the job of the same name returns; the tests compare the two.

_N = normalize
_OBS = payloads.OBSERVATIONS_SQL
_RESAMPLED = timeseries.month_end_resample_sql(_OBS)
_CORE_RESAMPLED = (
    f"SELECT * FROM ({_RESAMPLED}) WHERE series_id IN ("
    + ", ".join(f"'{s}'" for s in P.CORE_SERIES)
    + ")"
)
_PANEL = timeseries.monthly_panel_sql(_RESAMPLED, P.FILL_LIMIT)
_PANEL_ROWS = f"SELECT date, series_id, clean_value AS value FROM ({_PANEL})"
_FINDINGS = quality.quality_findings_sql(P.BENCHMARK, P.ANOMALY_THRESHOLD, P.RUN_TIME)
_RATE, _FX = P.POLICY_RATE, P.EXCHANGE_RATE

COERCE_DATES_SQL = _N.COERCE_DATES_SQL
COERCE_NUMBERS_SQL = _N.COERCE_NUMBERS_SQL
NORMALIZE_PRICES_SQL = _N.NORMALIZE_PRICES_SQL
DROP_INCOMPLETE_SQL = _N.DROP_INCOMPLETE_SQL
DEDUP_KEEP_LAST_SQL = _N.DEDUP_KEEP_LAST_SQL
DEDUP_KEEP_FIRST_SQL = _N.DEDUP_KEEP_FIRST_SQL
NORMALIZE_INSTRUMENTS_SQL = _N.NORMALIZE_INSTRUMENTS_SQL
UNIVERSE_LEFT_JOIN_SQL = _N.UNIVERSE_LEFT_JOIN_SQL
UNION_BARS_SQL = _N.UNION_BARS_SQL
SELECT_SLICE_SQL = _N.select_slice_sql(P.SLICE_START, P.SLICE_END, P.BENCHMARK)

ANNUAL_PRICE_VOLUME_SQL = returns.ANNUAL_PRICE_VOLUME_SQL
SEASONED_INDUSTRY_SCREEN_SQL = returns.seasoned_industry_screen_sql(
    P.FINANCE_PHRASE, P.AS_OF, P.SEASONED_YEARS
)
MONTHLY_RETURN_VOLATILITY_SQL = returns.monthly_return_volatility_sql(P.BENCHMARK)
DAILY_RETURN_SQL = returns.daily_return_sql(P.BENCHMARK)
CLUSTERED_DAILY_RETURN_SQL = DAILY_RETURN_SQL
ANNUAL_RETURN_SQL = returns.ANNUAL_RETURN_SQL
ANNUAL_EXCESS_RETURN_SQL = returns.annual_excess_return_sql(P.BENCHMARK)
LISTING_AGE_SQL = returns.listing_age_sql(P.AS_OF)
PERIOD_LABELS_SQL = returns.PERIOD_LABELS_SQL
ANNUAL_BETA_SQL = risk.annual_beta_sql(P.BENCHMARK)
ANNUAL_MAX_DRAWDOWN_SQL = risk.ANNUAL_MAX_DRAWDOWN_SQL
ROLLING_VOLATILITY_SQL = risk.rolling_volatility_sql(P.BENCHMARK)
YIELD_SPREAD_SQL = returns.yield_spread_sql(P.SPREAD_LONG_LEG, P.SPREAD_SHORT_LEG)
ORDERED_RESULT_SQL = ordering.number_sorted_sql(ANNUAL_PRICE_VOLUME_SQL, "code, year")
HEAD_TAIL_SQL = ordering.head_and_tail_sql(YIELD_SPREAD_SQL, "date", 5)

ACTIVE_RANGES_SQL = quality.active_ranges_sql(P.BENCHMARK)
EXPECTED_TRADING_DAYS_SQL = quality.expected_trading_days_sql(P.BENCHMARK)
DQ_MISSING_DAYS_SQL = quality.missing_days_sql(P.BENCHMARK)
DQ_PRICE_ANOMALY_SQL = quality.price_anomalies_sql(P.BENCHMARK, P.ANOMALY_THRESHOLD)
DQ_ZERO_VOLUME_SQL = quality.zero_volume_sql(P.BENCHMARK)
QUALITY_REPORT_SQL = _FINDINGS
DQ_SUMMARY_SQL = quality.findings_summary_sql(_FINDINGS)
QUALITY_REPLACE_SQL = quality.quality_findings_sql(
    P.BENCHMARK, P.ANOMALY_THRESHOLD, P.RUN_TIME.replace(day=P.RUN_TIME.day + 1)
)

OBSERVATIONS_FROM_JSON_SQL = payloads.OBSERVATIONS_FROM_JSON_SQL
MONTH_END_RESAMPLE_SQL = _RESAMPLED
BOUNDED_FORWARD_FILL_SQL = timeseries.bounded_forward_fill_sql(_RESAMPLED, P.FILL_LIMIT)
MACRO_ALIGN_WIDE_SQL = timeseries.align_wide_sql(_RESAMPLED, P.CORE_SERIES)
MACRO_MONTHLY_PANEL_SQL = _PANEL
MACRO_PANEL_EXPORT_SQL = f"""
WITH raw AS ({timeseries.align_wide_sql(_CORE_RESAMPLED, P.CORE_SERIES)}),
     clean AS ({timeseries.monthly_panel_sql(_CORE_RESAMPLED, P.FILL_LIMIT)})
SELECT raw.date, {", ".join(
    f"max(CASE WHEN clean.series_id = '{s}' THEN clean.clean_value END) AS {s}" for s in P.CORE_SERIES
)}
FROM raw LEFT JOIN clean ON clean.date = raw.date GROUP BY raw.date
"""

SERIES_PAIR_SQL = regimes.series_pair_sql(_RATE, _FX)
PERIOD_CHANGES_SQL = regimes.period_changes_sql(_RATE, _FX)
_DETAIL = regimes.regime_detail_sql(_RATE, _FX)
REGIME_LABEL_SQL = f"SELECT date, rate_diff, cycle_type FROM ({_DETAIL})"
REGIME_ISLANDS_SQL = f"SELECT date, cycle_type, group_key FROM ({_DETAIL})"
REGIME_ANALYSIS_SQL = (
    f"SELECT date, fedfunds, dexchus, rate_diff, fx_change, cycle_type, group_key FROM ({_DETAIL})"
)
REGIME_RUNS_SQL = regimes.regime_runs_sql(_RATE, _FX)
REGIME_SUMMARY_SQL = regimes.regime_summary_sql(_RATE, _FX)

LATEST_DATES_SQL = incremental.LATEST_DATES_SQL
MACRO_RESUME_POINTS_SQL = incremental.resume_points_sql(P.DEFAULT_RESUME_DATE)
NEW_BARS_ONLY_SQL = incremental.new_bars_only_sql(NORMALIZE_PRICES_SQL)
LATE_BARS_IGNORED_SQL = incremental.late_bars_sql(NORMALIZE_PRICES_SQL)
UPSERT_PRICES_SQL = incremental.upsert_sql("price_store", NORMALIZE_PRICES_SQL, ["code", "date"])
UPSERT_INSTRUMENTS_SQL = incremental.upsert_sql(
    "instrument_store", NORMALIZE_INSTRUMENTS_SQL, ["code"]
)
UPSERT_MACRO_SQL = incremental.upsert_sql("macro_store", _PANEL_ROWS, ["date", "series_id"])
INCREMENTAL_PRICES_SQL = f"SELECT * FROM price_store UNION ALL SELECT * FROM ({NEW_BARS_ONLY_SQL})"

_FRESH_OBS = f"""
SELECT o.* FROM ({_OBS}) o
JOIN ({MACRO_RESUME_POINTS_SQL}) r ON r.series_id = o.series_id
WHERE o.date >= r.resume_date
"""
_MACRO_INCREMENT = f"""
SELECT date, series_id, value FROM (
  {timeseries.bounded_forward_fill_sql(timeseries.month_end_resample_sql(_FRESH_OBS), P.FILL_LIMIT)}
) WHERE value IS NOT NULL
"""
INCREMENTAL_MACRO_SQL = incremental.upsert_sql("macro_store", _MACRO_INCREMENT, ["date", "series_id"])

UPDATE_LOG_APPEND_SQL = f"""
WITH top AS (SELECT coalesce(max(id), 0) AS id FROM load_log)
SELECT id, run_time, table_name, inserted_rows, note FROM load_log
UNION ALL
SELECT top.id + 1, TIMESTAMP '{P.RUN_TIME:%Y-%m-%d %H:%M:%S}', 'stock_price',
       (SELECT count(*) FROM ({NEW_BARS_ONLY_SQL})), '{refresh_plan.CACHE_NOTE}' FROM top
UNION ALL
SELECT top.id + 2, TIMESTAMP '{P.RUN_TIME:%Y-%m-%d %H:%M:%S}', 'stock_info',
       (SELECT count(*) FROM ({NORMALIZE_INSTRUMENTS_SQL})), '{refresh_plan.INFO_NOTE}' FROM top
"""

_RUN_BARS = f"""
SELECT run_id, code, date, open, high, low, close, volume, close AS adj_close FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, code, date ORDER BY seq DESC) AS rn
  FROM ({fetchlog.choose_source_sql(f"({_N.PARSED_BARS_SQL})", P.BENCHMARK)})
  WHERE code IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""
DAILY_REFRESH_SQL = f"""
WITH run_bars AS ({_RUN_BARS}),
run_max AS (SELECT code, run_id, max(date) AS d FROM run_bars GROUP BY code, run_id),
marks AS (
  SELECT code, run_id, greatest(
    max(d) OVER (PARTITION BY code ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    (SELECT max(date) FROM price_store p WHERE p.code = run_max.code)) AS mark
  FROM run_max
)
SELECT * FROM price_store
UNION ALL
SELECT b.code, b.date, b.open, b.high, b.low, b.close, b.volume, b.adj_close
FROM run_bars b JOIN marks m USING (code, run_id)
WHERE m.mark IS NULL OR b.date > m.mark
"""

_STAMP = f"TIMESTAMP '{P.RUN_TIME:%Y-%m-%d %H:%M:%S}'"
REFRESH_SQL = f"""
WITH run_bars AS ({_RUN_BARS}),
run_max AS (SELECT code, run_id, max(date) AS d FROM run_bars GROUP BY code, run_id),
marks AS (
  SELECT code, run_id, greatest(
    max(d) OVER (PARTITION BY code ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    (SELECT max(date) FROM price_store p WHERE p.code = run_max.code)) AS mark
  FROM run_max
),
per_run AS (
  SELECT b.run_id, count(*) AS n FROM run_bars b JOIN marks m USING (code, run_id)
  WHERE m.mark IS NULL OR b.date > m.mark GROUP BY b.run_id
),
fresh AS (
  SELECT DISTINCT run_id FROM fetch_attempts
  WHERE code = '{P.BENCHMARK}' AND request = 'k_data' AND error_code = '0'
),
runs AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS rk,
         CASE WHEN run_id IN (SELECT run_id FROM fresh) THEN 'api' ELSE 'cache' END AS source
  FROM (SELECT DISTINCT run_id FROM bar_feed)
),
new_rows AS (
  SELECT 1 AS ord, 'macro_data' AS table_name,
         (SELECT count(*) FROM ({_MACRO_INCREMENT})) AS inserted_rows,
         '{refresh_plan.MACRO_NOTE}' AS note
  UNION ALL
  SELECT 2 * rk, 'stock_price', coalesce(per_run.n, 0),
         CASE WHEN source = 'api' THEN '{refresh_plan.API_NOTE}' ELSE '{refresh_plan.FALLBACK_NOTE}' END
  FROM runs LEFT JOIN per_run USING (run_id)
  UNION ALL
  SELECT 2 * rk + 1, 'stock_info', (SELECT count(*) FROM watchlist WHERE kind = 'share'),
         CASE WHEN source = 'api' THEN '{refresh_plan.INFO_NOTE} via api'
              ELSE '{refresh_plan.INFO_NOTE} from local cache' END
  FROM runs
)
SELECT id, run_time, table_name, inserted_rows, note FROM load_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM load_log) + ord, {_STAMP}, table_name,
       CAST(inserted_rows AS BIGINT), note
FROM new_rows
"""
RESULTSET_TO_ROWS_SQL = resultsets.RESULTSET_ROWS_SQL
DOWNLOAD_LOG_SQL = fetchlog.download_outcomes_sql(P.BENCHMARK)
SOURCE_FALLBACK_SQL = (
    f"SELECT seq, run_id, source FROM ({fetchlog.choose_source_sql('bar_feed', P.BENCHMARK)})"
)
MACRO_LEAD_LAG_SQL = studies.macro_lead_lag_sql(P.BENCHMARK, P.LONGEST_LAG)
ADJUSTED_PRICES_SQL = price_changes.adjusted_prices_sql(P.BENCHMARK)
TRADING_HALTS_SQL = price_changes.trading_halts_sql(P.BENCHMARK, DQ_MISSING_DAYS_SQL, DQ_ZERO_VOLUME_SQL)
WATCHLIST_STATUS_SQL = monitoring.watchlist_status_sql(P.BENCHMARK, DOWNLOAD_LOG_SQL)
PRICE_HISTORY_SQL = price_changes.price_history_sql(
    f"""SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY run_id, code, date ORDER BY seq DESC) AS rn
      FROM ({_N.PARSED_BARS_SQL}) WHERE code IS NOT NULL AND date IS NOT NULL
    ) WHERE rn = 1"""
)
TABLE_COUNTS_SQL = tables_source.TABLE_COUNTS_SQL
CSV_CACHE_SINK_SQL = "SELECT * FROM price_store"
TABLE_ROUNDTRIP_SQL = """
SELECT 'stock_price' AS table_name, count(*) AS n FROM price_store
UNION ALL SELECT 'stock_info', count(*) FROM instrument_store
UNION ALL SELECT 'macro_data', count(*) FROM macro_store
UNION ALL SELECT 'update_log', count(*) FROM load_log
UNION ALL SELECT 'data_quality', 0
"""

_BOOT_FINDINGS = quality.quality_findings_sql(
    P.BENCHMARK, P.ANOMALY_THRESHOLD, P.RUN_TIME, bars="prices"
)
BOOTSTRAP_LOAD_SQL = f"""
WITH prices AS ({NORMALIZE_PRICES_SQL}),
     findings AS ({_BOOT_FINDINGS})
SELECT 'stock_price_rows' AS metric, count(*) AS value FROM prices
UNION ALL SELECT 'stock_info_rows', count(*) FROM ({NORMALIZE_INSTRUMENTS_SQL})
UNION ALL SELECT 'macro_rows', count(*) FROM ({_PANEL_ROWS}) HAVING count(*) > 0
UNION ALL SELECT 'dq_' || check_name, count(*) FROM findings GROUP BY check_name
"""

_ANALYSIS_RESULTS = {
    "yield_spread": YIELD_SPREAD_SQL,
    "annual_price_volume": ANNUAL_PRICE_VOLUME_SQL,
    "seasoned_industry_screen": SEASONED_INDUSTRY_SCREEN_SQL,
    "monthly_return_volatility": MONTHLY_RETURN_VOLATILITY_SQL,
    "annual_excess_return": ANNUAL_EXCESS_RETURN_SQL,
    "regime_analysis": REGIME_ANALYSIS_SQL,
    "regime_summary": REGIME_SUMMARY_SQL,
}
BOOTSTRAP_SQL = f"""
WITH prices AS ({NORMALIZE_PRICES_SQL})
SELECT 'stock_price_rows' AS metric, count(*) AS value FROM prices
UNION ALL SELECT 'stock_info_rows', count(*) FROM ({NORMALIZE_INSTRUMENTS_SQL})
UNION ALL SELECT 'macro_rows', count(*) FROM ({_PANEL_ROWS}) HAVING count(*) > 0
"""

ANALYSIS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS result, count(*) AS n FROM ({sql})" for name, sql in _ANALYSIS_RESULTS.items()
)
