"""Default parameters of the jobs.

Every operator takes these as arguments; the defaults describe the tracked
universe that the catalogue of jobs in :mod:`marketframe.plans.catalog` runs on.
"""

from __future__ import annotations

import datetime as _dt

# Code of the benchmark index; its trading days are the market calendar.
BENCHMARK = "sh.009999"

# Fixed clock of the catalogue jobs, so that results are reproducible.
AS_OF = _dt.date(2026, 1, 1)
RUN_TIME = _dt.datetime(2026, 1, 1, 0, 0, 0, tzinfo=_dt.timezone.utc)

# The six core macro series, in panel column order: 10-year and 2-year Treasury
# yields, the federal funds rate, CPI, the unemployment rate and the CNY/USD rate.
CORE_SERIES = ("DGS10", "DGS2", "FEDFUNDS", "CPIAUCSL", "UNRATE", "DEXCHUS")

# Legs of the 10-year minus 2-year yield spread.
SPREAD_LONG_LEG = "DGS10"
SPREAD_SHORT_LEG = "DGS2"

# Policy rate and exchange rate compared by the regime analysis.
POLICY_RATE = "FEDFUNDS"
EXCHANGE_RATE = "DEXCHUS"

# First date requested for a series that has never been stored.
DEFAULT_RESUME_DATE = _dt.date(2000, 1, 1)

# A month-end gap is filled from at most this many preceding rows.
FILL_LIMIT = 2

# Industry phrase of the seasoned-industry screen ("monetary and financial
# services") and the minimum listing age in 365-day years.
FINANCE_PHRASE = "货币金融服务"
SEASONED_YEARS = 10

# A daily move above this absolute return is flagged as a price anomaly.
ANOMALY_THRESHOLD = 0.2

# Inclusive date range of the sample slice.
SLICE_START = _dt.date(2020, 1, 1)
SLICE_END = _dt.date(2020, 12, 31)
# Months by which a macro series may lead the market in the lead-lag study.
LONGEST_LAG = 18
# Buckets of the clustered price table.
PRICE_BUCKETS = 16
