"""marketframe: market and macroeconomic time series as Spark DataFrame jobs.

The package turns landed vendor feeds (daily bars, instrument records, request
logs and macro-series payloads) into typed tables, keeps them current with keyed
upserts and incremental or streaming refreshes, checks their quality and runs the
analytics on top: yield spreads, annual and monthly returns, volatility,
benchmark-relative returns and interest-rate regime statistics.

Layout:

- ``functions``: column expressions (parsing, labels, period keys).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``sources``: landed and stored tables, CSV caches, JSON payloads, result sets.
- ``plans``: composite jobs that read and write tables.
- ``streaming``: the refresh as a Structured Streaming query.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
