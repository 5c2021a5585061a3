"""The market cache: headered CSV files of an earlier download, each in its own encoding."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketframe.sources.csv_cache import write_csv
from marketframe.sources.encodings import read_encoded_csvs

# File names of the market cache: index bars, share bars, instrument records and
# the download log.
MARKET_CACHE_FILES = {
    "index_bars": "hs300_index_daily.csv",
    "share_bars": "stocks_daily_all.csv",
    "instruments": "stock_basic_info.csv",
    "download_log": "download_log.csv",
}
MARKET_CACHE_COLUMNS = {
    "index_bars": ("date", "code", "open", "high", "low", "close", "volume"),
    "share_bars": ("date", "code", "open", "high", "low", "close", "volume"),
    "instruments": ("code", "code_name", "ipoDate", "industry", "latest_total_market_value"),
    "download_log": ("code", "status", "attempts", "rows", "message"),
}


def write_market_cache(frames: dict[str, DataFrame], folder: str) -> None:
    """Writes the market cache frames under their file names in ``folder``.

    The files do not depend on each other, so their jobs run at the same time.
    """

    def write(name: str) -> None:
        write_csv(frames[name].select(*MARKET_CACHE_COLUMNS[name]), f"{folder}/{MARKET_CACHE_FILES[name]}")

    with ThreadPoolExecutor(len(frames)) as pool:
        list(pool.map(write, frames))


def read_market_cache(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four market cache files as text columns selected by header name.

    ``line`` orders each file's lines. A file without one of its columns is an error.
    """

    def read(name: str) -> DataFrame:
        path = f"{folder}/{MARKET_CACHE_FILES[name]}"
        return read_encoded_csvs(spark, path, MARKET_CACHE_COLUMNS[name]).drop("encoding")

    with ThreadPoolExecutor(len(MARKET_CACHE_FILES)) as pool:
        return dict(zip(MARKET_CACHE_FILES, pool.map(read, MARKET_CACHE_FILES), strict=True))
