"""Reading and writing of the landed and stored tables.

Tables are Parquet datasets in a folder, one dataset per table name
(``<folder>/<name>.parquet``). Jobs never overwrite a dataset they also read;
every job writes into its own workspace folder under the shared folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The landed feeds and the stored tables of earlier loads.
LANDED_TABLES = (
    "bar_feed",
    "instrument_feed",
    "fetch_attempts",
    "macro_payloads",
    "watchlist",
)
STORED_TABLES = ("price_store", "instrument_store", "macro_store", "load_log")
PROJECT_TABLES = (
    "bar_feed",
    "price_store",
    "instrument_feed",
    "instrument_store",
    "watchlist",
    "fetch_attempts",
    "macro_payloads",
    "macro_store",
    "load_log",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, base: str | None = None) -> DataFrame:
    """The Parquet dataset at ``path`` bound to ``schema``, or no rows if absent.

    ``base`` is the folder under which ``path`` names partitions.
    """
    try:
        return spark.read.schema(schema).option("basePath", base or path).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            # The limit lets Spark drop all that is computed from no rows before it runs.
            return spark.createDataFrame([], schema).limit(0)
        raise


def count_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per named frame: ``table_name`` and its row count ``n``.

    Each count is a global aggregate, so an empty frame gives 0, and Parquet
    scans answer it from file metadata.
    """
    parts = [
        df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n"
        )
        for name, df in frames.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def table_counts(spark: SparkSession, folder: str, names=PROJECT_TABLES) -> DataFrame:
    """Row counts of the landed and stored tables in ``folder``, repeats included."""
    return count_rows({name: read_table(spark, folder, name) for name in names})


# Reference SQL (DuckDB) of :func:`table_counts`, over the tables registered as
# views under their names.
TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in PROJECT_TABLES
)
