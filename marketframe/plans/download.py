"""The download step: the vendor's landed answers become the market cache files from which
the first load can start."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.fetchlog import BARS_REQUEST, download_outcomes, fresh_runs
from marketframe.operators.ordering import number_sorted
from marketframe.sources.market_cache import MARKET_CACHE_COLUMNS, read_market_cache, write_market_cache
from marketframe.sources.resultsets import looked_up_instruments, resultset_rows


def download_market(resultsets: DataFrame, attempts: DataFrame, benchmark: str, folder: str) -> None:
    """Writes the four market cache files to ``folder``, in place of earlier ones.

    Index and share bars are the rows of the answers that count, in the order of runs and
    answers, repeats and the vendor's text included. A run whose benchmark request never
    succeeded has failed, and its bars are left out. The instrument file holds a line per
    looked-up code, the log one per share and run.
    """
    fresh = fresh_runs(resultsets, benchmark).select("run_id")
    bars = resultset_rows(resultsets).where(F.col("counts") & (F.col("request") == BARS_REQUEST))
    bars = bars.join(fresh, "run_id", "left_semi")
    is_index = F.col("asked_code") == benchmark
    in_order = ["run_id", "result_id", "pos"]
    write_market_cache(
        {
            "index_bars": bars.where(is_index).orderBy(in_order),
            "share_bars": bars.where(~is_index).orderBy(in_order),
            "instruments": looked_up_instruments(resultsets).orderBy("code"),
            "download_log": download_outcomes(attempts, benchmark).orderBy("run_id", "code"),
        },
        folder,
    )


def cached_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the market cache files: the file's name as ``file``, the record's
    0-based ``pos`` in it, and every column that any of the files has."""
    files = read_market_cache(spark, folder)
    files["instrument_info"] = files.pop("instruments")
    lines = [frame.withColumn("file", F.lit(name)) for name, frame in files.items()]
    together = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), lines)
    columns = dict.fromkeys(c for names in MARKET_CACHE_COLUMNS.values() for c in names)
    numbered = number_sorted(together, ["file", "line"])
    first = numbered.groupBy("file").agg(F.min("position").alias("first"))
    together = numbered.join(F.broadcast(first), "file").withColumn("pos", F.col("position") - F.col("first"))
    # The vendor gives unknown values as empty text.
    return together.select("file", "pos", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])
