"""Where jobs keep their tables: a workspace folder of Parquet datasets.

A job never overwrites a dataset it is reading. Replacing a table writes a new
location; appending adds files to an existing one. The load log is appended to,
with ids that continue the existing sequence.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.schemas import UPDATE_LOG
from marketframe.sources.tables import read_or_empty


class Workspace:
    """A folder of Parquet tables written by one job run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Writes ``df`` as table ``name`` and returns the table as written."""
        df.write.mode(mode).parquet(self.path(name))
        # With the schema at hand, no file has to be opened for it.
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_part(self, name: str, key: str, value: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` as partition ``key=value`` of table ``name``, replacing only
        that partition, and returns the partition's rows. Writing the same part
        again (a replay) leaves the table as one write would."""
        path = f"{self.path(name)}/{key}={value}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return False
        return True

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` bound to ``schema``; no rows if it was never written."""
        return read_or_empty(self.spark, self.path(name), schema)


def write_all(
    ws: Workspace, tables: dict[str, DataFrame | Callable[[], DataFrame]], mode: str = "overwrite", threads: int = 4
) -> dict[str, DataFrame]:
    """Writes independent tables as concurrent Spark jobs and returns them as written.

    Each write is its own job, submitted from its own driver thread, so small
    jobs that do not fill the executors overlap instead of queueing. A table given as a
    function is put together in its thread, while the others are already being written.
    """

    def write(name: str, table: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        return ws.write(name, table() if callable(table) else table, mode)

    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(threads, len(tables))) as pool:
        futures = {name: pool.submit(write, name, table) for name, table in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def write_clustered(ws: Workspace, name: str, df: DataFrame, key: str, order: str, buckets: int) -> DataFrame:
    """Writes ``df`` in ``buckets`` by ``key``, each sorted by ``key`` and ``order``.

    Windows, joins and aggregates by ``key`` over the returned table need no shuffle. The
    session's catalogue keeps the layout under a name of its own. Choose ``buckets`` so that
    a bucket fits a task; a key's rows all share one.
    """
    table = f"{name}_{uuid.uuid4().hex}"
    # One file per bucket: each task holds whole buckets.
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key, order).option("path", ws.path(name)).saveAsTable(table)
    return ws.spark.table(table)


def load_entries(spark: SparkSession, loads: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """``(table_name, inserted_rows, note, ord)`` for loads given as
    ``(table_name, rows_loaded, note)``; each count is a lazy global aggregate."""
    parts = [
        rows.select(
            F.lit(table).alias("table_name"),
            F.expr("count(1) AS inserted_rows"),
            F.lit(note).alias("note"),
            F.expr(f"{i + 1}L AS ord"),
        )
        for i, (table, rows, note) in enumerate(loads)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def append_load_log(
    ws: Workspace, existing: DataFrame, entries: DataFrame, run_time: _dt.datetime
) -> DataFrame:
    """Appends one audit row per entry to the workspace's ``update_log`` table.

    The table starts as a copy of ``existing``. ``entries`` has ``table_name,
    inserted_rows, note`` and ``ord`` (1, 2, ...); new ids are the largest id so
    far plus ``ord``, so a load of zero rows still gets its row. Returns the
    whole log.
    """
    if not ws.exists("update_log"):
        ws.write("update_log", existing.select(*UPDATE_LOG.fieldNames()))
    current = ws.read("update_log", UPDATE_LOG)
    top = current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    rows = entries.select(
        (top + F.col("ord")).alias("id"),
        F.lit(run_time).alias("run_time"),
        "table_name",
        F.col("inserted_rows").cast("bigint").alias("inserted_rows"),
        "note",
    )
    return ws.write("update_log", rows, mode="append")


def declare_tables(
    ws: Workspace, tables: dict[str, tuple[T.StructType, DataFrame | None]]
) -> dict[str, DataFrame]:
    """Declares each table if absent and scans it with its schema.

    ``tables`` maps a name to its schema and the rows to start it with (``None``
    for an empty table). A table that already exists is left as it is. Each
    table is registered as a temporary view under its name, and the scans are
    returned by name.
    """
    scans = {}
    for name, (schema, seed) in tables.items():
        if not ws.exists(name):
            rows = seed.select(*schema.fieldNames()) if seed is not None else None
            ws.write(name, rows if rows is not None else ws.spark.createDataFrame([], schema))
        scan = ws.spark.read.schema(schema).parquet(ws.path(name))
        scan.createOrReplaceTempView(name)
        scans[name] = scan
    return scans
