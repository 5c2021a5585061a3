"""Stored tables that successive loads keep current in one workspace.

Every load writes partitions of its own, ``<table>/load=<n>``, and its load-log rows
last. A load counts once its log rows are written: until then its partitions are not
read, and running it again after a failure replaces them. Load 0 holds the tables as
they were before the first load. Loads that are written together have their log rows in
the last one's partition, in one file, so they count together.

Prices and the log grow by each load's rows. Instruments and macro values are written
anew by the loads that change them, and the latest version counts.

Many small loads leave many small files, so a table that grows can be merged: its rows up
to a load are written once more, sorted and in few files, to ``<table>_merged/upto=<n>``,
and a row in ``<table>_merges`` completes the merge. From then on reads take the merged
rows and the loads after them. The loads' own files stay for reads that began before.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.plans.store import Workspace, write_all
from marketframe.schemas import UPDATE_LOG
from marketframe.sources.tables import read_or_empty

LOAD = "load"
LOG = "update_log"
MERGES = T.StructType([T.StructField("upto", T.IntegerType())])


class LoadedTables:
    """The tables of a workspace as of its last complete load.

    ``seeds`` are the tables to begin with; they are read only when the workspace has
    none of its own yet.
    """

    def __init__(self, ws: Workspace, seeds: dict[str, DataFrame]):
        self.ws = ws
        last = None
        if ws.exists(LOG):
            last = ws.spark.read.parquet(ws.path(LOG)).agg(F.max(LOAD)).first()[0]
        if last is None:
            write_all(ws, {f"{n}/{LOAD}=0": df for n, df in seeds.items() if n != LOG})
            ws.write(f"{LOG}/{LOAD}=0", seeds[LOG].select(*UPDATE_LOG.fieldNames()))
        self.last = last or 0

    def part(self, name: str) -> str:
        """Where the load under way writes its rows of table ``name``."""
        return f"{name}/{LOAD}={self.last + 1}"

    def write_parts(self, name: str, rows: DataFrame, ord: str) -> DataFrame:
        """Writes the next loads of table ``name`` together: ``ord`` (1, 2, ...) tells a row's load.

        Returns the number of rows ``n`` of each ``ord`` that has any.
        """
        path = self.ws.path(name)
        # Loads that broke off may have left rows under the same numbers.
        left = self.ws.spark.read.parquet(path).where(F.col(LOAD) > self.last).select(LOAD).distinct().collect()
        write_all(self.ws, {f"{name}/{LOAD}={r[LOAD]}": rows.drop(ord).limit(0) for r in left})
        dealt = rows.withColumn(LOAD, (F.col(ord) + self.last).cast("int")).drop(ord).repartition(LOAD)
        dealt.write.mode("append").partitionBy(LOAD).parquet(path)
        written = self.ws.spark.read.parquet(path).where(F.col(LOAD) > self.last)
        return written.groupBy((F.col(LOAD) - self.last).cast("bigint").alias(ord)).agg(F.count(F.lit(1)).alias("n"))

    def merged_loads(self, name: str) -> int:
        """The last load that merged rows of table ``name`` hold, -1 without any."""
        merges = self.ws.read(f"{name}_merges", MERGES)
        return merges.agg(F.coalesce(F.max("upto"), F.lit(-1))).first()[0]

    def grown(self, name: str) -> DataFrame:
        """The rows all complete loads added, with the number of their ``load``."""
        merged = self.merged_loads(name)
        path = self.ws.path(name)
        later = f"{{{','.join(str(n) for n in range(merged + 1, self.last + 1))}}}"
        read = self.ws.spark.read
        if merged < 0:
            return read.option("basePath", path).parquet(f"{path}/{LOAD}={later}")
        rows = read.parquet(f"{path}_merged/upto={merged}")
        schema = rows.schema
        return rows.unionByName(read_or_empty(self.ws.spark, f"{path}/{LOAD}={later}", schema, path))

    def merge(self, name: str, keys: Sequence[str]) -> None:
        """Writes all rows of table ``name`` into few files, sorted by ``keys``.

        A merge that broke off is not read and is done again by the next one.
        """
        if self.merged_loads(name) == self.last:
            return
        # Without a number of partitions, adaptive execution sizes them by their bytes.
        rows = self.grown(name).repartitionByRange(*keys).sortWithinPartitions(*keys)
        self.ws.write(f"{name}_merged/upto={self.last}", rows)
        done = self.ws.spark.range(1).select(F.lit(self.last).cast("int").alias("upto"))
        self.ws.write(f"{name}_merges/load={self.last}", done)

    def latest(self, name: str) -> DataFrame:
        """The version that the last load to change table ``name`` wrote."""
        written = (f"{name}/{LOAD}={n}" for n in range(self.last, -1, -1))
        version = next(part for part in written if self.ws.exists(part))
        return self.ws.spark.read.parquet(self.ws.path(version))

    def commit(self, entries: DataFrame, run_time: _dt.datetime, n_loads: int = 1) -> None:
        """Writes the log rows of the next ``n_loads`` loads, which completes them.

        ``entries`` has ``table_name, inserted_rows, note`` and ``ord`` (1, 2, ...); ids
        continue the log's.
        """
        top = self.grown(LOG).agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0]
        rows = entries.select(
            (F.lit(top) + F.col("ord")).cast("bigint").alias("id"),
            F.lit(run_time).alias("run_time"),
            "table_name",
            F.col("inserted_rows").cast("bigint").alias("inserted_rows"),
            "note",
        )
        self.ws.write(f"{LOG}/{LOAD}={self.last + n_loads}", rows.coalesce(1))
        self.last += n_loads
