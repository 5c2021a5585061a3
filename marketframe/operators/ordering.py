"""Ordered delivery of results.

:func:`number_sorted` numbers a globally sorted result without a single-partition
window: the rows are range-partitioned and sorted within partitions, each row's
position inside its partition comes from ``monotonically_increasing_id`` (whose
low bits count rows per partition), and a per-partition count, whose size is the
number of partitions, supplies the offsets. The session needs a checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import shared_folder

_ROW_BITS = 33


def number_sorted(df: DataFrame, keys: Sequence[str], position: str = "position") -> DataFrame:
    """``df`` sorted ascending by ``keys`` with ``position`` counting from 1.

    Strings compare by their UTF-8 bytes. The delivered rows are in position
    order: partitions follow the key ranges and each is sorted.
    """
    keys = list(keys)
    shared_folder(df.sparkSession)
    sorted_parts = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The partition and row tags are materialised once (a reliable checkpoint in
    # the shared folder), so the counts and the rows always agree, even when a
    # stage is recomputed or adaptive execution coalesces partitions.
    tagged = (
        sorted_parts.withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .select(
            (F.col("_offset") + local_index + 1).alias(position),
            *[F.col(c) for c in df.columns],
        )
        .sortWithinPartitions(position)
    )


def head_and_tail(df: DataFrame, order: str, n: int) -> DataFrame:
    """The ``n`` rows with the smallest and the ``n`` with the largest ``order``,
    tagged ``part`` = ``'head'`` or ``'tail'`` (a row can be in both)."""
    head = df.orderBy(F.col(order).asc()).limit(n).select(F.lit("head").alias("part"), *df.columns)
    tail = df.orderBy(F.col(order).desc()).limit(n).select(F.lit("tail").alias("part"), *df.columns)
    return head.unionByName(tail)


# Reference SQL (DuckDB): a numbered, ordered result and a head-and-tail view.


def number_sorted_sql(source_sql: str, keys: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY {keys}) AS position, * FROM ({source_sql}) ORDER BY position
"""


def head_and_tail_sql(source_sql: str, order: str, n: int) -> str:
    return f"""
WITH s AS ({source_sql})
SELECT * FROM (SELECT 'head' AS part, * FROM s ORDER BY {order} LIMIT {n})
UNION ALL
SELECT * FROM (SELECT 'tail' AS part, * FROM s ORDER BY {order} DESC LIMIT {n})
"""
