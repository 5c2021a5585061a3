"""Token counts of the documents in flat token files that have no index.

A flat file holds token ids of a fixed width end to end, each document closed by an
end-of-document id; a document may run on into the next file. Every file is searched for
that id with numpy, which gives the documents that end in it and the tokens that
follow the last end. A prefix scan over these summaries, one short row per file,
tells which document a file begins with and how much of it came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketframe.llm.tables import keep

# Tokens searched at a time.
_SPAN = 1 << 22


def find_ends(tokens: np.ndarray, end_id: int) -> np.ndarray:
    """The positions right after each ``end_id``, found span by span."""
    found = [
        np.flatnonzero(tokens[i : i + _SPAN] == end_id) + i + 1 for i in range(0, len(tokens), _SPAN)
    ]
    return np.concatenate(found) if found else np.empty(0, np.int64)


def count_tokens(spark: SparkSession, path: str, end_id: int, width: str = "<u2") -> DataFrame:
    """``file, document, start, tokens``: one row per document of the files in ``path``.

    ``width`` is the numpy type of an id. Files follow each other by name. ``document``
    numbers the documents from 0 through all files, ``start`` is the first token's
    position in this order, and ``tokens`` counts the end id too. ``file`` is the one
    the document ends in. What follows the last end of all is a document with a null
    ``file``. Files without an end, and empty ones, only pass on what they hold. Bytes at
    the end of a file that make no whole id are passed over.

    A file is held by one task at a time, so files should be of a moderate size.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                data = content.as_buffer()
                tokens = np.frombuffer(data, width, count=len(data) // np.dtype(width).itemsize)
                ends = find_ends(tokens, end_id).astype(np.int64)
                columns = [
                    pa.array([name.as_py()]),
                    pa.array([len(tokens)], pa.int64()),
                    pa.array([ends], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["file", "size", "ends"])

    searched = keep(files.mapInArrow(search, "file string, size long, ends array<long>"), "document-ends")
    # The scan: a row of three numbers per file.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    summaries = (
        searched.select("file", "size", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
        .withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .withColumn("document", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("since", F.coalesce(F.max(F.col("at") + F.col("last")).over(before), F.lit(0)))
    )
    scanned = searched.where(F.size("ends") > 0).join(summaries, "file").select(
        "file", "at", "document", "since", searched["ends"]
    )
    # Each document starts where the one before it ends; a file's first, maybe earlier.
    starts = F.concat(
        F.array(F.col("since") - F.col("at")), F.slice("ends", F.lit(1), F.size("ends") - 1)
    )
    documents = scanned.select(
        "file", "at", "document", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends")))
    ).select(
        "file",
        (F.col("document") + F.col("pos")).alias("document"),
        (F.col("at") + F.col("col.start")).alias("start"),
        (F.col("col.ends") - F.col("col.start")).alias("tokens"),
    )
    open_end = summaries.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("document"),
        F.coalesce(F.max(F.col("at") + F.col("last")), F.lit(0)).alias("start"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("total"),
    ).where("total > start")
    return documents.union(
        open_end.select(F.lit(None).cast("string"), "document", "start", F.col("total") - F.col("start"))
    )
