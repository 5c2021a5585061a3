"""A folder of headered CSV files saved in different text encodings.

Each file's encoding is chosen from its lines' bytes: a UTF-8 byte-order mark, then
valid UTF-8 (both tested on the JVM), then a strict decode as GBK, GB18030 and
finally Latin-1, which accepts any bytes. Only the lines of files that are not UTF-8
reach the Python decoder. No character of these encodings holds the byte of a line
break, so lines can be judged apart and no file has to fit in memory. Files are then
read by Spark's CSV reader in groups of equal encoding and header, so within a group
columns bind by position safely, and the groups are unioned by column name.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.sources.csv_cache import CSV_OPTIONS

BOM_BYTES = 3
# Encodings tried in order for files that are not UTF-8.
FALLBACK_ENCODINGS = ("gbk", "gb18030", "latin-1")
# Spark's names for the encodings.
SPARK_CHARSETS = {
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
    "gbk": "GBK",
    "gb18030": "GB18030",
    "latin-1": "ISO-8859-1",
}


def _first_fitting(encodings: tuple[str, ...]):
    """A Pandas UDF: the place in ``encodings`` of the first that decodes a line.

    It is built inside a function and uses only the standard library, so it is
    shipped to the Python workers by value.
    """

    def fits(line: bytes) -> int:
        for place, encoding in enumerate(encodings):
            try:
                bytes(line).decode(encoding)
            except UnicodeDecodeError:
                continue
            return place
        return len(encodings)

    def fitting(lines: pd.Series) -> pd.Series:
        return lines.map(fits)

    return F.pandas_udf(fitting, "int")


def classify_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(path, encoding, header)`` of every file under ``folder`` matching ``glob``.

    ``header`` is the first line's bytes. Files without any line are left out.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("size"),
            F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("at"),
            F.is_valid_utf8("value").alias("utf8"),
            F.col("value").cast("binary").alias("line"),
        )
    )
    files = lines.groupBy("path").agg(
        F.bool_and("utf8").alias("utf8"),
        F.min_by("line", "at").alias("header"),
        (F.first("size") - F.sum(F.octet_length("line") + 1)).alias("unread"),
    )
    # The reader skips a byte-order mark, so its three bytes are in no line. A last line
    # without a line break counts one byte too many.
    has_bom = F.col("unread") >= BOM_BYTES - 1
    legacy = files.where(~has_bom & ~F.col("utf8")).select("path")
    # Each encoding reads all that those before it read, so the last one needed fits.
    needed = (
        lines.join(legacy, "path")
        .select("path", _first_fitting(FALLBACK_ENCODINGS)("line").alias("place"))
        .groupBy("path")
        .agg(F.max("place").alias("place"))
    )
    fallback = F.element_at(F.array(*map(F.lit, FALLBACK_ENCODINGS)), F.col("place") + 1)
    return files.join(needed, "path", "left").select(
        # The paths of file metadata are percent-encoded.
        F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))).alias("path"),
        F.when(has_bom, "utf-8-sig").when(F.col("utf8"), "utf-8").otherwise(fallback).alias("encoding"),
        "header",
    )


def read_csv_folder(
    spark: SparkSession, paths: Sequence[str], encoding: str, columns: Sequence[str]
) -> DataFrame:
    """Headered CSV files of one encoding and one header, as text columns by name.

    ``line`` orders the lines of a file, and files by their paths. A header without one
    of ``columns`` is an error.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("encoding", SPARK_CHARSETS[encoding])
        .csv(list(paths))
    )
    named = {c.lstrip("\ufeff"): c for c in df.columns}
    missing = [c for c in columns if c not in named]
    if missing:
        raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
    line = F.struct(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id().alias("number"),
    )
    return df.select(
        F.lit(encoding).alias("encoding"),
        line.alias("line"),
        *[F.col(f"`{named[c]}`").alias(c) for c in columns],
    )


def read_encoded_csvs(
    spark: SparkSession, folder: str, columns: Sequence[str], glob: str = "*.csv"
) -> DataFrame:
    """All CSV files under ``folder``, each read in its own encoding.

    Output: ``encoding``, ``line`` (see :func:`read_csv_folder`) and ``columns`` as
    text, bound by header name. Reading GBK needs ``spark.sql.legacy.javaCharsets``,
    which stays switched on for the session, since the result is read later.
    """
    groups = (
        classify_files(spark, folder, glob)
        .groupBy("encoding", "header")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .orderBy("encoding", "header")
        .collect()
    )
    if not groups:
        raise FileNotFoundError(f"no CSV files under {folder}")
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    parts = [read_csv_folder(spark, g["paths"], g["encoding"], columns) for g in groups]
    return functools.reduce(DataFrame.unionByName, parts)
