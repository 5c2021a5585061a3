"""Headered CSV caches: the price table and the wide macro panel.

CSV is the landing and fallback format of the pipeline. Values are written as
Spark renders them (doubles round-trip exactly), dates as ``yyyy-MM-dd`` and
NULLs as empty fields. Text keeps its spaces and line breaks; empty text is written
as a pair of quotes, which tells it from NULL, and a quote inside a text is doubled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.coerce import parse_date, parse_number
from marketframe.operators.timeseries import unpivot_long
from marketframe.schemas import MACRO_DATA

CSV_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Stands for a quoted empty field while a file is read; no character has this code.
_EMPTY = "\uffff"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes ``df`` as headered CSV files under ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headered CSV files written by :func:`write_csv` with ``schema``, exactly.

    A text may hold line breaks, so each file is read by one task. The header must name the schema's columns in order (checked by Spark), so a
    file whose columns were reordered fails instead of binding by position.
    """
    written = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    return written.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def read_macro_cache(spark: SparkSession, path: str) -> DataFrame:
    """A cached wide macro CSV as long ``(date, series_id, value)`` rows.

    The file holds a ``date`` column plus one column per series; each non-empty
    cell becomes a row. A file without a ``date`` column is an error; an absent
    file gives no rows.
    """
    try:
        wide = spark.read.options(**CSV_OPTIONS).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], MACRO_DATA)
        raise
    if "date" not in wide.columns:
        raise ValueError(f"macro cache {path} has no date column")
    names = wide.columns
    places = [f"_{i}" for i in range(len(names))]
    typed = wide.toDF(*places).select(
        *[parse_date(p) if n == "date" else parse_number(p) for p, n in zip(places, names, strict=True)]
    ).toDF(*names)
    return unpivot_long(typed, "date")
