"""Intermediate tables of a job, kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.session import new_workspace


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    What several later steps read is computed once, and a lost executor costs only
    a read of the written files.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
