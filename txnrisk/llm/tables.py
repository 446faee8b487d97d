"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnrisk.workspace import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a new table in the shared checkpoint folder and read back.

    What follows starts from the table: it is computed once, later steps see the same rows
    even if executors are lost, and the plan stays short.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
