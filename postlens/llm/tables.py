"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below the session's shared folder and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
