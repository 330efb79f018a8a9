"""Intermediate tables of the operators on training data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import new_run_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: later steps read it and repeat no work."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
