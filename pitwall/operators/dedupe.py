"""Keyed de-duplication: pick one survivor row per key.

All helpers are a hash shuffle on the key followed by a sort within partitions, so no
key group is ever collected whole into memory, and Spark's group-limit optimisation
drops losing rows before the shuffle where it can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__survivor_rank"


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the first row in ``order`` (ties broken arbitrarily)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "file_date",
                   tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep, for each key, the row of the latest ``version`` (the newest delivery wins)."""
    return first_per_key(df, keys, [F.col(version).desc(), *tie_break])


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys held by more than one row, with their row counts (map-side partial counts)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, as a DataFrame (never collected to the driver)."""
    return df.select(column).distinct()
