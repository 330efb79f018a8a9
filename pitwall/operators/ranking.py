"""Ranking with ties (``rank()`` semantics) that does not funnel a group into one task.

``rank()`` over ``Window.partitionBy(season)`` sends every row of a season to one task,
and a global ``rank()`` sends every row of the table to one task. Here rows are first
collapsed to their distinct *score levels* with counts (a map-side partial aggregate),
ranks are computed on that much smaller table (rank = 1 + rows on strictly better
levels) with a range-partitioned prefix count, and the rank is joined back on the
level. Equal scores share a rank and the next rank leaves a gap, exactly as ``rank()``
does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize
from pitwall.operators.running import cumulative_sums

_N = "__level_rows"


OrderItem = tuple  # (column, descending) or (column, descending, nulls_last)


def _sort(item: OrderItem):
    col, desc = F.col(item[0]), item[1]
    nulls_last = item[2] if len(item) > 2 else desc        # Spark's default null order
    if desc:
        return col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
    return col.asc_nulls_last() if nulls_last else col.asc_nulls_first()


def rank_by(df: DataFrame, order: Sequence[OrderItem], partition_by: Sequence[str] = (),
            name: str = "rank") -> DataFrame:
    """Add ``name``: 1 + number of rows in the same partition that sort strictly before.

    ``order`` lists ``(column, descending)`` pairs, optionally with a third element
    ``nulls_last``; by default NULLs sort last when descending and first when
    ascending, as in Spark SQL.
    """
    df = materialize(df)                    # read twice: for the levels and for the join back
    level_cols = [*partition_by, *(item[0] for item in order)]
    levels = df.groupBy(*level_cols).agg(F.count(F.lit(1)).alias(_N))
    ranked = _level_ranks(materialize(levels), [_sort(item) for item in order], list(partition_by), name)
    ranked = ranked.select(*[F.col(c).alias(f"__lvl_{c}") for c in level_cols], name)
    cond = [df[c].eqNullSafe(ranked[f"__lvl_{c}"]) for c in level_cols]
    return df.join(ranked, cond, "inner").drop(*[f"__lvl_{c}" for c in level_cols])


def _level_ranks(levels: DataFrame, sort: list, partition_by: list[str], name: str) -> DataFrame:
    """Rank of every level within its partition: 1 + rows on strictly earlier levels,
    counted with a running sum (distributed when a partition has many levels)."""
    before = cumulative_sums(levels, {"__before": F.col(_N)}, sort, partition_by, inclusive=False)
    return before.withColumn(name, (F.col("__before") + 1).cast("int")).drop("__before")


def rank_within(df: DataFrame, order: Sequence[tuple[str, bool]], partition_by: Sequence[str],
                name: str = "rank") -> DataFrame:
    """``rank()`` within groups that are bounded whatever the data size (e.g. one race).

    A plain window is right here: each group is small, the key has many values, and a
    filter on the rank lets Spark keep only the top rows of each group before the
    shuffle (window group limit).
    """
    sort = [F.col(c).desc() if d else F.col(c).asc() for c, d in order]
    return df.withColumn(name, F.rank().over(Window.partitionBy(*partition_by).orderBy(*sort)))


def top_k_with_ties(df: DataFrame, order: Sequence[tuple[str, bool]], k: int,
                    partition_by: Sequence[str] = (), name: str = "rank",
                    bounded_groups: bool = False) -> DataFrame:
    """Rows whose rank is at most ``k``; ties at the boundary are all kept.

    ``bounded_groups`` says each partition group is small (a race's stops or laps), so a
    window rank with a pre-shuffle group limit is used; otherwise ranks come from the
    score-level histogram of :func:`rank_by`.
    """
    if bounded_groups and partition_by:
        return rank_within(df, order, partition_by, name).where(F.col(name) <= k)
    return rank_by(df, order, partition_by, name).where(F.col(name) <= k)
