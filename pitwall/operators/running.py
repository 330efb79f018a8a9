"""Running (cumulative) sums and minima in order within groups, without a window over a whole group.

``sum(x) OVER (PARTITION BY g ORDER BY o ROWS UNBOUNDED PRECEDING)`` sends every row of
a group to one task; a group that holds a large share of the data (one driver's
career, one season) becomes one long task. Here rows are range-partitioned by
(group, order), so a large group is split over several range partitions in order.
Each row's sum = the totals of its group in earlier range partitions (a prefix sum over
one total per range partition and group) + its running sum inside its own range
partition (a window per range partition and group).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize

_PID = "__range_part"


def cumulative_sums(df: DataFrame, values: dict[str, Column], order: Sequence[Column],
                    partition_by: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """Add one column per ``values`` entry: the sum over the group's rows up to this row.

    ``order`` must make rows of a group distinct for the result to be defined per row.
    With ``inclusive=False`` the current row is left out (rows strictly before it).
    """
    return _cumulative(df, values, order, partition_by, inclusive, F.sum,
                       lambda earlier, here: F.coalesce(earlier, F.lit(0)) + F.coalesce(here, F.lit(0)))


def cumulative_minima(df: DataFrame, values: dict[str, Column], order: Sequence[Column],
                      partition_by: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """Like :func:`cumulative_sums`, but with the lowest value so far; NULL where there is none."""
    return _cumulative(df, values, order, partition_by, inclusive, F.min, F.least)


def _cumulative(df: DataFrame, values: dict[str, Column], order: Sequence[Column], partition_by: Sequence[str],
                inclusive: bool, aggregate: Callable[[Column | str], Column],
                combine: Callable[[Column, Column], Column]) -> DataFrame:
    frame_end = 0 if inclusive else -1
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in partition_by]
    staged = df.withColumns({f"__v_{n}": v for n, v in values.items()})
    # The range partition id is written with the rows, so a recomputation cannot shift it.
    ranged = materialize(staged.repartitionByRange(parts, *keys, *order).withColumn(_PID, F.spark_partition_id()))
    totals = ranged.groupBy(_PID, *partition_by).agg(*[aggregate(f"__v_{n}").alias(f"__t_{n}") for n in values])
    earlier = Window.partitionBy(*partition_by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(c).alias(f"__k_{c}") for c in [_PID, *partition_by]],
                            *[aggregate(f"__t_{n}").over(earlier).alias(f"__o_{n}") for n in values])
    if not partition_by:
        offsets = F.broadcast(offsets)      # one row per range partition: bounded by the count
    cond = [ranged[c].eqNullSafe(offsets[f"__k_{c}"]) for c in [_PID, *partition_by]]
    local = Window.partitionBy(_PID, *partition_by).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, frame_end)
    out = ranged.join(offsets, cond).withColumns({
        n: combine(F.col(f"__o_{n}"), aggregate(f"__v_{n}").over(local)) for n in values})
    return out.drop(_PID, *[f"__k_{c}" for c in [_PID, *partition_by]],
                    *[f"__v_{n}" for n in values], *[f"__o_{n}" for n in values])
