"""Shortest paths over links that may be more than one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize


def shortest_paths(links: DataFrame, start: int) -> DataFrame:
    """Every node that ``links`` (a, b; both directions present) lead to from ``start``: id, distance, previous.

    ``previous`` is the smallest neighbour one link nearer to the start. Each round follows the links
    of the nodes found last, once, so all rounds together read no link twice but in search of them.
    """
    links = materialize(links.select("a", "b").distinct())
    found = links.sparkSession.createDataFrame([(start, 0, None)], "id long, distance int, previous long")
    newest, distance = found, 0
    while not newest.isEmpty():
        distance += 1
        nearer = newest.select(F.col("id").alias("a"))
        newest = materialize(links.join(nearer, "a").groupBy(F.col("b").alias("id")).agg(F.min("a").alias("previous"))
                             .join(found.select("id"), "id", "left_anti")
                             .select("id", F.lit(distance).alias("distance"), "previous"))
        found = materialize(found.unionByName(newest))
    return found
