"""Connected components of a graph that may have more nodes than one machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b) with the smallest node it can reach: id, component.

    Alternates two steps until nothing changes, in about as many rounds as the logarithm of
    the longest path: each node hangs its larger neighbours, then its smaller ones, on the
    smallest neighbour. Only minima are gathered per node, so a node may have any number of
    neighbours. Edges from a node to itself are left out, nodes without others don't appear.
    """
    edges = edges.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        edges = materialize(smaller.select("e.a", F.col("e.least").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
