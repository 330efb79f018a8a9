"""Link embeddings of nearly the same direction, and group what is linked.

Random hyperplanes give each vector a signature of signs in several tables; similar vectors
share one in some table almost surely. Only vectors that share a signature are compared, by
their exact cosine. A large bucket is dealt into chunks that are compared two at a time, so
no task holds all of it, and a group returns counts and one edge per vector, never its
pairs. Equal vectors are compared once for all.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.vectors import chunk, matrix, usable_vectors
from pitwall.operators.reuse import materialize


def tables_needed(vectors: int, threshold: float, missed: float, bucket: int) -> tuple[int, int]:
    """Signs per signature and number of tables.

    With so many signs, unrelated vectors share buckets of about ``bucket``; with so many
    tables, a pair just at ``threshold`` shares none with probability ``missed``.
    """
    signs = max(4, ceil(log2(max(vectors, 1) / bucket)))
    return signs, ceil(log(missed) / log(1 - (1 - acos(threshold) / pi) ** signs))


def _groups(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component, for a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the rows of one pair of chunks that no earlier table has counted."""
    rows = rows.sort_values("id", ignore_index=True)
    vectors, signatures = matrix(rows["vector"]), np.stack(rows["signatures"].to_list())
    table, side = rows["t"].iat[0], rows["chunk"].to_numpy()
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    linked = vectors @ vectors.T / np.outer(lengths, lengths) >= threshold
    if rows["i"].iat[0] != rows["j"].iat[0]:
        linked &= side[:, None] != side
    for earlier in range(table):
        linked &= signatures[:, earlier, None] != signatures[:, earlier]
    np.fill_diagonal(linked, False)
    ids = rows["id"].to_numpy()
    out = pd.DataFrame({"id": ids, "links": linked @ rows["copies"].to_numpy(), "least": ids[_groups(linked)]})
    return out[out["links"] > 0]


def link_vectors(vectors: DataFrame, threshold: float = 0.95, missed: float = 1e-4, bucket: int = 256,
                 chunk_rows: int = 1024, seed: int = 0) -> DataFrame:
    """Every row of ``vectors`` (id, vector) with n_links and component_id.

    n_links counts the other vectors whose cosine with it is at least ``threshold``;
    component_id is the smallest id reachable over links. Vectors of zeros have no links.
    """
    vectors = materialize(vectors)
    classes = materialize(vectors.where(F.exists("vector", lambda x: x != 0)).groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))
    signs, tables = tables_needed(classes.count(), threshold, missed, bucket)

    @F.arrow_udf("array<long>")
    def sign(values: pa.Array) -> pa.Array:
        rows = matrix(pd.Series(values.to_numpy(zero_copy_only=False)))
        planes = np.random.default_rng(seed).standard_normal((tables * signs, 1))
        planes = np.concatenate([np.random.default_rng([seed, d]).standard_normal((1, tables * signs))
                                 for d in range(rows.shape[1])] or [planes.T[:0]])
        bits = (rows @ planes > 0).reshape(len(rows), tables, signs)
        return pa.array(list(bits @ (1 << np.arange(signs))), pa.list_(pa.int64()))

    signed = materialize(classes.withColumn("signatures", sign("vector")))
    placed = signed.select("*", F.posexplode("signatures").alias("t", "signature"))
    sizes = placed.groupBy("t", "signature").agg(F.count("*").alias("size")).where("size > 1")
    chunks = F.ceil(F.col("size") / chunk_rows).cast("int")
    dealt = (placed.join(sizes, ["t", "signature"])
             .withColumn("chunk", chunk(F.col("id"), chunks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
             .withColumn("i", F.least("chunk", "other")).withColumn("j", F.greatest("chunk", "other")))
    found = materialize(dealt.select("id", "vector", "copies", "signatures", "t", "signature", "chunk", "i", "j")
                        .groupBy("t", "signature", "i", "j")
                        .applyInPandas(lambda rows: _compare(rows, threshold), "id long, links long, least long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (classes.join(links, "id", "left").join(groups, "id", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    return vectors.join(by_class, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings; the first of each component is kept."""
    table = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    linked = link_vectors(usable_vectors(table, "vec_id", "embedding"))
    return (table.select("vec_id").distinct().join(linked, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"),
                    (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept")))
