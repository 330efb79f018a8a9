"""Exact nearest vectors by inner product, with branch and bound over the dimensions.

Queries and candidates are dealt into chunks, and each pair of chunks is one group of
bounded size. In a group the candidates lie column by column. Scores grow by a block of
dimensions at a time; what the dimensions to come can still add is at most the product of
the two remaining lengths. Candidates that can't reach the k-th best any more are dropped and the
others moved together before the next block is read.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.vectors import chunk, matrix, usable_vectors

_EXACT = 2.0 ** 53                  # up to here doubles hold every integer


def _best(query: np.ndarray, own: int, ids: np.ndarray, columns: np.ndarray, rest: np.ndarray,
          start: np.ndarray, k: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the k best candidates. ``rest``: their lengths from each block on."""
    alive, scores = np.flatnonzero(ids != own), start
    scores = scores[alive]
    for step in range(1, len(rest)):
        reach = np.sqrt(query[step * block:] @ query[step * block:]) * rest[step][alive] * (1 + 1e-9) + 1e-6
        if len(alive) > k:
            sure = np.partition(scores - reach, len(alive) - k)[len(alive) - k]    # k of them get there
            keep = scores + reach >= sure
            alive, scores = alive[keep], scores[keep]
        if step * block < len(query):
            part = slice(step * block, (step + 1) * block)
            scores = scores + query[part] @ columns[part][:, alive]
    order = np.lexsort((ids[alive], -scores))[:k]
    return alive[order], scores[order]


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, block: int) -> pd.DataFrame:
    asked, rows = matrix(queries["vector"]), matrix(candidates["vector"])
    width = max(asked.shape[1], rows.shape[1])
    asked, rows = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (asked, rows))
    lengths = np.sqrt((asked ** 2).sum(1).max(initial=0)) * np.sqrt((rows ** 2).sum(1).max(initial=0))
    if lengths >= _EXACT:
        asked, rows = asked.astype(np.int64), rows.astype(np.int64)
    order = np.argsort(-(rows.astype(float) ** 2).sum(0) * (asked.astype(float) ** 2).sum(0), kind="stable")
    asked, columns = asked[:, order], np.ascontiguousarray(rows[:, order].T)       # telling dimensions first
    squares = columns.astype(float) ** 2
    rest = np.sqrt([squares[at:].sum(0) for at in range(0, width + block, block)])
    ids = candidates["id"].to_numpy()
    out = []
    for at in range(0, len(asked), 64):
        first = asked[at:at + 64, :block] @ columns[:block]
        for i, start in enumerate(first, at):
            own = queries["id"].iat[i]
            found, scores = _best(asked[i], own, ids, columns, rest, start, k, block)
            out.append(pd.DataFrame({"query_id": own, "id": ids[found], "score": scores.astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 16,
                    query_chunk: int = 512, candidate_chunk: int = 8192) -> DataFrame:
    """The ``k`` vectors of highest inner product for each query, never itself; ties go to smaller ids.

    ``vectors`` has id and vector, with whole numbers as components; ``is_query`` may use id.
    A shorter vector counts as filled up with zeros. Returns query_id, rank (from 1), id and
    score; a query without candidates has no row.
    """
    total, asked = vectors.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    rows, columns = max(1, ceil(asked / query_chunk)), max(1, ceil(total / candidate_chunk))
    queries = vectors.where(is_query).select("*", chunk(F.col("id"), rows).alias("q"),
                                             F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("c"))
    candidates = vectors.select("*", chunk(F.col("id"), columns).alias("c"),
                                F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("q"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _search(asked, rows, k, block)

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInPandas(
        search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings, in 1/64 steps, for every twentieth one."""
    vectors = usable_vectors(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    steps = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(64 * x).cast("double")))
    return nearest_vectors(steps, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")
