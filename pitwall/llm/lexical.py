"""Rank documents for text queries by the words they share, with integer arithmetic.

Only words that some query uses can score, so each document shrinks to how often it holds those:
its bag. Documents with the same bag and the same length measure score alike for every query.
Such a class is scored once, for all queries, and the best classes are then expanded to their
documents. Copies, and short documents that share few words with the queries, cost next to nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.tables import written

#: Letters and digits of ASCII, and every character beyond it (bytes from 0x80 on in UTF-8).
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
SLICE = 1 << 20
#: Tuning of the score: how soon repeats of a word stop to count, and how much length matters.
SATURATION, LENGTH_PERCENT = 8, 90
QUERIES_AT_ONCE = 10_000


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in the text, with A-Z as a-z. Null holds none.

    Long texts are read slice by slice, each ending between two terms.
    """
    data, counts, start = (text or "").encode().lower(), Counter(), 0
    while start < len(data):
        gap = _BREAK.search(data, start + SLICE)
        end = gap.start() if gap else len(data)
        counts.update(TERM.findall(data, start, end))
        start = end
    return counts


def document_bags(docs: DataFrame, terms: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """id, words (how many terms the text has), terms (places in ``terms`` of those it holds) and times (of each)."""
    places = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    @F.arrow_udf("struct<words:bigint,terms:array<int>,times:array<int>>")
    def bag(texts: pa.Array) -> pa.Array:
        place, words, held, times = places.value, [], [], []
        for text in texts:
            counts = term_counts(text.as_py())
            known = sorted((place[term], n) for term, n in counts.items() if term in place)
            words.append(counts.total())
            held.append([i for i, _ in known])
            times.append([n for _, n in known])
        return pa.StructArray.from_arrays(
            [pa.array(words, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
            ["words", "terms", "times"])

    return docs.select(F.col(id_col).cast("long").alias("id"), bag(F.col(text_col)).alias("bag")).select("id", "bag.*")


def bag_classes(bags: DataFrame, documents: int, words: int, k: int) -> DataFrame:
    """One row per class of equal terms, times and measure: those, and its ``k`` smallest ids in order.

    The hash gathers a class, and the columns behind it tell classes with one hash apart. More than ``k``
    documents of a class are never among the k best, as all have the same score.
    """
    share = F.expr(f"({LENGTH_PERCENT}L * words * {documents}L) div {max(words, 1)}L")
    bags = bags.where((F.size("terms") > 0) & F.col("id").isNotNull()).withColumn("measure", 100 - LENGTH_PERCENT + share)
    bags = bags.withColumn("hash", F.xxhash64("measure", "terms", "times"))
    same = ["hash", "measure", "terms", "times"]
    first = F.row_number().over(Window.partitionBy(*same).orderBy("id"))
    return bags.select(*same, "id", first.alias("nth")).where(F.col("nth") <= k).groupBy(*same).agg(
        F.array_sort(F.collect_list("id")).alias("ids"))


def _best_classes(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, k: int):
    """A function for mapInArrow: the ``k`` best classes of its rows for every query."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, list[int]]]] = {query: [] for query, _ in queries}
        at_once = max(1, (4 << 20) // max(len(weights), 1))
        for batch in (part for whole in batches for part in _parts(whole, at_once)):
            ids = batch["ids"].to_pylist()
            terms, times = (batch[c].flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
            row = np.repeat(np.arange(len(ids)), np.diff(batch["terms"].offsets.to_numpy()))
            measure = batch["measure"].to_numpy()[row]
            shares = np.zeros((len(weights), len(ids)), dtype=np.int64)
            shares[terms, row] = weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * measure))
            for query, held in queries:
                scores = shares[held].sum(axis=0)
                ahead = best[query]
                limit = ahead[-1][0] if len(ahead) == k else 1
                hits = np.flatnonzero(scores >= limit)
                if len(hits) > k:                # ties stay in, to be settled by id
                    hits = hits[scores[hits] >= np.partition(scores[hits], len(hits) - k)[len(hits) - k]]
                found = ahead + [(int(scores[i]), ids[i]) for i in hits]
                best[query] = sorted(found, key=lambda f: (-f[0], f[1][0]))[:k]
        rows = [(query, score, ids) for query, found in best.items() for score, ids in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["query_id", "score", "ids"])

    return search


def _parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, size) for i in range(0, batch.num_rows, size))


def _rank_block(queries: list[tuple[int, list[bytes]]], docs: DataFrame, k: int, id_col: str, text_col: str) -> DataFrame:
    terms = sorted({term for _, held in queries for term in held})
    place = {term: i for i, term in enumerate(terms)}
    bags = written(document_bags(docs, terms, id_col, text_col), "bags")
    documents, words = bags.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for term, count in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count                    # a row per term of the queries
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) if n else 0 for n in holding.tolist()], np.int64)
    numbered = [(query, np.array([place[term] for term in held], dtype=np.int64)) for query, held in queries]
    found = bag_classes(bags, documents, words, k).select("measure", "terms", "times", "ids").mapInArrow(
        _best_classes(numbered, weights, k), "query_id long, score long, ids array<long>")
    return found.select("query_id", "score", F.explode("ids").alias("doc_id"))


def rank_documents(queries: DataFrame, docs: DataFrame, k: int = 10, query_id: str = "item_id", query_text: str = "text",
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query_id, rank, doc_id, score.

    Equal scores go by ascending doc_id. A word counts once per query. Queries with the same id are one
    query with the words of all; queries without an id or words find nothing. Documents without an id
    count in the statistics, but are not found. Both ids are whole numbers. ``QUERIES_AT_ONCE``
    queries go through the documents together, so the queries' words always fit into memory.
    """
    texts = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text")).where("id is not null")
    blocks = texts.select("id").distinct().count() // QUERIES_AT_ONCE + 1
    out = docs.sparkSession.createDataFrame([], "query_id long, score long, doc_id long")
    for block in range(blocks):
        held: dict[int, set[bytes]] = {}
        for row in texts.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect():
            held.setdefault(row["id"], set()).update(term_counts(row["text"]))
        out = out.unionByName(_rank_block([(i, sorted(t)) for i, t in sorted(held.items()) if t], docs, k, id_col, text_col))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = rank_documents(spark.read.parquet(f"{root}/benchmark.parquet"), spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumnRenamed("query_id", "item_id")
