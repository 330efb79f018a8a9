"""Group documents that are nearly the same text, with order MinHash.

A document is its shingles of five words, each labelled with how often it has occurred
before. A sketch takes, under each of several hash functions, the few smallest labelled
shingles and keeps them in text order, so texts agree where they are alike in wording and
in order. Documents that agree share a bucket, and all documents of a bucket are compared with
each other: a copy may be like one other document only, whichever that is. Two texts that share
enough pairs of words are aligned, pair by pair, in a band as wide as the similarity allows: a word
changed costs two pairs, but five shingles, which would part short texts over a single word. Links
then spread over connected components.

Hot groups: equal texts are sketched but compared once for all; buckets with the same documents
count as one; a large bucket is dealt into chunks that are compared two at a time, and returns
one link per document, never its pairs.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.grams import mixed, text_bytes, words
from pitwall.llm.vectors import chunk
from pitwall.operators.reuse import materialize

#: Words in a run: for the sketches that find candidates, and for the alignment that verifies them.
SKETCHED, ALIGNED = 5, 2
_BLOCK = 1 << 15


def labelled_shingles(hashes: np.ndarray, size: int = 5) -> np.ndarray:
    """The hashes of all runs of ``size`` words, told apart by occurrence; a shorter text is one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x100000001B3) + hashes[i:len(hashes) - size + 1 + i]
    runs = mixed(runs)
    order = np.argsort(runs, kind="stable")
    same = np.concatenate([[False], runs[order][1:] == runs[order][:-1]])
    if same.any():
        places = np.arange(len(runs))
        nth = np.empty(len(runs), np.uint64)
        nth[order] = places - np.maximum.accumulate(np.where(same, 0, places))
        runs = mixed(runs + nth)
    return runs


def order_sketch(shingles: np.ndarray, factors: np.ndarray, keep: int) -> np.ndarray:
    """One key per factor: its ``keep`` smallest shingles, in text order."""
    found = []
    for at in range(0, len(shingles), _BLOCK):
        ranked = mixed(shingles[at:at + _BLOCK] * factors[:, None])
        found.append(np.argpartition(ranked, keep - 1, axis=1)[:, :keep] + at if ranked.shape[1] > keep
                     else np.broadcast_to(np.arange(at, at + ranked.shape[1]), ranked.shape))
    places = np.concatenate(found, axis=1)
    if places.shape[1] > keep:
        ranked = mixed(shingles[places] * factors[:, None])
        places = np.take_along_axis(places, np.argpartition(ranked, keep - 1, axis=1)[:, :keep], axis=1)
    keys = factors.copy()
    for column in shingles[np.sort(places, axis=1)].T:
        keys = mixed(keys * np.uint64(0x100000001B3) + column)
    return keys


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared labelled shingles that keep their order, over all; 0 if it is certainly under ``least``.

    Texts that reach ``least`` differ by so few shingles that none moves by more than the
    band, so looking only there loses nothing.
    """
    total = len(a) + len(b)
    needed = least / (1 + least) * total
    if min(len(a), len(b)) < needed:
        return 0.0
    order = np.argsort(a)
    at = order[np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)]
    places = np.flatnonzero(a[at] == b)
    places = places[np.abs(at[places] - places) <= total - 2 * needed]
    if len(places) < needed:
        return 0.0
    path = at[places]
    length = len(path)
    if (path[1:] < path[:-1]).any():
        ends: list[int] = []                                   # longest increasing chain
        for place in path.tolist():
            i = bisect_left(ends, place)
            ends[i:i + 1] = [place]
        length = len(ends)
    return length / (total - length)


def _shingles(text: pa.Scalar | str | None, size: int) -> np.ndarray:
    return labelled_shingles(words(*text_bytes(pa.array([text], pa.string())))[1][0], size)


def _first_linked(shingles: list[np.ndarray], side: np.ndarray, least: float) -> np.ndarray:
    """For each text the first one that links lead to; with two sides, only texts of different sides are compared.

    Texts that earlier links have joined are not aligned again.
    """
    label, whole = np.arange(len(shingles)), (side == side[0]).all()
    sizes = np.array([len(s) for s in shingles])
    starts = np.cumsum(sizes) - sizes
    numbers = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    own = np.zeros(len(numbers), bool)
    for a in range(len(shingles) - 1):
        if not label.any():
            break
        others = starts[a + 1]
        own[numbers[starts[a]:others]] = True
        shared = np.add.reduceat(own[numbers[others:]], starts[a + 1:] - others, dtype=np.int64)
        own[numbers[starts[a]:others]] = False
        enough = shared >= least / (1 + least) * (sizes[a] + sizes[a + 1:])
        for b in np.flatnonzero(enough & (whole | (side[a + 1:] != side[a]))) + a + 1:
            if label[a] != label[b] and aligned_similarity(shingles[a], shingles[b], least) >= least:
                label[label == max(label[a], label[b])] = min(label[a], label[b])
    return label


def near_duplicates(docs: DataFrame, similarity: float = 0.8, keys: int = 16, keep: int = 3,
                    chunk_rows: int = 1024, chunk_bytes: int = 16 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every document: id, class_id (the smallest id in it) and kept (it is that one).

    ``similarity`` is the share of word pairs that two texts have in common, in order. A bucket's texts are
    compared in chunks of about ``chunk_rows`` texts or ``chunk_bytes``, whichever are fewer.

    Null texts, and texts without a word, are only like texts equal to them if not empty.
    Rows without an id don't appear; an id that occurs again appears once.
    """
    factors = np.random.default_rng(0).integers(1, 1 << 62, keys, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")

    @F.arrow_udf("array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            shingles = _shingles(text.as_py(), SKETCHED)
            out.append(order_sketch(shingles, factors, keep).view(np.int64) if len(shingles) else [])
        return pa.array(out, pa.list_(pa.int64()))

    equal = F.when(F.length("text") > 0, F.sha2("text", 256)).otherwise(F.concat(F.lit("id "), F.col("id").cast("string")))
    sketched = materialize(docs.select("id", equal.alias("digest"), F.octet_length("text").alias("bytes"), sketch("text").alias("keys")))
    firsts = sketched.groupBy("digest").agg(F.min(F.struct("id", "bytes", "keys")).alias("first")).select("digest", "first.*")

    placed = materialize(firsts.select("id", "bytes", F.explode("keys").alias("key")))
    buckets = (placed.groupBy("key").agg(F.count("*").alias("size"), F.sum("bytes").alias("total"),
                                         F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("size > 1").groupBy("size", "total", "members").agg(F.min("key").alias("key")))
    chunks = F.ceil(F.greatest(F.col("size") / chunk_rows, F.col("total") / chunk_bytes)).cast("int")
    dealt = materialize(
        placed.join(buckets, "key")
        .withColumn("chunk", chunk(F.col("id"), chunks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .select("id", "key", "chunk", F.least("chunk", "other").alias("i"), F.greatest("chunk", "other").alias("j")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id", ignore_index=True)
        shingles = [_shingles(text, ALIGNED) for text in rows["text"]]
        usable = [i for i, s in enumerate(shingles) if len(s)]
        ids, side = rows["id"].to_numpy()[usable], rows["chunk"].to_numpy()[usable]
        if len(ids) < 2 or rows["i"].iat[0] != rows["j"].iat[0] and (side == side[0]).all():
            return pd.DataFrame({"a": ids[:0], "b": ids[:0]})
        first = ids[_first_linked([shingles[i] for i in usable], side, similarity)]
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    links = dealt.join(docs, "id").groupBy("key", "i", "j").applyInPandas(compare, "a long, b long")
    grouped = connected_components(materialize(links))
    classes = firsts.select("digest", F.col("id").alias("first")).join(
        grouped.withColumnRenamed("id", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("class_id"))
    return (sketched.select("id", "digest").join(classes, "digest").groupBy("id")
            .agg(F.min("class_id").alias("class_id")).withColumn("kept", F.col("id") == F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group.

    Of rows that repeat both id and text one stays; rows without an id all stay.
    """
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).where(~F.col("kept")).select(F.col("id").alias(id_col))
    kept = docs.where(F.col(id_col).isNotNull()).join(gone, id_col, "left_anti").select(*docs.columns)
    return kept.dropDuplicates([id_col, text_col]).unionByName(docs.where(F.col(id_col).isNull()))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id")
