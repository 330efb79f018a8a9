"""Score documents for toxicity by their worst sentences.

Only documents are labelled, yet it is sentences that offend: multiple-instance learning. A
sentence's probability comes from the words and word beginnings in it that are evidence of
toxicity; a document is toxic unless every sentence is harmless (noisy-or). The weights are
fitted so that this explains the documents' labels, and then also tell which sentences
offend. Scoring is one pass over each text, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.grams import slices, text_bytes, words
from pitwall.llm.splits import held_out, sampled

_STEMS = (4, 5, 6)                        # bytes of a word's beginning that count as evidence too
_BUCKETS = 1 << 18
_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def _evidence(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its beginnings, (4, words), and where each word begins."""
    begin, hashes = words(data, starts, _STEMS)
    return (np.stack(hashes) & np.uint64(_BUCKETS - 1)).astype(np.int64), begin


def _sentences(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sentence number of each byte, each sentence's text, and where it begins."""
    cuts = np.union1d(np.flatnonzero(_ENDS[data]) + 1, starts)
    cuts = cuts[cuts < len(data)]
    numbers = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(data)))
    return numbers, np.searchsorted(starts, cuts, side="right") - 1, cuts


@dataclass(frozen=True)
class ToxicityModel:
    """Evidence per bucket (0: none), the bias of sentences with evidence, and the rest's share."""

    weights: np.ndarray
    bias: float
    leak: float

    def _harmless(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probability that each sentence is harmless; its text; where it begins."""
        numbers, owner, cuts = _sentences(data, starts)
        buckets, begin = _evidence(data, starts)
        worth = self.weights[buckets].sum(axis=0)
        sums = np.bincount(numbers[begin], worth, minlength=len(cuts)) if len(begin) else np.zeros(len(cuts))
        return np.where(sums > 0, -np.logaddexp(0, sums + self.bias), 0.0), owner, cuts

    def scores(self, texts: pa.Array) -> np.ndarray:
        data, starts = text_bytes(texts)
        harmless = np.full(len(texts), np.log1p(-self.leak))
        for first, end in slices(starts):
            part = data[starts[first]:starts[end]]
            if len(part):
                log, owner, _ = self._harmless(part, starts[first:end + 1] - starts[first])
                harmless[first:end] += np.bincount(owner, log, minlength=end - first)
        return -np.expm1(harmless)

    def offending(self, text: str, least: float) -> list[dict]:
        """Sentences with a probability of at least ``least``, in code points."""
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)       # places stay
        raw = lowered.encode()
        data = np.frombuffer(raw, np.uint8)
        if not len(data):
            return []
        log, _, cuts = self._harmless(data, np.array([0, len(data)]))
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = np.append(cuts[1:], len(data))
        return [{"start": int(chars[cuts[i]]), "end": int(chars[ends[i]]), "score": float(-np.expm1(log[i]))}
                for i in np.flatnonzero(-np.expm1(log) >= least)]


def _fit(rows: list[dict], labels: np.ndarray, picked: np.ndarray, steps: int, decay: float) -> ToxicityModel:
    """Ascends the likelihood of the documents' labels; rows hold (sentence, feature) pairs."""
    docs = np.repeat(np.arange(len(rows)), [len(r["sentences"]) for r in rows])
    inner = np.concatenate([np.array(r["sentences"], dtype=np.int64) for r in rows] or [np.zeros(0, np.int64)])
    features = np.concatenate([np.array(r["features"], dtype=np.int64) for r in rows] or [np.zeros(0, np.int64)])
    _, first, sentence = np.unique(docs << 32 | inner, return_index=True, return_inverse=True)
    owner = docs[first]
    weights, bias, leak = np.full(len(picked), 1.0), -3.0, -4.0        # leak: as log-odds
    memory, step = np.zeros(len(picked) + 2), 0.3
    for _ in range(steps):
        sums = np.bincount(sentence, weights[features], minlength=len(owner)) + bias
        harmless = np.bincount(owner, -np.logaddexp(0, sums), minlength=len(rows)) - np.logaddexp(0, leak)
        clean = np.clip(np.exp(harmless), 1e-9, 1 - 1e-9)
        pull = np.where(labels == 1, clean / (1 - clean), -1.0)        # of each document on its sentences
        by_sentence = pull[owner] / (1 + np.exp(-sums))
        slope = np.concatenate([np.bincount(features, by_sentence[sentence], minlength=len(picked)) - decay * weights,
                                [by_sentence.sum(), pull.sum() / (1 + np.exp(-leak))]])
        memory = 0.9 * memory + 0.1 * slope ** 2
        change = step * slope / (np.sqrt(memory) + 1e-3)
        weights = np.maximum(weights + change[:-2], 0.0)
        bias, leak = min(bias + change[-2], 0.0), min(leak + change[-1], -2.0)
        step *= 0.985
    table = np.zeros(_BUCKETS)
    table[picked] = weights
    return ToxicityModel(table, float(bias), float(1 / (1 + np.exp(-leak))))


def fit_toxicity(labelled: DataFrame, sample: int = 20_000, strength: float = 3.0, steps: int = 200,
                 decay: float = 0.02, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 0 or 1; others are left out.

    About ``sample`` documents are used, chosen by id; equal texts count once. Evidence is
    what occurs in more toxic documents than chance allows. The limit, in standard deviations, is the
    root of ``strength`` times the logarithm of the number of documents: few labels can't show much more.
    The driver gets counts per bucket (a bounded number) and, from each document, where
    evidence occurs.
    """
    known = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(sampled(F.col(id_col), share)).groupBy(text_col).agg(F.max(label_col).alias("label"))
    chosen = chosen.withColumnRenamed(text_col, "text")

    def count(batches):
        total = np.zeros((2, _BUCKETS), dtype=np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found, _ = _evidence(*text_bytes(pa.array([text.as_py()], pa.string())))
                total[int(label.as_py()), np.unique(found)] += 1
        buckets = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(total[0, buckets]), pa.array(total[1, buckets])],
                                         ["bucket", "clean", "toxic"])

    docs = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    base = max(docs.get(1, 0), 0.5) / max(sum(docs.values()), 1)
    limit = np.sqrt(strength * np.log(max(sum(docs.values()), 2)))
    seen = F.col("clean") + F.col("toxic")
    picked = chosen.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where(
        (F.col("toxic") - seen * base) / F.sqrt(seen * base * (1 - min(base, 0.99))) >= float(limit)).select("bucket").toArrow()
    picked = np.sort(np.array(picked["bucket"].to_pylist(), dtype=np.int64))

    @F.arrow_udf("struct<sentences:array<int>,features:array<int>>")
    def evidence(texts: pa.Array) -> pa.Array:
        number = np.full(_BUCKETS, -1)
        number[picked] = np.arange(len(picked))
        out = []
        for text in texts:
            data, starts = text_bytes(pa.array([text.as_py()], pa.string()))
            buckets, begin = _evidence(data, starts)
            _, place = np.nonzero((found := number[buckets]) >= 0)
            out.append({"sentences": _sentences(data, starts)[0][begin[place]] if len(place) else [],
                        "features": found[found >= 0]})
        return pa.array(out, pa.struct([("sentences", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]))

    learned = chosen.select("label", evidence("text").alias("found")).toArrow()
    return _fit(learned["found"].to_pylist(), np.array(learned["label"].to_pylist(), dtype=np.int64), picked, steps, decay)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   out_col: str = "toxicity") -> DataFrame:
    """``docs`` with each text's probability of being toxic; null and empty ones get the model's leak."""
    shared = docs.sparkSession.sparkContext.broadcast(model)       # 2 MB, whatever the input's size

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col)))


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.3, text_col: str = "text",
                        out_col: str = "offending") -> DataFrame:
    """``docs`` with the sentences whose own probability is at least ``least``: start, end, score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<start:int,end:int,score:double>>")
    def locate(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.array([shared.value.offending(t.as_py() or "", least) for t in texts], kind)

    return docs.withColumn(out_col, locate(F.col(text_col)))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of the documents to learn from; held-out ones and repeated labels are left out."""
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").where(~held_out()).join(labels, "doc_id")


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """A toxicity score for every document, learned from the labels of those not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{root}/labels.parquet")))
    found = score_toxicity(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                        (F.col("toxicity") >= threshold).cast("int").alias("predicted"))
