"""Score documents by how well each word fits between its neighbours.

A small network reads the two words on either side of a place and says how much likelier each
word is there than anywhere: ``log p(word | neighbours) = log p(word) + fit(word, neighbours)``. The
sum over all words of a document, each given the others around it, is its pseudo-likelihood.

How common every word is comes from a table of all words of the corpus, which grows with it. The
commonest words' counts are sent to the tasks; rarer words are looked up by a join. The network
learns to tell the word that stands in a place from words drawn at random, which makes its sums
probabilities without a sum over all words. Hashes deal all texts to copies of the network, of
some million words each; the copies are averaged, weighted by their words. So the
model depends on the corpus only, not on how Spark partitions it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.grams import slices, text_bytes, words
from pitwall.llm.tables import written

COMMON = 1 << 17                    # words whose counts every task holds: at most 2 MB
_OWN = 1 << 12                      # the commonest of them have a row of the network to themselves
_ROWS = 1 << 13                     # all others share the remaining rows, by hash
_REACH = 2
_HIDDEN = 16
WORDS_PER_COPY = 4_000_000
_NOISE = 2                          # random words that each word is told from


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Range of texts, the hash of every word in it, and the words' texts, counted from the range's first."""
    data, starts = text_bytes(texts)
    for first, end in slices(starts):
        own = starts[first:end + 1] - starts[first]
        begin, (hashes,) = words(data[starts[first]:starts[end]], own)
        yield first, end, hashes.view(np.int64), np.searchsorted(own, begin, side="right") - 1


def _windows(rows: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Rows of the neighbours of each word, (4, words); beyond the text's ends the row is _ROWS."""
    places = np.arange(len(rows)) + _REACH * (owner + 1)
    line = np.full(len(rows) + _REACH * (int(owner[-1]) + 2 if len(owner) else 1), _ROWS)
    line[places] = rows
    return np.stack([line[places + d] for d in range(-_REACH, _REACH + 1) if d])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """A vector per row and neighbour's place, one hidden layer, and a vector and a shift per row for the word itself."""

    shapes = ((2 * _REACH * (_ROWS + 1), _HIDDEN), (_ROWS, _HIDDEN), (_ROWS, 1), (1, _HIDDEN))
    _lines = np.arange(2 * _REACH)[:, None] * (_ROWS + 1)

    def __init__(self, values: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.shapes]
        if values is None:
            values = np.random.default_rng(0).normal(0, 0.1, sum(sizes))
            values[-sizes[3] - sizes[2]:] = 0
        self.values = values.astype(np.float32)
        self.around, self.word, self.shift, self.inner = (
            part.reshape(shape) for part, shape in zip(np.split(self.values, np.cumsum(sizes)[:-1]), self.shapes))

    def _hidden(self, near: np.ndarray) -> np.ndarray:
        return np.tanh(self.around[near + self._lines].sum(axis=0) + self.inner)

    def fit(self, near: np.ndarray, rows: np.ndarray, batch: int = 8192) -> np.ndarray:
        """How much likelier each word is between its neighbours than anywhere, as a logarithm."""
        out = np.zeros(len(rows))
        for at in range(0, len(rows), batch):
            own = rows[at:at + batch]
            out[at:at + batch] = (self._hidden(near[:, at:at + batch]) * self.word[own]).sum(axis=1) + self.shift[own, 0]
        return out

    def learn(self, near: np.ndarray, rows: np.ndarray, memory: Network, rate: float, pick: np.random.Generator) -> None:
        """One step towards telling the words from others of the batch, scaled by past steps in ``memory``."""
        hidden = self._hidden(near)
        others = [np.roll(rows, pick.integers(1, max(len(rows), 2))) for _ in range(_NOISE)]
        shown = np.stack([rows, *others])                                     # the word itself comes first
        sums = np.einsum("wh,swh->sw", hidden, vectors := self.word[shown]) + self.shift[shown, 0]
        slope = _logistic(sums - np.log(_NOISE)).astype(np.float32)
        slope[0] -= 1
        back = np.einsum("sw,swh->wh", slope, vectors) * (1 - hidden ** 2)
        to_word = (slope[:, :, None] * hidden).reshape(-1, _HIDDEN)
        for table, past, lines, change in (
                (self.word, memory.word, shown.ravel(), to_word), (self.shift, memory.shift, shown.ravel(), slope.reshape(-1, 1)),
                (self.around, memory.around, (near + self._lines).ravel(), np.tile(back, (2 * _REACH, 1))),
                (self.inner, memory.inner, np.zeros(len(back), np.int64), back)):
            order = np.argsort(lines.astype(np.uint16), kind="stable")
            lines = lines[order]
            first = np.flatnonzero(np.diff(lines, prepend=-1))
            total = np.add.reduceat(change[order], first, axis=0)
            past[lines[first]] += total ** 2
            table[lines[first]] -= rate * total / (np.sqrt(past[lines[first]]) + 1e-3)


@dataclass(frozen=True)
class LanguageModel:
    """``counts``: a table of every word's hash and count. ``common``: the hashes of the commonest words in
    order, ``rows`` their rows in the network, ``logs`` their log-probabilities. ``total``: all words."""

    counts: DataFrame
    total: int
    common: np.ndarray
    rows: np.ndarray
    logs: np.ndarray
    network: np.ndarray

    def shared(self) -> tuple[np.ndarray, ...]:
        return self.common, self.rows, self.logs, self.network


def _look_up(hashes: np.ndarray, common: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of each word; its place among the common words, and whether it is one."""
    at = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
    known = common[at] == hashes if len(common) else np.zeros(len(hashes), bool)
    shared = _OWN + (hashes & (_ROWS - _OWN - 1))
    return np.where(known, rows[at], shared) if len(common) else shared, at, known


def score_texts(texts: pa.Array, shared: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Number of words of each text; its log-probability but for how common its rarer words are; those words."""
    common, rows, logs, values = shared
    network = Network(values)
    counts, sums, ends, rare = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts)), np.zeros(len(texts), np.int64), []
    for first, end, hashes, owner in _words(texts):
        row, at, known = _look_up(hashes, common, rows)
        parts = network.fit(_windows(row, owner), row)
        if len(common):
            parts += np.where(known, logs[at], 0.0)
        counts[first:end] = np.bincount(owner, minlength=end - first)
        sums[first:end] = np.bincount(owner, parts, minlength=end - first)
        ends[first:end] = np.bincount(owner[~known], minlength=end - first)
        rare.append(hashes[~known])
    offsets = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
    return counts, sums, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *rare])))


def fit_language_model(docs: DataFrame, batch: int = 8192, rate: float = 0.1, id_col: str = "doc_id",
                       text_col: str = "text") -> LanguageModel:
    """Learn from all words of all texts. The driver gets the commonest words and one network, of fixed sizes."""
    texts = docs.select(F.xxhash64(id_col, text_col).alias("order"), F.col(text_col).alias("text"))

    def count(batches):
        for rows in batches:
            for _, _, hashes, _ in _words(rows["text"]):
                word, n = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    counts = written(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.orderBy(F.col("n").desc(), "word").limit(COMMON).toArrow()
    common, times = top["word"].to_numpy(), top["n"].to_numpy()
    rows = np.where(np.arange(len(common)) < _OWN, np.arange(len(common)), _OWN + (common & (_ROWS - _OWN - 1)))
    order = np.argsort(common)
    common, rows, logs = common[order], rows[order], np.log(times[order] / max(total, 1))

    start = Network().values
    shared = docs.sparkSession.sparkContext.broadcast((common, rows, start))

    def train(part: pa.Table) -> pa.Table:
        common, rows, start = shared.value
        own, memory, seen, pick = Network(start), Network(np.zeros(len(start))), 0, np.random.default_rng(0)
        order = np.argsort(part["order"].to_numpy(), kind="stable")              # rows arrive in any order
        for _, _, hashes, owner in _words(part["text"].combine_chunks().take(pa.array(order))):
            row, _, _ = _look_up(hashes, common, rows)
            near = _windows(row, owner)
            for at in range(0, len(row), batch):
                own.learn(near[:, at:at + batch], row[at:at + batch], memory, rate, pick)
            seen += len(row)
        return pa.table({"values": [own.values.tobytes()], "n": [seen]})

    copies = texts.withColumn("copy", F.pmod("order", F.lit(total // WORDS_PER_COPY + 1))).groupBy("copy").applyInArrow(
        train, "values binary, n long").rdd.map(lambda r: (np.frombuffer(r["values"], np.float32) * np.float64(r["n"]), r["n"]))
    add = lambda a, b: (a[0] + b[0], a[1] + b[1])
    values, seen = copies.treeAggregate((0.0, 0), add, add, 3)
    return LanguageModel(counts, total, common, rows, logs, values / seen if seen else start)


def score_documents(docs: DataFrame, model: LanguageModel, text_col: str = "text", out_col: str = "fit") -> DataFrame:
    """``docs`` with ``out_col`` in place of its text: struct of words and log_probability, both 0 for null and wordless texts.

    A word that the model has never met counts as if it had been met once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.shared())       # about 6 MB

    @F.arrow_udf("struct<words:long,sum:double,rare:array<long>>")
    def score(texts: pa.Array) -> pa.Array:
        counts, sums, rare = score_texts(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(counts), pa.array(sums), rare], ["words", "sum", "rare"])

    others = F.struct(*[c for c in docs.columns if c != text_col]).alias("row")
    found = written(docs.select(others, score(F.col(text_col)).alias("found")).select(
        "row", "found.*", F.monotonically_increasing_id().alias("number")), "fits")
    log = F.log(F.coalesce("n", F.lit(1)) / F.lit(max(model.total, 1)))
    rare = found.select("number", F.explode("rare").alias("word")).join(model.counts, "word", "left").groupBy("number").agg(
        F.sum(log).alias("more"))
    fit = F.struct("words", (F.col("sum") + F.coalesce("more", F.lit(0.0))).alias("log_probability"))
    return found.join(rare, "number", "left").select("row.*", fit.alias(out_col))


def document_fit(spark: SparkSession, root: str) -> DataFrame:
    """Words, summed and mean log-probability of every document, by a model of all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = score_documents(docs, fit_language_model(docs))
    return found.select("doc_id", F.col("fit.words").alias("n_words"), "fit.log_probability",
                        F.when(F.col("fit.words") > 0, F.col("fit.log_probability") / F.col("fit.words")).alias("mean_log_probability"))
