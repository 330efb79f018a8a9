"""Identify the language of texts: first its family, then the language within the family.

Features are the relative frequencies of byte pairs and triples. One linear support vector
machine per family tells it from the others; within a family every two languages have a
machine of their own, and the language that wins most of its duels is predicted. Prediction
is one weighted sum over a text, without a shuffle.

Machines only choose between the languages they learned. Whether a text is in any of them is
told by the share of its n-grams that documents of the predicted language hold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.grams import SLICE, text_bytes
from pitwall.llm.splits import held_out, sampled

#: Closely related languages (ISO 639-1). A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNKNOWN = "und"
#: How much less of a text's triples its language may hold than of that language's usual documents.
LEEWAY = 0.3

_BUCKETS = 1 << 16
_NONE = 2 * _BUCKETS                                   # weight 0: an n-gram that would leave its text
_SCALE = 100.0


def _gram_ids(data: np.ndarray, at: int, end: int, starts: np.ndarray) -> np.ndarray:
    """Pairs' and triples' bucket numbers for the places from ``at`` to ``end``: shape (2, places)."""
    part = data[at:end + 2].astype(np.int64)
    part = np.concatenate([part, np.zeros(end + 2 - at - len(part), np.int64)])
    pairs = part[:-2] << 8 | part[1:-1]
    ids = np.stack([pairs, _BUCKETS + ((pairs * 40_503 + part[2:] * 2_654_435_761 >> 7) & (_BUCKETS - 1))])
    for back in (1, 2):
        over = starts[1:] - back
        ids[2 - back:, over[(over >= at) & (over < end)] - at] = _NONE
    return ids


@dataclass(frozen=True)
class LanguageModel:
    """Columns of ``weights``: one per family, one per duel, then one per language in the order of
    ``families``, which marks the n-grams that the language holds. ``least``: the share of a text's
    n-grams that each language must hold."""

    families: list[list[str]]
    duels: list[tuple[str, str]]
    weights: np.ndarray
    biases: np.ndarray
    least: dict[str, float]

    def margins(self, texts: pa.Array) -> np.ndarray:
        data, starts = text_bytes(texts)
        sums = np.zeros((len(texts), len(self.biases)))
        for at in range(int(starts[0]), int(starts[-1]), SLICE // 2):
            end = min(at + SLICE // 2, int(starts[-1]))
            worth = self.weights[_gram_ids(data, at, end, starts)].sum(axis=0)
            first = int(np.searchsorted(starts, at, side="right")) - 1
            last = int(np.searchsorted(starts, end, side="left"))
            own = np.flatnonzero(np.diff(starts[first:last + 1])) + first      # empty texts have no place
            sums[own] += np.add.reduceat(worth, np.maximum(starts[own], at) - at, axis=0)
        return sums * _SCALE / np.maximum(np.diff(starts), 1)[:, None] + self.biases

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float], list[bool]]:
        """The language; a score of 0 to 1, how clear the least clear decision was; whether the text
        is in that language at all. A short text may hold more unknown n-grams than a long one."""
        if not self.families:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [False] * len(texts)
        languages, scores, known = [], [], []
        order = {lang: i - len(self.least) for i, lang in enumerate(self.least)}
        for text, row in zip(texts, self.margins(texts)):
            if not any(map(str.isalpha, text.as_py() or "")):
                languages.append(UNKNOWN)
                scores.append(0.0)
                known.append(False)
                continue
            best = int(row[:len(self.families)].argmax())
            family, margin = self.families[best], float(row[best])
            wins = dict.fromkeys(family, 0.0)
            close = {}
            for (a, b), worth in zip(self.duels, row[len(self.families):]):
                if a in wins:
                    winner = a if worth >= 0 else b
                    wins[winner] += 1 + min(abs(worth), 1e3) * 1e-6              # the margin settles ties
                    close[winner] = min(close.get(winner, np.inf), abs(worth))
            language = max(family, key=wins.__getitem__)
            margin = min(margin, close.get(language, np.inf)) if len(self.families) > 1 else close.get(language, 9.0)
            languages.append(language)
            scores.append(float(1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))))
            known.append(bool(row[order[language]] / _SCALE + len(text.as_py()) ** -0.5 >= self.least[language]))
        return languages, scores, known


def _svm(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float, passes: int) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent."""
    weights, bias = np.zeros(_NONE + 1), 0.0
    alphas, order = np.zeros(len(rows)), np.random.default_rng(0)
    norms = [1 + v @ v + 0.5 / cost for _, v in rows]
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            ids, values = rows[i]
            slope = signs[i] * (weights[ids] @ values + bias) - 1 + alphas[i] * 0.5 / cost
            new = max(alphas[i] - slope / norms[i], 0.0)
            if step := (new - alphas[i]) * signs[i]:
                weights[ids] += step * values
                bias += step
                alphas[i] = new
    return weights, bias


def _profiles(texts: pa.Array) -> pa.Array:
    """Every text's bucket numbers and relative frequencies."""
    out = []
    for text in texts:
        data, starts = text_bytes(pa.array([text.as_py()], pa.string()))
        counts = np.zeros(_NONE + 1)
        for at in range(0, len(data), SLICE):
            counts += np.bincount(_gram_ids(data, at, min(at + SLICE, len(data)), starts).ravel(), minlength=_NONE + 1)
        ids = np.flatnonzero(counts[:_NONE])
        out.append({"ids": ids, "shares": counts[ids] * _SCALE / max(len(data), 1)})
    return pa.array(out, pa.struct([("ids", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def fit_languages(docs: DataFrame, per_language: int = 500, cost: float = 10.0, passes: int = 20,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from documents with a language and a text.

    About ``per_language`` documents of each language are used, chosen by id; from each the
    driver gets its n-gram frequencies, whose number is bounded however long the text is. With
    nothing to learn from, the model has no families and finds every text ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = {r[lang_col]: r["count"] for r in known.groupBy(lang_col).count().collect()}   # a row per language
    if not counts:
        return LanguageModel([], [], np.zeros((_NONE + 1, 0), np.float32), np.zeros(0), {})
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    profile = F.arrow_udf("struct<ids:array<int>,shares:array<float>>")(_profiles)
    sample = known.where(sampled(F.col(id_col), shares[F.col(lang_col)])).select(
        F.col(lang_col).alias("lang"), profile(F.col(text_col)).alias("p")).toArrow()
    langs = np.array(sample["lang"].to_pylist(), dtype=object)
    rows = [(np.array(p["ids"], dtype=np.int64), np.array(p["shares"])) for p in sample["p"].to_pylist()]

    family_of = {lang: name for name, members in FAMILIES.items() for lang in members}
    names = sorted({family_of.get(lang, lang) for lang in counts})
    families = [sorted(lang for lang in counts if family_of.get(lang, lang) == name) for name in names]
    duels = [pair for family in families for pair in combinations(family, 2)]
    machines = []
    for family in families:
        machines.append(_svm(rows, np.where(np.isin(langs, family), 1, -1), cost, passes))
    for a, b in duels:
        own = np.flatnonzero((langs == a) | (langs == b))
        machines.append(_svm([rows[i] for i in own], np.where(langs[own] == a, 1, -1), cost, passes))
    least = {}
    for language in (lang for family in families for lang in family):
        held, limit = _vocabulary(rows, langs == language)
        machines.append((held, 0.0))
        least[language] = limit
    return LanguageModel(families, duels, np.stack([w for w, _ in machines], axis=1).astype(np.float32),
                         np.array([b for _, b in machines]), least)


def _vocabulary(rows: list[tuple[np.ndarray, np.ndarray]], own: np.ndarray) -> tuple[np.ndarray, float]:
    """Marks the triples that documents of a language hold, and gives the share that a text must have of them.

    A triple counts from its second document on, as a document would know its own ones. The limit lies
    as far below the language's own documents as chance and foreign words in them may lead.
    """
    seen = np.zeros(_NONE + 1)
    for i in np.flatnonzero(own):
        seen[rows[i][0]] += 1
    held = (seen >= min(2, own.sum())).astype(float)
    held[:_BUCKETS] = 0                                    # pairs are known to too many languages
    shares = np.array([held[rows[i][0]] @ rows[i][1] / _SCALE for i in np.flatnonzero(own)])
    return held, float(np.median(shares)) - LEEWAY if len(shares) else 0.0


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      out_col: str = "language") -> DataFrame:
    """``docs`` with ``out_col``: struct of lang (``und``, score 0, if the text has no letter), score, and
    known: whether the text is in that language, and not in one that was never learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)       # some MB, whatever the input's size

    @F.arrow_udf("struct<lang:string,score:double,known:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        languages, scores, known = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                                           pa.array(known, pa.bool_())], ["lang", "score", "known"])

    # Spark would copy a deterministic function into every filter and column that uses its result, each
    # with a Python process of its own per task.
    return docs.withColumn(out_col, identify.asNondeterministic()(F.col(text_col)))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))
