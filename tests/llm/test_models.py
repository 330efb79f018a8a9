"""Models against held-out documents, and on rows made up here."""

import random
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pitwall.llm import language, language_model, toxicity
from pitwall.llm.splits import held_out


def test_language_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = language.document_languages(spark, sf01).join(docs, "doc_id").where("held_out and lang is not null")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.98


def test_language_of_odd_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.fit_languages(docs.where(~held_out()), per_language=60)
    odd = spark.createDataFrame([(None, 1), ("", 1), ("123 !?", 1), ("the and of with that", 1), ("der und die " * 90_000, 1)],
                                "text string, language int")
    rows = [r["language"] for r in language.identify_language(odd, model).collect()]
    assert [r["lang"] for r in rows] == ["und", "und", "und", "en", "de"] and all(0 <= r["score"] <= 1 for r in rows)


def test_without_languages_to_learn_every_text_is_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id int, text string, lang string")
    found = language.identify_language(docs, language.fit_languages(docs)).first()["language"]
    assert tuple(found) == ("und", 0.0, False)


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = toxicity.document_toxicity(spark, root).join(labels, "doc_id").where("held_out").select("predicted", "toxic").toPandas()
    assert (rows["predicted"][rows["toxic"] == 1] == 1).mean() > 0.85
    assert (rows["predicted"][rows["toxic"] == 0] == 1).mean() < 0.02


def test_texts_score_the_same_alone_and_in_a_batch(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity.fit_toxicity(toxicity.labelled_documents(docs, labels))
    texts = [r["text"] for r in docs.join(labels.where("toxic = 1"), "doc_id").select("text").limit(30).collect()]
    texts = [t.rstrip(" .!?\n") for t in texts] + ["idiot says so", "see it", "the end", "", "!!", None, "and on"]
    for score in (model.scores, lambda t: language_model.score_texts(t, language_model_of(docs).shared())[1]):
        assert np.allclose(score(pa.array(texts)), [score(pa.array([t], pa.string()))[0] for t in texts])


@lru_cache
def language_model_of(docs):
    return language_model.fit_language_model(docs)


def test_few_labels_are_enough_to_find_some_toxic_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert (rows["predicted"][rows["toxic"] == 1] == 1).mean() > 0.4
    assert (rows["predicted"][rows["toxic"] == 0] == 1).mean() < 0.03


def test_toxic_sentences_are_located(spark):
    pick = random.Random(0)
    common = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(600):                                       # made up: "grobian" makes a document toxic
        said = [" ".join(pick.choices(common, k=6)) + "." for _ in range(4)]
        if i % 5 == 0:
            said[2] = f"Ö {said[2][:-1]} grobian."
        rows.append((i, " ".join(said), int(i % 5 == 0)))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    docs = spark.createDataFrame([(rows[0][1],), (rows[1][1],), (None,), ("",)], "text string")
    found = toxicity.offending_sentences(toxicity.score_toxicity(docs, model), model).collect()
    assert found[0]["toxicity"] > 0.5 and max(r["toxicity"] for r in found[1:]) < 0.3
    (place,) = found[0]["offending"]
    assert found[0]["text"][place["start"]:place["end"]].strip().startswith("Ö") and not found[1]["offending"]


def test_language_model_prefers_texts_to_their_shuffled_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    shared = language_model.fit_language_model(docs.where("doc_id % 5 <> 0")).shared()
    texts = [r["text"] for r in docs.where("doc_id % 50 = 0 and length(text) > 1000").select("text").collect()]
    pick = random.Random(0)
    _, own, _ = language_model.score_texts(pa.array(texts), shared)
    _, mixed, _ = language_model.score_texts(pa.array([" ".join(pick.sample(t.split(), len(t.split()))) for t in texts]), shared)
    assert own.sum() > mixed.sum() and (own > mixed).mean() > 0.8


def test_exchanged_words_score_apart_and_rare_words_count(spark, sf01, monkeypatch):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    fits = lambda model, table: [r["fit"]["log_probability"] for r in language_model.score_documents(table, model).orderBy("doc_id").collect()]
    texts = ["the of and with that", "the with and of that", None, "", "?!", "the neverseenbefore"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    whole = fits(language_model.fit_language_model(docs), table)
    assert whole[0] != whole[1] and whole[2:5] == [0, 0, 0] and whole[5] < whole[0] / 5 * 1.5
    # Most words looked up by a join instead: what words are worth without neighbours stays the same.
    monkeypatch.setattr(language_model, "COMMON", 50)
    model = language_model.fit_language_model(docs)
    counted = {r["word"]: r["n"] for r in model.counts.collect()}
    assert model.total == sum(counted.values()) and len(model.common) == 50
    flat = replace(model, network=np.zeros_like(model.network))
    sample = docs.where("doc_id < 20").orderBy("doc_id")
    for row, got in zip(sample.collect(), fits(flat, sample)):
        hashes = np.concatenate([h for _, _, h, _ in language_model._words(pa.array([row["text"]], pa.string()))] or [[]])
        assert np.isclose(got, sum(np.log(counted[int(h)] / model.total) for h in hashes))


def test_partitions_hardly_change_scores(spark, sf01, monkeypatch):
    monkeypatch.setattr(language_model, "WORDS_PER_COPY", 100_000)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    score = lambda table: language_model.score_texts(
        pa.array([r["text"] for r in docs.orderBy("doc_id").collect()], pa.string()), language_model.fit_language_model(table).shared())[1]
    few, many = score(docs.repartition(2, "doc_id")), score(docs.repartition(6, "doc_id"))
    assert np.allclose(few, many, rtol=1e-4)
