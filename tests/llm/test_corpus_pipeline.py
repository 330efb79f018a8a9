"""The pipeline's stages do their work and leave clean documents alone."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

#: Made up for the test, in languages that no document of the table is in.
FOREIGN = ["Wszyscy ludzie szli powoli przez las, gdzie rosły wysokie drzewa i śpiewały małe ptaki nad rzeką.",
           "Kaikki lapset juoksivat nopeasti metsän läpi, missä kasvoi korkeita puita ja linnut lauloivat.",
           "Все дети медленно шли через лес, где росли высокие деревья и пели маленькие птицы.",
           "子供たちは高い木が生えて小さな鳥が歌う森をゆっくり歩いていました。",
           "qzx vkjw pqrz xxkv bwqj zzpt kjhg wqxz vbnk qwzx jkpq xzvw kqjz pwxv qzkj wxpq vzkq"]


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{root}/documents.parquet")
    docs = raw
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == raw.columns
        before, after = docs.count(), kept.count()
        assert 0.8 * before < after <= before, name
    assert corpus_pipeline.run(spark, root).where("length > 1024 or offset < 0").count() == 0


def test_unlearned_languages_go_and_short_clean_texts_stay(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").withColumnRenamed("source", "found")
    clean = ["The and of with that.", "Von und zu.", "De la que."]
    more = spark.createDataFrame([(10**6 + i, t, None, "", len(t)) for i, t in enumerate(FOREIGN + clean)], docs.schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs.unionByName(more), sf01)
    assert {r["text"] for r in kept.where("doc_id >= 1000000").collect()} == set(clean)
    assert kept.count() >= 0.995 * docs.count()


def test_languages_are_identified_once_per_text(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    kept = corpus_pipeline.keep_known_languages(spark, spark.read.parquet(f"{root}/documents.parquet"), root)
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_sequences_decode_to_their_texts(spark, sf01):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf01}/documents.parquet").limit(200)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = corpus_pipeline.pack_sequences(spark, docs, sf01).toPandas()
    sequences = {s: np.frombuffer(b"".join(rows.sort_values("offset")["ids"]), "<u4") for s, rows in pieces.groupby("sequence_id")}
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = [i for r in rows.itertuples() for i in sequences[r.sequence_id][r.offset:r.offset + r.length]]
        assert tokenizer.decode(ids[:-1], skip_special_tokens=False) == texts[doc_id] and ids[-1] == 2
