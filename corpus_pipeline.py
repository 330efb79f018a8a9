"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns the pieces of the documents, their token ids and places in sequences:
the pieces of a sequence, in order of their offsets, are its ids. The
result of every stage is a Parquet table in the folder that ``spark.checkpoint.dir`` names,
so a later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.language import fit_languages, identify_language
from pitwall.llm.near_duplicates import drop_near_duplicates
from pitwall.llm.packing import cut_documents, pack_pieces
from pitwall.llm.secrets import redact_secrets
from pitwall.llm.splits import held_out
from pitwall.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity
from pitwall.session import new_run_folder

TOXIC_SCORE = 0.3


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters or in no learned language; fills in a missing ``lang``.

    All documents stay where none tells its language, as there is nothing to judge them by.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.families:
        return docs
    name = _unused(docs, "found")
    kept = identify_language(docs, model, out_col=name).where(f"{name}.known")
    return kept.withColumn("lang", F.coalesce("lang", f"{name}.lang")).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that score as toxic, by a model of the labelled ones."""
    model = fit_toxicity(labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    name = _unused(docs, "toxicity")
    return score_toxicity(docs, model, out_col=name).where(F.col(name) < TOXIC_SCORE).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces credentials in the texts by their kind."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their ids (unsigned little-endian 32-bit numbers) and their places in
    sequences of 1024 ids. Where a text spells out the end-of-text token, it gets that token's id."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(cut_documents(docs, vocabulary, keep_ids=True))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("secrets", blank_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
