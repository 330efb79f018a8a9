"""Every job on tables without rows and on tables with nulls, repeated rows and repeated keys."""

import pytest

import corpus_pipeline
from pitwall.llm import (bpe, language, language_model, lexical, near_duplicates, nearest, packing, pages, secrets,
                         shards, similar_vectors, toxicity, whitening)

#: Each job, with the table it reads and that table's key.
JOBS = [
    (secrets.secret_report, "documents", "doc_id"), (packing.packed_documents, "documents", "doc_id"),
    (toxicity.document_toxicity, "documents", "doc_id"), (near_duplicates.document_groups, "documents", "doc_id"),
    (nearest.nearest_embeddings, "embeddings", None), (language.document_languages, "documents", "doc_id"),
    (language_model.document_fit, "documents", "doc_id"), (similar_vectors.linked_embeddings, "embeddings", "vec_id"),
    (pages.page_texts, "pages", "page_id"), (bpe.bpe_round_trip, "documents", "doc_id"),
    (whitening.whitened_embeddings, "embeddings", None), (shards.sharded_documents, "documents", "doc_id"),
    (lexical.benchmark_matches, "documents", None),
]


@pytest.fixture(scope="module")
def empty_tables(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for table in ("documents", "embeddings", "pages", "labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{table}.parquet").limit(0).write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.parametrize("job,table,key", JOBS, ids=[job.__name__ for job, _, _ in JOBS])
def test_jobs_on_odd_and_empty_tables(spark, data_dir, empty_tables, job, table, key):
    assert job(spark, empty_tables).collect() == []
    found = job(spark, f"{data_dir}/odd")
    if key:
        whole = spark.read.parquet(f"{data_dir}/odd/{table}.parquet").select(key).where(f"{key} is not null").distinct()
        assert found.select(key).where(f"{key} is not null").distinct().count() == whole.count()
    else:
        assert found.count() > 0


def test_pipeline_on_no_documents(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).count() == 0


def test_repeated_rows_are_dropped_but_not_rows_without_an_id(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, "one two", "y"), (None, "one two", "y"), (2, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(
        map(str, docs.collect()[1:]))
