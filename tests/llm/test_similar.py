"""Searches and groupings against brute force, on rows made up here."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm import near_duplicates, nearest, similar_vectors
from pitwall.llm.components import connected_components
from pitwall.llm.vectors import usable_vectors


def test_near_copies_form_groups(spark):
    pick = random.Random(3)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage = fresh(60)                                        # many documents share it, which makes no group
    rows, groups = [], {}
    for g in range(12):
        base = fresh(200)
        for copy in range(10):
            text = list(base)
            if copy:
                text[pick.randrange(200)] = "edited"
                text.insert(pick.randrange(200), "inserted")
            groups[len(rows)] = g * 10
            rows.append(" ".join(text))
    for i in range(60):
        groups[len(rows)] = len(rows)
        rows.append(" ".join(fresh(40) + passage + fresh(40)))
    rows += ["a b", "a b", "", "", None, None, "!!!", "!!!"]
    groups |= {180: 180, 181: 180, 182: 182, 183: 183, 184: 184, 185: 185, 186: 186, 187: 186}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, pivot int")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r["id"]: r["class_id"] for r in found} == groups
    assert near_duplicates.drop_near_duplicates(docs).count() == len(set(groups.values()))


def test_copies_unlike_each_other_are_linked_by_their_original(spark):
    pick = random.Random(5)
    original = [f"w{pick.randrange(10**6)}" for _ in range(200)]
    rows = []
    for copy in range(100):
        text = list(original)
        for place in pick.sample(range(200), 4):
            text[place] = f"edited{copy}"
        rows.append((copy, " ".join(text)))
    docs = spark.createDataFrame([*rows, (100, " ".join(original))], "doc_id long, text string")
    for chunk_rows in (1024, 20):
        found = near_duplicates.near_duplicates(docs, chunk_rows=chunk_rows).collect()
        assert len(found) == 101 and {r["class_id"] for r in found} == {0}


def test_copies_with_scattered_changes_are_found(spark):
    pick = random.Random(11)
    rows, pairs = [], 0
    for length, changed in ((30, 1), (40, 1), (60, 1), (400, 8), (400, 16)):
        for _ in range(40):
            text = [f"w{pick.randrange(10**6)}" for _ in range(length)]
            copy = list(text)
            for place in pick.sample(range(length), changed):
                copy[place] = "edited"
            rows += [" ".join(text), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    for kind in range(5):
        caught = sum(found[i] == found[i + 1] for i in range(kind * 80, kind * 80 + 80, 2))
        assert caught >= 36, (kind, caught)
    assert all(found[i] >= i - i % 2 for i in found)             # different texts stay apart


def test_alignment_heeds_order():
    a = near_duplicates.labelled_shingles(np.arange(1, 101, dtype=np.uint64))
    turned = near_duplicates.labelled_shingles(np.roll(np.arange(1, 101, dtype=np.uint64), 50))
    assert near_duplicates.aligned_similarity(a, a, 0.8) == 1
    assert near_duplicates.aligned_similarity(a, turned, 0.8) == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 300)] + [(7, 7), (500, 500)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(300)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def made_up_vectors(spark):
    pick = np.random.default_rng(0)
    vectors = pick.normal(size=(300, 12))
    vectors[100:200] = vectors[0] + pick.normal(size=(100, 12)) * 0.08
    vectors[200:240] = vectors[1]                              # repeated
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    rows += [(400, None, 0), (401, [float("nan")] * 12, 0), (402, [None] * 12, 0), (403, [0.0] * 12, 0), (404, [], 0)]
    return vectors, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")


def test_nearest_equal_brute_force(spark):
    vectors, table = made_up_vectors(spark)
    steps = usable_vectors(table, "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = nearest.nearest_vectors(steps, F.col("id") % 20 == 0, k=7, query_chunk=5, candidate_chunk=80).toPandas()
    ids = np.append(np.arange(300), 403)
    whole = np.floor(np.vstack([vectors, np.zeros(12)]) * 64)
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:7]
        assert own["id"].tolist() == ids[order].tolist() and own["score"].tolist() == scores[order].tolist()
    assert found["query_id"].nunique() == 15


def test_links_equal_brute_force(spark):
    vectors, table = made_up_vectors(spark)
    found = similar_vectors.link_vectors(usable_vectors(table, "vec_id", "embedding"), chunk_rows=30).toPandas().set_index("id")
    lengths = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / np.outer(lengths, lengths) >= 0.95
    assert found["n_links"].reindex(range(300)).tolist() == (linked.sum(axis=1) - 1).tolist()
    assert found.loc[403, "n_links"] == 0 and found.loc[239, "component_id"] == 1 and len(found) == 301
