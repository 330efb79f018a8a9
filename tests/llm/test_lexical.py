"""Ranked lexical search against scoring every document on its own."""

import random
import re
from collections import Counter
from math import floor, log

from pitwall.llm import lexical


def brute_force(queries, docs, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bags = [(doc, Counter(terms(text))) for doc, text in docs]
    number, words = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    out = []
    for query, text in queries:
        found = []
        for doc, bag in bags:
            m = 100 - 90 + 90 * bag.total() * number // max(words, 1)
            score = sum(floor(1000 * log((2 * number + 2) / (2 * held[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if bag[t])
            if score > 0 and doc is not None:
                found.append((-score, doc))
        out += [(query, i, doc, -score) for i, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark, monkeypatch):
    pick = random.Random(2)
    words = [f"W{i}" for i in range(30)] + ["Été", "ÉTÉ", "naïve", "東京", "a", "b9"]
    text = lambda n: pick.choice(" .,\n-").join(pick.choices(words, k=n))
    docs = [(i, text(pick.randrange(1, 40))) for i in range(300)]
    docs += [(i, docs[0][1]) for i in range(300, 400)]          # one class with many members
    docs += [(400, None), (401, ""), (402, "..."), (403, "a " * 5000), (None, "W1 W2"), (5, docs[5][1])]
    queries = [(i, text(6)) for i in range(20)] + [(20, docs[0][1]), (21, ""), (22, None), (23, "unseen word")]
    docs_table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, terms string, words int")
    queries_table = spark.createDataFrame(queries, "item_id long, text string")
    want = brute_force(queries, docs, 10)
    monkeypatch.setattr(lexical, "SLICE", 100)                  # long texts are read in several slices
    for at_once in (10_000, 7):
        monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", at_once)
        assert sorted(map(tuple, lexical.rank_documents(queries_table, docs_table).collect())) == want


def test_slices_end_between_terms(monkeypatch):
    monkeypatch.setattr(lexical, "SLICE", 7)
    assert lexical.term_counts("Alpha beta, ALPHA-gamma delta" * 3) == Counter(
        re.findall(b"[a-z]+", b"alpha beta, alpha-gamma delta" * 3))
