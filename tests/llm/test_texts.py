"""Operators on texts against plain versions, on rows made up here (no credential is real)."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm import bpe, packing, pages, secrets
from pitwall.llm.bins import plan_bins
from pitwall.llm.vocabulary import SPLIT_PATTERN, read_vocabulary

ASSIGN = re.compile(r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"
                    r"[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
KEY = "AKIA" + "ABCDEFGH12345678"          # made up
PARTS = ["token", "=", ":", " ", "'", "AKIA", "abc123", "secret", "API_KEY", "é", "😀", "passwd", KEY, "0123abcdef" * 3, "\n"]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.BASE_RULES[k].kind, start, end) for start, k, end in sorted(found)]


def made_up_texts(parts, count=300, seed=0):
    pick = random.Random(seed)
    return ["".join(pick.choices(parts, k=pick.randrange(20))) for _ in range(count)] + [None, "", "x" * 50_000]


def test_secrets_equal_plain_regexes(spark):
    texts = made_up_texts(PARTS)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, secrets int")
    for row in secrets.find_secrets(docs, secrets.BASE_RULES).collect():
        assert [tuple(s) for s in row["secrets"]] == plain_spans(row["text"] or "")


def test_secrets_of_services_are_added_and_blanked(spark):
    token = "ghp_" + "a1B2" * 9            # made up
    docs = spark.createDataFrame([(f"use {token} now",), (None,), ("nothing",)], "text string")
    assert [r[0] for r in secrets.redact_secrets(docs).collect()] == ["use <github> now", None, "nothing"]


def test_private_keys_are_blanked_whole(spark):
    pick = random.Random(1)                # the keys are made up
    lines = ["".join(pick.choices("ABCDEFabcdef0123456789+/", k=64)) for _ in range(5)] + ["Zm9v+Q=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = {"\n".join(["é", begin, *lines, end, "after"]): "é\n<pem>\nafter",
             "\\n".join([begin, *lines, end]) + '" after': '<pem>" after',
             "\n".join([begin, locked + lines[0], *lines[1:], end, "after"]): "<pem>\nafter",
             "\n".join([begin, *lines]) + "\n\n- after": "<pem>\n\n- after",
             "\n".join([begin, locked + lines[0], *lines[1:]]): "<pem>",
             "\n".join([begin, *lines, begin, *lines, end]): "<pem>\n<pem>",
             f"a line {begin} opens a key": "a line <pem> opens a key",
             f"{begin} opens it. Three chapters follow, on keys. {end} ends it": f"<pem> opens it. Three chapters follow, on keys. {end} ends it"}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in secrets.redact_secrets(docs).collect()] == list(texts.values())


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_bpe_equals_tiktoken_and_decodes_to_the_text(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    own = bpe.ByteBpe(read_vocabulary(path))
    public = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    texts = made_up_texts(["the", "ing", " ", "  ", "\n", "é", "ß", "中", "😀", "'s", "'", "12", "½", "<|endoftext|>", "\x1c"])
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in bpe.decode_bpe(bpe.encode_bpe(docs, path), path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == public.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_packing_fills_sequences_without_gaps_and_loses_nothing(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    texts = ["same text again"] * 400 + [f"word {'and more ' * n}" for n in range(300)] + [None, ""]
    texts += ["one<|endoftext|> two <|endoftext|><|endoftext|>\n", "<|endoftext|>" * 300, "<|endoftext"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = packing.pack_pieces(packing.cut_documents(docs, path, capacity=256), capacity=256).toPandas()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    for doc_id, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert own["length"].sum() == len(ids) and (len(own) == 1 or len(ids) > 256)
        assert (own["length"].iloc[1:] == 256).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own["start"], own["length"])]
    assert rows["doc_id"].nunique() == len(texts)
    least = -(-rows["length"].sum() // 256)
    assert rows["sequence_id"].nunique() <= 1.03 * least + 1


def test_very_long_white_space_is_encoded(tokenizer_dir):
    vocabulary = read_vocabulary(f"{tokenizer_dir}/byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "b"
    assert packing.text_ids(text, vocabulary) == Tokenizer.from_buffer(vocabulary).encode(text, add_special_tokens=False).ids


def test_bins_hold_exactly_the_pieces():
    counts = np.random.default_rng(1).integers(0, 1000, 129)
    counts[0] = 0
    held = np.zeros(129, dtype=int)
    for lengths, times in plan_bins(counts, 128):
        assert sum(lengths) <= 128
        np.add.at(held, lengths, times)
    assert (held == counts).all()


def test_packing_of_no_documents(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert packing.pack_pieces(packing.cut_documents(docs, f"{tokenizer_dir}/byte_bpe_50k.json")).count() == 0


PAGE = """<html><head><title>T</title></head><body><header><p>Site, with a slogan.</p></header>
<div class="cookie-notice">We use cookies, all right?</div><div class="post"><h2>Head &amp; line</h2>
<p>First  paragraph, with <a href="x">a link</a>; it goes on. And on.<ul><li>one<li>two</ul><p>Last one, quoted.
<div id="comments"><p>I think, as a reader, that this comment is long. Really long, it is!</p></div></div>
<div class="sidebar"><p>Aside, here.</p></div><form>Search</form><footer>foot</footer></body></html>"""


def test_page_text_is_the_article_only(spark):
    table = spark.createDataFrame([(PAGE,), (None,), ("",), ("just text &lt;",), ("<article><p>cut <b",)], "html string")
    assert [r["text"] for r in pages.extract_text(table).collect()] == [
        "Head & line\nFirst paragraph, with a link; it goes on. And on.\none\ntwo\nLast one, quoted.",
        "", "", "just text <", "cut"]


def test_named_wrappers_of_the_article_stay():
    text = "<p>First of all, a sentence.</p><div class='sidebar'><p>Aside.</p></div><p>Then, another one; the last.</p>"
    for page in (f"<body class='post has-sidebar'>{text}</body>", f"<article class='comments-open'>{text}</article>",
                 f"<body><div class='content-sidebar-wrap'><div>{text}</div></div><div class='menu'>Home</div></body>"):
        assert pages.main_text(page) == "First of all, a sentence.\nThen, another one; the last."


def test_list_that_outweighs_its_paragraphs_is_not_the_article():
    for outer, inner in (("ul", "li"), ("blockquote", "p"), ("div", "p")):
        long = "".join(f"<{inner}>Item {i}, with a long explanation; it goes on, and on.</{inner}>" for i in range(20))
        page = f"<body><div><h1>Title</h1><p>An intro, in short.</p><{outer}>{long}</{outer}><p>The end, at last.</p></div></body>"
        lines = pages.main_text(page).split("\n")
        assert len(lines) == 23 and lines[:2] == ["Title", "An intro, in short."] and lines[-1] == "The end, at last."


def test_broken_attributes_and_named_sections_lose_no_text():
    for tag in ('p title="5" tall"', "p data-x=it's", "p data-x=a\"b class='x'"):
        assert pages.main_text(f"<article><{tag}>One, here.</p><p>Two, there.</p><p id='x'>Three.</p></article>") == "One, here.\nTwo, there.\nThree."
    page = """<article><p>Start, of it.</p><section class="share-results"><p>Shares, that is.</p></section>
    <p id="search-methods">Searched, well.</p><section id="related-work"><p>Others, too.</p></section>
    <div class="comments-area"><p>I say, no.</p></div><div class="share-buttons">Send</div></article>"""
    assert pages.main_text(page) == "Start, of it.\nShares, that is.\nSearched, well.\nOthers, too."


def test_deep_and_broken_pages_take_time_in_proportion():
    began = time.monotonic()
    for part in ("<div>", "<div>a, b.", "<div class=ad>a.", '<p title="x>a', "<p a=", "<", "</div>", "<ul><li>"):
        pages.main_text(part * 100_000)
    assert time.monotonic() - began < 60


def test_long_page_loses_no_block(spark):
    page = "<body><nav>Menu</nav><article>" + "".join(f"<p>Line {i}, told.</p>" for i in range(5000)) + "</article>"
    text = pages.extract_text(spark.createDataFrame([(page,)], "html string")).select(F.length("text"), "text").first()
    assert text["text"] == "\n".join(f"Line {i}, told." for i in range(5000))
