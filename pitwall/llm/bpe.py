"""Byte-level BPE encoding and decoding in linear time.

A sequence of tokens is what the merges make of a text exactly if each two neighbours stay
apart when merged alone. So instead of merging, a word's tokens are searched for: an
Aho-Corasick automaton over its bytes (as Latin-1, a character a byte) gives the longest
vocabulary entry at each place; where it doesn't fit, the next shorter one is tried, and a
dead end steps back. Which neighbours fit is remembered, as are the words already encoded. Work is
per row, without a shuffle.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary

_REMEMBERED_WORDS = 800_000        # memory, not results, depends on it

_START = (1 << 31) - 1                  # stands before a word's first token


class ByteBpe:
    def __init__(self, vocabulary: bytes):
        self.ranks = parse_ranks(vocabulary)
        self.tokens = {i: token for token, i in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}
        self.lengths = {i: len(token) for token, i in self.ranks.items()}
        self.whole = {token.decode("latin-1"): i for token, i in self.ranks.items()}
        self.reach = max(self.lengths.values())
        #: The next shorter entry that a token begins with; -1 after a single byte.
        self.shorter = {i: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)
                        for token, i in self.ranks.items()}
        self.entries = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            self.entries.add_word(token.decode("latin-1"), i)
        self.entries.make_automaton()

    def _merged(self, word: bytes) -> list[bytes]:
        """Plain merging, lowest rank first; for the few bytes of two tokens."""
        none, rank = len(self.ranks), self.ranks.get
        parts = [word[i:i + 1] for i in range(len(word))]
        costs = [rank(word[i:i + 2], none) for i in range(len(word) - 1)]
        while costs and (least := min(costs)) < none:
            i = costs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del costs[i]
            if i:
                costs[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(costs):
                costs[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens as neighbours; the answer is remembered."""
        if len(self.pairs) >= _REMEMBERED_WORDS:
            self.pairs.clear()
        a, b = self.tokens.get(left, b""), self.tokens[right]
        apart = self.pairs[left << 32 | right] = self._merged(a + b) == ([a, b] if a else [b])
        return apart

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given as Latin-1."""
        if (whole := self.whole.get(word)) is not None:
            return [whole]
        size, reach, search = len(word), self.reach, self.entries.iter_long
        lengths, shorter, known = self.lengths, self.shorter, self.pairs.get
        ids = [_START]
        dead = bytearray(size + 1)
        place = 0
        while place < size:
            left = ids[-1]
            token = next(search(word[place:place + reach]))[1]       # the longest that begins here
            while True:
                if token < 0:                                  # none fits: shorten the one before
                    dead[place] = 1
                    token = ids.pop()
                    left = ids[-1]
                    place -= lengths[token]
                elif not dead[end := place + lengths[token]]:
                    fits = known(left << 32 | token)
                    if fits or fits is None and self.fits(left, token):
                        break
                token = shorter[token]
            ids.append(token)
            place = end
        return ids[1:]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words, out = self.words, []
        for word in self.split(text):
            ids = words.get(word)
            if ids is None:
                found = self.encode_word(word.encode().decode("latin-1"))
                ids = pack(f"<{len(found)}I", *found)
                if len(word) <= 64:
                    if len(words) >= _REMEMBERED_WORDS:
                        words.clear()
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> ByteBpe:                  # built once in each Python worker
    return ByteBpe(vocabulary)


def encode_bpe(docs: DataFrame, vocabulary: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """``docs`` with each text's ids in ``out_col``: binary, little-endian unsigned 32-bit.

    ``vocabulary`` is the path of a rank file or JSON tokenizer. Strings of special tokens
    are ordinary text; null and empty texts have no ids. An older ``out_col`` is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _tokenizer(content.value)
        return pa.array((bpe.encode(x.as_py() or "") for x in texts), pa.binary(), size=len(texts))

    return docs.withColumn(out_col, encode(F.col(text_col)))


def decode_bpe(docs: DataFrame, vocabulary: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids_col`` stands for in ``out_col``; null ids give none."""
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        bpe = _tokenizer(content.value)
        return pa.array((bpe.decode(x.as_py() or b"") for x in ids), pa.binary(), size=len(ids))

    return docs.withColumn(out_col, decode(F.col(ids_col)))


def id_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the vocabulary; by default TOKENIZER_DIR names it.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    coded = decode_bpe(encode_bpe(docs, vocabulary), vocabulary)
    return coded.select("doc_id", id_count(F.col("ids")).alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
