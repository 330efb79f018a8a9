"""Pack tokenized documents into training sequences of equal length.

Every document becomes pieces of at most ``capacity`` ids. The histogram of their lengths
(at most ``capacity`` numbers) goes to the driver, where ``bins.plan_bins`` decides which
lengths share a sequence and how often. The n-th piece of a length then has a fixed place in
that plan, so the pieces only have to be numbered within their length: salted groups of about
the square root of a length's pieces are numbered on their own and shifted by the groups
before them. No group grows with the data any faster, however common a length is.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.bins import Plan, plan_bins
from pitwall.llm.tables import written
from pitwall.llm.vocabulary import SPLIT_PATTERN, parse_ranks, read_vocabulary


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: bytes) -> tiktoken.Encoding:
    added = json.loads(vocabulary)["added_tokens"] if vocabulary.startswith(b"{") else []
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(vocabulary),
                             special_tokens={token["content"]: token["id"] for token in added})


@lru_cache(maxsize=2)
def _patient_tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(vocabulary)


def text_ids(text: str, vocabulary: bytes) -> list[int]:
    """The ids of a text. The faster library gives up on very long runs of white space, where the
    other one, which takes JSON vocabularies, gives the same ids."""
    try:
        return _tokenizer(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2,
                  id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut only where longer than ``capacity``.

    Then the first piece is the short one. Columns: ``id_col``, piece (from 0), start (ids of
    the document before it), length, ids_crc32 (of unsigned little-endian 32-bit ids) and,
    with ``keep_ids``, those ids as binary. Null and empty texts consist of ``end_id``.
    Tokens that the vocabulary adds, such as an end-of-text mark, have their own id within texts too.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    ddl = "piece:int,start:bigint,length:bigint,ids_crc32:bigint"
    if keep_ids:
        fields, ddl = fields + [("ids", pa.binary())], ddl + ",ids:binary"

    @F.arrow_udf(f"array<struct<{ddl}>>")
    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            ids = np.array([*text_ids(text.as_py() or "", content.value), end_id], "<u4")
            bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            out.append([(i, a, b - a, zlib.crc32(part := ids[a:b].tobytes()), part)[:len(fields)]
                        for i, (a, b) in enumerate(zip(bounds, bounds[1:]))])
        return pa.array(out, pa.list_(pa.struct(fields)))

    return docs.select(id_col, F.inline(cut(F.col(text_col))))


class _Places:
    """Sequence and offset of the n-th piece of a length, by the plan."""

    def __init__(self, plan: Plan):
        rows, sequence, given = [], 0, {}
        for lengths, times in plan:
            offset = 0
            for length in dict.fromkeys(lengths):
                each = lengths.count(length)
                first = given.get(length, 0)
                rows.append((length << 48 | first, first, each, sequence, offset))
                given[length] = first + each * times
                offset += each * length
            sequence += times
        self.table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.table[:, 0], length << 48 | number, side="right") - 1
        _, first, each, sequence, offset = self.table[at].T
        turn, place = np.divmod(number - first, each)
        return sequence + turn, offset + place * length


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies, without gaps from offset 0.

    ``pieces`` has a column length of 1 to ``capacity``. It is written to the shared folder
    first, as it is read twice.
    """
    pieces = written(pieces, "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():     # at most `capacity` rows
        counts[row["length"]] = row["count"]
    places = _Places(plan_bins(counts, capacity))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], ["sequence_id", "offset"])

    salts = F.lit((np.sqrt(counts) + 1).astype(int).tolist())
    others = [c for c, kind in pieces.dtypes if kind != "binary"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*others), F.get(salts, F.col("length").cast("int"))))
    group = Window.partitionBy("length", "_salt")
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    shifts = salted.groupBy("length", "_salt").count().select(
        "length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    numbered = salted.withColumn("_number", F.row_number().over(group.orderBy(*others)) - 1)
    placed = numbered.join(shifts, ["length", "_salt"]).withColumn(
        "_place", place("length", F.col("_number") + F.col("_shift")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 ids.

    ``tokenizer_dir`` holds the vocabulary; by default TOKENIZER_DIR names it.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack_pieces(cut_documents(docs, vocabulary)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
