"""Shuffle a corpus that fits no machine's memory, and write it as shards of equal row counts.

Two passes, as in an external shuffle. First every record goes to a bucket that a seeded hash
picks, which is small enough for one task's memory. Then each bucket is shuffled in memory
(Fisher-Yates) and written. The buckets, one after the other, are a random order of the whole
corpus; a shard is an equal part of that order. Where a bucket begins in it follows from the
bucket sizes, counted beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.session import new_run_folder

SHARD, SLOT = "shard", "slot"
OVERHEAD = 16                       # bytes that a record needs besides its text


def record_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (none if null) and a fixed overhead."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + OVERHEAD


def write_shards(docs: DataFrame, folder: str, shards: int = 40, seed: int = 0, bucket_bytes: int = 64 << 20,
                 text_col: str = "text") -> DataFrame:
    """Writes ``docs`` in random order as ``shards`` folders (shard=0, ...) and returns that table.

    Row counts of shards differ by one at most. Column ``slot`` numbers a shard's rows without
    gaps from 0, and its files hold them in that order. The same rows and seed always give the same
    shards, however Spark partitions the work. Input columns named shard or slot are replaced.
    Buckets hold about ``bucket_bytes`` of text, so their number grows with the corpus; the sizes
    of all buckets (eight bytes each) are sent to every task. Rows equal in every column share one.
    """
    docs = docs.drop(SHARD, SLOT)
    total = docs.agg(F.sum(record_size(text_col))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    # Every column counts, so that repeats of an id or a text spread over the buckets.
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *_hashable(docs)).alias("order"))
    keyed = keyed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    counted = keyed.groupBy("bucket").count().toArrow()
    sizes = np.zeros(buckets, dtype=np.int64)
    sizes[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    rows, begins = int(sizes.sum()), docs.sparkSession.sparkContext.broadcast(np.cumsum(sizes) - sizes)

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        number = key[0].as_py()
        # Rows arrive in any order: sorting them first makes the result repeatable.
        order = np.argsort(bucket["order"].to_numpy(), kind="stable")
        order = order[np.random.default_rng([seed, number]).permutation(len(order))]      # Fisher-Yates
        place = begins.value[number] + np.arange(len(order))
        shard = place * shards // rows
        slot = place - -(-shard * rows // shards)
        out = pa.Table.from_struct_array(bucket["row"]).take(pa.array(order))
        return out.append_column(SHARD, pa.array(shard)).append_column(SLOT, pa.array(slot))

    schema = StructType([*docs.schema.fields, StructField(SHARD, LongType()), StructField(SLOT, LongType())])
    # As many partitions as buckets: a task's work doesn't grow with the corpus.
    (keyed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(shuffle, schema).sortWithinPartitions(SHARD, SLOT)
     .write.partitionBy(SHARD).parquet(folder))
    return docs.sparkSession.read.schema(schema).parquet(folder)


def _hashable(docs: DataFrame) -> list[Column]:
    """All columns; maps, which have no hash, as lists of entries."""
    return [F.map_entries(name) if kind.startswith("map") else F.col(name) for name, kind in docs.dtypes]


def sharded_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, read back from the shards written to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    written = write_shards(docs, new_run_folder(spark, "shards"), shards)
    return written.select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), F.col(SHARD).cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
