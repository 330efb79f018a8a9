"""Shards hold every record once, in equal numbers and in random order."""

import glob
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from pitwall.llm.shards import write_shards


def test_shards_are_equal_whole_and_shuffled(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 50), [i], {"a": i}) for i in range(1003)]
    rows += [(None, None, None, None)] * 5 + [(1, "text 1 ", [1], {"a": 1})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, order array<int>, bucket map<string,int>")
    found = write_shards(docs, f"{tmp_path}/a", shards=7, bucket_bytes=10_000).toPandas()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 1
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in found.groupby("shard"))
    assert Counter(found.text.fillna("none")) == Counter("none" if r[1] is None else r[1] for r in rows)
    # Ids that were neighbours land anywhere: ranks in the shards don't go with them.
    ordered = found.dropna(subset="doc_id").sort_values(["shard", "slot"]).doc_id.to_numpy(float)
    assert abs(np.corrcoef(ordered, np.arange(len(ordered)))[0, 1]) < 0.1
    for path in glob.glob(f"{tmp_path}/a/shard=*/*.parquet"):
        slots = pq.ParquetFile(path).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)

    again = write_shards(docs.repartition(5), f"{tmp_path}/b", shards=7, bucket_bytes=10_000).toPandas()
    place = lambda table: sorted(zip(table.doc_id.fillna(-1), table.shard, table.slot))
    assert place(found) == place(again)
    other = write_shards(docs, f"{tmp_path}/c", shards=7, seed=1, bucket_bytes=10_000).toPandas()
    assert place(found) != place(other)


def test_fewer_rows_than_shards(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "shard long, text string")
    found = write_shards(docs, f"{tmp_path}/a", shards=40).toPandas()
    assert sorted(found.text) == ["a", "b"] and found.slot.tolist() == [0, 0] and found.shard.nunique() == 2
    assert write_shards(docs.limit(0), f"{tmp_path}/b").count() == 0
