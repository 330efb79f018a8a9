"""Keyed upserts and partition rewrites on plain Parquet tables.

Parquet has no MERGE, so an upsert is composed from DataFrame operations:

1. check the source keys: NULL keys would never match and repeated keys would make
   the result depend on row order, so both fail with a clear error;
2. find the partitions the source touches and read only those from the target;
3. merge with a join (``merge_fn``), e.g. keep target rows whose key the source does
   not hold and add every source row;
4. overwrite only the touched partitions (dynamic partition overwrite). Spark writes all
   rows to a folder of their own before it replaces a partition, so the target is never
   overwritten while it is being read. Tables without partitions are staged for that.

Writers of one table are assumed to run one at a time; readers get no snapshot
isolation while the final step replaces partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from pitwall.operators.reuse import materialize

#: Values that are sent to every executor at most, to find the rows that share them.
MOST_SENT = 5_000_000
#: Tables are rewritten often: this takes a fifth less disk than Spark's default, for little more time.
COMPRESSION = "zstd"


class UpsertKeyError(ValueError):
    """The source of an upsert holds NULL or repeated keys."""


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created (through the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file atomically; False if it already exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(hpath))


def check_keys(source: DataFrame, keys: Sequence[str], what: str = "upsert source") -> int:
    """Fail on NULL or repeated keys; return the number of source rows (one pass)."""
    any_null = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull().cast("int")
    per_key = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                        F.max(any_null).alias("null_key"))
    stats = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                        F.coalesce(F.max("n"), F.lit(0)).alias("max_n"),
                        F.coalesce(F.sum("null_key"), F.lit(0)).alias("nulls")).first()
    if stats["nulls"]:
        raise UpsertKeyError(f"{what}: {stats['nulls']} key(s) with a NULL in {list(keys)}")
    if stats["max_n"] > 1:
        raise UpsertKeyError(f"{what}: key {list(keys)} repeated (up to {stats['max_n']} rows per key)")
    return int(stats["rows"])


def among(column: str, values: Iterable) -> Column:
    """True where the column has one of the values, NULL included if it is among them."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def merge_into(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str],
               merge_fn: Callable[[DataFrame, DataFrame], DataFrame], staging: str,
               partition_col: str | None = None, schema: StructType | None = None,
               first_load: Callable[[DataFrame], DataFrame] | None = None, within: str | None = None) -> list | None:
    """Merge ``source`` into the table at ``path`` with ``merge_fn(target_part, source)``.

    Only the partitions holding source rows are read and rewritten. ``within`` names a column in which
    rows agree that change each other: the others of these partitions are copied without a shuffle.
    ``first_load`` shapes the source when the table does not exist yet (it is created). Returns the
    partition values written, one per folder (None when unpartitioned).
    """
    cols = schema.fieldNames() if schema is not None else source.columns
    touched = [r[0] for r in source.select(partition_col).distinct().collect()] if partition_col else None
    if not table_exists(spark, path):
        first = first_load(source) if first_load else source
        _write(first.select(*cols), path, partition_col, "append")      # a table without rows may have a folder
        return touched
    target = read_table(spark, path, schema)
    if not partition_col:
        _write(merge_fn(target, source).select(*cols), staging, None, "errorifexists")
        read_table(spark, staging, schema).write.mode("overwrite").parquet(path, compression=COMPRESSION)
        remove_own_folder(spark, staging)
        return touched
    target = target.where(among(partition_col, touched))
    others = None
    if within:
        shared = materialize(source.select(within).distinct())
        if shared.count() <= MOST_SENT:
            shared = F.broadcast(shared)
        others = target.join(shared, within, "left_anti")
        target = target.join(shared, within, "left_semi")
    merged = gathered(merge_fn(target, source).select(*cols), partition_col)
    rewrite_partitions(merged.unionByName(others.select(*cols)) if within else merged, path, partition_col)
    return touched


def rewrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions present in ``df``, which may read them: they stay until all rows are written."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(
        path, compression=COMPRESSION)


def gathered(df: DataFrame, partition_col: str | None) -> DataFrame:
    """Rows of a partition together, so that it gets few files; a large one is split by size."""
    return df.hint("rebalance", partition_col) if partition_col else df


def _write(df: DataFrame, path: str, partition_col: str | None, mode: str) -> None:
    writer = gathered(df, partition_col).write.mode(mode)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path, compression=COMPRESSION)


def replace_matching(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Upsert of whole rows: source rows replace target rows with the same key."""
    def merge(target: DataFrame, source: DataFrame) -> DataFrame:
        kept = target.join(source.select(*keys), list(keys), "left_anti")
        return kept.unionByName(source.select(*target.columns))
    return merge


def update_selected(keys: Sequence[str], update_cols: Sequence[str], now: Column,
                    created: str = "created_date", updated: str = "updated_date"
                    ) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Upsert that, on a match, updates only ``update_cols`` and stamps ``updated``.

    New keys are inserted with ``created`` = now and ``updated`` NULL; unmatched target
    rows stay as they are.
    """
    def merge(target: DataFrame, source: DataFrame) -> DataFrame:
        t, s = target.alias("t"), source.alias("s")
        cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
        joined = t.join(s, cond, "full_outer")
        in_t = F.lit(True)
        for k in keys:
            in_t = in_t & F.col(f"t.{k}").isNotNull()
        in_s = F.lit(True)
        for k in keys:
            in_s = in_s & F.col(f"s.{k}").isNotNull()
        out = []
        for c in target.columns:
            if c == created:
                out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(now).alias(c))
            elif c == updated:
                out.append(F.when(in_t & in_s, now).otherwise(F.col(f"t.{c}")).cast("timestamp").alias(c))
            elif c in update_cols:
                out.append(F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
            else:
                out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
        return joined.select(*out)
    return merge


def upsert(spark: SparkSession, path: str, source: DataFrame, keys: Sequence[str], staging: str,
           partition_col: str | None = None, schema: StructType | None = None) -> None:
    """Matched rows take all source values, new keys are added, other rows stay."""
    check_keys(source, keys)
    merge_into(spark, path, source, keys, replace_matching(keys), staging, partition_col, schema)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str, emptied: Iterable = ()) -> None:
    """Replace only the partitions present in ``df``; create the table on first use.

    Dynamic overwrite leaves partitions that ``df`` has no rows of as they are; those listed in
    ``emptied`` are overwritten by a file without rows.
    """
    rewrite_partitions(gathered(df, partition_col), path, partition_col)
    empty_partitions(df, path, partition_col, emptied)


def empty_partitions(df: DataFrame, path: str, partition_col: str, emptied: Iterable) -> None:
    """Overwrite partitions by a file without rows, with the columns of ``df``."""
    for value in emptied:
        folder = f"{path}/{partition_col}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        if path_exists(df.sparkSession, folder):
            df.sparkSession.createDataFrame([], df.drop(partition_col).schema).write.mode("overwrite").parquet(folder)


def replace_table(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace a whole table (a snapshot load)."""
    _write(df, path, partition_col, "overwrite")
