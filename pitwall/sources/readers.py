"""Readers for raw feeds.

Two layouts are supported:

* a **landing zone** of dated delivery folders, ``<landing>/<yyyy-MM-dd>/<feed file>``,
  holding the feeds in their delivered formats (CSV with or without a header, JSON
  lines, multi-line JSON, folders of either);
* **raw tables**, one Parquet table per feed holding the rows of every delivery with a
  ``file_date`` column (``<root>/raw_<feed>.parquet``), as a raw layer keeps them.

Every reader applies the feed's declared schema; nothing is inferred.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from pitwall.sources.feeds import FEEDS, Feed



def date_in_path(feed: Feed) -> str:
    """Pattern capturing the delivery folder date right before the feed's file or folder."""
    return r"/(\d{4}-\d{2}-\d{2})/" + re.escape(feed.path) + r"(/|$)"


def feed_struct(feed: Feed) -> StructType:
    return StructType.fromDDL(feed.schema)


def typed(df: DataFrame, feed: Feed, keep_file_date: bool = True) -> DataFrame:
    """Project a frame onto the feed's declared fields and types (plus ``file_date``)."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed_struct(feed).fields]
    if keep_file_date:
        cols.append(F.col("file_date").cast("string").alias("file_date"))
    return df.select(*cols)


class RawTables:
    """The raw layer as Parquet tables, one per feed, each holding every delivery."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, feed: str) -> str:
        return f"{self.root}/raw_{feed}.parquet"

    def feed(self, name: str) -> DataFrame:
        """All delivered rows of a feed, typed by its declaration, with ``file_date``."""
        return typed(self.spark.read.parquet(self.path(name)), FEEDS[name])

    def delivery(self, name: str, file_date: str) -> DataFrame:
        """The rows one delivery brought for a feed (filter pushed to the Parquet scan)."""
        return self.feed(name).where(F.col("file_date") == F.lit(file_date))

    def up_to(self, name: str, file_date: str | None = None) -> DataFrame:
        """Rows of every delivery up to and including ``file_date``; of all if it is None."""
        rows = self.feed(name)
        return rows if file_date is None else rows.where(F.col("file_date") <= F.lit(file_date))

    def last_delivery(self, *feeds: str) -> str:
        """The latest delivery date of the given feeds, by default of any."""
        dates = None
        for name in feeds or FEEDS:
            latest = self.feed(name).agg(F.max("file_date").alias("file_date"))
            dates = latest if dates is None else dates.unionByName(latest)
        return dates.agg(F.max("file_date")).first()[0]


class RemainingDeliveries(RawTables):
    """The raw layer as if one delivery had never come; of the facts, only the races that it brought rows of."""

    def __init__(self, raw: RawTables, withdrawn: str):
        super().__init__(raw.spark, raw.root)
        self.raw, self.withdrawn = raw, withdrawn

    def touched_races(self, name: str) -> DataFrame:
        return self.raw.delivery(name, self.withdrawn).select("raceId").distinct()

    def feed(self, name: str) -> DataFrame:
        rows = self.raw.feed(name).where(F.col("file_date") != F.lit(self.withdrawn))
        return rows.join(self.touched_races(name), "raceId", "left_semi") if FEEDS[name].kind == "fact" else rows


def reader_for(spark: SparkSession, feed: Feed, header: bool | None = None):
    reader = spark.read.schema(feed_struct(feed))
    opts = dict(feed.options)
    if header is not None and feed.format == "csv":
        opts["header"] = "true" if header else "false"
    for key, value in opts.items():
        reader = reader.option(key, value)
    return reader


def read_delivery(spark: SparkSession, landing: str, feed: Feed, file_date: str) -> DataFrame:
    """One delivered feed from ``<landing>/<file_date>/<feed path>``, typed.

    A missing delivery folder is not an error: it yields an empty frame with the feed's
    schema, which the load jobs treat as "nothing to do".
    """
    path = f"{landing.rstrip('/')}/{file_date}/{feed.path}"
    try:
        df = reader_for(spark, feed).format(feed.format).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        df = spark.createDataFrame([], feed_struct(feed))
    return df.withColumn("file_date", F.lit(file_date))


def read_all_deliveries(spark: SparkSession, landing: str, feed: Feed) -> DataFrame:
    """Every delivery of a feed in one scan; ``file_date`` comes from the folder name."""
    path = f"{landing.rstrip('/')}/*/{feed.path}"
    df = reader_for(spark, feed).format(feed.format).load(path)
    return df.withColumn("file_date", F.regexp_extract(F.col("_metadata.file_path"), date_in_path(feed), 1))


def read_untyped_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV read with no schema and no header option: ``_c0 .. _cN`` strings, header as data."""
    return spark.read.csv(path)


def register_raw_table(spark: SparkSession, feed: Feed, location: str, name: str) -> DataFrame:
    """(Re)create a catalog table over a feed's delivered files and return it.

    The table is dropped and created again, so registering twice replaces the earlier
    definition. CSV feeds keep their header option, JSON feeds their multi-line option.
    """
    opts = {"path": location, **feed.options}
    options_sql = ", ".join(f"{k} '{v}'" for k, v in opts.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({feed.schema}) USING {feed.format} OPTIONS ({options_sql})")
    return spark.table(name)
