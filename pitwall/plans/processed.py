"""The processed layer as a pure function of the raw deliveries.

Loading deliveries one by one (dimension snapshots replace their table, facts are
upserted by key) ends in a state that can be stated directly over all deliveries at
once: a snapshot table holds the rows of the last delivery, and a fact table holds,
per key, the row of the latest delivery that carried the key (after that delivery's
own de-duplication). Computing it that way takes one scan and one shuffle per table
instead of one read-merge-write cycle per delivery, so reports that need "the
processed table after delivery D" build on these functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import first_per_key, latest_per_key
from pitwall.sources.feeds import FEEDS, Feed
from pitwall.sources.readers import RawTables

FIRST_DELIVERY = "2021-03-21"

PROCESSED_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude"],
    "races": ["race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"],
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid", "position",
                "position_text", "position_order", "points", "laps", "time", "milliseconds",
                "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                   "q1", "q2", "q3"],
}
AUDIT = ["data_source", "file_date", "ingestion_date"]

#: Rows of a fact that a task sorts, on average at most; they fit its memory.
ROWS_PER_TASK = 2_000_000


def with_audit(df: DataFrame, data_source: str = "", loaded_at: Column | None = None) -> DataFrame:
    """Add ``data_source`` and ``ingestion_date`` next to the row's own ``file_date``."""
    return df.withColumns({
        "data_source": F.lit(data_source).cast("string"),
        "ingestion_date": loaded_at if loaded_at is not None else F.current_timestamp(),
    })


def processed_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Delivered rows mapped to processed columns, keeping ``file_date``."""
    return raw.select(*feed.columns(), F.col("file_date"))


def results_kept_per_delivery(raw_results: DataFrame) -> DataFrame:
    """Each delivery's results after its own de-duplication.

    Within a delivery, rows with equal (race, driver) keep only the lowest result id;
    exact repeats collapse with them. The output keeps ``file_date``.
    """
    rows = processed_rows(FEEDS["results"], raw_results)
    return first_per_key(rows, ["race_id", "driver_id", "file_date"], [F.col("result_id").asc()])


def snapshot_rows(feed: Feed, raw: DataFrame) -> DataFrame:
    """Processed rows of every delivered snapshot; a row repeated in a delivery counts once."""
    rows = processed_rows(feed, raw)
    if feed.name == "drivers":
        rows = rows.dropDuplicates(["driver_id", "file_date"])
    return rows


def by_race(rows: DataFrame, in_order: bool = False) -> DataFrame:
    """Delivered rows dealt by race, to more partitions the more rows there are.

    Left to itself, Spark joins partitions by their compressed size, and sorting those takes many times that.
    With ``in_order`` a partition holds neighbouring races, so that it writes few folders.
    """
    enough = rows.count() // ROWS_PER_TASK
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = rows.repartitionByRange if in_order else rows.repartition
    return deal(max(enough, usual), "raceId") if enough else deal("raceId")


def lap_set(lap: Column) -> Column:
    """Number of the set of 32 laps that a lap belongs to."""
    return F.shiftright(lap, 5)


def sets_with_repeats(laps: DataFrame) -> DataFrame:
    """Sets of a driver's laps in a race that hold a lap twice, from one delivery or several, or a NULL in a key.

    Each lap sets one bit of its set's number, so that few rows are shuffled. Laps are delivered rows.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lap").bitwiseAND(31))
    sets = laps.groupBy("raceId", "driverId", lap_set(F.col("lap")).alias("lap_set")).agg(
        F.count("*").alias("laps"), F.bit_or(bit).alias("bits"))
    null_key = F.col("raceId").isNull() | F.col("driverId").isNull() | F.col("lap_set").isNull()
    return sets.where(null_key | (F.bit_count("bits") != F.col("laps"))).select("raceId", "driverId", "lap_set")


def latest_checked(rows: DataFrame, keys: Sequence[str], found: Observation) -> DataFrame:
    """Per key the row of the latest delivery; copies within a delivery count once.

    ``found`` counts the rows with a NULL in their key (``nulls``), and those that share key and delivery
    with a different row (``repeats``), while the result is written.
    """
    rest = [c for c in rows.columns if c not in (*keys, "file_date")]
    window = Window.partitionBy(*keys).orderBy(F.col("file_date").desc(), *rest)
    marked = rows.withColumns({"__nth": F.row_number().over(window), "__place": F.rank().over(window),
                               "__before": F.lag("file_date").over(window)})
    null_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    differs = (F.col("__nth") == F.col("__place")) & (F.col("__before") == F.col("file_date"))
    return marked.observe(found, F.count_if(null_key).alias("nulls"), F.count_if(differs).alias("repeats")).where(
        F.col("__nth") == 1).drop("__nth", "__place", "__before")


def fact_table(feed: Feed, raw_upto: DataFrame) -> DataFrame:
    """A fact table after loading every given delivery in date order (without audit columns).

    Rows are hash-partitioned once by ``race_id``; every key of the facts contains
    ``race_id``, so the per-delivery dedupe and the latest-delivery pick reuse that one
    shuffle. ``race_id`` has many values and spreads evenly, unlike drivers, where a
    single long-career driver can hold a large share of all rows.
    """
    if feed.name == "results":
        kept = results_kept_per_delivery(by_race(raw_upto))
    else:
        kept = processed_rows(feed, by_race(raw_upto))
    return latest_per_key(kept, list(feed.keys))


class ProcessedLayer:
    """Processed tables as they stand after delivery ``upto``, by default the last one."""

    def __init__(self, raw: RawTables, upto: str | None = None, data_source: str = "",
                 loaded_at: Column | None = None):
        self.raw = raw
        self.upto = upto
        self.data_source = data_source
        self.loaded_at = loaded_at

    def _audit(self, df: DataFrame, name: str) -> DataFrame:
        return with_audit(df, self.data_source, self.loaded_at).select(*PROCESSED_COLUMNS[name], *AUDIT)

    def fact(self, name: str, audit: bool = True) -> DataFrame:
        df = fact_table(FEEDS[name], self.raw.up_to(name, self.upto))
        return self._audit(df, name) if audit else df

    def snapshot(self, name: str, audit: bool = True) -> DataFrame:
        """The processed snapshot table: the rows of the latest delivery up to ``upto``."""
        rows = self.raw.up_to(name, self.upto)
        latest = rows.agg(F.max("file_date").alias("file_date"))
        # ``latest`` is a single aggregated row, so broadcasting it is bounded by construction.
        df = snapshot_rows(FEEDS[name], rows.join(F.broadcast(latest), "file_date", "left_semi"))
        return self._audit(df, name) if audit else df

    def snapshots(self, name: str) -> DataFrame:
        """Processed rows of every snapshot up to ``upto``, keyed additionally by file_date."""
        return snapshot_rows(FEEDS[name], self.raw.up_to(name, self.upto))

    def results(self, audit: bool = True) -> DataFrame:
        return self.fact("results", audit)

    def kept_results(self) -> DataFrame:
        """Per-delivery de-duplicated results of every delivery up to ``upto``."""
        return results_kept_per_delivery(self.raw.up_to("results", self.upto).repartition("raceId"))
