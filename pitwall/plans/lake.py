"""The lake: processed and presentation tables on shared storage, loaded delivery by delivery.

Layout under a lake root::

    processed/circuits  constructors  drivers        snapshots, replaced per delivery
    processed/races                                  snapshot laid out by race_year
    processed/results  pit_stops  lap_times  qualifying   facts, upserted by key
    presentation/race_results  calculated_race_results     upserted marts
    presentation/driver_standings  constructor_standings   replaced per touched season

Fact tables and the two upserted marts are laid out by ``race_bucket`` =
``race_id div race_bucket_width``: every key contains ``race_id``, so an upsert only
rewrites the buckets of the races a delivery touches, and the number of folders stays
bounded as races accumulate (a folder per race would mean millions of tiny folders).

A delivery is applied by :meth:`Lake.apply_delivery`: the eight feed ingestions (each
independent of the others), then race_results, then both standings and the scored
results. :func:`rebuild` states the same end state in one pass over all deliveries.

A load may stop anywhere. Each step finds its work in stored tables and can be repeated, and a
marker ``_loads/<file_date>/<table>`` says that a table has taken in a delivery, so that
:meth:`Lake.resume` finishes what is left. Rows of race_results keep the season of the row they
replaced (column ``replaced``, which readers don't see): standings of that season change too.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from pitwall.operators.dedupe import first_per_key
from pitwall.operators.merge import (
    COMPRESSION,
    MOST_SENT,
    UpsertKeyError,
    among,
    check_keys,
    create_marker,
    empty_partitions,
    gathered,
    merge_into,
    overwrite_partitions,
    path_exists,
    read_table,
    remove_own_folder,
    replace_matching,
    replace_table,
    rewrite_partitions,
    update_selected,
)
from pitwall.operators.reuse import materialize
from pitwall.plans import marts
from pitwall.plans.processed import (
    AUDIT, PROCESSED_COLUMNS, ROWS_PER_TASK, ProcessedLayer, by_race, lap_set, latest_checked, processed_rows,
    sets_with_repeats, with_audit)
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS, Feed
from pitwall.sources.readers import RawTables, RemainingDeliveries

RACE_BUCKET = "race_bucket"
REPLACED = "replaced"
#: How many folders a task writes to at once. Rewritten tables hold many more rows than fit a sort in memory.
OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Files that a folder gets on average at most, where delivered rows are stored without a shuffle.
MOST_FILES = 8
STANDINGS = ["driver_standings", "constructor_standings"]
MART_TABLES = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]
ALL_TABLES = [*FEEDS, *MART_TABLES]

SEASON = StructType([StructField("race_year", IntegerType())])

DeliverySource = Callable[[str, str], DataFrame]   # (feed name, file_date) -> typed raw rows


def in_seasons(seasons: Collection[int | None]) -> Column:
    """True for rows of the given seasons, NULL included if it is among them."""
    known = F.col("race_year").isin([y for y in seasons if y is not None])
    return known | F.col("race_year").isNull() if None in seasons else known


class Lake:
    def __init__(self, spark: SparkSession, root: str, race_bucket_width: int = 1000,
                 data_source: str = "", clock: Column | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.width = race_bucket_width
        self.data_source = data_source
        self.clock = clock if clock is not None else F.current_timestamp()
        if spark.conf.get(OPEN_FOLDERS) == "0":             # Spark's default: sort all rows by folder first
            spark.conf.set(OPEN_FOLDERS, "200")
        self._declared: dict[str, StructType] = {}
        self.written: dict[str, list] = {}    # race buckets each table's last upsert wrote

    # -- storage -----------------------------------------------------------------------
    def layer(self, table: str) -> str:
        return "processed" if table in FEEDS else "presentation"

    def path(self, table: str) -> str:
        return f"{self.root}/{self.layer(table)}/{table}"

    def staging(self, table: str) -> str:
        return new_run_folder(self.spark, f"staging-{table}")

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def partition_col(self, table: str) -> str | None:
        if table == "races":
            return "race_year"
        if table in STANDINGS:
            return "race_year"
        if table in ("circuits", "constructors", "drivers"):
            return None
        return RACE_BUCKET

    def columns(self, table: str) -> list[str]:
        return [*PROCESSED_COLUMNS[table], *AUDIT] if table in FEEDS else marts.MART_COLUMNS[table]

    def declared(self, table: str) -> StructType:
        """The table's columns and types, whether it is stored yet or not."""
        if table not in self._declared:
            self._declared[table] = self.empty(table).schema if table in FEEDS else StructType.fromDDL(
                marts.MART_SCHEMAS[table])
        return self._declared[table]

    def stored_schema(self, table: str) -> StructType:
        """The declared columns and those that only serve the table's layout and its loads."""
        fields = list(self.declared(table).fields)
        if table == "race_results":
            fields.append(StructField(REPLACED, SEASON))
        if self.partition_col(table) == RACE_BUCKET:
            fields.append(StructField(RACE_BUCKET, LongType()))
        return StructType(fields)

    def stored(self, table: str) -> DataFrame:
        """A table with its layout columns; no rows if none was ever stored.

        Reading with the declared types spares a look into the files, and gives columns that older
        files lack as NULL.
        """
        schema = self.stored_schema(table)
        return (read_table(self.spark, self.path(table), schema) if self.exists(table)
                else self.spark.createDataFrame([], schema))

    def read(self, table: str) -> DataFrame:
        """A table with its declared columns (layout columns dropped)."""
        return self.stored(table).select(*self.columns(table))

    def empty(self, table: str) -> DataFrame:
        """No rows of a feed's table, with its columns and types."""
        feed = FEEDS[table]
        rows = processed_rows(feed, self.spark.createDataFrame([], f"{feed.schema}, file_date string"))
        return with_audit(rows, self.data_source, self.clock).select(*self.columns(table))

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(RACE_BUCKET, F.floor(F.col("race_id") / F.lit(self.width)).cast("long"))

    # -- which deliveries a table has taken in --------------------------------------------
    def _marker(self, table: str, file_date: str) -> str:
        return f"{self.root}/_loads/{file_date}/{table}"

    def mark_loaded(self, table: str, file_date: str) -> None:
        create_marker(self.spark, self._marker(table, file_date))

    def lacking(self, file_date: str) -> list[str]:
        """The tables, in loading order, that have not taken in the delivery."""
        return [t for t in ALL_TABLES if not path_exists(self.spark, self._marker(t, file_date))]

    # -- ingestion ---------------------------------------------------------------------
    def ingest(self, feed: Feed, delivered: DataFrame, file_date: str) -> bool:
        """Load one delivered feed; False when the delivery holds no rows (nothing done)."""
        loaded = not delivered.isEmpty()
        if loaded:
            self._write_feed(feed, delivered, file_date)
        self.mark_loaded(feed.name, file_date)
        return loaded

    def _write_feed(self, feed: Feed, delivered: DataFrame, file_date: str) -> None:
        if feed.kind == "snapshot":
            rows = feed.to_processed(delivered)
            if feed.name == "drivers":
                rows = rows.dropDuplicates()                  # repeated rows in a delivery
            out = with_audit(rows.withColumn("file_date", F.lit(file_date)), self.data_source, self.clock)
            replace_table(out.select(*self.columns(feed.name)), self.path(feed.name), self.partition_col(feed.name))
            return
        self._upsert_fact(feed, delivered.withColumn("file_date", F.lit(file_date)), f"{feed.name} delivery {file_date}")

    def ingest_together(self, feed: Feed, delivered: DataFrame) -> list[str]:
        """Load several deliveries of a fact, told apart by ``file_date``, with one upsert; returns their dates.

        The table ends up as after loading them one by one in date order, but is rewritten only once.
        The rows are stored first, as parsing delivered files for every pass over them takes longer.
        """
        staging = self.staging(f"{feed.name}-arrived")
        delivered.write.parquet(staging, compression=COMPRESSION)
        delivered = read_table(self.spark, staging, delivered.schema)
        dates = [r[0] for r in delivered.select("file_date").distinct().orderBy("file_date").collect()]
        if dates:
            self._upsert_fact(feed, delivered, f"{feed.name} deliveries {', '.join(dates)}")
        remove_own_folder(self.spark, staging)
        for file_date in dates:
            self.mark_loaded(feed.name, file_date)
        return dates

    def _upsert_fact(self, feed: Feed, delivered: DataFrame, what: str) -> None:
        path = self.path(feed.name)
        self.written.pop(feed.name, None)
        if not self.exists(feed.name):
            self._write_checked(feed, delivered, path, what)
            return
        staging = self.staging(f"{feed.name}-delivery")
        self._write_checked(feed, delivered, staging, what)
        self.written[feed.name] = merge_into(
            self.spark, path, read_table(self.spark, staging, self.stored_schema(feed.name)), feed.keys,
            replace_matching(feed.keys), self.staging(feed.name), RACE_BUCKET, self.stored_schema(feed.name), within="race_id")
        remove_own_folder(self.spark, staging)

    def _write_checked(self, feed: Feed, delivered: DataFrame, path: str, what: str) -> None:
        """Write a fact's rows, the latest delivery's for each key, to a new folder with one shuffle at most.

        With NULL or repeated keys in a delivery, the folder goes again and the load fails.
        """
        found = Observation()
        ready, delivered = self._laps_apart(delivered) if feed.name == "lap_times" else (None, delivered)
        rows = processed_rows(feed, by_race(delivered, in_order=True))
        if feed.name == "results":
            rows = first_per_key(rows, ["race_id", "driver_id", "file_date"], [F.col("result_id").asc()])
        rows = latest_checked(rows, feed.keys, found)
        if ready is not None:
            rows = rows.unionByName(processed_rows(feed, ready))
        rows = with_audit(rows, self.data_source, self.clock)
        (self.with_bucket(rows.select(*self.columns(feed.name))).write.mode("errorifexists")
         .partitionBy(RACE_BUCKET).parquet(path, compression=COMPRESSION))
        bad = {k: n for k, n in found.get.items() if n}
        if bad:
            remove_own_folder(self.spark, path)
            raise UpsertKeyError(f"{what}: rows with NULL or repeated keys {list(feed.keys)}: {bad}")

    def _laps_apart(self, laps: DataFrame) -> tuple[DataFrame | None, DataFrame]:
        """Delivered laps that can be stored as they come, and those among which a key may repeat.

        Laps are by far the most rows, and hardly any are sent twice. They are taken apart if there are many
        and each race lies together in the delivered files; otherwise the table would get many small files.
        """
        if laps.count() <= ROWS_PER_TASK:
            return None, laps
        parts = self.with_bucket(laps.select(F.col("raceId").alias("race_id"), F.spark_partition_id().alias("part")))
        folders, files = parts.select(RACE_BUCKET, "part").distinct().groupBy(RACE_BUCKET).count().agg(
            F.count("*"), F.sum("count")).first()
        if files > MOST_FILES * folders:
            return None, laps
        repeats = materialize(sets_with_repeats(laps))
        keys = repeats.columns
        found, unknown = repeats.agg(F.count("*"), F.count_if(reduce(Column.__or__, [F.col(k).isNull() for k in keys]))).first()
        if unknown or found > MOST_SENT:                     # NULL keys fail the load; with many repeats all laps are sorted
            return None, laps
        rows = laps.withColumn("lap_set", lap_set(F.col("lap")))
        return rows.join(F.broadcast(repeats), keys, "left_anti"), rows.join(F.broadcast(repeats), keys, "left_semi")

    def delivered_rows(self, table: str, file_date: str) -> DataFrame:
        """Rows a delivery wrote into a fact table, reading only the buckets it touched."""
        rows = self.stored(table).where(F.col("file_date") == F.lit(file_date))
        if table in self.written:
            rows = rows.where(among(RACE_BUCKET, self.written[table]))       # prunes partitions
        return rows.select(*self.columns(table))

    @contextmanager
    def exclusive(self, label: str = "load"):
        """Hold the lake's load lock: a marker file created atomically, removed on exit.

        A second load while one runs fails at once instead of interleaving its writes.
        A load whose process dies leaves the marker behind; an operator removes it after
        checking that no load is running (the next successful load then repairs the
        touched partitions, as every step is an idempotent upsert or overwrite).
        """
        marker = f"{self.root}/_{label}.lock"
        if not create_marker(self.spark, marker):
            raise RuntimeError(f"another {label} holds {marker}; loads run one at a time")
        try:
            yield self
        finally:
            remove_own_folder(self.spark, marker)

    # -- marts for one delivery -------------------------------------------------------------
    def build_race_results(self, file_date: str) -> int:
        """Upsert the delivery's results, denormalised, keyed by (race_id, driver_name).

        Returns the number of rows written.
        """
        self.written.pop("race_results", None)
        results = self.delivered_rows("results", file_date)
        rows = marts.race_result_rows(results, self.read("races"), self.read("circuits"),
                                      self.read("drivers"), self.read("constructors"))
        source = first_per_key(rows, marts.upsert_group(), [F.col("driver_id").asc()]).drop("driver_id")
        source = materialize(self.with_bucket(source.withColumn("created_date", self.clock)
                                              .select(*marts.RACE_RESULTS_COLUMNS)))
        keys = ["race_id", "driver_name"]
        replace = replace_matching(keys)
        same_delivery = F.col("file_date") == F.lit(file_date)

        def merge(target: DataFrame, source: DataFrame) -> DataFrame:
            # A row that this very delivery wrote before, in a load that stopped, keeps its note
            # of the season it replaced.
            before = target.where(F.col("driver_name").isNotNull()).select(
                *keys, F.when(same_delivery, F.col(REPLACED)).otherwise(F.struct("race_year")).alias(REPLACED))
            # A NULL driver name equals no stored one: such rows are added, and those of an
            # earlier run of the same delivery make room for them.
            again = F.col("driver_name").isNull() & same_delivery
            return replace(target.where(~again), source.drop(REPLACED).join(before, keys, "left"))

        written = source.count()
        if written:
            self.written["race_results"] = merge_into(
                self.spark, self.path("race_results"), source.withColumn(REPLACED, F.lit(None).cast(SEASON)), keys, merge,
                self.staging("race_results"), RACE_BUCKET, self.stored_schema("race_results"), within="race_id")
        return written

    def touched_seasons(self, file_date: str) -> dict[int | None, bool]:
        """Seasons that gained rows of race_results from the delivery (True), or only lost some
        that it moved to another season (False).

        One value per season: a bounded list, pushed to the Parquet scans as a filter.
        """
        if not self.exists("race_results"):
            return {}
        written = self.stored("race_results").where(F.col("file_date") == F.lit(file_date))
        if "race_results" in self.written:
            written = written.where(among(RACE_BUCKET, self.written["race_results"]))
        gained, lost = F.struct("race_year", F.lit(True).alias("gained")), F.struct(
            F.col(f"{REPLACED}.race_year"), F.lit(False).alias("gained"))
        seasons = written.select(F.inline(F.when(F.col(REPLACED).isNull(), F.array(gained))
                                          .otherwise(F.array(gained, lost))))
        return dict(map(tuple, seasons.groupBy("race_year").agg(F.max("gained")).collect()))

    def build_standings(self, table: str, file_date: str, touched: dict[int | None, bool] | None = None) -> None:
        """Recompute standings for the seasons the delivery touched, replacing them.

        A season left without results has no standings.
        """
        touched = self.touched_seasons(file_date) if touched is None else touched
        if not touched:
            return
        results = self.read("race_results").where(in_seasons(touched))
        left = {season for season, gained in touched.items() if not gained}
        if left:
            left -= {r[0] for r in results.where(in_seasons(left)).select("race_year").distinct().collect()}
        build = marts.driver_standings if table == "driver_standings" else marts.constructor_standings
        overwrite_partitions(build(results).select(*self.columns(table)), self.path(table), "race_year", emptied=left)

    def build_calculated_results(self, file_date: str, cutoff: int = 10) -> int:
        """Selective upsert of the delivery's top-ten finishes into the scored table.

        Returns the number of rows added or updated.
        """
        results = self.delivered_rows("results", file_date)
        rows = marts.scored_rows(results, self.read("races"), self.read("drivers"),
                                 self.read("constructors"), cutoff).drop("file_date")
        source = materialize(self.with_bucket(rows.withColumns({
            "created_date": self.clock, "updated_date": F.lit(None).cast("timestamp")})
            .select(*marts.CALCULATED_COLUMNS)))
        keys = ["driver_id", "race_id"]
        written = check_keys(source, keys, f"scored results {file_date}")
        if written:
            merge_into(self.spark, self.path("calculated_race_results"), source, keys,
                       update_selected(keys, ["position", "points", "calculated_points"], self.clock),
                       self.staging("calculated_race_results"), RACE_BUCKET, self.stored_schema("calculated_race_results"),
                       within="race_id")
        return written

    def build_mart(self, table: str, file_date: str, touched: dict[int | None, bool] | None = None) -> int:
        """Refresh one mart from the delivery. Returns the rows written, 0 for standings.

        Standings read race_results, so they come after it; ``touched`` gives the seasons where they are
        known. Without all four dimension tables no result finds its match and nothing is done.
        """
        written = 0
        if all(self.exists(t) for t in ("results", "races", "circuits", "drivers", "constructors")):
            if table == "race_results":
                written = self.build_race_results(file_date)
            elif table == "calculated_race_results":
                written = self.build_calculated_results(file_date)
            else:
                self.build_standings(table, file_date, touched)
        self.mark_loaded(table, file_date)
        return written

    def refresh_mart(self, table: str, file_date: str) -> tuple[int, int, int, int]:
        """Refresh one mart from the delivery; its rows before, replaced, written and after.

        For standings every row of a touched season counts, as replaced and as written.
        """
        touched = self.touched_seasons(file_date) if table in STANDINGS else {}

        def rows() -> tuple[int, int]:
            return tuple(self.read(table).agg(F.count("*"), F.count_if(in_seasons(touched)) if touched else F.lit(0)).first())

        before, _ = rows()
        written = self.build_mart(table, file_date, touched or None)
        after, in_touched = rows()
        written = written or in_touched
        return before, before + written - after, written, after

    # -- whole deliveries -------------------------------------------------------------------
    def apply_delivery(self, source: DeliverySource, file_date: str) -> dict[str, bool]:
        """Ingest all eight feeds of a delivery, then refresh the marts.

        Returns, per feed, whether the delivery held rows. A delivery with no rows
        changes nothing.
        """
        with self.exclusive():
            return self._apply(source, file_date)

    def _apply(self, source: DeliverySource, file_date: str, tables: list[str] | None = None) -> dict[str, bool]:
        """Load the delivery into ``tables``, by default all: feeds first, then the marts."""
        tables = ALL_TABLES if tables is None else tables
        loaded = self.ingest_all(source, file_date, [t for t in tables if t in FEEDS])
        if "race_results" in tables:
            self.build_mart("race_results", file_date)
        # Standings wait for race_results. The scored results read only the processed layer,
        # and all three write different tables, so they run as concurrent jobs.
        rest = [t for t in tables if t in MART_TABLES and t != "race_results"]
        touched = self.touched_seasons(file_date) if set(rest) & set(STANDINGS) else None
        with ThreadPoolExecutor(max_workers=len(MART_TABLES)) as pool:
            list(pool.map(lambda t: self.build_mart(t, file_date, touched), rest))
        return loaded

    def load_table(self, table: str, source: DeliverySource, file_date: str) -> None:
        """Bring a single table up to the delivery. Marts read the tables before them in loading order."""
        if table in FEEDS:
            self.ingest(FEEDS[table], source(table, file_date), file_date)
        else:
            self.build_mart(table, file_date)

    def resume(self, source: DeliverySource, file_dates: list[str]) -> dict[str, list[str]]:
        """Finish a load that stopped part-way, and load the deliveries after it.

        ``file_dates`` are all deliveries. They are loaded in date order, so those before a complete one
        are complete too; of the others only what their markers lack is loaded. Returns the
        tables loaded per delivery.
        """
        done: dict[str, list[str]] = {}
        with self.exclusive():
            for file_date in sorted(file_dates, reverse=True):
                if not (lacking := self.lacking(file_date)):
                    break
                done[file_date] = lacking
            done = dict(sorted(done.items()))
            for file_date, tables in done.items():
                self._apply(source, file_date, tables)
        return done

    def ingest_all(self, source: DeliverySource, file_date: str, feeds: list[str] | None = None) -> dict[str, bool]:
        """The feed ingestions of a delivery, by default all eight, run as concurrent Spark jobs.

        The feeds do not depend on each other, so small feeds do not wait for large ones
        and the cluster is kept busy; each ingestion writes only its own table.
        """
        names = list(FEEDS) if feeds is None else feeds
        with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
            return dict(zip(names, pool.map(lambda n: self.ingest(FEEDS[n], source(n, file_date), file_date), names)))

    def row_counts(self, tables: list[str]) -> DataFrame:
        """One row per table with its current row count (counted by Spark, not the driver)."""
        parts = [self.read(t).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in tables if self.exists(t)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- seeding from a closed form -----------------------------------------------------------
    def state_rows(self, layer: ProcessedLayer, table: str) -> DataFrame:
        """A table as it stands after ``layer.upto``, with its layout columns. Standings read the stored race_results."""
        if table in FEEDS:
            df = layer.fact(table) if FEEDS[table].kind == "fact" else layer.snapshot(table)
        elif table == "race_results":
            df = marts.race_results_table(layer, self.clock)
        elif table == "driver_standings":
            df = marts.driver_standings(self.read("race_results"))
        elif table == "constructor_standings":
            df = marts.constructor_standings(self.read("race_results"))
        else:
            df = marts.calculated_race_results_table(layer, self.clock)
        df = df.select(*self.columns(table))
        if self.partition_col(table) == RACE_BUCKET:
            df = self.with_bucket(df)
        return df.withColumn(REPLACED, F.lit(None).cast(SEASON)) if table == "race_results" else df

    def write_state(self, layer: ProcessedLayer, tables: list[str]) -> None:
        """Write the given tables as they stand after ``layer.upto`` (a rebuild)."""
        def write(t: str) -> None:
            if t in FEEDS and FEEDS[t].kind == "fact":
                new = not self.exists(t)
                folder = self.path(t) if new else self.staging(t)
                self._write_checked(FEEDS[t], layer.raw.up_to(t, layer.upto), folder, f"{t} deliveries")
                if not new:
                    read_table(self.spark, folder, self.stored_schema(t)).write.mode("overwrite").partitionBy(
                        RACE_BUCKET).parquet(self.path(t), compression=COMPRESSION)
                    remove_own_folder(self.spark, folder)
            else:
                replace_table(self.state_rows(layer, t), self.path(t), self.partition_col(t))
            if layer.upto:
                self.mark_loaded(t, layer.upto)

        # Tables are independent of each other except the standings, which read the
        # stored race_results; each group is written as concurrent Spark jobs.
        first = [t for t in tables if t not in STANDINGS]
        then = [t for t in tables if t in STANDINGS]
        if then and "race_results" not in tables:
            raise ValueError("standings are written from race_results: include it")
        for group in (first, then):
            with ThreadPoolExecutor(max_workers=max(1, len(group))) as pool:
                list(pool.map(write, group))

    # -- taking a delivery back ---------------------------------------------------------------
    def withdraw(self, raw: RawTables, file_date: str, upto: str | None = None) -> None:
        """Take a delivery out again: all tables become what the other deliveries, up to ``upto``, make of them.

        Snapshots are replaced. Of facts and upserted marts only the races that the delivery brought
        rows of are computed anew, and only the seasons these races were ever in get new standings. All
        of this follows from the raw layer, so a stopped withdrawal can be repeated. The delivery's
        markers stay: :meth:`resume` does not bring it back.
        """
        remaining = RemainingDeliveries(raw, file_date)
        layer = ProcessedLayer(remaining, upto, self.data_source, self.clock)
        with self.exclusive(), ThreadPoolExecutor(max_workers=len(ALL_TABLES)) as pool:
            list(pool.map(lambda t: self._restore(t, remaining, layer), [t for t in ALL_TABLES if t not in STANDINGS]))
            calendars = raw.up_to("races", upto).join(remaining.touched_races("results"), "raceId", "left_semi")
            seasons = {r[0]: False for r in calendars.select("year").distinct().collect()}
            list(pool.map(lambda t: self.build_standings(t, file_date, seasons), STANDINGS))

    def _restore(self, table: str, remaining: RemainingDeliveries, layer: ProcessedLayer) -> None:
        if self.partition_col(table) != RACE_BUCKET:
            replace_table(self.state_rows(layer, table), self.path(table), self.partition_col(table))
            return
        races = remaining.touched_races(table if table in FEEDS else "results")
        races = materialize(self.with_bucket(races.withColumnRenamed("raceId", "race_id")))
        buckets = {r[0] for r in races.select(RACE_BUCKET).distinct().collect()}
        if not buckets:
            return
        others = self.stored(table).where(among(RACE_BUCKET, buckets)).join(F.broadcast(races), "race_id", "left_anti")
        restored = self.state_rows(layer, table)
        emptied = buckets
        for rows in (others, restored):
            if emptied:
                emptied = emptied - {r[0] for r in rows.where(among(RACE_BUCKET, emptied)).select(RACE_BUCKET).distinct().collect()}
        columns = self.stored_schema(table).fieldNames()
        rewrite_partitions(others.select(*columns).unionByName(gathered(restored, RACE_BUCKET).select(*columns)),
                           self.path(table), RACE_BUCKET)
        empty_partitions(others, self.path(table), RACE_BUCKET, emptied)


def delivery_dates(raw: RawTables, upto: str | None = None, feeds: list[str] | None = None) -> list[str]:
    """Delivery dates up to ``upto``: one per weekly delivery, a handful of values.

    The dates of all feeds count, as a week may bring only some of them; ``feeds`` names
    those that matter.
    """
    names = feeds or list(FEEDS)
    dates = raw.up_to(names[0], upto).select("file_date")
    for name in names[1:]:
        dates = dates.union(raw.up_to(name, upto).select("file_date"))
    return [r[0] for r in dates.distinct().orderBy("file_date").collect()]


def previous_delivery(raw: RawTables, upto: str, feeds: list[str] | None = None) -> str | None:
    before = [d for d in delivery_dates(raw, upto, feeds) if d < upto]
    return before[-1] if before else None


def rebuild(spark: SparkSession, raw: RawTables, lake_root: str, upto: str) -> Lake:
    """Rebuild all twelve tables from every delivery up to ``upto`` in one pass per table.

    The scored-results table keeps only keys whose latest delivered position is in the
    top ten: a full rebuild clears rows that a correction moved out of it.
    """
    lake = Lake(spark, lake_root)
    layer = ProcessedLayer(raw, upto)
    lake.write_state(layer, [t for t in ALL_TABLES if t != "calculated_race_results"])
    latest = first_per_key(layer.kept_results(), ["driver_id", "race_id"], [F.col("file_date").desc()])
    out_of_top = latest.where(F.col("position").isNull() | (F.col("position") > 10)).select(
        "driver_id", "race_id")
    scored = marts.calculated_race_results_table(layer, lake.clock).join(
        out_of_top, ["driver_id", "race_id"], "left_anti")
    replace_table(lake.with_bucket(scored.select(*lake.columns("calculated_race_results"))),
                  lake.path("calculated_race_results"), RACE_BUCKET)
    lake.mark_loaded("calculated_race_results", upto)
    return lake
