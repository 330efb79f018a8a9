"""Load jobs over a folder of raw feed tables, each in a fresh lake on shared storage.

A weekly load meets a lake that already holds every earlier delivery. These jobs set
that up the way an operator would after losing a lake: rebuild the state of the
previous delivery in one pass (:func:`pitwall.plans.lake.rebuild` semantics), then
apply the requested delivery with the incremental jobs. :func:`apply_in_order` loads
every delivery one by one instead; both end in the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.reuse import materialize
from pitwall.plans import sql_common
from pitwall.plans.history import standings_changes
from pitwall.plans.lake import ALL_TABLES, MART_TABLES, Lake, delivery_dates, previous_delivery, rebuild
from pitwall.plans.processed import FIRST_DELIVERY, ProcessedLayer
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS, SNAPSHOT_FEEDS
from pitwall.sources.readers import RawTables


def new_lake(spark: SparkSession, label: str, data_source: str = "") -> Lake:
    return Lake(spark, new_run_folder(spark, label), data_source=data_source)


def lake_after(spark: SparkSession, root: str, upto: str, tables: list[str], label: str,
               data_source: str = "") -> tuple[Lake, RawTables]:
    """A lake holding ``tables`` as of the delivery before ``upto``, ready for ``upto``."""
    raw = RawTables(spark, root)
    lake = new_lake(spark, label, data_source)
    prev = previous_delivery(raw, upto, [t for t in tables if t in FEEDS])
    if prev:
        lake.write_state(ProcessedLayer(raw, prev, data_source), tables)
    return lake, raw


def apply_in_order(spark: SparkSession, root: str, upto: str, lake: Lake) -> Lake:
    """Apply every delivery up to ``upto`` to ``lake`` one by one, in date order."""
    raw = RawTables(spark, root)
    for d in delivery_dates(raw, upto):
        lake.apply_delivery(raw.delivery, d)
    return lake


def _ingest(spark: SparkSession, root: str, name: str, upto: str, data_source: str) -> DataFrame:
    upto = upto or RawTables(spark, root).last_delivery(name)
    lake, raw = lake_after(spark, root, upto, [name], f"ingest-{name}", data_source)
    lake.ingest(FEEDS[name], raw.delivery(name, upto), upto)       # no rows: nothing changes
    return lake.read(name) if lake.exists(name) else lake.empty(name)


def ingest_circuits(spark, root, file_date=FIRST_DELIVERY, data_source="") -> DataFrame:
    """Replace the processed circuits with one delivery's snapshot."""
    return _ingest(spark, root, "circuits", file_date, data_source)


def ingest_races(spark, root, file_date=FIRST_DELIVERY, data_source="") -> DataFrame:
    """Replace the processed race calendar, laid out by season."""
    return _ingest(spark, root, "races", file_date, data_source)


def ingest_constructors(spark, root, file_date=FIRST_DELIVERY, data_source="") -> DataFrame:
    """Replace the processed constructors with one delivery's snapshot."""
    return _ingest(spark, root, "constructors", file_date, data_source)


def ingest_drivers(spark, root, file_date=FIRST_DELIVERY, data_source="") -> DataFrame:
    """Replace the processed drivers, with the nested name flattened."""
    return _ingest(spark, root, "drivers", file_date, data_source)


def ingest_results(spark, root, file_date=None, data_source="") -> DataFrame:
    """The processed results after upserting every delivery up to ``file_date``."""
    return _ingest(spark, root, "results", file_date, data_source)


def ingest_pit_stops(spark, root, file_date=None, data_source="") -> DataFrame:
    return _ingest(spark, root, "pit_stops", file_date, data_source)


def ingest_lap_times(spark, root, file_date=None, data_source="") -> DataFrame:
    return _ingest(spark, root, "lap_times", file_date, data_source)


def ingest_qualifying(spark, root, file_date=None, data_source="") -> DataFrame:
    return _ingest(spark, root, "qualifying", file_date, data_source)


def ingest_delivery(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Ingest the eight feeds of a delivery; per feed, rows delivered and rows stored."""
    file_date = file_date or RawTables(spark, root).last_delivery()
    lake, raw = lake_after(spark, root, file_date, list(FEEDS), "ingest-delivery")
    lake.ingest_all(raw.delivery, file_date)
    parts = []
    for name in FEEDS:
        rows_in = raw.delivery(name, file_date).agg(F.count(F.lit(1))).scalar()
        stored = lake.read(name).agg(F.count(F.lit(1))).scalar() if lake.exists(name) else F.lit(0)
        parts.append(spark.range(1).select(F.lit(name).alias("feed"), rows_in.alias("rows_in"),
                                           stored.cast("long").alias("table_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_batch_load(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Apply a delivery end to end (ingestion, then marts); row count of every table."""
    file_date = file_date or RawTables(spark, root).last_delivery()
    lake, raw = lake_after(spark, root, file_date, ALL_TABLES, "batch-load")
    lake.apply_delivery(raw.delivery, file_date)
    return lake.row_counts(ALL_TABLES)


def rebuild_from_batches(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """Rebuild all twelve tables from every delivery at once; returns the processed results."""
    file_date = file_date or RawTables(spark, root).last_delivery()
    lake = rebuild(spark, RawTables(spark, root), new_run_folder(spark, "rebuild"), file_date)
    return lake.read("results")


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Apply the results deliveries one by one to a new lake; per delivery and mart, the rows
    before, replaced, written and after its refresh.

    Only the feeds that the marts need are ingested. The report has a row per delivery and mart.
    """
    raw, lake = RawTables(spark, root), new_lake(spark, "refresh-marts")
    feeds = [f.name for f in SNAPSHOT_FEEDS] + ["results"]
    rows = []
    for file_date in delivery_dates(raw, feeds=["results"]):
        with lake.exclusive(), ThreadPoolExecutor(max_workers=len(MART_TABLES)) as pool:
            lake.ingest_all(raw.delivery, file_date, feeds)
            first, *rest = MART_TABLES                     # standings wait for race_results
            counts = [lake.refresh_mart(first, file_date), *pool.map(lambda m: lake.refresh_mart(m, file_date), rest)]
            rows += [(file_date, mart, *counted) for mart, counted in zip(MART_TABLES, counts)]
    return spark.createDataFrame(rows, "file_date string, mart string, rows_before long, rows_replaced long, "
                                       "rows_written long, rows_after long")


def resume_stopped_load(spark: SparkSession, root: str, file_date: str = "2021-04-11",
                        stopped_after: str = "race_results") -> DataFrame:
    """Rehearse a recovery: a load of ``file_date`` stops once ``stopped_after`` is written, and a
    new job, which knows only what is stored, completes it and loads the later deliveries.

    Per table: whether the stop kept the delivery from it, its rows at the end and the sum of its points.
    """
    lake, raw = lake_after(spark, root, file_date, ALL_TABLES, "stopped-load")
    for table in ALL_TABLES[:ALL_TABLES.index(stopped_after) + 1]:
        lake.load_table(table, raw.delivery, file_date)

    restarted = Lake(spark, lake.root)
    dates = delivery_dates(raw)
    lacked = restarted.lacking(file_date) if file_date in dates else []
    restarted.resume(raw.delivery, dates)
    counts = []
    for table in ALL_TABLES:
        rows = restarted.read(table)
        points = next((c for c in ("points", "total_points") if c in rows.columns), None)
        total = F.sum(F.col(points).cast("double")) if points else F.lit(None).cast("double")
        counts.append(rows.agg(F.count(F.lit(1)).alias("row_count"), total.alias("points")).select(
            F.lit(table).alias("table_name"), F.lit(table in lacked).alias("lacked_delivery"), "row_count", "points"))
    return reduce(DataFrame.unionByName, counts)


def withdraw_delivery(spark: SparkSession, root: str, file_date: str = "2021-04-11") -> DataFrame:
    """Load every delivery, take a faulty one back out of all twelve tables, and show what that
    changes in the drivers' standings."""
    last = RawTables(spark, root).last_delivery()
    lake, raw = lake_after(spark, root, last, ALL_TABLES, "withdrawn")
    lake.apply_delivery(raw.delivery, last)
    before = materialize(lake.read("driver_standings"))
    lake.withdraw(raw, file_date)
    return standings_changes(before, lake.read("driver_standings"))


WITHDRAW_DELIVERY_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """,
states AS (SELECT true AS complete, * FROM rr_rows UNION ALL
           SELECT false, * FROM rr_rows WHERE file_date <> '2021-04-11'),
stored AS (
  SELECT * FROM states
  QUALIFY driver_name IS NULL
       OR row_number() OVER (PARTITION BY complete, race_id, driver_name ORDER BY file_date DESC, driver_id) = 1),
standings AS (
  SELECT *, CAST(rank() OVER (PARTITION BY complete, race_year ORDER BY points DESC, wins DESC) AS INTEGER) AS rank
  FROM (SELECT complete, race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
        FROM stored GROUP BY ALL))
SELECT coalesce(b.race_year, a.race_year) AS race_year, coalesce(b.driver_name, a.driver_name) AS driver_name,
       coalesce(b.driver_nationality, a.driver_nationality) AS driver_nationality,
       b.points AS points_before, a.points AS points_after, b.wins AS wins_before, a.wins AS wins_after,
       b.rank AS rank_before, a.rank AS rank_after
FROM (FROM standings WHERE complete) b FULL JOIN (FROM standings WHERE NOT complete) a
  ON b.race_year IS NOT DISTINCT FROM a.race_year AND b.driver_name IS NOT DISTINCT FROM a.driver_name
 AND b.driver_nationality IS NOT DISTINCT FROM a.driver_nationality
WHERE (b.points, b.wins, b.rank) IS DISTINCT FROM (a.points, a.wins, a.rank)"""

# The processed results table after the last delivery, stated in SQL (DuckDB).
PROCESSED_RESULTS_SQL = "WITH " + sql_common.RESULTS_CTE + """
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order,
       points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed,
       '' AS data_source, file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM results"""

_AUDIT_SQL = "'' AS data_source, file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date"

PROCESSED_RACES_SQL = r"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
""" + _AUDIT_SQL + " FROM raw_races WHERE file_date = '2021-03-21'"

PROCESSED_CONSTRUCTORS_SQL = ("SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, "
                              "nationality, " + _AUDIT_SQL
                              + " FROM raw_constructors WHERE file_date = '2021-03-21'")

PROCESSED_DRIVERS_SQL = ("SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code, "
                         "name.forename || ' ' || name.surname AS name, dob, nationality, " + _AUDIT_SQL
                         + " FROM raw_drivers WHERE file_date = '2021-03-21'")

PROCESSED_PIT_STOPS_SQL = ("WITH " + sql_common.PIT_STOPS_CTE + "\nSELECT race_id, driver_id, stop, lap, time, "
                           "duration, milliseconds, " + _AUDIT_SQL + " FROM pit_stops")

PROCESSED_QUALIFYING_SQL = ("WITH " + sql_common.QUALIFYING_CTE + "\nSELECT qualify_id, race_id, driver_id, "
                            "constructor_id, number, position, q1, q2, q3, " + _AUDIT_SQL + " FROM qualifying")

_TABLE_COUNTS = "WITH " + sql_common.RESULTS_CTE + "," + sql_common.PIT_STOPS_CTE + "," \
    + sql_common.LAP_TIMES_CTE + "," + sql_common.QUALIFYING_CTE + """,
counts AS (
  SELECT 'circuits' AS t, count(*) AS n FROM raw_circuits WHERE file_date = '2021-04-25' UNION ALL
  SELECT 'races', count(*) FROM raw_races WHERE file_date = '2021-04-25' UNION ALL
  SELECT 'constructors', count(*) FROM raw_constructors WHERE file_date = '2021-04-25' UNION ALL
  SELECT 'drivers', count(DISTINCT driverId) FROM raw_drivers WHERE file_date = '2021-04-25' UNION ALL
  SELECT 'results', count(*) FROM results UNION ALL
  SELECT 'pit_stops', count(*) FROM pit_stops UNION ALL
  SELECT 'lap_times', count(*) FROM lap_times UNION ALL
  SELECT 'qualifying', count(*) FROM qualifying)"""

INGEST_DELIVERY_SQL = _TABLE_COUNTS + """
SELECT t AS feed,
       CASE t WHEN 'circuits' THEN (SELECT count(*) FROM raw_circuits WHERE file_date = '2021-04-25')
              WHEN 'races' THEN (SELECT count(*) FROM raw_races WHERE file_date = '2021-04-25')
              WHEN 'constructors' THEN (SELECT count(*) FROM raw_constructors WHERE file_date = '2021-04-25')
              WHEN 'drivers' THEN (SELECT count(*) FROM raw_drivers WHERE file_date = '2021-04-25')
              WHEN 'results' THEN (SELECT count(*) FROM raw_results WHERE file_date = '2021-04-25')
              WHEN 'pit_stops' THEN (SELECT count(*) FROM raw_pit_stops WHERE file_date = '2021-04-25')
              WHEN 'lap_times' THEN (SELECT count(*) FROM raw_lap_times WHERE file_date = '2021-04-25')
              ELSE (SELECT count(*) FROM raw_qualifying WHERE file_date = '2021-04-25') END AS rows_in,
       n AS table_rows
FROM counts"""


_BATCH_LOAD_SQL = "WITH " + sql_common.DRIVER_STANDINGS_CTE + """,
crr_rows AS (
  SELECT r.race_year, t.team AS team_name, k.driver_id, d.driver_name, k.race_id, k.file_date
  FROM kept_results k
  JOIN drivers_s d ON d.driver_id = k.driver_id AND d.file_date = k.file_date
  JOIN constructors_s t ON t.constructor_id = k.constructor_id AND t.file_date = k.file_date
  JOIN races_s r ON r.race_id = k.race_id AND r.file_date = k.file_date
  WHERE k.position <= 10),
results AS (SELECT * FROM kept_results
            QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1),
""" + sql_common.PIT_STOPS_CTE.strip() + ",\n" + sql_common.LAP_TIMES_CTE.strip() + ",\n" \
    + sql_common.QUALIFYING_CTE.strip() + """
SELECT 'circuits' AS table_name, count(*) AS row_count FROM raw_circuits WHERE file_date = '2021-04-25' UNION ALL
SELECT 'races', count(*) FROM raw_races WHERE file_date = '2021-04-25' UNION ALL
SELECT 'constructors', count(*) FROM raw_constructors WHERE file_date = '2021-04-25' UNION ALL
SELECT 'drivers', count(DISTINCT driverId) FROM raw_drivers WHERE file_date = '2021-04-25' UNION ALL
SELECT 'results', count(*) FROM results UNION ALL
SELECT 'pit_stops', count(*) FROM pit_stops UNION ALL
SELECT 'lap_times', count(*) FROM lap_times UNION ALL
SELECT 'qualifying', count(*) FROM qualifying UNION ALL
SELECT 'race_results', count(*) FROM race_results UNION ALL
SELECT 'driver_standings', count(*) FROM driver_standings UNION ALL
SELECT 'constructor_standings', count(*) FROM
  (SELECT DISTINCT race_year, team FROM race_results) UNION ALL
SELECT 'calculated_race_results', count(*) FROM (SELECT DISTINCT driver_id, race_id FROM crr_rows)"""

INCREMENTAL_BATCH_LOAD_SQL = _BATCH_LOAD_SQL


def scored_results_after_load(spark: SparkSession, root: str, file_date: str | None = None) -> DataFrame:
    """The scored-results table after a delivery's selective upsert (position, points, score)."""
    file_date = file_date or RawTables(spark, root).last_delivery()
    needed = ["races", "constructors", "drivers", "results", "calculated_race_results"]
    lake, raw = lake_after(spark, root, file_date, needed, "scored-load")
    for name in needed[:-1]:
        lake.ingest(FEEDS[name], raw.delivery(name, file_date), file_date)
    lake.build_calculated_results(file_date)
    return lake.read("calculated_race_results")
