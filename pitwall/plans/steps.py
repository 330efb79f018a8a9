"""Single-step queries over the raw and processed tables: one per building block the jobs
are made of (projections, filters, joins, aggregates, ranks, sorts, scalar functions,
readers and writers), each run over whole tables.

Most blocks are one Spark call and are used directly in the jobs; these queries show
each of them on real tables and give every block a test of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import audit_columns, event_timestamp, full_name, position_score
from pitwall.operators.dedupe import distinct_values, first_per_key
from pitwall.operators.merge import overwrite_partitions
from pitwall.operators.ranking import rank_by, top_k_with_ties
from pitwall.plans import marts, reports, sql_common
from pitwall.plans.catalog import partition_column_last
from pitwall.plans.lake import Lake, previous_delivery
from pitwall.plans.processed import ProcessedLayer
from pitwall.session import new_run_folder
from pitwall.sources.readers import RawTables


def _layer(spark: SparkSession, root: str) -> ProcessedLayer:
    return ProcessedLayer(RawTables(spark, root))


# --- readers ------------------------------------------------------------------------------

def read_results_parquet(spark: SparkSession, root: str) -> DataFrame:
    """A Parquet table read by path: every delivered results row."""
    return spark.read.parquet(RawTables(spark, root).path("results"))


def read_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """A lake table read back by path and through the catalog by name: equal row counts."""
    lake = Lake(spark, new_run_folder(spark, "layer-read"))
    lake.write_state(_layer(spark, root), ["results"])
    name = f"processed_results_{lake.root.rsplit('-', 1)[-1]}"
    spark.catalog.createTable(name, path=lake.path("results"), source="parquet")
    spark.catalog.recoverPartitions(name)                 # register the race_bucket folders
    by_path = lake.read("results").agg(F.count(F.lit(1)).alias("rows_by_path"))
    by_name = spark.table(name).agg(F.count(F.lit(1)).alias("rows_by_name"))
    return by_path.select("rows_by_path", by_name.scalar().alias("rows_by_name"))


# --- projections and filters ---------------------------------------------------------------

def circuit_columns(spark, root) -> DataFrame:
    """Keep, order and alias columns (circuits of every delivery)."""
    raw = RawTables(spark, root).feed("circuits")
    return raw.select(F.col("circuitId").alias("circuit_id"), F.col("circuitRef").alias("circuit_ref"),
                      "name", "location", "country", F.col("lat").alias("latitude"),
                      F.col("lng").alias("longitude"), F.col("alt").alias("altitude"), "file_date")


def results_snake_case(spark, root) -> DataFrame:
    """Rename delivered result fields to snake case (every delivered row)."""
    raw = RawTables(spark, root).feed("results")
    return raw.withColumnsRenamed({
        "resultId": "result_id", "raceId": "race_id", "driverId": "driver_id",
        "constructorId": "constructor_id", "positionText": "position_text",
        "positionOrder": "position_order", "fastestLap": "fastest_lap",
        "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"})


def constructors_without_url(spark, root) -> DataFrame:
    """Drop a column (the url of every constructors row)."""
    return RawTables(spark, root).feed("constructors").drop("url")


def circuits_with_audit(spark, root, data_source: str = "") -> DataFrame:
    """Stamp the circuits of every delivery with source, their delivery date and load time."""
    rows = RawTables(spark, root).feed("circuits").withColumnRenamed("file_date", "delivered")
    return audit_columns(rows, data_source, F.col("delivered")).drop("delivered")


def races_partition_last(spark, root) -> DataFrame:
    """The processed race calendar with its partition column (race_year) moved last."""
    return partition_column_last(_layer(spark, root).snapshot("races", audit=False), "race_year")


def results_of_delivery(spark, root, file_date: str | None = None) -> DataFrame:
    """Equality filter: the results one delivery brought (pushed to the Parquet scan)."""
    raw = RawTables(spark, root)
    return raw.delivery("results", file_date or raw.last_delivery("results"))


def scored_results_in_range(spark, root, first: int = 2011, last: int = 2020) -> DataFrame:
    """Inclusive range filter on season (NULL seasons drop out)."""
    scored = marts.calculated_race_results_table(_layer(spark, root))
    return scored.where(F.col("race_year").between(first, last))


def race_results_in_seasons(spark, root, seasons: tuple[int, ...] = (2019, 2020, 2021)) -> DataFrame:
    """Membership filter: race_results of a list of seasons."""
    return marts.race_results_report(spark, root).where(F.col("race_year").isin(list(seasons)))


# --- joins -------------------------------------------------------------------------------

def races_with_circuits(spark, root) -> DataFrame:
    """Inner equi-join of the race calendar to its circuits (latest snapshots)."""
    layer = _layer(spark, root)
    races = layer.snapshot("races", audit=False)
    circuits = layer.snapshot("circuits", audit=False).select(
        "circuit_id", F.col("name").alias("circuit_name"), "location", "country")
    return races.join(circuits, "circuit_id").select(
        "race_id", "race_year", "round", "name", "circuit_id", "circuit_name", "location", "country")


def results_star_join(spark, root) -> DataFrame:
    """Results joined to race, circuit, driver and team of their own delivery (a star join)."""
    layer = _layer(spark, root)
    return marts.race_result_rows(layer.kept_results(), layer.snapshots("races"), layer.snapshots("circuits"),
                                  layer.snapshots("drivers"), layer.snapshots("constructors"))


def scored_rows_using_join(spark, root) -> DataFrame:
    """Top-ten finishes joined USING same-named keys (each key output once)."""
    layer = _layer(spark, root)
    return marts.scored_rows(layer.kept_results(), layer.snapshots("races"), layer.snapshots("drivers"),
                             layer.snapshots("constructors"))


def leading_drivers_rows(spark, root) -> DataFrame:
    """Semi join: scored rows of the drivers ranked in the top ten (an IN subquery)."""
    scored = marts.calculated_race_results_table(_layer(spark, root))
    leaders = reports.dominance_ranking(scored, "driver_name", reports.DEFAULT_YEARS, 50, "driver_rank")
    return scored.join(leaders.where(F.col("driver_rank") <= 10).select("driver_name"), "driver_name",
                       "left_semi").select(*scored.columns)


def seasons_touched_rows(spark, root, file_date: str | None = None) -> DataFrame:
    """Every race_results row of the seasons the given delivery touched (semi join)."""
    file_date = file_date or RawTables(spark, root).last_delivery("results")
    race_results = marts.race_results_report(spark, root, file_date)
    touched = race_results.where(F.col("file_date") == F.lit(file_date)).select("race_year").distinct()
    return race_results.join(touched, "race_year", "left_semi").select(*race_results.columns)


# --- aggregates and checks ----------------------------------------------------------------

def race_results_count(spark, root) -> DataFrame:
    return marts.race_results_report(spark, root).agg(F.count(F.lit(1)).alias("row_count"))


def results_per_race(spark, root) -> DataFrame:
    """Stored results per race, latest race first."""
    return (_layer(spark, root).results(audit=False).groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.col("race_id").desc()))


def points_and_wins(spark, root) -> DataFrame:
    """Grouped sum with a conditional count, per season and driver."""
    return marts.race_results_report(spark, root).groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def score_summary_by_driver_and_season(spark, root) -> DataFrame:
    """Count, sum and mean of the era-neutral score by two keys."""
    scored = marts.calculated_race_results_table(_layer(spark, root))
    return scored.groupBy("race_year", "driver_name").agg(
        F.count(F.lit(1)).alias("total_races"), F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"))


def drivers_with_many_finishes(spark, root, min_rows: int = 14) -> DataFrame:
    """Groups kept by a row-count threshold after aggregation (HAVING).

    The default, 14 top-ten finishes in 2011-2020, is a mid-field count for a small
    sample of seasons, so the threshold keeps some groups and drops others; full
    histories call for a larger value.
    """
    scored = marts.calculated_race_results_table(_layer(spark, root))
    return reports.score_summary(scored, "driver_name", reports.DEFAULT_YEARS, min_rows).select(
        "driver_name", "total_points", "avg_points")


def seasons_present(spark, root) -> DataFrame:
    return distinct_values(marts.race_results_report(spark, root), "race_year")


def results_deduplicated(spark, root) -> DataFrame:
    """One row per (race, driver, delivery): the lowest result id survives."""
    rows = RawTables(spark, root).feed("results")
    return first_per_key(rows, ["raceId", "driverId", "file_date"], [F.col("resultId").asc()])


# --- ranks, sorts and limits ----------------------------------------------------------------

def season_ranks(spark, root) -> DataFrame:
    """Rank within a season by points then wins (ties share a rank and leave a gap)."""
    totals = points_and_wins(spark, root)
    return rank_by(totals, [("total_points", True), ("wins", True)], ["race_year"], "rank")


def race_results_sorted(spark, root) -> DataFrame:
    """Sort by season ascending, then points descending."""
    return marts.race_results_report(spark, root).orderBy(F.col("race_year").asc(), F.col("points").desc())


def fastest_laps_top3(spark, root, k: int = 3) -> DataFrame:
    """The k fastest laps of every race, ties at the boundary kept (can exceed k rows)."""
    laps = _layer(spark, root).fact("lap_times", audit=False).where(F.col("milliseconds").isNotNull())
    return top_k_with_ties(laps, [("milliseconds", False)], k, ["race_id"], "lap_rank", bounded_groups=True)


# --- scalar functions --------------------------------------------------------------------

def driver_full_names(spark, root) -> DataFrame:
    d = RawTables(spark, root).feed("drivers")
    return d.select(F.col("driverId").alias("driver_id"), "file_date", full_name("name").alias("name"))


def race_start_times(spark, root) -> DataFrame:
    r = RawTables(spark, root).feed("races")
    return r.select(F.col("raceId").alias("race_id"), "file_date",
                    event_timestamp("date", "time").alias("race_timestamp"))


def position_scores(spark, root) -> DataFrame:
    res = _layer(spark, root).results(audit=False).where(F.col("position") <= 10)
    return res.select("result_id", "race_id", "position", position_score("position").alias("calculated_points"))


# --- writers -------------------------------------------------------------------------------

def standings_partition_overwrite(spark, root) -> DataFrame:
    """Season standings after the last delivery, written by replacing only touched seasons.

    The table first holds the standings after the previous delivery; the seasons the
    last delivery touched are recomputed and overwritten in place.
    """
    raw = RawTables(spark, root)
    lake = Lake(spark, new_run_folder(spark, "partition-overwrite"))
    last = raw.last_delivery()
    prev = previous_delivery(raw, last)
    lake.write_state(ProcessedLayer(raw, prev), ["race_results", "driver_standings"])
    rows = marts.race_results_table(ProcessedLayer(raw, last))
    touched = rows.where(F.col("file_date") == F.lit(last)).select("race_year").distinct()
    overwrite_partitions(marts.driver_standings(rows.join(touched, "race_year", "left_semi"))
                         .select(*lake.columns("driver_standings")), lake.path("driver_standings"), "race_year")
    return lake.read("driver_standings")


def typed_scored_table(spark, root) -> DataFrame:
    """The scored results saved into a declared table, cast to its types on the way in.

    The table is created if absent with the analysis table's declared types (points
    INT), and loaded rows are conformed to it (FLOAT points truncate to INT).
    """
    name = f"scored_{new_run_folder(spark, 'typed').rsplit('-', 1)[-1]}"
    location = new_run_folder(spark, "typed-table")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (race_year INT, team_name STRING, driver_id BIGINT,
                  driver_name STRING, race_id BIGINT, position INT, points INT, calculated_points INT,
                  created_date TIMESTAMP, updated_date TIMESTAMP) USING parquet LOCATION '{location}'""")
    layer = _layer(spark, root)
    rows = marts.scored_rows(layer.kept_results(), layer.snapshots("races"), layer.snapshots("drivers"),
                             layer.snapshots("constructors"))
    latest = first_per_key(rows, ["driver_id", "race_id"], [F.col("file_date").desc()]).drop("file_date")
    typed_rows = latest.withColumns({"created_date": F.current_timestamp(),
                                     "updated_date": F.lit(None).cast("timestamp")})
    typed_rows.to(spark.table(name).schema).write.insertInto(name)
    return spark.table(name)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------------------

READ_RESULTS_PARQUET_SQL = "SELECT * FROM raw_results"

CIRCUIT_COLUMNS_SQL = """
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, file_date FROM raw_circuits"""

RESULTS_SNAKE_CASE_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number,
       grid, position, positionText AS position_text, positionOrder AS position_order, points, laps, time,
       milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, statusId, file_date FROM raw_results"""

CONSTRUCTORS_WITHOUT_URL_SQL = "SELECT * EXCLUDE (url) FROM raw_constructors"

RACES_PARTITION_LAST_SQL = r"""
SELECT raceId AS race_id, round, circuitId AS circuit_id, name,
       CASE WHEN regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       file_date, year AS race_year
FROM raw_races WHERE file_date = '2021-04-25'"""

RESULTS_OF_DELIVERY_SQL = "SELECT * FROM raw_results WHERE file_date = '2021-04-25'"

SCORED_RESULTS_IN_RANGE_SQL = ("WITH " + sql_common.CALCULATED_RESULTS_CTE
                               + "\nSELECT * FROM calculated_race_results WHERE race_year BETWEEN 2011 AND 2020")

RACE_RESULTS_IN_SEASONS_SQL = ("WITH " + sql_common.RACE_RESULTS_CTE
                               + "\nSELECT * FROM race_results WHERE race_year IN (2019, 2020, 2021)")

RACES_WITH_CIRCUITS_SQL = """
SELECT r.raceId AS race_id, r.year AS race_year, r.round, r.name, r.circuitId AS circuit_id,
       c.name AS circuit_name, c.location, c.country
FROM raw_races r JOIN raw_circuits c ON c.circuitId = r.circuitId AND c.file_date = '2021-04-25'
WHERE r.file_date = '2021-04-25'"""

RESULTS_STAR_JOIN_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + "\nSELECT * FROM rr_rows"

SCORED_ROWS_USING_JOIN_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + "\nSELECT * FROM crr_rows"

SEASONS_TOUCHED_ROWS_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """
SELECT * FROM race_results WHERE race_year IN (SELECT race_year FROM race_results WHERE file_date = '2021-04-25')"""

RACE_RESULTS_COUNT_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + "\nSELECT count(*) AS row_count FROM race_results"

RESULTS_PER_RACE_SQL = ("WITH " + sql_common.RESULTS_CTE
                        + "\nSELECT race_id, count(*) AS row_count FROM results GROUP BY race_id ORDER BY race_id DESC")

POINTS_AND_WINS_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """
SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins FROM race_results GROUP BY ALL"""

SCORE_SUMMARY_BY_DRIVER_AND_SEASON_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + """
SELECT race_year, driver_name, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points FROM calculated_race_results GROUP BY ALL"""

DRIVERS_WITH_MANY_FINISHES_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + """
SELECT driver_name, CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results WHERE race_year BETWEEN 2011 AND 2020 GROUP BY driver_name HAVING count(*) >= 14"""

SEASONS_PRESENT_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + "\nSELECT DISTINCT race_year FROM race_results"

RESULTS_DEDUPLICATED_SQL = """
SELECT * FROM raw_results QUALIFY row_number() OVER (PARTITION BY raceId, driverId, file_date ORDER BY resultId) = 1"""

SEASON_RANKS_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, driver_name, CAST(sum(points) AS DOUBLE) AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins FROM race_results GROUP BY ALL)"""

RACE_RESULTS_SORTED_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + "\nSELECT * FROM race_results ORDER BY race_year, points DESC"

FASTEST_LAPS_TOP3_SQL = "WITH " + sql_common.LAP_TIMES_CTE + """
SELECT race_id, driver_id, lap, position, time, milliseconds, file_date,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY milliseconds) AS INTEGER) AS lap_rank
FROM lap_times WHERE milliseconds IS NOT NULL QUALIFY lap_rank <= 3"""

DRIVER_FULL_NAMES_SQL = ("SELECT driverId AS driver_id, file_date, name.forename || ' ' || name.surname AS name "
                         "FROM raw_drivers")

RACE_START_TIMES_SQL = r"""
SELECT raceId AS race_id, file_date,
       CASE WHEN regexp_full_match(time, '\d{2}:\d{2}:\d{2}')
            THEN try_strptime(strftime(date, '%Y-%m-%d') || ' ' || time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
FROM raw_races"""

POSITION_SCORES_SQL = ("WITH " + sql_common.RESULTS_CTE + "\nSELECT result_id, race_id, position, "
                       "CAST(11 - position AS INTEGER) AS calculated_points FROM results WHERE position <= 10")

STANDINGS_PARTITION_OVERWRITE_SQL = marts.DRIVER_STANDINGS_SQL

TYPED_SCORED_TABLE_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points,
       CAST(NULL AS TIMESTAMP) AS created_date, CAST(NULL AS TIMESTAMP) AS updated_date
FROM crr_rows QUALIFY row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) = 1"""

READ_STORED_TABLES_SQL = ("WITH " + sql_common.RESULTS_CTE
                          + "\nSELECT count(*) AS rows_by_path, count(*) AS rows_by_name FROM results")

CIRCUITS_WITH_AUDIT_SQL = """
SELECT circuitId, circuitRef, name, location, country, lat, lng, alt, url, '' AS data_source, file_date,
       CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM raw_circuits"""

LEADING_DRIVERS_ROWS_SQL = "WITH " + reports.DRIVERS_RANKED_CTE + """
SELECT * FROM calculated_race_results
WHERE driver_name IN (SELECT driver_name FROM drivers_ranked WHERE driver_rank <= 10)"""
