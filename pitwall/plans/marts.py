"""Presentation marts: denormalised race results, season standings, scored results.

Each mart has two forms that give the same table:

* a closed form over all deliveries (``race_results_table`` ...), used by reports and
  rebuilds: one scan, one shuffle per step;
* an incremental job for one delivery (in ``pitwall.plans.lake``) that reads only
  that delivery's rows and upserts them, as the weekly load runs it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.ranking import rank_by
from pitwall.plans import sql_common
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables

#: Declared columns of the marts. A load casts what it writes to these types.
MART_SCHEMAS = {
    "race_results": "race_id bigint, race_year int, race_name string, race_date timestamp, circuit_location string, "
                    "driver_name string, driver_number int, driver_nationality string, team string, grid int, "
                    "fastest_lap int, race_time string, points float, position int, file_date string, "
                    "created_date timestamp",
    "driver_standings": "race_year int, driver_name string, driver_nationality string, total_points double, "
                        "wins bigint, rank int",
    "constructor_standings": "race_year int, team string, total_points double, wins bigint, rank int",
    "calculated_race_results": "race_year int, team_name string, driver_id bigint, driver_name string, race_id bigint, "
                               "position int, points int, calculated_points int, created_date timestamp, "
                               "updated_date timestamp",
}
MART_COLUMNS = {name: [field.split()[0] for field in ddl.split(", ")] for name, ddl in MART_SCHEMAS.items()}
RACE_RESULTS_COLUMNS, CALCULATED_COLUMNS = MART_COLUMNS["race_results"], MART_COLUMNS["calculated_race_results"]


# ---------------------------------------------------------------------------------------
# Row builders shared by the closed forms and the incremental jobs
# ---------------------------------------------------------------------------------------

def race_result_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame) -> DataFrame:
    """Results joined to their race, circuit, driver and team of the same delivery.

    All inputs carry ``file_date``; a result meets only the snapshots of its own
    delivery. Inner joins drop results whose race, circuit, driver or team is missing.
    The output keeps ``driver_id`` for the survivor rule of the upsert.
    """
    r = races.select("race_id", "race_year", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date"), "circuit_id", "file_date")
    c = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "file_date")
    d = drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"), "file_date")
    t = constructors.select("constructor_id", F.col("name").alias("team"), "file_date")
    joined = (results.join(r, ["race_id", "file_date"])
              .join(c, ["circuit_id", "file_date"])
              .join(d, ["driver_id", "file_date"])
              .join(t, ["constructor_id", "file_date"]))
    return joined.select("race_id", "race_year", "race_name", "race_date", "circuit_location",
                         "driver_name", "driver_number", "driver_nationality", "team", "grid",
                         "fastest_lap", F.col("time").alias("race_time"), "points", "position",
                         "file_date", "driver_id")


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame,
                constructors: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes with their era-neutral score, per delivery (keeps file_date)."""
    top = results.where(F.col("position") <= cutoff)
    d = drivers.select("driver_id", F.col("name").alias("driver_name"), "file_date")
    t = constructors.select("constructor_id", F.col("name").alias("team_name"), "file_date")
    r = races.select("race_id", "race_year", "file_date")
    joined = (top.join(d, ["driver_id", "file_date"])
              .join(t, ["constructor_id", "file_date"])
              .join(r, ["race_id", "file_date"]))
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        F.col("points").cast("int").alias("points"),        # cast truncates toward zero
        position_score("position", cutoff).alias("calculated_points"), "file_date")


# ---------------------------------------------------------------------------------------
# Closed forms over all deliveries up to D
# ---------------------------------------------------------------------------------------

def race_results_table(layer: ProcessedLayer, created_at: Column | None = None) -> DataFrame:
    """race_results after every delivery up to ``layer.upto``.

    Per (race_id, driver_name) the row of the latest delivery survives, the lower
    driver_id within one delivery. A NULL driver name never matches a stored row, so
    every such row is kept.
    """
    rows = race_result_rows(layer.kept_results(), layer.snapshots("races"),
                            layer.snapshots("circuits"), layer.snapshots("drivers"),
                            layer.snapshots("constructors"))
    survivors = first_per_key(rows, upsert_group(), [F.col("file_date").desc(), F.col("driver_id").asc()])
    created = created_at if created_at is not None else F.current_timestamp()
    return survivors.drop("driver_id").withColumn("created_date", created).select(*RACE_RESULTS_COLUMNS)


def upsert_group() -> list[Column]:
    """Grouping of race_results rows that replace each other: (race_id, driver_name).

    A NULL name never matches, so such a row forms its own group, made unique by its
    driver and delivery (a delivery holds one result per race and driver). One window
    over this key handles both cases in a single pass.
    """
    unnamed = F.col("driver_name").isNull()
    return [F.col("race_id"), F.col("driver_name"), F.when(unnamed, F.col("driver_id")),
            F.when(unnamed, F.col("file_date"))]


def driver_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per (season, driver name, nationality)."""
    totals = race_results.groupBy("race_year", "driver_name", "driver_nationality").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return rank_by(totals, [("total_points", True), ("wins", True)], ["race_year"], "rank")


def constructor_standings(race_results: DataFrame) -> DataFrame:
    """Points, wins and rank per (season, team name); every car of a team counts."""
    totals = race_results.groupBy("race_year", "team").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    return rank_by(totals, [("total_points", True), ("wins", True)], ["race_year"], "rank")


def calculated_race_results_table(layer: ProcessedLayer, now: Column | None = None) -> DataFrame:
    """The scored-results analysis table after every delivery up to ``layer.upto``.

    A key's first delivery fixes season, team and driver name and its created_date;
    its latest delivery sets position, points and score, and any later match stamps
    updated_date. A row corrected out of the top ten keeps its last top-ten values.
    """
    rows = scored_rows(layer.kept_results(), layer.snapshots("races"), layer.snapshots("drivers"),
                       layer.snapshots("constructors"))
    stamp = now if now is not None else F.current_timestamp()
    agg = rows.groupBy("driver_id", "race_id").agg(
        F.min_by(F.struct("race_year", "team_name", "driver_name"), "file_date").alias("first"),
        F.max_by(F.struct("position", "points", "calculated_points"), "file_date").alias("last"),
        F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "first.race_year", "first.team_name", "driver_id", "first.driver_name", "race_id",
        "last.position", "last.points", "last.calculated_points",
        stamp.alias("created_date"),
        F.when(F.col("versions") > 1, stamp).cast("timestamp").alias("updated_date"))


# ---------------------------------------------------------------------------------------
# Entry points over a folder of raw feed tables
# ---------------------------------------------------------------------------------------

def race_results_report(spark, root: str, upto: str | None = None) -> DataFrame:
    return race_results_table(ProcessedLayer(RawTables(spark, root), upto))


def driver_standings_report(spark, root: str, upto: str | None = None) -> DataFrame:
    return driver_standings(race_results_report(spark, root, upto))


def constructor_standings_report(spark, root: str, upto: str | None = None) -> DataFrame:
    return constructor_standings(race_results_report(spark, root, upto))


def season_champions(spark, root: str) -> DataFrame:
    """Each season's champion(s): standings rows ranked first, tied leaders included."""
    return (driver_standings_report(spark, root).where(F.col("rank") == 1)
            .select("race_year", "driver_name", "driver_nationality", "total_points", "wins"))


RACE_RESULTS_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + "\nSELECT * FROM race_results"
DRIVER_STANDINGS_SQL = "WITH " + sql_common.DRIVER_STANDINGS_CTE + "\nSELECT * FROM driver_standings"
CONSTRUCTOR_STANDINGS_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS total_points,
             CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
      FROM race_results GROUP BY ALL)"""
CALCULATED_RACE_RESULTS_SQL = ("WITH " + sql_common.CALCULATED_RESULTS_CTE
                               + "\nSELECT * FROM calculated_race_results")
SEASON_CHAMPIONS_SQL = "WITH " + sql_common.DRIVER_STANDINGS_CTE + """
SELECT race_year, driver_name, driver_nationality, total_points, wins
FROM driver_standings WHERE rank = 1"""
