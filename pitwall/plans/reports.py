"""Reports: one race's classification and the long-run dominance rankings.

Dominance is measured on the scored-results table, where a top-ten finish scores
``11 - position``: a score comparable across eras with different points scales. Counts
are therefore top-ten finishes, not starts, and a team counts once per car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.effects import crossed_effects
from pitwall.operators.ranking import rank_by
from pitwall.operators.reuse import materialize
from pitwall.plans import sql_common
from pitwall.plans.marts import calculated_race_results_table, race_results_report
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables

DEFAULT_YEARS = (2011, 2020)


def race_classification(race_results: DataFrame, year: int | DataFrame, race_name: str | None = None
                        ) -> DataFrame:
    """Every race_results row of the named race(s) of a season, highest points first.

    ``year`` and ``race_name`` select the race; alternatively ``year`` may be a frame of
    (race_year, race_name) pairs to select by a semi join.
    """
    if isinstance(year, DataFrame):
        rows = race_results.join(year, ["race_year", "race_name"], "left_semi")
    else:
        rows = race_results.where((F.col("race_year") == year) & (F.col("race_name") == race_name))
    return rows.select(*race_results.columns).orderBy(F.col("points").desc())


def score_summary(scored: DataFrame, entity: str, years: tuple[int, int] | None,
                  min_rows: int) -> DataFrame:
    """Top-ten finishes, total and mean score per entity; groups below ``min_rows`` dropped."""
    rows = scored.where(F.col("race_year").between(*years)) if years else scored
    return (rows.groupBy(entity)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("long").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .where(F.col("total_races") >= min_rows))


def dominance(scored: DataFrame, entity: str, years: tuple[int, int] | None = DEFAULT_YEARS,
              min_rows: int = 50, with_count: bool = True) -> DataFrame:
    """Entities by mean score, best first."""
    summary = score_summary(scored, entity, years, min_rows)
    cols = [entity, "total_races", "total_points", "avg_points"] if with_count else \
        [entity, "total_points", "avg_points"]
    return summary.select(*cols).orderBy(F.col("avg_points").desc())


def dominance_ranking(scored: DataFrame, entity: str, years: tuple[int, int] | None,
                      min_rows: int, rank_name: str) -> DataFrame:
    """Qualifying entities with a global rank by mean score (ties share, gaps follow)."""
    summary = score_summary(scored, entity, years, min_rows)
    return rank_by(summary, [("avg_points", True)], (), rank_name)


def dominance_trend(scored: DataFrame, ranking: DataFrame, entity: str, rank_name: str,
                    k: int) -> DataFrame:
    """Season-by-season score of the entities ranked ``k`` or better, over all seasons."""
    leaders = ranking.where(F.col(rank_name) <= k).select(entity)
    rows = scored.join(leaders, entity, "left_semi")       # NULL names never match
    return (rows.groupBy("race_year", entity)
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("long").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))


def car_adjusted_ratings(scored: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Drivers by the score expected of them in an average car.

    A score is split into the driver's share and that of the car, which is a team in one season.
    Both are held back by ``penalty`` imagined average results, so that few results say little.
    """
    rows = materialize(scored.select("driver_id", "driver_name", "race_id", "calculated_points",
                                     F.to_json(F.struct("race_year", "team_name")).alias("car")))
    mean, effects = crossed_effects(rows, F.col("driver_id"), F.col("car"), F.col("calculated_points").cast("double"),
                                    penalty, tolerance=5e-5)
    drivers = rows.groupBy("driver_id").agg(F.max_by("driver_name", "race_id").alias("driver_name"),
                                            F.count("*").alias("races"), F.avg("calculated_points").alias("mean_score"))
    shares = effects.where("side = 'left'").select(F.col("level").cast("long").alias("driver_id"), "effect")
    return drivers.join(shares, "driver_id").select("driver_id", "driver_name", "races", "mean_score",
                                                    (F.col("effect") + mean).alias("adjusted_score"))


# ---------------------------------------------------------------------------------------
# Entry points over a folder of raw feed tables
# ---------------------------------------------------------------------------------------

def _scored(spark, root: str) -> DataFrame:
    return calculated_race_results_table(ProcessedLayer(RawTables(spark, root)))


def calculated_race_results_report(spark, root: str) -> DataFrame:
    return _scored(spark, root)


def car_adjusted_driver_ratings(spark, root: str) -> DataFrame:
    return car_adjusted_ratings(_scored(spark, root))


def dominant_drivers(spark, root: str) -> DataFrame:
    return dominance(_scored(spark, root), "driver_name", DEFAULT_YEARS, 50)


def dominant_teams(spark, root: str) -> DataFrame:
    return dominance(_scored(spark, root), "team_name", DEFAULT_YEARS, 100, with_count=False)


def dominant_drivers_ranked(spark, root: str) -> DataFrame:
    return dominance_ranking(_scored(spark, root), "driver_name", DEFAULT_YEARS, 50, "driver_rank")


def dominant_teams_ranked(spark, root: str) -> DataFrame:
    return dominance_ranking(_scored(spark, root), "team_name", None, 100, "team_rank")


def dominant_drivers_trend(spark, root: str, k: int = 10) -> DataFrame:
    scored = materialize(_scored(spark, root))
    ranking = dominance_ranking(scored, "driver_name", DEFAULT_YEARS, 50, "driver_rank")
    return dominance_trend(scored, ranking, "driver_name", "driver_rank", k)


def dominant_teams_trend(spark, root: str, k: int = 5) -> DataFrame:
    scored = materialize(_scored(spark, root))
    ranking = dominance_ranking(scored, "team_name", None, 100, "team_rank")
    return dominance_trend(scored, ranking, "team_name", "team_rank", k)


def classification_of_opening_race(spark, root: str, year: int = 2020) -> DataFrame:
    """Classification of the season's first-round race(s) (the lowest round with results)."""
    race_results = race_results_report(spark, root)
    races = ProcessedLayer(RawTables(spark, root)).snapshot("races", audit=False)
    season = races.where(F.col("race_year") == year).join(
        race_results.select("race_id").distinct(), "race_id", "left_semi")
    first_round = season.agg(F.min("round").alias("round"))
    target = (season.join(F.broadcast(first_round), "round")      # one aggregated row
              .select(F.col("race_year"), F.col("name").alias("race_name")).distinct())
    return race_classification(race_results, target)


_SCORE_AGG = """count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
       avg(calculated_points) AS avg_points"""

DOMINANT_DRIVERS_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + f"""
SELECT driver_name, {_SCORE_AGG}
FROM calculated_race_results WHERE race_year BETWEEN 2011 AND 2020
GROUP BY driver_name HAVING count(*) >= 50 ORDER BY avg_points DESC"""

DOMINANT_TEAMS_SQL = "WITH " + sql_common.CALCULATED_RESULTS_CTE + """
SELECT team_name, CAST(sum(calculated_points) AS BIGINT) AS total_points, avg(calculated_points) AS avg_points
FROM calculated_race_results WHERE race_year BETWEEN 2011 AND 2020
GROUP BY team_name HAVING count(*) >= 100 ORDER BY avg_points DESC"""

DRIVERS_RANKED_CTE = sql_common.CALCULATED_RESULTS_CTE + f""",
drivers_ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM (
    SELECT driver_name, {_SCORE_AGG}
    FROM calculated_race_results WHERE race_year BETWEEN 2011 AND 2020
    GROUP BY driver_name HAVING count(*) >= 50)
)"""

TEAMS_RANKED_CTE = sql_common.CALCULATED_RESULTS_CTE + f""",
teams_ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM (
    SELECT team_name, {_SCORE_AGG}
    FROM calculated_race_results GROUP BY team_name HAVING count(*) >= 100)
)"""

DOMINANT_DRIVERS_RANKED_SQL = "WITH " + DRIVERS_RANKED_CTE + "\nSELECT * FROM drivers_ranked"
DOMINANT_TEAMS_RANKED_SQL = "WITH " + TEAMS_RANKED_CTE + "\nSELECT * FROM teams_ranked"

DOMINANT_DRIVERS_TREND_SQL = "WITH " + DRIVERS_RANKED_CTE + f"""
SELECT race_year, driver_name, {_SCORE_AGG}
FROM calculated_race_results
WHERE driver_name IN (SELECT driver_name FROM drivers_ranked WHERE driver_rank <= 10)
GROUP BY race_year, driver_name ORDER BY race_year, avg_points DESC"""

DOMINANT_TEAMS_TREND_SQL = "WITH " + TEAMS_RANKED_CTE + f"""
SELECT race_year, team_name, {_SCORE_AGG}
FROM calculated_race_results
WHERE team_name IN (SELECT team_name FROM teams_ranked WHERE team_rank <= 5)
GROUP BY race_year, team_name ORDER BY race_year, avg_points DESC"""

OPENING_RACE_CLASSIFICATION_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """,
season AS (
  SELECT raceId AS race_id, round, name FROM raw_races
  WHERE file_date = (SELECT max(file_date) FROM raw_races WHERE file_date <= '2021-04-25')
    AND year = 2020 AND raceId IN (SELECT race_id FROM race_results)
)
SELECT * FROM race_results
WHERE race_year = 2020 AND race_name IN (SELECT name FROM season WHERE round = (SELECT min(round) FROM season))
ORDER BY points DESC"""
