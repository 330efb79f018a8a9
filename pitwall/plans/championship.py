"""Championships as they might have been, and as they may yet become."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.ranking import rank_by
from pitwall.operators.reuse import materialize
from pitwall.plans import marts, sql_common
from pitwall.plans.analytics import _race_dates
from pitwall.plans.history import ENTRANT
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables

#: About so many entrants play the endings of a season together, which takes 16 bytes each per ending.
ENTRANTS_TOGETHER = 200


def champions_by_points_scale(race_results: DataFrame) -> DataFrame:
    """Who would have won each season under the points scale of every season.

    A season's scale gives a position the points that it mostly earned then. Results are first counted
    per entrant and position, so that only these counts meet all the scales, not the results.
    """
    race_results = materialize(race_results.select(*ENTRANT, "position", "points"))
    scales = race_results.groupBy("race_year", "position", "points").count().groupBy(
        F.col("race_year").alias("scale_year"), "position").agg(F.max_by("points", F.struct("count", "points")).alias("each"))
    # A row per season, also for one without any position: its scale gives every entrant nothing.
    scales = materialize(scales.where("scale_year is not null").groupBy("scale_year").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("position").isNotNull(), F.struct("position", F.col("each").cast("double"))))).alias("scale")))
    entrants = materialize(race_results.groupBy(*ENTRANT, "position").agg(F.count("*").alias("times")).groupBy(*ENTRANT).agg(
        F.collect_list(F.struct("position", "times")).alias("places"),
        F.sum(F.when(F.col("position") == 1, F.col("times")).otherwise(0)).alias("wins")))
    earned = F.aggregate("places", F.lit(0.0), lambda total, place: total + F.coalesce(
        F.col("scale")[place.position], F.lit(0.0)) * place.times)
    every_scale = scales.agg(F.collect_list(F.struct("scale_year", "scale"))).scalar()
    totals = entrants.select("*", F.inline(every_scale)).select(*ENTRANT, "scale_year", earned.alias("total_points"), "wins")
    # Only the best score under each scale leaves a task, and every entrant is held against it where it is.
    score = F.struct("total_points", "wins")
    highest = totals.groupBy(F.col("race_year").alias("of_year"), F.col("scale_year").alias("under")).agg(F.max(score).alias("highest"))
    best = totals.join(F.broadcast(highest), F.col("race_year").eqNullSafe(F.col("of_year")) & (F.col("scale_year") == F.col("under"))
                       & (score == F.col("highest")))
    titles = marts.driver_standings(race_results).where("rank = 1").select(*[F.col(c).alias(f"title_{c}") for c in ENTRANT])
    same = [F.col(c).eqNullSafe(F.col(f"title_{c}")) for c in ENTRANT]
    return best.join(titles, same, "left").select("race_year", "scale_year", *ENTRANT[1:], "total_points", "wins",
                                                  F.col("title_race_year").isNotNull().alias("was_champion"))


def season_forecast(season: DataFrame, races_left: int, simulations: int = 20_000) -> DataFrame:
    """Likely final points and chance of the title for each entrant of a season that is under way.

    ``season`` holds the season's rows of race_results. Each race left repeats one of those run, any of them
    with equal chance. The mean is exact; the rest is counted over ``simulations`` endings, drawn from
    fixed seeds, so the same tables give the same forecast. Entrants are dealt into small groups. A group
    plays every ending for its own entrants, and only the leader of each ending meets the other groups'.
    """
    entrant = ENTRANT[1:]
    points = F.coalesce(F.col("points").cast("double"), F.lit(0.0))
    earned = materialize(season.groupBy("race_id", *entrant).agg(
        F.sum(points).alias("points"), F.count_if(F.col("position") == 1).alias("wins")))
    run = earned.agg(F.sort_array(F.collect_set("race_id")).alias("races"))
    races_run = run.select(F.size("races")).first()[0]
    now = earned.groupBy(*entrant).agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))

    groups = now.count() // ENTRANTS_TOGETHER + 1
    dealt = earned.join(run.select(F.posexplode("races").alias("nth", "race_id")), "race_id").select(
        F.pmod(F.xxhash64(*entrant), F.lit(groups)).alias("part"), "nth", *entrant, "points", "wins")
    played = materialize(dealt.repartition(groups, "part").groupBy("part").applyInPandas(
        lambda field: _play_endings(field, races_run, races_left, simulations),
        "part long, who int, driver_name string, driver_nationality string, low_points double, high_points double, "
        "ending int, total double, wins long, leaders array<int>"))
    score = F.struct("total", "wins")
    leading = played.where("ending is not null").withColumn("best", F.max(score).over(Window.partitionBy("ending")))
    titles = leading.where(score == F.col("best")).select("part", F.explode("leaders").alias("who")).groupBy("part", "who").count()
    spread = played.where("ending is null").join(titles, ["part", "who"], "left").select(
        *[F.col(c).alias(f"final_{c}") for c in entrant], "low_points", "high_points",
        (F.coalesce("count", F.lit(0)) / simulations).alias("title_chance"))
    growth = 1 + races_left / max(races_run, 1)
    return now.join(spread, [F.col(c).eqNullSafe(F.col(f"final_{c}")) for c in entrant]).select(
        *entrant, F.col("points").alias("points_now"), (F.col("points") * growth).alias("expected_points"),
        "low_points", "high_points", "title_chance")


def _play_endings(field: pd.DataFrame, races_run: int, races_left: int, simulations: int) -> pd.DataFrame:
    """A row per entrant with the range of its final points, and one per ending with who leads the group then."""
    field = field.sort_values("nth", kind="stable")
    who = field.groupby(ENTRANT[1:], dropna=False).ngroup().to_numpy()
    entrants = field.assign(who=who).drop_duplicates("who")[["part", "who", *ENTRANT[1:]]].sort_values("who")
    total, wins = np.zeros((len(entrants), simulations)), np.zeros((len(entrants), simulations), np.int64)
    nth, points, won = (field[c].to_numpy() for c in ("nth", "points", "wins"))
    for rows, times in _times_repeated(nth, np.arange(len(nth)), 0, races_run, np.full(simulations, races_left)):
        for row in rows:
            total[who[row]] += points[row] * (1 + times)
            if won[row]:
                wins[who[row]] += won[row] * (1 + times)
    low, high = np.quantile(total, [0.05, 0.95], axis=1, method="inverted_cdf")
    best = total.max(axis=0)
    most = np.where(total == best, wins, -1).max(axis=0)
    first = (total == best) & (wins == most)
    leaders = pd.DataFrame({"part": field["part"].iloc[0], "ending": np.arange(simulations), "total": best, "wins": most,
                            "leaders": [np.flatnonzero(column) for column in first.T]})
    return pd.concat([entrants.assign(low_points=low, high_points=high, leaders=[[]] * len(entrants)), leaders]).astype(
        {"who": "Int32", "ending": "Int32", "wins": "Int64"})[
        ["part", "who", *ENTRANT[1:], "low_points", "high_points", "ending", "total", "wins", "leaders"]]


def _times_repeated(nth: np.ndarray, rows: np.ndarray, begin: int, end: int, times: np.ndarray):
    """For each race in [begin, end) that has rows: these, and how often every ending repeats the race.

    ``times`` says how often an ending repeats any race of the range. Each half of it gets a binomial share
    of them, and so on down to single races. The range is the seed, so all groups see the same endings.
    """
    if not len(rows):
        return
    if end - begin == 1:
        yield rows, times
        return
    middle = (begin + end) // 2
    share = np.random.default_rng([begin, end]).binomial(times, (middle - begin) / (end - begin))
    cut = np.searchsorted(nth[rows], middle)
    yield from _times_repeated(nth, rows[:cut], begin, middle, share)
    yield from _times_repeated(nth, rows[cut:], middle, end, times - share)


def champions_by_points_scale_report(spark, root: str) -> DataFrame:
    return champions_by_points_scale(marts.race_results_report(spark, root))


def season_forecast_report(spark, root: str, season: int = 2021) -> DataFrame:
    """The forecast for ``season``, with the races left by the latest calendar."""
    layer = ProcessedLayer(RawTables(spark, root))
    results = materialize(marts.race_results_table(layer).where(F.col("race_year") == season))
    left = _race_dates(layer).where(F.col("race_year") == season).join(results, "race_id", "left_anti")
    return season_forecast(results, left.select("race_id").distinct().count())


CHAMPIONS_BY_POINTS_SCALE_SQL = "WITH " + sql_common.DRIVER_STANDINGS_CTE + """,
scales AS (
  SELECT race_year AS scale_year, position, points AS each FROM race_results WHERE position IS NOT NULL
  GROUP BY race_year, position, points
  QUALIFY row_number() OVER (PARTITION BY race_year, position ORDER BY count(*) DESC, points DESC) = 1),
totals AS (
  SELECT r.race_year, y.scale_year, driver_name, driver_nationality, CAST(sum(coalesce(each, 0)) AS DOUBLE) AS total_points,
         CAST(count(*) FILTER (WHERE r.position = 1) AS BIGINT) AS wins
  FROM race_results r CROSS JOIN (SELECT DISTINCT race_year AS scale_year FROM race_results) y
  LEFT JOIN scales s ON s.scale_year = y.scale_year AND s.position = r.position
  GROUP BY r.race_year, y.scale_year, driver_name, driver_nationality
  QUALIFY rank() OVER (PARTITION BY r.race_year, y.scale_year ORDER BY total_points DESC, wins DESC) = 1)
SELECT t.*, EXISTS (FROM driver_standings d
                    WHERE d.rank = 1 AND d.race_year = t.race_year AND d.driver_name IS NOT DISTINCT FROM t.driver_name
                      AND d.driver_nationality IS NOT DISTINCT FROM t.driver_nationality) AS was_champion
FROM totals t"""
