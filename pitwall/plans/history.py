"""Standings through the deliveries: what the tables said, and how corrections moved them.

A row of race_results holds from its delivery until a later one replaces it. Its points and wins
are therefore added to its entrant's totals once and taken off once, and a sum over deliveries
gives the standings after every one of them without rebuilding any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import first_per_key
from pitwall.operators.ranking import rank_by
from pitwall.operators.reuse import materialize
from pitwall.plans import marts, sql_common
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables

ENTRANT = ["race_year", "driver_name", "driver_nationality"]


def race_result_versions(layer: ProcessedLayer) -> DataFrame:
    """Every version of every race_results row: valid_from its delivery until valid_to, the delivery
    that replaced it (NULL if none did)."""
    rows = marts.race_result_rows(layer.kept_results(), layer.snapshots("races"), layer.snapshots("circuits"),
                                  layer.snapshots("drivers"), layer.snapshots("constructors"))
    group = marts.upsert_group()
    kept = first_per_key(rows, [*group, F.col("file_date")], [F.col("driver_id").asc()])
    until = F.lead("file_date").over(Window.partitionBy(*group).orderBy("file_date"))
    return kept.withColumn("valid_to", until).withColumnRenamed("file_date", "valid_from")


def standings_history(versions: DataFrame) -> DataFrame:
    """A row per entrant and period in which its points, wins and rank stayed the same."""
    won = (F.coalesce(F.col("position"), F.lit(0)) == 1).cast("long")
    points = F.coalesce(F.col("points").cast("double"), F.lit(0.0))      # sums of floats are exact in doubles
    change = lambda date, sign: F.struct(F.col(date).alias("at"), (sign * points).alias("points"),
                                         (sign * won).alias("wins"), F.lit(sign).cast("long").alias("rows"))
    changes = versions.select(*ENTRANT, F.inline(F.array(change("valid_from", 1), change("valid_to", -1)))).where("at is not null")
    changes = materialize(changes.groupBy(*ENTRANT, "at").agg(*[F.sum(c).alias(c) for c in ("points", "wins", "rows")]))

    # A change to one entrant can move the ranks of all others of the season, so each entrant is
    # looked at after every delivery that touched its season, from its own first one on.
    touched = changes.select("race_year", "at").distinct()
    quiet = changes.groupBy(*ENTRANT).agg(F.min("at").alias("first")).join(touched, "race_year").where("at >= first").select(
        *ENTRANT, "at", F.lit(0.0).alias("points"), F.lit(0).cast("long").alias("wins"), F.lit(0).cast("long").alias("rows"))
    each = changes.unionByName(quiet).groupBy(*ENTRANT, "at").agg(*[F.sum(c).alias(c) for c in ("points", "wins", "rows")])
    so_far = Window.partitionBy(*ENTRANT).orderBy("at")                  # a row per delivery at most
    totals = materialize(each.select(*ENTRANT, "at", F.sum("points").over(so_far).alias("total_points"),
                                     F.sum("wins").over(so_far).alias("wins"), F.sum("rows").over(so_far).alias("rows")))

    ranked = rank_by(totals.where("rows > 0"), [("total_points", True), ("wins", True)], ["race_year", "at"], "rank")
    gone = totals.where("rows = 0").withColumn("rank", F.lit(None).cast("int"))
    state = F.when(F.col("rank").isNotNull(), F.struct("total_points", "wins", "rank"))
    states = ranked.unionByName(gone).withColumn("state", state)
    before = F.lag("state").over(so_far)
    changed = states.withColumn("changed", ~F.col("state").eqNullSafe(before)).where("changed")
    return changed.withColumn("valid_to", F.lead("at").over(so_far)).where("state is not null").select(
        *ENTRANT, F.col("at").alias("valid_from"), "valid_to", "total_points", "wins", "rank")


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entrants whose points, wins or rank differ between two states of the standings; NULL where one is absent."""
    values = {"points": "total_points", "wins": "wins", "rank": "rank"}
    sides = before.withColumn("side", F.lit("before")).unionByName(after.withColumn("side", F.lit("after")))
    both = sides.groupBy(*ENTRANT).agg(*[F.max(F.when(F.col("side") == side, F.col(column))).alias(f"{name}_{side}")
                                         for name, column in values.items() for side in ("before", "after")])
    same = (F.coalesce(F.abs(F.col("points_before") - F.col("points_after")) < 0.001,
                       F.col("points_before").isNull() & F.col("points_after").isNull())
            & F.col("wins_before").eqNullSafe(F.col("wins_after")) & F.col("rank_before").eqNullSafe(F.col("rank_after")))
    return both.where(~same)


def driver_standings_history(spark, root: str) -> DataFrame:
    """Standings of every season as each delivery left them: for any delivery d, the rows with
    valid_from <= d and no valid_to up to d are the standings after d."""
    return standings_history(race_result_versions(ProcessedLayer(RawTables(spark, root))))


DRIVER_STANDINGS_HISTORY_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """,
deliveries AS (SELECT file_date AS d, row_number() OVER (ORDER BY file_date) AS n
               FROM (SELECT DISTINCT file_date FROM raw_results)),
results_after AS (
  SELECT d, n, rr_rows.* FROM deliveries JOIN rr_rows ON file_date <= d
  QUALIFY driver_name IS NULL
       OR row_number() OVER (PARTITION BY d, race_id, driver_name ORDER BY file_date DESC, driver_id) = 1),
standings_after AS (
  SELECT *, CAST(rank() OVER (PARTITION BY d, race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
  FROM (SELECT n, d, race_year, driver_name, driver_nationality, CAST(sum(points) AS DOUBLE) AS total_points,
               CAST(count(*) FILTER (WHERE position = 1) AS BIGINT) AS wins
        FROM results_after GROUP BY ALL)),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY race_year, driver_name, driver_nationality, total_points, wins, rank
                                   ORDER BY n) AS run
  FROM standings_after)
SELECT race_year, driver_name, driver_nationality, r.d AS valid_from, f.d AS valid_to,
       total_points, wins, rank
FROM (SELECT race_year, driver_name, driver_nationality, total_points, wins, rank, run, min(d) AS d, max(n) + 1 AS next
      FROM runs GROUP BY race_year, driver_name, driver_nationality, total_points, wins, rank, run) r
LEFT JOIN deliveries f ON f.n = r.next"""
