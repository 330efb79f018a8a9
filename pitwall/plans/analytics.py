"""Race analytics over the processed tables: laps, stops, qualifying, careers, seasons.

Each report takes processed DataFrames and returns a DataFrame; ``*_report(spark,
root)`` wrappers build the processed inputs from a folder of raw feed tables. Work is
keyed by ``race_id`` wherever the question allows it: a race's field is bounded, while
a single long-career driver can hold a large share of all rows, so windows and joins
partitioned by race never meet that hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import lap_ms
from pitwall.operators.dedupe import duplicate_keys
from pitwall.operators.paths import shortest_paths
from pitwall.operators.ranking import rank_by, top_k_with_ties
from pitwall.operators.reuse import materialize
from pitwall.operators.running import cumulative_sums
from pitwall.plans import sql_common
from pitwall.plans.marts import race_results_report
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables

#: Standings after each race are written out for so many races of a season in one place.
RACES_TOGETHER = 128
#: Rows that a task writes out and sorts there, on average at most; they fit its memory.
ROWS_PER_TASK = 2_000_000
PROFILED_RESULT_COLUMNS = ["grid", "position", "points", "laps", "milliseconds", "fastest_lap_speed"]


def _layer(spark, root: str) -> ProcessedLayer:
    return ProcessedLayer(RawTables(spark, root))


def _race_dates(layer: ProcessedLayer) -> DataFrame:
    """Race dates from the latest races snapshot (the date, not the start time)."""
    raw = layer.raw.up_to("races", layer.upto)
    latest = raw.agg(F.max("file_date").alias("file_date"))
    return (raw.join(F.broadcast(latest), "file_date", "left_semi")
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                    F.col("date").alias("race_date"), F.col("circuitId").alias("circuit_id"),
                    F.col("round")))


# --- results -----------------------------------------------------------------------------

def constructor_race_points(results: DataFrame) -> DataFrame:
    """Points and cars per (race, constructor), the constructor results the feeds lack."""
    return results.groupBy("race_id", "constructor_id").agg(
        F.sum("points").cast("double").alias("points"), F.count(F.lit(1)).alias("cars"))


def driver_career(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, wins, podiums, points and first/last season per driver.

    Aggregated in two partial-aggregating steps, (driver, race) then driver, instead of
    several distinct counts, so a driver with a huge career is combined map-side.
    """
    per_race = results.groupBy("driver_id", "race_id").agg(
        F.max((F.col("position") == 1).cast("int")).alias("won"),
        F.max(F.col("position").between(1, 3).cast("int")).alias("podium"),
        F.sum("points").cast("double").alias("points"))
    with_year = per_race.join(races.select("race_id", "race_year"), "race_id", "left")
    return with_year.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("starts"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("long").alias("wins"),
        F.coalesce(F.sum("podium"), F.lit(0)).cast("long").alias("podiums"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"))


def grid_vs_finish(results: DataFrame) -> DataFrame:
    """Places gained from grid to classified finish; pit-lane starts (grid 0) left out."""
    return (results.where(F.col("position").isNotNull() & (F.col("grid") > 0))
            .select("result_id", "race_id", "driver_id", "grid", "position",
                    (F.col("grid") - F.col("position")).alias("gained")))


def teammate_head_to_head(results: DataFrame) -> DataFrame:
    """Races shared as teammates and who finished ahead, per pair of drivers.

    Pairs are formed only within one (race, constructor): the cars of one team in one
    race, a group bounded by the race's field whatever the size of the data.
    """
    entry = results.groupBy("race_id", "driver_id").agg(
        F.min_by(F.struct("position_order", "constructor_id"), "position_order").alias("e"))
    entry = entry.select("race_id", "driver_id", "e.position_order", "e.constructor_id")
    a, b = entry.alias("a"), entry.alias("b")
    pairs = a.join(b, (F.col("a.race_id") == F.col("b.race_id"))
                   & (F.col("a.constructor_id") == F.col("b.constructor_id"))
                   & (F.col("a.driver_id") < F.col("b.driver_id")))
    return pairs.groupBy(F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("a.position_order") < F.col("b.position_order")).alias("a_ahead"),
        F.count_if(F.col("b.position_order") < F.col("a.position_order")).alias("b_ahead"))


def teammate_chains(results: DataFrame, driver_id: int | None = None) -> DataFrame:
    """How many teammate links part every driver from the given one, and the next driver on the way there.

    By default the chains lead to the driver with the most races, the lowest id among equals. Drivers
    that no chain reaches have no distance.
    """
    if driver_id is None:
        races = results.where("driver_id is not null").groupBy("driver_id").agg(F.count_distinct("race_id").alias("races"))
        longest = races.orderBy(F.desc("races"), "driver_id").first()
        driver_id = longest.driver_id if longest else None
    drivers = results.select("driver_id").where("driver_id is not null").distinct()
    link = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    pairs = teammate_head_to_head(results).select(
        F.inline(F.array(link("driver_a", "driver_b"), link("driver_b", "driver_a"))))
    found = shortest_paths(pairs, driver_id).withColumnRenamed("id", "driver_id")
    return drivers.join(found, "driver_id", "left").withColumnRenamed("previous", "previous_driver_id")


def race_winner_margin(results: DataFrame) -> DataFrame:
    """Winner, runner-up and winning margin per race (lowest result id per position)."""
    per_race = results.groupBy("race_id").agg(
        F.min_by(F.struct("driver_id", "milliseconds"),
                 F.when(F.col("position") == 1, F.col("result_id"))).alias("w"),
        F.min_by(F.struct("driver_id", "milliseconds"),
                 F.when(F.col("position") == 2, F.col("result_id"))).alias("s"),
        F.count_if(F.col("position") == 1).alias("winners"))
    return per_race.where(F.col("winners") > 0).select(
        "race_id", F.col("w.driver_id").alias("winner_driver_id"),
        F.col("s.driver_id").alias("second_driver_id"),
        (F.col("s.milliseconds").cast("long") - F.col("w.milliseconds").cast("long")).alias("margin_ms"))


def circuit_winners(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Distinct races won per (circuit, driver), with the circuit's current name."""
    wins = (results.where(F.col("position") == 1).select("race_id", "driver_id")
            .join(races.select("race_id", "circuit_id"), "race_id")
            .join(circuits.select("circuit_id", F.col("name").alias("circuit_name")), "circuit_id"))
    return (wins.select("circuit_id", "circuit_name", "driver_id", "race_id").distinct()
            .groupBy("circuit_id", "circuit_name", "driver_id").agg(F.count(F.lit(1)).alias("wins")))


def season_calendar(races: DataFrame, results: DataFrame) -> DataFrame:
    """Per season: races scheduled, date span, last round, races already with results."""
    has_results = results.select("race_id").distinct().withColumn("has", F.lit(1))
    return (races.join(has_results, "race_id", "left").groupBy(F.col("race_year").alias("year"))
            .agg(F.count("race_id").alias("races"), F.min("race_date").alias("first_date"),
                 F.max("race_date").alias("last_date"), F.max("round").alias("max_round"),
                 F.count("has").alias("races_with_results")))


def season_drivers_approx(results: DataFrame, races: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Results and approximate distinct drivers and teams per season (HyperLogLog++)."""
    return (results.join(races.select("race_id", "race_year"), "race_id").groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("results"),
                 F.approx_count_distinct("driver_id", rsd).alias("drivers"),
                 F.approx_count_distinct("constructor_id", rsd).alias("teams")))


def driver_teams_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Starts, number of teams and main team (most races, lowest id on a tie) per season."""
    base = (results.join(races.select("race_id", "race_year"), "race_id")
            .select("driver_id", "race_year", "race_id", "constructor_id").distinct())
    starts = base.select("driver_id", "race_year", "race_id").distinct().groupBy(
        "driver_id", "race_year").agg(F.count(F.lit(1)).alias("starts"))
    per_team = base.groupBy("driver_id", "race_year", "constructor_id").agg(
        F.count(F.lit(1)).alias("n"))
    teams = per_team.groupBy("driver_id", "race_year").agg(
        F.count(F.lit(1)).alias("teams"),
        F.max_by("constructor_id", F.struct(F.col("n"), -F.col("constructor_id"))).alias(
            "main_constructor_id"))
    return starts.join(teams, ["driver_id", "race_year"]).select(
        "driver_id", "race_year", "starts", "teams", "main_constructor_id")


def rolling_points(results: DataFrame, races: DataFrame, window: int = 5) -> DataFrame:
    """Points over each driver's last ``window`` starts, at every start.

    Each start gets its career index i and cumulative points C(i) from a distributed
    running sum (a long career is split over several range partitions), and the
    rolling sum is C(i) - C(i - window), joined on (driver, index): an equality join
    with one partner per row. Points come in half-point steps, which doubles add
    exactly, so the difference equals the direct sum.
    """
    rows = results.join(races.select("race_id", "race_date"), "race_id").select(
        "result_id", "race_id", "driver_id", "race_date", "points")
    order = [F.col("race_date").asc_nulls_first(), F.col("race_id").asc(), F.col("result_id").asc()]
    career = materialize(cumulative_sums(
        materialize(rows), {"idx": F.lit(1).cast("long"), "cum": F.col("points").cast("double")}, order,
        ["driver_id"]))
    earlier = career.select("driver_id", (F.col("idx") + window).alias("idx"), F.col("cum").alias("cum_before"))
    out = career.join(earlier, ["driver_id", "idx"], "left")
    return out.select(
        "result_id", "race_id", "driver_id", "race_date",
        (F.col("cum") - F.coalesce(F.col("cum_before"), F.lit(0.0))).alias("points_last5"),
        F.least(F.col("idx"), F.lit(window)).cast("int").alias("starts_in_window"))


def duplicate_result_keys(results: DataFrame) -> DataFrame:
    """(race, driver) pairs holding more than one stored result, most first."""
    return duplicate_keys(results, ["race_id", "driver_id"]).orderBy(F.col("row_count").desc())


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as DOUBLE, in one pass."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    one = df.agg(*aggs)
    stats = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                               F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                               F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                      for c in columns])
    return one.select(F.inline(stats))


def results_preview(results: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` results in key order (a distributed top-n, repeatable)."""
    return results.orderBy("result_id", "race_id").limit(n)


# --- laps and stops ------------------------------------------------------------------------

def lap_time_summary(laps: DataFrame) -> DataFrame:
    """Laps, timed laps, best, mean and total lap time per (race, driver)."""
    return laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("laps"), F.count("milliseconds").alias("timed_laps"),
        F.min("milliseconds").alias("best_ms"), F.avg("milliseconds").alias("mean_ms"),
        F.sum(F.col("milliseconds").cast("long")).alias("total_ms"))


def fastest_lap_per_race(laps: DataFrame) -> DataFrame:
    """Every lap equal to the race's fastest lap time (ties kept)."""
    fastest = laps.groupBy("race_id").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.join(fastest, ["race_id", "milliseconds"]).select(
        "race_id", "driver_id", "lap", "milliseconds")


def lap_rows_per_race(laps: DataFrame) -> DataFrame:
    return laps.groupBy("race_id").agg(F.count(F.lit(1)).alias("lap_rows")).orderBy(F.col("race_id").desc())


def laps_led(laps: DataFrame) -> DataFrame:
    return (laps.where(F.col("position") == 1).groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps_led"), F.min("lap").alias("first_lap_led")))


def lap_time_percentiles(laps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race (mergeable sketches)."""
    pct = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (laps.where(F.col("milliseconds").isNotNull()).groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("laps"), pct.alias("p"))
            .select("race_id", "laps", F.col("p")[0].alias("p50_ms"), F.col("p")[1].alias("p90_ms")))


def position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive laps, per (race, driver)."""
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap")
    prev_lap, prev_pos = F.lag("lap").over(w), F.lag("position").over(w)
    steps = laps.select("race_id", "driver_id", "position",
                        prev_pos.alias("prev_pos"),
                        ((prev_lap == F.col("lap") - 1) & prev_pos.isNotNull()
                         & F.col("position").isNotNull()).alias("pair"))
    is_pair = F.coalesce(F.col("pair"), F.lit(False))
    return steps.groupBy("race_id", "driver_id").agg(
        F.sum(F.when(is_pair, F.greatest(F.lit(0), F.col("prev_pos") - F.col("position"))).otherwise(0))
        .cast("long").alias("places_gained"),
        F.sum(F.when(is_pair, F.greatest(F.lit(0), F.col("position") - F.col("prev_pos"))).otherwise(0))
        .cast("long").alias("places_lost"),
        F.count_if(is_pair).alias("pairs"))


def gap_to_leader_by_lap(laps: DataFrame) -> DataFrame:
    """Elapsed race time per driver and lap, and the gap to the fastest elapsed time.

    Both windows (per driver, per lap) are keyed within a race, and reuse the partitioning by
    race that the processed laps come with.
    """
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(
        Window.unboundedPreceding, 0)
    timed = F.when(F.col("milliseconds").isNotNull() & (F.col("lap") >= 1), 1).otherwise(0)
    run = laps.select("race_id", "driver_id", "lap",
                         F.sum(F.col("milliseconds").cast("long")).over(w).alias("run_ms"),
                         F.sum(timed).over(w).alias("timed"))
    run = run.withColumn("elapsed_ms", F.when(F.col("timed") == F.col("lap"), F.col("run_ms")))
    lap_w = Window.partitionBy("race_id", "lap")
    return run.select("race_id", "driver_id", "lap", "elapsed_ms",
                      (F.col("elapsed_ms") - F.min("elapsed_ms").over(lap_w)).alias("gap_ms"))


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    return stops.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("stops"), F.sum(F.col("milliseconds").cast("long")).alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"), F.min("lap").alias("first_lap"))


def top_pit_stops(stops: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` fastest stops per race; ties at the boundary all kept."""
    timed = stops.where(F.col("milliseconds").isNotNull())
    ranked = top_k_with_ties(timed, [("milliseconds", False)], k, ["race_id"], "stop_rank", bounded_groups=True)
    return ranked.select(
        "race_id", "driver_id", "stop", "lap", "milliseconds", "stop_rank")


def stint_lengths(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Stints between pit stops: laps, first/last lap and mean lap time per stint.

    Stop laps are interleaved with lap rows (a stop sorts after the lap row of the same
    lap, as the stop closes its stint) and counted with a running sum, so lap L gets
    stint 1 + number of stop laps below L without pairing laps with stops.
    """
    stop_laps = stops.select("race_id", "driver_id", "lap").distinct().select(
        "race_id", "driver_id", "lap", F.lit(None).cast("int").alias("milliseconds"),
        F.lit(1).alias("is_stop"))
    lap_rows = laps.select("race_id", "driver_id", "lap", "milliseconds", F.lit(0).alias("is_stop"))
    w = Window.partitionBy("race_id", "driver_id").orderBy("lap", "is_stop").rowsBetween(
        Window.unboundedPreceding, 0)
    marked = lap_rows.unionByName(stop_laps).withColumn("stops_before", F.sum("is_stop").over(w))
    return (marked.where(F.col("is_stop") == 0)
            .groupBy("race_id", "driver_id", (F.col("stops_before") + 1).cast("int").alias("stint"))
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
                 F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms")))


def result_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Laps and fastest lap of each result against the lap feed."""
    per = laps.groupBy("race_id", "driver_id").agg(
        F.count(F.lit(1)).alias("lap_rows"), F.min("milliseconds").alias("lap_best_ms"))
    j = results.join(per, ["race_id", "driver_id"])
    best = lap_ms("fastest_lap_time").cast("int")
    return j.select("result_id", "race_id", "driver_id", F.col("laps").alias("result_laps"), "lap_rows",
                    best.alias("result_best_ms"), "lap_best_ms",
                    (F.col("laps") == F.col("lap_rows")).alias("laps_agree"),
                    (best == F.col("lap_best_ms")).alias("best_agree"))


# --- qualifying ----------------------------------------------------------------------------

def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Best session time per qualifier and its gap to the race's fastest qualifier."""
    best = F.least(lap_ms("q1"), lap_ms("q2"), lap_ms("q3")).cast("int")
    rows = qualifying.select("qualify_id", "race_id", "driver_id", best.alias("best_ms")).where(
        F.col("best_ms").isNotNull())
    pole = rows.groupBy("race_id").agg(F.min("best_ms").alias("pole_ms"))
    return rows.join(pole, "race_id").select(
        "qualify_id", "race_id", "driver_id", "best_ms",
        (F.col("best_ms") - F.col("pole_ms")).cast("int").alias("gap_ms"))


def qualifying_vs_grid(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying place against starting grid; grid 0 (pit lane) gives no change value."""
    q = qualifying.where(F.col("position").isNotNull()).select(
        "qualify_id", "race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = results.select("result_id", "race_id", "driver_id", "grid")
    return q.join(r, ["race_id", "driver_id"]).select(
        "qualify_id", "result_id", "race_id", "driver_id", "qualifying_position", "grid",
        F.when(F.col("grid") != 0, F.col("grid") - F.col("qualifying_position")).alias("grid_change"))


# --- season reports on race_results -------------------------------------------------------

def points_by_nationality(race_results: DataFrame) -> DataFrame:
    return race_results.groupBy("race_year", "driver_nationality").agg(
        F.countDistinct("driver_name").alias("drivers"),
        F.sum("points").cast("double").alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))


def season_points_share(race_results: DataFrame) -> DataFrame:
    """Each team's share of a season's points.

    The season total is a window over the per-team aggregate: one row per team name
    and season, a group bounded by the number of constructors.
    """
    teams = race_results.groupBy("race_year", "team").agg(F.sum("points").cast("double").alias("team_points"))
    season = F.sum("team_points").over(Window.partitionBy("race_year"))
    return teams.withColumn("season_points", season).select(
        "race_year", "team", "team_points", "season_points",
        F.when(F.col("season_points") != 0, F.col("team_points") / F.col("season_points")).alias("share"))


def standings_by_round(race_results: DataFrame, entity: str) -> DataFrame:
    """Running season table after every race, for drivers (by name) or teams.

    The table has a row for every entrant after every race of a season, so it grows with the product of
    the two. Only the races that an entrant took part in are shuffled: each standing holds until the
    entrant's next race. Races are taken :data:`RACES_TOGETHER` at a time; a task that has all standings
    held during such a run of races writes out the table of each race and ranks it on the spot.
    """
    totals = materialize(race_results.groupBy("race_id", entity).agg(
        F.sum("points").cast("double").alias("pts"), F.count_if(F.col("position") == 1).alias("w"),
        F.max(F.struct("file_date", "race_date", "race_year")).alias("race")))
    # Rows of one race may carry different start times; its latest delivery decides.
    races = totals.groupBy("race_id").agg(F.max("race").alias("race")).select("race_id", "race.race_year", "race.race_date")
    races = materialize(rank_by(races, [("race_date", False, True), ("race_id", False)], ["race_year"], "n")
                        .withColumn("run", F.expr(f"(n - 1) div {RACES_TOGETHER}")))
    so_far = Window.partitionBy("race_year", entity).orderBy("n")
    ends = races.groupBy("race_year").agg(F.max("n").alias("last_n"))          # a row per season
    held = materialize(totals.join(races, "race_id").join(F.broadcast(ends), "race_year").select(
        "race_year", entity, "n", F.sum(F.coalesce("pts", F.lit(0.0))).over(so_far).alias("points"),
        F.sum("w").over(so_far).alias("wins"), F.coalesce(F.lead("n").over(so_far) - 1, "last_n").alias("until")))

    rows = held.agg(F.sum(F.col("until") - F.col("n") + 1)).first()[0] or 0
    parts = max(int(race_results.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK)
    runs = races.groupBy("race_year", "run").agg(F.sort_array(F.collect_list(F.struct("n", "race_id"))).alias("races"))
    held = held.withColumn("run", F.explode(F.expr(f"sequence((n - 1) div {RACES_TOGETHER}, (until - 1) div {RACES_TOGETHER})")))
    held = held.repartition(parts, "race_year", "run").join(
        runs.repartition(parts, "race_year", "run").hint("merge"), ["race_year", "run"])
    begin = F.greatest(F.col("n"), F.col("races")[0]["n"])
    end = F.least(F.col("until"), F.element_at("races", -1)["n"])
    table = held.select("race_year", "run", entity, "points", "wins", F.explode(F.slice(
        F.col("races.race_id"), (begin - F.col("races")[0]["n"] + 1).cast("int"), (end - begin + 1).cast("int"))).alias("race_id"))
    place = Window.partitionBy("race_year", "run", "race_id").orderBy(F.desc("points"), F.desc("wins"))
    return table.select("race_year", "race_id", entity, "points", "wins", F.rank().over(place).alias("rank"))


# ---------------------------------------------------------------------------------------
# Entry points over a folder of raw feed tables
# ---------------------------------------------------------------------------------------

def constructor_race_points_report(spark, root):
    return constructor_race_points(_layer(spark, root).results(audit=False))


def driver_career_report(spark, root):
    layer = _layer(spark, root)
    return driver_career(layer.results(audit=False), _race_dates(layer))


def lap_time_summary_report(spark, root):
    return lap_time_summary(_layer(spark, root).fact("lap_times", audit=False))


def fastest_lap_per_race_report(spark, root):
    return fastest_lap_per_race(_layer(spark, root).fact("lap_times", audit=False))


def pit_stop_summary_report(spark, root):
    return pit_stop_summary(_layer(spark, root).fact("pit_stops", audit=False))


def grid_vs_finish_report(spark, root):
    return grid_vs_finish(_layer(spark, root).results(audit=False))


def position_changes_report(spark, root):
    return position_changes(_layer(spark, root).fact("lap_times", audit=False))


def teammate_head_to_head_report(spark, root):
    return teammate_head_to_head(_layer(spark, root).results(audit=False))


def teammate_chains_report(spark, root):
    return teammate_chains(_layer(spark, root).results(audit=False))


def circuit_winners_report(spark, root):
    layer = _layer(spark, root)
    return circuit_winners(layer.results(audit=False), _race_dates(layer),
                           layer.snapshot("circuits", audit=False))


def season_points_share_report(spark, root):
    return season_points_share(race_results_report(spark, root))


def points_by_nationality_report(spark, root):
    return points_by_nationality(race_results_report(spark, root))


def qualifying_gap_to_pole_report(spark, root):
    return qualifying_gap_to_pole(_layer(spark, root).fact("qualifying", audit=False))


def qualifying_vs_grid_report(spark, root):
    layer = _layer(spark, root)
    return qualifying_vs_grid(layer.fact("qualifying", audit=False), layer.results(audit=False))


def lap_time_percentiles_report(spark, root):
    return lap_time_percentiles(_layer(spark, root).fact("lap_times", audit=False))


def season_calendar_report(spark, root):
    layer = _layer(spark, root)
    return season_calendar(_race_dates(layer), layer.results(audit=False))


def season_drivers_approx_report(spark, root):
    layer = _layer(spark, root)
    return season_drivers_approx(layer.results(audit=False), _race_dates(layer))


def laps_led_report(spark, root):
    return laps_led(_layer(spark, root).fact("lap_times", audit=False))


def stint_lengths_report(spark, root):
    layer = _layer(spark, root)
    return stint_lengths(layer.fact("lap_times", audit=False), layer.fact("pit_stops", audit=False))


def driver_teams_by_season_report(spark, root):
    layer = _layer(spark, root)
    return driver_teams_by_season(layer.results(audit=False), _race_dates(layer))


def race_winner_margin_report(spark, root):
    return race_winner_margin(_layer(spark, root).results(audit=False))


def result_lap_reconciliation_report(spark, root):
    layer = _layer(spark, root)
    return result_lap_reconciliation(layer.results(audit=False), layer.fact("lap_times", audit=False))


def top_pit_stops_report(spark, root):
    return top_pit_stops(_layer(spark, root).fact("pit_stops", audit=False))


def rolling_points_last5_report(spark, root):
    layer = _layer(spark, root)
    return rolling_points(layer.results(audit=False), _race_dates(layer))


def gap_to_leader_by_lap_report(spark, root):
    return gap_to_leader_by_lap(_layer(spark, root).fact("lap_times", audit=False))


def lap_rows_per_race_report(spark, root):
    return lap_rows_per_race(_layer(spark, root).fact("lap_times", audit=False))


def duplicate_result_keys_report(spark, root):
    return duplicate_result_keys(_layer(spark, root).results(audit=False))


def profile_results_report(spark, root):
    return profile_columns(_layer(spark, root).results(audit=False), PROFILED_RESULT_COLUMNS)


def results_preview_report(spark, root):
    return results_preview(_layer(spark, root).results())


def driver_standings_by_round_report(spark, root):
    return standings_by_round(race_results_report(spark, root), "driver_name").select(
        "race_year", "race_id", "driver_name", "points", "wins", "rank")


def constructor_standings_by_round_report(spark, root):
    return standings_by_round(race_results_report(spark, root), "team").select(
        "race_year", "race_id", "team", "points", "wins", "rank")



# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each report over the raw feed tables
# ---------------------------------------------------------------------------------------

_R = "WITH " + sql_common.RESULTS_CTE
_L = "WITH " + sql_common.LAP_TIMES_CTE
_P = "WITH " + sql_common.PIT_STOPS_CTE
_RACES = """
races AS (SELECT raceId AS race_id, year AS race_year, date AS race_date, circuitId AS circuit_id, round
          FROM raw_races WHERE file_date = '2021-04-25')"""
_LAP_MS = r"""(CASE WHEN regexp_full_match({c}, '(\d+):(\d{{2}})\.(\d{{3}})')
      AND CAST(regexp_extract({c}, '(\d+):(\d{{2}})\.(\d{{3}})', 2) AS INTEGER) < 60
    THEN CAST(regexp_extract({c}, '(\d+):(\d{{2}})\.(\d{{3}})', 1) AS BIGINT) * 60000
       + CAST(regexp_extract({c}, '(\d+):(\d{{2}})\.(\d{{3}})', 2) AS BIGINT) * 1000
       + CAST(regexp_extract({c}, '(\d+):(\d{{2}})\.(\d{{3}})', 3) AS BIGINT) END)"""

CONSTRUCTOR_RACE_POINTS_SQL = _R + """
SELECT race_id, constructor_id, CAST(sum(points) AS DOUBLE) AS points, count(*) AS cars
FROM results GROUP BY race_id, constructor_id"""

DRIVER_CAREER_SQL = _R + "," + _RACES + """
SELECT r.driver_id, count(DISTINCT r.race_id) AS starts,
       count(DISTINCT CASE WHEN position = 1 THEN r.race_id END) AS wins,
       count(DISTINCT CASE WHEN position BETWEEN 1 AND 3 THEN r.race_id END) AS podiums,
       CAST(sum(points) AS DOUBLE) AS points, min(race_year) AS first_season, max(race_year) AS last_season
FROM results r LEFT JOIN races USING (race_id) GROUP BY r.driver_id"""

GRID_VS_FINISH_SQL = _R + """
SELECT result_id, race_id, driver_id, grid, position, grid - position AS gained
FROM results WHERE position IS NOT NULL AND grid > 0"""

TEAMMATE_HEAD_TO_HEAD_SQL = _R + """,
entry AS (SELECT race_id, driver_id, position_order, constructor_id FROM results
          QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY position_order) = 1)
SELECT a.driver_id AS driver_a, b.driver_id AS driver_b, count(*) AS races,
       count(*) FILTER (WHERE a.position_order < b.position_order) AS a_ahead,
       count(*) FILTER (WHERE b.position_order < a.position_order) AS b_ahead
FROM entry a JOIN entry b ON a.race_id = b.race_id AND a.constructor_id = b.constructor_id
  AND a.driver_id < b.driver_id
GROUP BY 1, 2"""

RACE_WINNER_MARGIN_SQL = _R + """,
w AS (SELECT race_id, driver_id, milliseconds FROM results WHERE position = 1
      QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1),
s AS (SELECT race_id, driver_id, milliseconds FROM results WHERE position = 2
      QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY result_id) = 1)
SELECT w.race_id, w.driver_id AS winner_driver_id, s.driver_id AS second_driver_id,
       CAST(s.milliseconds AS BIGINT) - CAST(w.milliseconds AS BIGINT) AS margin_ms
FROM w LEFT JOIN s USING (race_id)"""

CIRCUIT_WINNERS_SQL = _R + "," + _RACES + """
SELECT c.circuitId AS circuit_id, c.name AS circuit_name, r.driver_id, count(DISTINCT r.race_id) AS wins
FROM results r JOIN races ra USING (race_id)
JOIN raw_circuits c ON c.circuitId = ra.circuit_id AND c.file_date = '2021-04-25'
WHERE r.position = 1 GROUP BY 1, 2, 3"""

SEASON_CALENDAR_SQL = _R + "," + _RACES + """
SELECT race_year AS year, count(race_id) AS races, min(race_date) AS first_date, max(race_date) AS last_date,
       max(round) AS max_round,
       count(*) FILTER (WHERE race_id IN (SELECT race_id FROM results)) AS races_with_results
FROM races GROUP BY race_year"""

DRIVER_TEAMS_BY_SEASON_SQL = _R + "," + _RACES + """,
base AS (SELECT DISTINCT driver_id, race_year, race_id, constructor_id FROM results JOIN races USING (race_id)),
per_team AS (SELECT driver_id, race_year, constructor_id, count(*) AS n FROM base GROUP BY ALL)
SELECT driver_id, race_year,
       (SELECT count(DISTINCT race_id) FROM base b WHERE b.driver_id = p.driver_id AND b.race_year = p.race_year) AS starts,
       count(*) AS teams, arg_max(constructor_id, n * 1000000000 - constructor_id) AS main_constructor_id
FROM per_team p GROUP BY driver_id, race_year"""

DUPLICATE_RESULT_KEYS_SQL = _R + """
SELECT race_id, driver_id, count(*) AS row_count FROM results GROUP BY race_id, driver_id
HAVING count(*) > 1 ORDER BY row_count DESC"""

PROFILE_RESULTS_SQL = _R + "\n" + " UNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM results" for c in PROFILED_RESULT_COLUMNS)

RESULTS_PREVIEW_SQL = _R + """
SELECT result_id, race_id, driver_id, constructor_id, number, grid, position, position_text, position_order,
       points, laps, time, milliseconds, fastest_lap, rank, fastest_lap_time, fastest_lap_speed,
       '' AS data_source, file_date, CAST(NULL AS TIMESTAMP) AS ingestion_date
FROM results ORDER BY result_id, race_id LIMIT 5"""

LAP_TIME_SUMMARY_SQL = _L + """
SELECT race_id, driver_id, count(*) AS laps, count(milliseconds) AS timed_laps, min(milliseconds) AS best_ms,
       avg(milliseconds) AS mean_ms, CAST(sum(milliseconds) AS BIGINT) AS total_ms
FROM lap_times GROUP BY race_id, driver_id"""

FASTEST_LAP_PER_RACE_SQL = _L + """
SELECT race_id, driver_id, lap, milliseconds FROM lap_times
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY race_id)"""

LAP_ROWS_PER_RACE_SQL = _L + """
SELECT race_id, count(*) AS lap_rows FROM lap_times GROUP BY race_id ORDER BY race_id DESC"""

LAPS_LED_SQL = _L + """
SELECT race_id, driver_id, count(*) AS laps_led, min(lap) AS first_lap_led
FROM lap_times WHERE position = 1 GROUP BY race_id, driver_id"""

POSITION_CHANGES_SQL = _L + """,
steps AS (
  SELECT race_id, driver_id, position, lag(position) OVER w AS prev_pos,
         coalesce(lag(lap) OVER w = lap - 1 AND lag(position) OVER w IS NOT NULL AND position IS NOT NULL,
                  false) AS pair
  FROM lap_times WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id,
       CAST(coalesce(sum(CASE WHEN pair THEN greatest(0, prev_pos - position) ELSE 0 END), 0) AS BIGINT) AS places_gained,
       CAST(coalesce(sum(CASE WHEN pair THEN greatest(0, position - prev_pos) ELSE 0 END), 0) AS BIGINT) AS places_lost,
       count(*) FILTER (WHERE pair) AS pairs
FROM steps GROUP BY race_id, driver_id"""

GAP_TO_LEADER_BY_LAP_SQL = _L + """,
run AS (
  SELECT race_id, driver_id, lap,
         CASE WHEN sum(CASE WHEN milliseconds IS NOT NULL AND lap >= 1 THEN 1 ELSE 0 END) OVER w = lap
              THEN CAST(sum(milliseconds) OVER w AS BIGINT) END AS elapsed_ms
  FROM lap_times
  WINDOW w AS (PARTITION BY race_id, driver_id ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT race_id, driver_id, lap, elapsed_ms,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms
FROM run"""

PIT_STOP_SUMMARY_SQL = _P + """
SELECT race_id, driver_id, count(*) AS stops, CAST(sum(milliseconds) AS BIGINT) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_lap
FROM pit_stops GROUP BY race_id, driver_id"""

TOP_PIT_STOPS_SQL = _P + """
SELECT race_id, driver_id, stop, lap, milliseconds,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY milliseconds) AS INTEGER) AS stop_rank
FROM pit_stops WHERE milliseconds IS NOT NULL
QUALIFY stop_rank <= 3"""

STINT_LENGTHS_SQL = "WITH " + sql_common.LAP_TIMES_CTE + "," + sql_common.PIT_STOPS_CTE + """,
stop_laps AS (SELECT DISTINCT race_id, driver_id, lap FROM pit_stops),
stinted AS (
  SELECT l.race_id, l.driver_id, l.lap, l.milliseconds,
         CAST(1 + (SELECT count(*) FROM stop_laps s
                   WHERE s.race_id = l.race_id AND s.driver_id = l.driver_id AND s.lap < l.lap) AS INTEGER) AS stint
  FROM lap_times l)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(milliseconds) AS mean_ms
FROM stinted GROUP BY race_id, driver_id, stint"""

RESULT_LAP_RECONCILIATION_SQL = "WITH " + sql_common.RESULTS_CTE + "," + sql_common.LAP_TIMES_CTE + """,
per AS (SELECT race_id, driver_id, count(*) AS lap_rows, min(milliseconds) AS lap_best_ms
        FROM lap_times GROUP BY race_id, driver_id)
SELECT result_id, race_id, driver_id, laps AS result_laps, lap_rows,
       CAST(""" + _LAP_MS.format(c="fastest_lap_time") + """ AS INTEGER) AS result_best_ms, lap_best_ms,
       laps = lap_rows AS laps_agree,
       CAST(""" + _LAP_MS.format(c="fastest_lap_time") + """ AS INTEGER) = lap_best_ms AS best_agree
FROM results JOIN per USING (race_id, driver_id)"""

QUALIFYING_GAP_TO_POLE_SQL = "WITH " + sql_common.QUALIFYING_CTE + """,
best AS (SELECT qualify_id, race_id, driver_id,
                CAST(least(""" + ", ".join(_LAP_MS.format(c=c) for c in ("q1", "q2", "q3")) + """) AS INTEGER) AS best_ms
         FROM qualifying)
SELECT qualify_id, race_id, driver_id, best_ms,
       CAST(best_ms - min(best_ms) OVER (PARTITION BY race_id) AS INTEGER) AS gap_ms
FROM best WHERE best_ms IS NOT NULL"""

QUALIFYING_VS_GRID_SQL = "WITH " + sql_common.QUALIFYING_CTE + "," + sql_common.RESULTS_CTE + """
SELECT q.qualify_id, r.result_id, q.race_id, q.driver_id, q.position AS qualifying_position, r.grid,
       CASE WHEN r.grid <> 0 THEN r.grid - q.position END AS grid_change
FROM qualifying q JOIN results r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
WHERE q.position IS NOT NULL"""

POINTS_BY_NATIONALITY_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """
SELECT race_year, driver_nationality, count(DISTINCT driver_name) AS drivers,
       CAST(sum(points) AS DOUBLE) AS points, count(*) FILTER (WHERE position = 1) AS wins
FROM race_results GROUP BY race_year, driver_nationality"""

SEASON_POINTS_SHARE_SQL = "WITH " + sql_common.RACE_RESULTS_CTE + """,
t AS (SELECT race_year, team, CAST(sum(points) AS DOUBLE) AS team_points FROM race_results GROUP BY ALL)
SELECT race_year, team, team_points, sum(team_points) OVER (PARTITION BY race_year) AS season_points,
       CASE WHEN sum(team_points) OVER (PARTITION BY race_year) <> 0
            THEN team_points / sum(team_points) OVER (PARTITION BY race_year) END AS share
FROM t"""

_BY_ROUND = "WITH " + sql_common.RACE_RESULTS_CTE + """,
rr AS (SELECT race_year, race_id, race_date, {e} AS ent, points, position FROM race_results),
races AS (SELECT DISTINCT race_year, race_id, race_date FROM rr),
ordered AS (SELECT *, row_number() OVER (PARTITION BY race_year ORDER BY race_date NULLS LAST, race_id) AS n FROM races),
firsts AS (SELECT rr.race_year, ent, min(n) AS first_n FROM rr JOIN ordered USING (race_id) GROUP BY ALL),
grid AS (SELECT f.race_year, f.ent, o.race_id, o.n FROM firsts f JOIN ordered o
         ON o.race_year = f.race_year AND o.n >= f.first_n),
tbl AS (
  SELECT g.race_year, g.race_id, g.ent,
         (SELECT CAST(coalesce(sum(points), 0) AS DOUBLE) FROM rr JOIN ordered o2 USING (race_id)
          WHERE rr.race_year = g.race_year AND rr.ent IS NOT DISTINCT FROM g.ent AND o2.n <= g.n) AS points,
         (SELECT count(*) FILTER (WHERE position = 1) FROM rr JOIN ordered o2 USING (race_id)
          WHERE rr.race_year = g.race_year AND rr.ent IS NOT DISTINCT FROM g.ent AND o2.n <= g.n) AS wins
  FROM grid g)
SELECT race_year, race_id, ent AS {e}, points, wins,
       CAST(rank() OVER (PARTITION BY race_id ORDER BY points DESC, wins DESC) AS INTEGER) AS rank
FROM tbl"""

DRIVER_STANDINGS_BY_ROUND_SQL = _BY_ROUND.replace("{e}", "driver_name")
CONSTRUCTOR_STANDINGS_BY_ROUND_SQL = _BY_ROUND.replace("{e}", "team")

ROLLING_POINTS_LAST5_SQL = _R + "," + _RACES + """
SELECT result_id, race_id, driver_id, race_date,
       CAST(sum(points) OVER w AS DOUBLE) AS points_last5, CAST(count(*) OVER w AS INTEGER) AS starts_in_window
FROM results JOIN races USING (race_id)
WINDOW w AS (PARTITION BY driver_id ORDER BY race_date NULLS FIRST, race_id, result_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""
