"""Accuracy of the approximate reports, and properties of the physical plans."""

import math

import pytest

from pitwall.operators import ranking, running
from pitwall.operators.reuse import materialize
from pitwall.plans import analytics, marts, processed, reports
from pitwall.plans.processed import ProcessedLayer
from pitwall.sources.readers import RawTables


def test_lap_time_percentiles_within_rank_error(spark, sf01):
    got = analytics.lap_time_percentiles_report(spark, sf01).toPandas().set_index("race_id")
    laps = analytics._layer(spark, sf01).fact("lap_times", audit=False)
    exact = laps.where("milliseconds IS NOT NULL").select("race_id", "milliseconds").toPandas()
    for race_id, grp in exact.groupby("race_id"):
        values = sorted(grp.milliseconds.tolist())
        n = len(values)
        assert got.loc[race_id, "laps"] == n
        for p, col in ((0.5, "p50_ms"), (0.9, "p90_ms")):
            v = got.loc[race_id, col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (race_id, col)
            target, slack = math.ceil(p * n), max(1, 0.01 * n)
            assert min(abs(r - target) for r in ranks) <= slack, (race_id, col)


def test_season_drivers_approx_within_five_percent(spark, sf01):
    got = analytics.season_drivers_approx_report(spark, sf01).toPandas().set_index("race_year")
    layer = analytics._layer(spark, sf01)
    res = layer.results(audit=False).join(analytics._race_dates(layer), "race_id").toPandas()
    exact = res.groupby("race_year").agg(results=("result_id", "size"), drivers=("driver_id", "nunique"),
                                         teams=("constructor_id", "nunique"))
    assert (got.results.sort_index() == exact.results.sort_index()).all()
    for col in ("drivers", "teams"):
        rel = (got[col].sort_index() - exact[col].sort_index()).abs() / exact[col].sort_index()
        assert (rel <= 0.05).mean() >= 0.95 and (got[col] >= 0).all()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [marts.driver_standings_report, reports.dominant_drivers_trend,
                                   analytics.gap_to_leader_by_lap_report, analytics.rolling_points_last5_report,
                                   analytics.driver_standings_by_round_report])
def test_no_python_in_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_are_pruned_and_filtered(spark, sf001):
    laps = ProcessedLayer(RawTables(spark, sf001), "2021-04-25").fact("lap_times", audit=False)
    plan = _plan(analytics.lap_time_summary(laps))
    scan = [line for line in plan.splitlines() if "raw_lap_times" in line][0]
    assert "PushedFilters: [IsNotNull(file_date), LessThanOrEqual(file_date,2021-04-25)]" in scan
    assert "time:" not in scan.split("ReadSchema:")[1]            # the text lap time is never read


def test_fact_dedupe_shuffles_once(spark, sf001):
    plan = _plan(analytics._layer(spark, sf001).results(audit=False))
    assert plan.count("Exchange hashpartitioning") == 1


def test_standings_by_round_store_no_row_per_race_and_entrant(spark, monkeypatch):
    # Each driver of this made-up season starts in one race only, and stays in the table until its end.
    results = spark.range(300).selectExpr(
        "id race_id", "2020 race_year", "timestamp_seconds(id * 86400) race_date", "'2021-03-21' file_date",
        "concat('driver ', id) driver_name", "cast(id % 7 as float) points", "if(id % 7 = 6, 1, 2) position")
    stored = []

    def counted(df):
        stored.append(df.count())
        return materialize(df)
    for module in (analytics, ranking, running):
        monkeypatch.setattr(module, "materialize", counted)
    found = {(r.race_id, r.driver_name): (r.points, r.wins, r["rank"])
             for r in analytics.standings_by_round(results, "driver_name").collect()}
    assert max(stored) == 300
    scores = [(i % 7, int(i % 7 == 6)) for i in range(300)]
    assert found == {(race, f"driver {i}"): (*scores[i], 1 + sum(s > scores[i] for s in scores[:race + 1]))
                     for race in range(300) for i in range(race + 1)}


@pytest.mark.parametrize("query", [analytics.gap_to_leader_by_lap_report])
def test_more_laps_get_more_partitions(spark, sf001, query, monkeypatch):
    laps = RawTables(spark, sf001).feed("lap_times").count()
    monkeypatch.setattr(processed, "ROWS_PER_TASK", laps // 50)
    by_race = [line for line in _plan(query(spark, sf001)).splitlines() if "hashpartitioning(race" in line and "REPARTITION" in line]
    assert by_race and f", {laps // (laps // 50)}), REPARTITION_BY_NUM" in by_race[0]
