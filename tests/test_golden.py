"""A small invented two-delivery case with known standings and scores.

All rows are made up for this test: drivers 1-4 and teams 1-2 exist, driver 99 does
not; races 10 and 11 are in 2020 and race 12 in 2021.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.operators.merge import UpsertKeyError
from pitwall.plans import analytics, loads, marts
from pitwall.plans.lake import Lake
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import RawTables

D1, D2 = "2021-03-21", "2021-03-28"

RESULTS = [  # delivery, resultId, raceId, driverId, constructorId, position, points
    (D1, 1, 10, 1, 1, 1, 25.0), (D1, 2, 10, 2, 2, 2, 18.0), (D1, 3, 10, 3, 1, None, 0.0),
    (D1, 4, 10, 4, 2, 11, 0.0), (D1, 5, 10, 2, 2, 12, 0.0), (D1, 6, 11, 2, 2, 1, 12.5),
    (D1, 7, 11, 1, 1, 2, 9.0), (D1, 8, 11, 99, 1, 3, 7.5),
    (D2, 9, 12, 1, 1, 1, 25.0), (D2, 10, 12, 2, 2, 2, 18.0), (D2, 11, 12, 3, 1, None, 0.0),
    (D2, 12, 12, 4, 2, 11, 0.0),
]


def write_raw(spark, root):
    def save(name, rows):
        spark.createDataFrame(rows, FEEDS[name].schema + ", file_date string").write.parquet(
            f"{root}/raw_{name}.parquet")
    day = datetime.date
    circuits, races, teams, drivers = [], [], [], []
    for d in (D1, D2):
        circuits.append((1, "ring", "Ring", "Town", "Land", 1.0, 2.0, -5, "u", d))
        races += [(10, 2020, 1, 1, "Opening GP", day(2020, 7, 5), "13:10:00", "u", d),
                  (11, 2020, 2, 1, "Second GP", day(2020, 7, 12), "14:00", "u", d),
                  (12, 2021, 1, 1, "Opening GP", day(2021, 3, 28), "\\N", "u", d)]
        teams += [(1, "t1", "Team One", "British", "u", d), (2, "t2", "Team Two", "Italian", "u", d)]
        drivers += [(i, f"d{i}", i, "\\N", (f"First{i}", f"Last{i}"), day(1990, 1, 1), "Nat", "u", d)
                    for i in (1, 2, 3, 4)]
    results = [(rid, race, drv, team, None, 1, pos, str(pos) if pos else "R", 1, pts, 50,
                "\\N", None, None, None, "\\N", None, "1", d)
               for d, rid, race, drv, team, pos, pts in RESULTS]
    save("circuits", circuits)
    save("races", races)
    save("constructors", teams)
    save("drivers", drivers)
    save("results", results)
    for name in ("pit_stops", "lap_times", "qualifying"):
        save(name, [])
    return root


@pytest.fixture(scope="module")
def golden_lake(spark):
    raw = RawTables(spark, write_raw(spark, new_run_folder(spark, "golden-raw")))
    lake = Lake(spark, new_run_folder(spark, "golden-lake"))
    lake.apply_delivery(raw.delivery, D1)
    files_2020 = sorted(spark.read.parquet(f"{lake.path('driver_standings')}/race_year=2020").inputFiles())
    lake.apply_delivery(raw.delivery, D2)
    lake.raw = raw
    return lake, files_2020


def test_row_counts(golden_lake):
    lake, _ = golden_lake
    assert lake.read("results").count() == 11          # result 5 repeats (race 10, driver 2)
    assert lake.read("race_results").count() == 10     # result 8's driver does not exist


def test_driver_standings(golden_lake):
    lake, files_2020 = golden_lake
    got = sorted((r.race_year, r.driver_name, r.total_points, r.wins, r.rank)
                 for r in lake.read("driver_standings").collect())
    assert got == [(2020, "First1 Last1", 34.0, 1, 1), (2020, "First2 Last2", 30.5, 1, 2),
                   (2020, "First3 Last3", 0.0, 0, 3), (2020, "First4 Last4", 0.0, 0, 3),
                   (2021, "First1 Last1", 25.0, 1, 1), (2021, "First2 Last2", 18.0, 0, 2),
                   (2021, "First3 Last3", 0.0, 0, 3), (2021, "First4 Last4", 0.0, 0, 3)]
    # the second delivery touched only 2021: the 2020 season keeps its files
    now_2020 = lake.spark.read.parquet(f"{lake.path('driver_standings')}/race_year=2020").inputFiles()
    assert sorted(now_2020) == files_2020


def test_constructor_standings(golden_lake):
    lake, _ = golden_lake
    got = sorted((r.race_year, r.team, r.total_points, r.wins, r.rank)
                 for r in lake.read("constructor_standings").collect())
    assert got == [(2020, "Team One", 34.0, 1, 1), (2020, "Team Two", 30.5, 1, 2),
                   (2021, "Team One", 25.0, 1, 1), (2021, "Team Two", 18.0, 0, 2)]


def test_calculated_results(golden_lake):
    lake, _ = golden_lake
    got = sorted((r.race_id, r.driver_id, r.points, r.calculated_points)
                 for r in lake.read("calculated_race_results").collect())
    assert got == [(10, 1, 25, 10), (10, 2, 18, 9), (11, 1, 9, 9), (11, 2, 12, 10),
                   (12, 1, 25, 10), (12, 2, 18, 9)]


def test_race_start_times(golden_lake):
    lake, _ = golden_lake
    ts = {r.race_id: r.race_timestamp for r in lake.read("races").collect()}
    assert str(ts[10]) == "2020-07-05 13:10:00"
    assert ts[11] is None and ts[12] is None            # malformed and missing start times


def test_missing_delivery_changes_nothing(spark, golden_lake):
    lake, _ = golden_lake
    raw = lake.raw
    before = lake.read("results").drop("ingestion_date").collect()
    assert lake.apply_delivery(raw.delivery, "2021-04-04") == {name: False for name in FEEDS}
    assert sorted(lake.read("results").drop("ingestion_date").collect()) == sorted(before)


def test_loads_run_one_at_a_time(golden_lake):
    lake, _ = golden_lake
    with lake.exclusive():
        with pytest.raises(RuntimeError, match="one at a time"):
            lake.apply_delivery(lake.raw.delivery, D2)
    assert lake.apply_delivery(lake.raw.delivery, "2021-04-11")["results"] is False   # lock released


# --- replays, moved races and skipped weeks, on the rows above with changes made up here ----------

def altered(spark, name, change):
    """The invented raw layer with the rows of some feeds changed."""
    source = write_raw(spark, new_run_folder(spark, f"{name}-raw"))
    target = new_run_folder(spark, f"{name}-altered")
    for feed in FEEDS:
        rows = spark.read.parquet(f"{source}/raw_{feed}.parquet")
        (change[feed](rows) if feed in change else rows).write.parquet(f"{target}/raw_{feed}.parquet")
    return target


def nameless(rows):
    """Driver 1, who scores in every race, without a forename."""
    no_name = F.struct(F.lit(None).cast("string").alias("forename"), F.col("name.surname").alias("surname"))
    return rows.withColumn("name", F.when(F.col("driverId") == 1, no_name).otherwise(F.col("name")))


def test_replay_of_a_delivery_with_nameless_drivers_changes_nothing(spark):
    raw = RawTables(spark, altered(spark, "nameless", {"drivers": nameless}))
    lake = Lake(spark, new_run_folder(spark, "replayed"))
    lake.apply_delivery(raw.delivery, D1)
    lake.apply_delivery(raw.delivery, D2)
    tables = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]
    state = lambda: {t: sorted(map(str, lake.read(t).drop("created_date", "updated_date").collect())) for t in tables}
    before = state()
    assert any("driver_name=None" in row for row in before["race_results"])
    lake.apply_delivery(raw.delivery, D2)
    assert state() == before


def test_race_moved_to_another_season_updates_both(spark):
    moved = {
        "races": lambda rows: rows.withColumn("year", F.when(
            (F.col("raceId") == 11) & (F.col("file_date") == D2), 2021).otherwise(F.col("year"))),
        "results": lambda rows: rows.unionByName(rows.where("raceId = 11").withColumn("file_date", F.lit(D2)))}
    root = altered(spark, "moved", moved)
    raw, lake = RawTables(spark, root), Lake(spark, new_run_folder(spark, "moved"))
    lake.apply_delivery(raw.delivery, D1)
    lake.apply_delivery(raw.delivery, D2)
    stored = {(r["race_year"], r["driver_name"]): r["total_points"] for r in lake.read("driver_standings").collect()}
    closed = {(r["race_year"], r["driver_name"]): r["total_points"]
              for r in marts.driver_standings_report(spark, root).collect()}
    assert stored == closed and stored[2020, "First2 Last2"] == 18.0 and stored[2021, "First2 Last2"] == 30.5


def test_start_time_filled_in_later_keeps_one_row_per_race_and_driver(spark):
    late = {"results": lambda rows: rows.unionByName(
        rows.where("resultId = 7").withColumn("file_date", F.lit(D2))),
        "races": lambda rows: rows.withColumn("time", F.when(
            F.col("raceId") == 11, F.when(F.col("file_date") == D1, "\\N").otherwise("14:00:00")).otherwise(F.col("time")))}
    table = analytics.driver_standings_by_round_report(spark, altered(spark, "times", late)).collect()
    found = {(r["race_id"], r["driver_name"]): r["points"] for r in table}
    assert len(found) == len(table)
    assert found[11, "First1 Last1"] == 34.0 and found[11, "First2 Last2"] == 30.5


def test_conflicting_laps_of_an_earlier_delivery_fail(spark):
    laps = [(10, 1, 1, 1, "1:30.000", 90000, D1), (10, 1, 1, 1, "1:31.000", 91000, D1), (12, 1, 1, 1, "1:30.000", 90000, D2)]
    conflict = {"lap_times": lambda rows: rows.unionByName(spark.createDataFrame(laps, rows.schema))}
    with pytest.raises(UpsertKeyError):
        loads.ingest_lap_times(spark, altered(spark, "laps", conflict))


def test_absent_delivery_changes_nothing(spark):
    root = write_raw(spark, new_run_folder(spark, "absent-raw"))
    assert loads.ingest_circuits(spark, root, "2021-04-04").count() == 1
    assert loads.ingest_circuits(spark, root, "2021-03-01").count() == 0
