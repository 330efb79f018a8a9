"""Loads of a lake: seasons that lose their races, stops part-way, counted refreshes, names."""

import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.operators.merge import UpsertKeyError
from pitwall.plans import catalog, lake as lake_module, loads, marts
from pitwall.plans.lake import ALL_TABLES, MART_TABLES, Lake, rebuild
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import RawTables, feed_struct

STAMPS = {"ingestion_date", "created_date", "updated_date"}
FIRST, SECOND, THIRD = "2021-03-21", "2021-03-28", "2021-04-04"


def _rows(df):
    return sorted(df.drop(*[c for c in df.columns if c in STAMPS]).collect(), key=str)


def _result(result_id, race, driver, position, points):
    return dict(resultId=result_id, raceId=race, driverId=driver, constructorId=1, grid=1, position=position,
                positionText=str(position), positionOrder=position, points=points, laps=50, statusId="1")


@pytest.fixture(scope="module")
def moved_races(spark, tmp_path_factory):
    """Deliveries made up for the test: the second moves both races of 2020 to 2019, the third one of 2018's."""
    root = str(tmp_path_factory.mktemp("moved"))
    years = {FIRST: {1: 2020, 2: 2020, 3: 2018, 4: 2018}, SECOND: {1: 2019, 2: 2019, 3: 2018, 4: 2018},
             THIRD: {1: 2019, 2: 2019, 3: 2017, 4: 2018}}
    results = {FIRST: [_result(i * 10 + d, i, d, d, 26.0 - d) for i in range(1, 5) for d in (1, 2)],
               SECOND: [_result(i * 10 + d, i, d, 3 - d, 23.0 + d) for i in (1, 2) for d in (1, 2)],
               THIRD: [_result(31, 3, 1, 1, 25.0), _result(32, 3, 2, 2, 18.0), _result(39, 3, 99, 3, 15.0)]}
    rows = {name: [] for name in FEEDS}
    for date, races in years.items():
        rows["circuits"].append(dict(circuitId=1, circuitRef="a", name="A", location="Town", file_date=date))
        rows["constructors"].append(dict(constructorId=1, constructorRef="t", name="Team", file_date=date))
        rows["drivers"] += [dict(driverId=d, driverRef=str(d), name={"forename": "Driver", "surname": str(d)},
                                 nationality="X", file_date=date) for d in (1, 2)]
        rows["races"] += [dict(raceId=i, year=year, round=i, circuitId=1, name=f"Race {i}",
                               date=datetime.date(year, 5, i), time="14:00:00", file_date=date) for i, year in races.items()]
        rows["results"] += [r | {"file_date": date} for r in results[date]]
    for name, feed in FEEDS.items():
        schema = feed_struct(feed).add("file_date", "string")
        table = [tuple(r.get(f.name) for f in schema) for r in rows[name]]
        spark.createDataFrame(table, schema).write.parquet(f"{root}/raw_{name}.parquet")
    return root


@pytest.fixture(scope="module")
def rebuilt(spark, moved_races):
    return rebuild(spark, RawTables(spark, moved_races), new_run_folder(spark, "moved-rebuilt"), THIRD)


def test_season_without_races_left_has_no_standings(spark, moved_races, rebuilt):
    lake = loads.apply_in_order(spark, moved_races, THIRD, Lake(spark, new_run_folder(spark, "moved")))
    for table in ALL_TABLES:
        assert _rows(lake.read(table)) == _rows(rebuilt.read(table)), table
    assert {r.race_year for r in lake.read("driver_standings").collect()} == {2017, 2018, 2019}


@pytest.mark.parametrize("stop", ["races", "results", "race_results", "driver_standings", "within race_results"])
def test_stopped_load_is_completed(spark, moved_races, rebuilt, stop):
    raw = RawTables(spark, moved_races)
    lake, _ = loads.lake_after(spark, moved_races, SECOND, ALL_TABLES, "stopped")
    last = stop.removeprefix("within ")
    for table in ALL_TABLES[:ALL_TABLES.index(last) + 1]:
        if stop != last and table == last:
            lake.mark_loaded = lambda *_: None              # written, but the stop comes before the marker
        lake.load_table(table, raw.delivery, SECOND)
    restarted = Lake(spark, lake.root)
    assert restarted.lacking(SECOND) == ALL_TABLES[ALL_TABLES.index(last) + (stop == last):]
    restarted.resume(raw.delivery, [FIRST, SECOND, THIRD])
    for table in ALL_TABLES:
        assert _rows(restarted.read(table)) == _rows(rebuilt.read(table)), table
    assert Lake(spark, lake.root).resume(raw.delivery, [FIRST, SECOND, THIRD]) == {}


def test_refreshes_are_counted(spark, moved_races):
    found = {(r.file_date, r.mart): tuple(r)[2:] for r in loads.refresh_marts(spark, moved_races).collect()}
    assert len(found) == 3 * 4
    assert all(after == before - replaced + written for before, replaced, written, after in found.values())
    assert [found[FIRST, m] for m in MART_TABLES] == [(0, 0, 8, 8), (0, 0, 4, 4), (0, 0, 2, 2), (0, 0, 8, 8)]
    assert [found[SECOND, m] for m in MART_TABLES] == [(8, 4, 4, 8), (4, 2, 2, 4), (2, 1, 1, 2), (8, 4, 4, 8)]
    assert [found[THIRD, m] for m in MART_TABLES] == [(8, 2, 2, 8), (4, 2, 4, 6), (2, 1, 2, 3), (8, 2, 2, 8)]


def test_delivery_without_matches_changes_no_mart(spark, moved_races, tmp_path):
    for name in FEEDS:
        rows = spark.read.parquet(f"{moved_races}/raw_{name}.parquet")
        if name == "results":
            rows = rows.withColumn("driverId", F.when(F.col("file_date") == SECOND, 77).otherwise(F.col("driverId")))
        rows.where("file_date < '2021-04-01'").write.parquet(f"{tmp_path}/raw_{name}.parquet")
    found = loads.refresh_marts(spark, str(tmp_path)).where(F.col("file_date") == SECOND).collect()
    assert {r.mart: (r.rows_replaced, r.rows_written) for r in found} == {m: (0, 0) for m in MART_TABLES}


def test_names_show_later_deliveries(spark, moved_races):
    raw = RawTables(spark, moved_races)
    lake = Lake(spark, new_run_folder(spark, "named"))
    databases = {"processed": "named_processed", "presentation": "named_presentation"}
    names = catalog.register_lake(lake, databases)
    table = spark.table(names["calculated_race_results"])
    assert table.count() == 0 and table.schema.simpleString() == lake.declared("calculated_race_results").simpleString()
    lake.apply_delivery(raw.delivery, FIRST)
    catalog.register_lake(lake, databases)
    lake.apply_delivery(raw.delivery, SECOND)
    for table, name in names.items():
        assert spark.table(name).columns == lake.columns(table)
        assert _rows(spark.table(name)) == _rows(lake.read(table))
    assert [tuple(r) for r in spark.sql("SELECT DISTINCT race_year FROM named_presentation.driver_standings "
                                        "ORDER BY race_year").collect()] == [(2018,), (2019,)]


def test_declared_types_are_stored(spark, moved_races, rebuilt):
    for table in MART_TABLES:
        stored = {f.name: f.dataType for f in rebuilt.read(table).schema}
        assert stored == {f.name: f.dataType for f in rebuilt.declared(table)}, table
    assert set(marts.MART_SCHEMAS) == set(MART_TABLES)


@pytest.mark.parametrize("withdrawn", [FIRST, SECOND, THIRD, "2021-04-01"])
def test_withdrawn_delivery_leaves_no_trace(spark, moved_races, tmp_path, withdrawn):
    """All tables equal those of a lake that never saw the delivery."""
    raw = RawTables(spark, moved_races)
    lake = loads.apply_in_order(spark, moved_races, THIRD, Lake(spark, new_run_folder(spark, "withdrawn")))
    lake.withdraw(raw, withdrawn)
    lake.withdraw(raw, withdrawn)                           # as after a stop
    never = Lake(spark, new_run_folder(spark, "never"))
    for date in (FIRST, SECOND, THIRD):
        if date != withdrawn:
            never.apply_delivery(raw.delivery, date)
    for table in ALL_TABLES:
        assert _rows(lake.read(table)) == _rows(never.read(table)), table


@pytest.mark.parametrize("most_files", [100, 0])
def test_laps_sent_once_are_stored_without_a_shuffle(spark, monkeypatch, most_files):
    """Made-up laps: most come once, some twice in a delivery, some again later with another time."""
    monkeypatch.setattr(lake_module, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(lake_module, "MOST_FILES", most_files)
    columns = "raceId long, driverId long, lap int, position int, time string, milliseconds int, file_date string"
    first = [(race, driver, lap, 1, "1:30", 90_000 + lap, FIRST) for race in (1, 2001) for driver in (1, 2) for lap in range(70)]
    later = [(1, 1, lap, 2, "1:20", 80_000, SECOND) for lap in (5, 69, 70)]
    laps = spark.createDataFrame(first + first[3:5] + later, columns)
    ready, others = Lake(spark, new_run_folder(spark, "laps"))._laps_apart(laps)
    assert (ready is None) == (most_files == 0)
    if ready is not None:
        assert (ready.count(), others.count()) == (280 - 32 - 6, 32 + 3 + 6 + 2)
    lake = Lake(spark, new_run_folder(spark, "laps"))
    lake._write_checked(FEEDS["lap_times"], laps, lake.path("lap_times"), "laps")
    stored = {r[:3]: r[3:] for r in lake.read("lap_times").select("race_id", "driver_id", "lap", "milliseconds", "file_date").collect()}
    expected = {r[:3]: (r[5], r[6]) for r in first + later}
    assert stored == expected and lake.read("lap_times").count() == len(expected)
    for wrong in [(None, 1, 1, 1, "1:30", 90_000, FIRST), (2001, 1, 1, 1, "1:31", 91_000, FIRST)]:
        lake = Lake(spark, new_run_folder(spark, "laps"))
        with pytest.raises(UpsertKeyError):
            lake._write_checked(FEEDS["lap_times"], laps.union(spark.createDataFrame([wrong], columns)), lake.path("lap_times"), "laps")
