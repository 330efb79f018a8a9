"""Readers on small delivery files written by the test (all rows are made up)."""

import os

from pyspark.sql import functions as F

from pitwall.plans.reports import dominance, score_summary
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import (
    read_all_deliveries,
    read_delivery,
    read_untyped_csv,
    register_raw_table,
)


def _write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_with_header_keeps_text_and_nulls_bad_numbers(spark):
    landing = new_run_folder(spark, "landing-csv").replace("file:", "")
    _write(f"{landing}/2021-03-21", "circuits.csv",
           "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
           '1,albert_park,"Albert Park, Grand Prix Circuit",Melbourne,Australia,-37.8,144.9,10,u\n'
           "2,baku,Baku City Circuit,Bakı,Azerbaijan,40.3,49.8,-7,u\n"
           "3,x,Ring,\\N,Land,1.0,2.0,\\N,u\n")
    rows = {r.circuitId: r for r in read_delivery(spark, landing, FEEDS["circuits"], "2021-03-21").collect()}
    assert rows[1].name == "Albert Park, Grand Prix Circuit"
    assert rows[2].location == "Bakı" and rows[2].alt == -7          # Unicode and negative altitude
    assert rows[3].location == "\\N" and rows[3].alt is None          # \N stays text, NULL as a number
    assert {r.file_date for r in rows.values()} == {"2021-03-21"}


def test_folder_feeds_read_every_file_and_missing_delivery_is_empty(spark):
    landing = new_run_folder(spark, "landing-folder").replace("file:", "")
    _write(f"{landing}/2021-03-28/lap_times", "lap_times_split_1.csv", "10,1,1,1,1:30.000,90000\n")
    _write(f"{landing}/2021-03-28/lap_times", "lap_times_split_2.csv", "10,1,2,1,\\N,\\N\n10,2,1,2,1:31.000,91000\n")
    _write(f"{landing}/2021-03-28/qualifying", "qualifying_split_1.json",
           '[{"qualifyId": 1, "raceId": 10, "driverId": 1, "constructorId": 1, "number": 5,\n'
           '  "position": 1, "q1": "1:20.000", "q2": "\\\\N", "q3": ""}]')
    laps = read_delivery(spark, landing, FEEDS["lap_times"], "2021-03-28")
    assert laps.count() == 3
    assert laps.where(F.col("lap") == 2).first().milliseconds is None
    q = read_delivery(spark, landing, FEEDS["qualifying"], "2021-03-28").first()
    assert (q.q1, q.q2, q.q3) == ("1:20.000", "\\N", "")
    missing = read_delivery(spark, landing, FEEDS["lap_times"], "2021-04-04")
    assert missing.count() == 0 and missing.columns == laps.columns


def test_nested_json_and_raw_tables_over_all_deliveries(spark):
    landing = new_run_folder(spark, "landing-json").replace("file:", "")
    for d, nat in (("2021-03-21", "German"), ("2021-03-28", "Austrian")):
        _write(f"{landing}/{d}", "drivers.json",
               '{"driverId": 1, "driverRef": "a", "number": 3, "code": "\\\\N", '
               '"name": {"forename": "Ana", "surname": "Öst"}, "dob": "1990-01-02", '
               f'"nationality": "{nat}", "url": "u"}}\n'
               '{"driverId": 2, "driverRef": "b", "name": {"surname": "Solo"}, "url": "u"}\n')
    both = read_all_deliveries(spark, landing, FEEDS["drivers"])
    got = sorted((r.driverId, r.file_date, r.nationality, r.name.forename) for r in both.collect())
    assert got == [(1, "2021-03-21", "German", "Ana"), (1, "2021-03-28", "Austrian", "Ana"),
                   (2, "2021-03-21", None, None), (2, "2021-03-28", None, None)]
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_test")
    for _ in range(2):                      # registering again replaces the definition
        table = register_raw_table(spark, FEEDS["drivers"], f"{landing}/*/drivers.json", "raw_test.drivers")
    assert table.count() == 4 and str(table.schema["dob"].dataType) == "DateType()"


def test_untyped_csv_keeps_header_as_a_row(spark):
    landing = new_run_folder(spark, "landing-untyped").replace("file:", "")
    _write(landing, "c.csv", "circuitId,name\n1,Ring\n2,\n")
    rows = read_untyped_csv(spark, f"{landing}/c.csv").collect()
    assert [tuple(r) for r in rows] == [("circuitId", "name"), ("1", "Ring"), ("2", None)]


def test_min_rows_and_season_range_boundaries(spark):
    rows = ([(2010, "a", 10)] * 3 + [(2011, "a", 10)] * 3 + [(2020, "b", 5)] * 2 + [(2021, "b", 5)] * 5
            + [(2015, "c", 1)] * 3)
    scored = spark.createDataFrame(rows, "race_year int, driver_name string, calculated_points int")
    in_range = {r.driver_name: r.total_races for r in score_summary(scored, "driver_name", (2011, 2020), 0).collect()}
    assert in_range == {"a": 3, "b": 2, "c": 3}                     # 2010 and 2021 are outside
    kept = {r.driver_name for r in dominance(scored, "driver_name", (2011, 2020), 3).collect()}
    assert kept == {"a", "c"}                                       # 3 rows pass, 2 rows do not
