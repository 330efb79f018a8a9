import datetime

from pyspark.sql import functions as F

from pitwall.functions.columns import duration_ms, event_timestamp, full_name, lap_ms, position_score


def test_event_timestamp_accepts_only_exact_clock_times(spark):
    rows = [("2021-03-28", "15:00:00"), ("2021-03-28", "14:00"), ("2021-03-28", "\\N"),
            ("2021-03-28", None), ("2021-03-28", "25:00:00"), ("2021-03-28", " 15:00:00"),
            (None, "15:00:00"), ("2021-03-28", "9:00:00")]
    df = spark.createDataFrame(rows, "d string, t string").select(
        event_timestamp(F.col("d").cast("date"), F.col("t")).alias("ts"))
    got = [r.ts for r in df.collect()]
    assert got[0] == datetime.datetime(2021, 3, 28, 15, 0, 0)
    assert got[1:] == [None] * 7


def test_event_timestamp_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2021-03-28", "15:00:00")], "d string, t string")
    expr = event_timestamp(F.col("d").cast("date"), F.col("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = df.select(F.unix_seconds(expr).alias("s")).first().s
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == int(datetime.datetime(2021, 3, 28, 15, tzinfo=datetime.timezone.utc).timestamp())


def test_lap_and_duration_texts(spark):
    rows = ["1:34.252", "0:59.999", "1:60.000", "12:01.001", "94.252", "\\N", "", None, "1:34.25",
            "99999999999999999999:00.000"]
    df = spark.createDataFrame([(r,) for r in rows], "t string").select(
        lap_ms("t").alias("lap"), duration_ms("t").alias("dur"))
    got = [(r.lap, r.dur) for r in df.collect()]
    assert got[0] == (94252, 94252)
    assert got[1] == (59999, 59999)
    assert got[2] == (None, None)            # seconds must be below 60
    assert got[3] == (721001, 721001)
    assert got[4] == (None, 94252)           # s.SSS is a duration, not a lap time
    assert got[5:9] == [(None, None)] * 4
    assert got[9] == (None, None)            # too many digits: NULL, not an error


def test_full_name_and_score(spark):
    # the names are made up for this test
    df = spark.createDataFrame(
        [(("Ana", "Öst-Lind"), 1), ((None, "Lind"), 10), (("Ana", None), None), ((" A", "B "), 11)],
        "n struct<forename:string,surname:string>, p int")
    got = df.select(full_name("n").alias("name"), position_score("p").alias("s")).collect()
    assert [r.name for r in got] == ["Ana Öst-Lind", None, None, " A B "]
    assert [r.s for r in got] == [10, 1, None, 0]
