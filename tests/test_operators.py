import random
import uuid

import pytest
from pyspark.sql import Observation, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import duplicate_keys, first_per_key, latest_per_key
from pitwall.operators.merge import (
    UpsertKeyError,
    merge_into,
    overwrite_partitions,
    replace_matching,
    update_selected,
    upsert,
)
from pitwall.operators.ranking import rank_by, top_k_with_ties
from pitwall.plans.processed import by_race, latest_checked, processed_rows
from pitwall.session import new_run_folder
from pitwall.sources.feeds import FEEDS
from pitwall.sources.readers import RawTables


def test_rank_by_equals_window_rank(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([2020, 2021, None]), rnd.choice([0.0, 1.5, 25.0, 18.0, None]), rnd.randint(0, 3))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "y int, pts double, wins int")
    got = rank_by(df, [("pts", True), ("wins", True)], ["y"], "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("y").orderBy(F.desc("pts"), F.desc("wins"))))
    key = ["y", "pts", "wins", "r"]
    assert sorted(got.select(key).collect(), key=str) == sorted(want.select(key).collect(), key=str)


def test_global_rank_and_top_k_keep_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 9.0), ("c", 7.0), ("d", 5.0), ("e", 5.0), ("f", 5.0)],
                               "n string, v double")
    ranks = {r.n: r.rank for r in rank_by(df, [("v", True)]).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4, "f": 4}
    top = {r.n for r in top_k_with_ties(df, [("v", True)], 4).collect()}
    assert top == {"a", "b", "c", "d", "e", "f"}                 # the tie at 4 is kept whole


def test_first_and_latest_per_key(spark):
    df = spark.createDataFrame([(1, 10, "2021-03-21"), (1, 11, "2021-03-28"), (2, 5, "2021-03-21"),
                                (2, 4, "2021-03-21")], "k int, v int, file_date string")
    assert sorted((r.k, r.v) for r in latest_per_key(df, ["k"]).collect())[0] == (1, 11)
    low = first_per_key(df, ["k", "file_date"], [F.col("v").asc()])
    assert sorted((r.k, r.v) for r in low.collect()) == [(1, 10), (1, 11), (2, 4)]
    assert duplicate_keys(df, ["k"]).count() == 2


def _table(spark, rows, schema="race_id long, k long, v string, race_bucket long"):
    return spark.createDataFrame(rows, schema)


def test_upsert_creates_replaces_and_keeps_untouched_partitions(spark):
    path = new_run_folder(spark, "upsert-test")
    upsert(spark, path, _table(spark, [(1, 1, "a", 0), (2, 1, "b", 0), (1500, 1, "c", 1)]),
           ["race_id", "k"], new_run_folder(spark, "stage"), "race_bucket")
    before = spark.read.parquet(f"{path}/race_bucket=1").inputFiles()
    upsert(spark, path, _table(spark, [(1, 1, "A", 0), (3, 1, "new", 0)]),
           ["race_id", "k"], new_run_folder(spark, "stage"), "race_bucket")
    got = sorted((r.race_id, r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 1, "A"), (2, 1, "b"), (3, 1, "new"), (1500, 1, "c")]
    assert spark.read.parquet(f"{path}/race_bucket=1").inputFiles() == before


def test_upsert_rejects_null_and_repeated_keys(spark):
    path = new_run_folder(spark, "upsert-bad")
    with pytest.raises(UpsertKeyError, match="NULL"):
        upsert(spark, path, _table(spark, [(1, None, "a", 0)]), ["race_id", "k"],
               new_run_folder(spark, "stage"), "race_bucket")
    with pytest.raises(UpsertKeyError, match="repeated"):
        upsert(spark, path, _table(spark, [(1, 1, "a", 0), (1, 1, "b", 0)]), ["race_id", "k"],
               new_run_folder(spark, "stage"), "race_bucket")


def test_selective_update_stamps_created_and_updated(spark):
    path = new_run_folder(spark, "selective")
    schema = "race_id long, k long, name string, pos int, created_date timestamp, " \
             "updated_date timestamp, race_bucket long"
    t0 = F.lit("2021-03-21 00:00:00").cast("timestamp")
    t1 = F.lit("2021-03-28 00:00:00").cast("timestamp")
    first = spark.createDataFrame([(1, 1, "old", 3, None, None, 0), (1, 2, "x", 5, None, None, 0)], schema)
    merge_into(spark, path, first.withColumn("created_date", t0), ["race_id", "k"],
               update_selected(["race_id", "k"], ["pos"], t0), new_run_folder(spark, "stage"), "race_bucket")
    second = spark.createDataFrame([(1, 1, "renamed", 1, None, None, 0), (1, 3, "y", 2, None, None, 0)], schema)
    merge_into(spark, path, second, ["race_id", "k"], update_selected(["race_id", "k"], ["pos"], t1),
               new_run_folder(spark, "stage"), "race_bucket")
    got = {r.k: r for r in spark.read.parquet(path).collect()}
    assert (got[1].name, got[1].pos) == ("old", 1)                    # only the listed column changes
    assert str(got[1].created_date).startswith("2021-03-21") and str(got[1].updated_date).startswith("2021-03-28")
    assert got[2].updated_date is None and got[2].pos == 5            # untouched row stays
    assert str(got[3].created_date).startswith("2021-03-28") and got[3].updated_date is None


def test_merge_copies_rows_of_other_races(spark):
    path, schema = new_run_folder(spark, "near"), "race_id long, k int, v string, race_bucket long"
    first = [(1, 1, "a", 0), (1, 2, "b", 0), (2, 1, "c", 0), (1001, 1, "d", 1)]
    for rows in (first, [(1, 2, "new", 0), (3, 1, "more", 0)]):
        merge_into(spark, path, spark.createDataFrame(rows, schema), ["race_id", "k"], replace_matching(["race_id", "k"]),
                   new_run_folder(spark, "stage"), "race_bucket", within="race_id")
    assert sorted((r.race_id, r.k, r.v) for r in spark.read.parquet(path).collect()) == [
        (1, 1, "a"), (1, 2, "new"), (2, 1, "c"), (3, 1, "more"), (1001, 1, "d")]


def test_delivered_laps_are_shuffled_once(spark, sf001):
    laps = by_race(RawTables(spark, sf001).up_to("lap_times"), in_order=True)
    rows = latest_checked(processed_rows(FEEDS["lap_times"], laps), FEEDS["lap_times"].keys, Observation())
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_overwrite_partitions_replaces_only_present_partitions(spark):
    path = new_run_folder(spark, f"dyn-{uuid.uuid4().hex[:6]}")
    df = spark.createDataFrame([(2020, "a", 1.0), (2021, "b", 2.0)], "race_year int, n string, p double")
    overwrite_partitions(df, path, "race_year")
    overwrite_partitions(spark.createDataFrame([(2021, "c", 3.0)], "race_year int, n string, p double"),
                         path, "race_year")
    got = sorted((r.race_year, r.n) for r in spark.read.parquet(path).collect())
    assert got == [(2020, "a"), (2021, "c")]


def test_rank_by_spans_range_partitions_with_a_hot_key(spark):
    rnd = random.Random(11)
    # One key holds most rows, so its levels spread over several range partitions.
    rows = [(rnd.choice([1, 1, 1, 1, 2, None]), rnd.randint(0, 300) if rnd.random() > 0.05 else None,
             rnd.randint(0, 2)) for _ in range(20000)]
    df = spark.createDataFrame(rows, "k int, score int, w int")
    got = rank_by(df, [("score", False, True), ("w", True)], ["k"], "r")
    spec = Window.partitionBy("k").orderBy(F.col("score").asc_nulls_last(), F.col("w").desc())
    want = df.withColumn("r", F.rank().over(spec))
    key = ["k", "score", "w", "r"]
    assert sorted(got.select(key).collect(), key=str) == sorted(want.select(key).collect(), key=str)
    glob = rank_by(df, [("score", True)], (), "g")
    want_g = df.withColumn("g", F.rank().over(Window.orderBy(F.col("score").desc())))
    key = ["k", "score", "w", "g"]
    assert sorted(glob.select(key).collect(), key=str) == sorted(want_g.select(key).collect(), key=str)


def test_cumulative_sums_equal_window_sums(spark):
    from pitwall.operators.running import cumulative_sums
    rnd = random.Random(5)
    rows = [(rnd.choice(["hot", "hot", "hot", "cold", None]), i, rnd.choice([0.5, 1.0, 2.5, None]))
            for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, o int, v double")
    got = cumulative_sums(df, {"s": F.coalesce("v", F.lit(0.0)), "n": F.lit(1)}, [F.col("o").asc()], ["g"])
    got_ex = cumulative_sums(df, {"s": F.coalesce("v", F.lit(0.0))}, [F.col("o").asc()], ["g"], inclusive=False)
    w = Window.partitionBy("g").orderBy("o")
    want = df.withColumns({"s": F.sum(F.coalesce("v", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                           "n": F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0))})
    assert sorted(got.select("g", "o", "s", "n").collect(), key=str) == \
        sorted(want.select("g", "o", "s", "n").collect(), key=str)
    ex = {(r.g, r.o): r.s for r in got_ex.collect()}
    inc = {(r.g, r.o): (r.s, r.v) for r in want.collect()}
    assert all(abs(ex[k] + (v or 0.0) - s) < 1e-9 for k, (s, v) in inc.items())
