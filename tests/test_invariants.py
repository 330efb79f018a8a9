"""Loading deliveries one by one equals the one-pass rebuild; loading twice changes nothing."""

import pytest
from pyspark.sql import functions as F

from pitwall.plans import marts
from pitwall.plans.lake import ALL_TABLES, Lake, delivery_dates, rebuild
from pitwall.plans.loads import apply_in_order
from pitwall.plans.processed import ProcessedLayer
from pitwall.session import new_run_folder
from pitwall.sources.readers import RawTables

STAMPS = {"ingestion_date", "created_date", "updated_date"}


def _rows(df):
    return sorted(df.drop(*[c for c in df.columns if c in STAMPS]).collect(), key=str)


@pytest.fixture(scope="module")
def loaded(spark, sf001):
    lake = apply_in_order(spark, sf001, "2021-04-25", Lake(spark, new_run_folder(spark, "in-order")))
    return lake, RawTables(spark, sf001)


@pytest.fixture(scope="module")
def rebuilt(spark, loaded):
    _, raw = loaded
    return rebuild(spark, raw, new_run_folder(spark, "rebuilt"), "2021-04-25")


@pytest.mark.parametrize("table", [t for t in ALL_TABLES if t != "calculated_race_results"])
def test_in_order_equals_rebuild(loaded, rebuilt, table):
    lake, _ = loaded
    assert _rows(lake.read(table)) == _rows(rebuilt.read(table))


def test_scored_results_equal_closed_form(loaded):
    lake, raw = loaded
    closed = marts.calculated_race_results_table(ProcessedLayer(raw, "2021-04-25"))
    assert _rows(lake.read("calculated_race_results")) == _rows(closed)


def test_reapplying_a_delivery_changes_nothing(loaded):
    lake, raw = loaded
    before = {t: _rows(lake.read(t)) for t in ALL_TABLES}
    last = delivery_dates(raw, "2021-04-25")[-1]
    lake.apply_delivery(raw.delivery, last)
    assert {t: _rows(lake.read(t)) for t in ALL_TABLES} == before


def test_keys_stay_unique(loaded):
    lake, _ = loaded
    keys = {"results": ["result_id", "race_id"], "lap_times": ["race_id", "driver_id", "lap"],
            "pit_stops": ["race_id", "driver_id", "stop"], "qualifying": ["qualify_id", "race_id"],
            "calculated_race_results": ["driver_id", "race_id"]}
    for table, key in keys.items():
        dupes = lake.read(table).groupBy(*key).count().where(F.col("count") > 1)
        assert dupes.count() == 0, table
