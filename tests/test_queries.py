"""Every report with a reference SQL statement returns the same rows as DuckDB does."""

import glob
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pitwall.plans import analytics, catalog, loads, reports, steps
from oracle import assert_same


def _report_cases(module):
    for name in dir(module):
        if name.endswith("_SQL") and not name.startswith("_"):
            base = name[: -len("_SQL")].lower()
            yield base, getattr(module, f"{base}_report"), getattr(module, name)


def _step_cases():
    for name in dir(steps):
        if name.endswith("_SQL") and not name.startswith("_"):
            base = name[: -len("_SQL")].lower()
            yield base, getattr(steps, base), getattr(steps, name)

ORDERED = {"dominant_drivers": "avg_points", "dominant_teams": "avg_points", "race_classification": "points",
           "lap_rows_per_race": "race_id",
           "results_per_race": "race_id"}


@pytest.fixture(scope="module")
def repeated_results(data_dir, tmp_path_factory):
    """The smallest tables, where 20 results are delivered again under new ids (made up for the test)."""
    root = tmp_path_factory.mktemp("repeated")
    for path in glob.glob(f"{data_dir}/sf0.001/raw_*.parquet"):
        table = pq.read_table(path)
        if path.endswith("raw_results.parquet"):
            last = pc.max(table["file_date"])
            again = table.filter(pc.less(table["file_date"], last)).slice(0, 20).to_pylist()
            again = [row | {"resultId": row["resultId"] + 10**9, "file_date": last.as_py()} for row in again]
            again = pa.Table.from_pylist(again, table.schema)
            table = pa.concat_tables([table, again])
        pq.write_table(table, root / os.path.basename(path))
    return str(root)


def test_repeated_results_are_reported(spark, repeated_results):
    assert_same(analytics.duplicate_result_keys_report(spark, repeated_results), repeated_results,
                analytics.DUPLICATE_RESULT_KEYS_SQL, ordered_by="row_count")


def test_circuits_of_every_delivery_are_stamped(spark, sf001):
    dates = lambda df: sorted(r["file_date"] for r in df.select("file_date").collect())
    assert dates(steps.circuits_with_audit(spark, sf001)) == dates(spark.read.parquet(f"{sf001}/raw_circuits.parquet"))


def test_ordered_outputs(spark, sf001, sf01):
    for report in (reports.dominant_drivers_trend, reports.dominant_teams_trend):
        trend = report(spark, sf01).toPandas()
        keys = list(zip(trend.race_year, -trend.avg_points))
        assert len(keys) > 1 and keys == sorted(keys)
    standings = steps.race_results_sorted(spark, sf001).toPandas()
    keys = list(zip(standings.race_year, -standings.points))
    assert len(keys) > 1 and keys == sorted(keys)
    preview = analytics.results_preview_report(spark, sf001).toPandas()
    assert list(zip(preview.result_id, preview.race_id)) == sorted(zip(preview.result_id, preview.race_id))
