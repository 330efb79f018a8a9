"""Crossed effects and driver ratings against a direct solution of the equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.operators.effects import crossed_effects
from pitwall.plans import reports


def direct(left, right, values, penalty):
    """The constant and the effect of each level, from the dense system."""
    levels = [*dict.fromkeys(("left", x) for x in left), *dict.fromkeys(("right", x) for x in right)]
    at = {level: i for i, level in enumerate(levels)}
    design = np.zeros((len(values), len(levels) + 1))
    design[:, -1] = 1
    for i, (a, b) in enumerate(zip(left, right)):
        design[i, at["left", a]] = design[i, at["right", b]] = 1
    penalties = np.diag([penalty] * len(levels) + [0])
    found = np.linalg.solve(design.T @ design + penalties, design.T @ np.asarray(values, float))
    return found[-1], dict(zip(levels, found))


def test_effects_equal_a_direct_solution(spark):
    pick = np.random.default_rng(0)
    left = [None if pick.random() < 0.1 else int(x) for x in np.where(pick.random(800) < 0.3, 0, pick.integers(0, 25, 800))]
    right, values = pick.integers(0, 60, 800).tolist(), pick.integers(1, 11, 800).tolist()
    rows = spark.createDataFrame([*zip(left, right, map(float, values)), (3, 3, None)], "a int, b int, y double")
    mean, effects = crossed_effects(rows, F.col("a"), F.col("b"), F.col("y"), 10.0)
    want_mean, want = direct(left, right, values, 10)
    got = {(r.side, None if r.level is None else int(r.level)): r.effect for r in effects.collect()}
    assert mean == pytest.approx(want_mean, abs=1e-5) and got == pytest.approx(want, abs=1e-5)
    assert crossed_effects(rows.limit(0), F.col("a"), F.col("b"), F.col("y"), 10.0)[1].count() == 0


def test_large_values_settle_as_well(spark):
    # The errors end 13 digits below the values they began with.
    pick = np.random.default_rng(1)
    left, right = pick.integers(0, 20, 500).tolist(), pick.integers(0, 40, 500).tolist()
    values = [float(v) for v in pick.integers(1, 11, 500) * 1_000_000]
    rows = spark.createDataFrame([*zip(left, right, values)], "a int, b int, y double")
    mean, effects = crossed_effects(rows, F.col("a"), F.col("b"), F.col("y"), 10.0)
    want_mean, want = direct(left, right, values, 10)
    assert mean == pytest.approx(want_mean, rel=1e-9)
    assert {(r.side, int(r.level)): r.effect for r in effects.collect()} == pytest.approx(want, rel=1e-6, abs=1e-3)


def test_ratings_equal_a_direct_solution(spark, sf001):
    scored = reports.calculated_race_results_report(spark, sf001).toPandas()
    cars = list(zip(scored.race_year, scored.team_name))
    mean, effects = direct(scored.driver_id.tolist(), cars, scored.calculated_points, 10)
    got = reports.car_adjusted_driver_ratings(spark, sf001).toPandas()
    assert len(got) == scored.driver_id.nunique() and got.races.sum() == len(scored)
    for row in got.itertuples():
        assert row.adjusted_score == pytest.approx(mean + effects["left", row.driver_id], rel=1e-3)
