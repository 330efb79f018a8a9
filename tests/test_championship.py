"""Forecasts against all possible endings, teammate chains against a plain search."""

from collections import Counter, defaultdict
from itertools import product

import pytest

from oracle import duck
from pitwall.operators import ranking, running
from pitwall.operators.reuse import materialize
from pitwall.plans import analytics, championship
from pitwall.plans.championship import season_forecast


def _season(spark, rows):
    return spark.createDataFrame(rows, "race_id long, driver_name string, driver_nationality string, points float, position int")


# A season made up for the test: C misses a race, one driver has no name, and A and B can end level.
RUN = {1: {"A": (25, 1), "B": (18, 2), None: (15, 3)}, 2: {"B": (25, 1), "A": (18, 2), "C": (1, 9)},
       5: {"C": (25, 1), None: (0, None), "A": (10, 5), "B": (10, 6)}}


def test_forecast_agrees_with_every_ending(spark):
    left = 3
    rows = [(race, d, "X", float(p), place) for race, field in RUN.items() for d, (p, place) in field.items()]
    found = {r.driver_name: r for r in season_forecast(_season(spark, rows), left).collect()}
    finals, titles = defaultdict(Counter), Counter()
    for ending in product(RUN, repeat=left):
        races = [*RUN, *ending]
        score = {d: (sum(RUN[r].get(d, (0, 0))[0] for r in races), sum(RUN[r].get(d, (0, 0))[1] == 1 for r in races))
                 for d in ("A", "B", "C", None)}
        for d, s in score.items():
            finals[d][s[0]] += 1
            titles[d] += s == max(score.values())
    assert found.keys() == finals.keys()
    for d, row in found.items():
        n = sum(finals[d].values())
        chance = lambda test: sum(c for total, c in finals[d].items() if test(total)) / n
        assert row.expected_points == pytest.approx(sum(t * c for t, c in finals[d].items()) / n)
        assert abs(row.title_chance - titles[d] / n) < 0.02
        assert chance(lambda t: t < row.low_points) <= 0.06 and chance(lambda t: t <= row.low_points) >= 0.04
        assert chance(lambda t: t < row.high_points) <= 0.96 and chance(lambda t: t <= row.high_points) >= 0.94


def test_finished_and_empty_seasons(spark):
    rows = [(1, "A", "X", 25.0, 1), (1, "B", "X", 18.0, 2)]
    done = {r.driver_name: tuple(r)[2:] for r in season_forecast(_season(spark, rows), 0).collect()}
    assert done == {"A": (25.0, 25.0, 25.0, 25.0, 1.0), "B": (18.0, 18.0, 18.0, 18.0, 0.0)}
    assert season_forecast(_season(spark, []), 4).collect() == []


def test_no_ending_is_shuffled_for_every_entrant(spark, monkeypatch):
    # 300 drivers made up for the test, ten a race: only leaders and ranges may leave a group.
    rows = [(i % 30, f"driver {i}", "X", float(i), i // 30 + 1) for i in range(300)]
    stored = []

    def counted(df):
        out = materialize(df)
        stored.append(out.count())
        return out
    monkeypatch.setattr(championship, "materialize", counted)
    found = season_forecast(_season(spark, rows), 5, simulations=1000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 300 and found.agg({"title_chance": "sum"}).first()[0] >= 1
    assert "Range" not in plan and max(stored) <= 300 + 1000 * (300 // championship.ENTRANTS_TOGETHER + 1)


def test_scores_under_every_scale_are_not_stored(spark, monkeypatch):
    # Made up for the test: 40 seasons of 30 drivers; each season's winner earns 10 points under all scales.
    rows = spark.range(1200).selectExpr("cast(1950 + id div 30 as int) race_year", "concat('driver ', id % 30) driver_name",
                                        "'X' driver_nationality", "cast(id % 30 + 1 as int) position",
                                        "cast(if(id % 30 = 0, 10, 0) as float) points")
    stored = []

    def counted(df):
        out = materialize(df)
        stored.append(out.count())
        return out
    for module in (championship, ranking, running):
        monkeypatch.setattr(module, "materialize", counted)
    found = championship.champions_by_points_scale(rows).collect()
    assert len(found) == 40 * 40 and max(stored) == 1200
    assert {(r.driver_name, r.total_points, r.wins, r.was_champion) for r in found} == {("driver 0", 10.0, 1, True)}


def _nearest(pairs, drivers, start):
    mates = defaultdict(set)
    for a, b in pairs:
        mates[a].add(b)
        mates[b].add(a)
    distance, queue = {start: 0}, [start]
    for driver in queue:
        for mate in mates[driver] - distance.keys():
            distance[mate] = distance[driver] + 1
            queue.append(mate)
    return {d: (distance.get(d), min((m for m in mates[d] if distance.get(m) == distance[d] - 1), default=None)
                if d in distance else None) for d in drivers}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_teammate_chains(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pairs = duck(root, f"SELECT driver_a, driver_b FROM ({analytics.TEAMMATE_HEAD_TO_HEAD_SQL})").values.tolist()
    found = {r.driver_id: (r.distance, r.previous_driver_id) for r in analytics.teammate_chains_report(spark, root).collect()}
    start = next(d for d, (distance, _) in found.items() if distance == 0)
    assert found == _nearest(pairs, found, start)


def test_chain_ends_where_no_teammate_leads_on(spark):
    rows = [(1, 1, 10, 1), (1, 2, 10, 2), (2, 2, 20, 1), (2, 3, 20, 2), (3, 4, 30, 1), (3, 5, 30, 2)]
    results = spark.createDataFrame(rows, "race_id long, driver_id long, constructor_id long, position_order int")
    found = {tuple(r) for r in analytics.teammate_chains(results, 1).collect()}
    assert found == {(1, 0, None), (2, 1, 1), (3, 2, 2), (4, None, None), (5, None, None)}
