"""The rolling form report against a brute-force computation on invented rows."""

import datetime
import random

from pitwall.plans.analytics import rolling_points


def test_rolling_points_match_brute_force(spark):
    rnd = random.Random(3)
    races, results, rid = [], [], 0
    race_id = 0
    # Seasons of very different length, including ones shorter than the window.
    for year, n_races in [(2000, 1), (2001, 2), (2002, 0), (2003, 1), (2004, 7), (2005, 3)]:
        for i in range(n_races):
            race_id += 1
            day = datetime.date(year, 3, 1) + datetime.timedelta(days=7 * i)
            races.append((race_id, year, day))
            for driver in (1, 2):
                if driver == 2 and rnd.random() < 0.4:
                    continue                       # driver 2 skips some races
                rid += 1
                results.append((rid, race_id, driver, float(rnd.choice([0, 1, 2.5, 10, 25]))))
    # Two results of one driver in the same race (a reissued result) keep their order by id.
    rid += 1
    results.append((rid, race_id, 1, 4.0))
    res = spark.createDataFrame(results, "result_id long, race_id long, driver_id long, points float")
    rac = spark.createDataFrame(races, "race_id long, race_year int, race_date date")
    got = {(r.result_id): (r.points_last5, r.starts_in_window) for r in rolling_points(res, rac).collect()}

    by_race = {r[0]: r for r in races}
    want = {}
    for driver in (1, 2):
        mine = sorted([r for r in results if r[2] == driver],
                      key=lambda r: (by_race[r[1]][2], r[1], r[0]))
        for i, r in enumerate(mine):
            window = mine[max(0, i - 4): i + 1]
            want[r[0]] = (sum(x[3] for x in window), len(window))
    assert got == want
