"""Visits and what is reported per visit, against plain loops."""

import random

from dwellscope.operators.activity import device_visits, visit_area_dwell, visit_parts
from dwellscope.operators.readings import device_readings
from helpers import areas_df, pings_df, square


def test_visits_equal_a_walk_through_the_sorted_readings(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.choice([450 * rng.randrange(900), rng.randrange(400000)]), rng.choice([5, 15]), 5)
            for _ in range(900)]
    rows += rows[:40] + [("edge", 1799, 5, 5), ("edge", 3599, 5, 5), ("edge", 5400, 5, 5), (None, 0, 5, 5), ("a", None, 5, 5)]
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(0, 0, 20, 10)})
    for gap in (1800, 7, 0):
        visits = []
        for device in ("a", "b", "c", "edge"):
            last = None
            for at, x in sorted((r[1], r[2]) for r in rows if r[0] == device and r[1] is not None):
                if last is None or at - last > gap:
                    visits.append((device, []))
                visits[-1][1].append((at, x))
                last = at
        found = device_visits(pings_df(spark, rows), gap).selectExpr(
            "climac", "timestampdiff(SECOND, timestamp_ntz'2024-01-01', visit_start)",
            "timestampdiff(SECOND, timestamp_ntz'2024-01-01', visit_end)", "readings").collect()
        assert sorted(map(tuple, found)) == sorted((d, v[0][0], v[-1][0], len(v)) for d, v in visits)
        inside = [(d, v[0][0], area, len(hits)) for d, v in visits for area, xs in ((1, {5}), (2, {5, 15}))
                  if (hits := [at for at, x in v if x in xs])]
        found = visit_area_dwell(pings_df(spark, rows), areas, gap).selectExpr(
            "climac", "timestampdiff(SECOND, timestamp_ntz'2024-01-01', visit_start)", "area_id", "readings").collect()
        assert sorted(map(tuple, found)) == sorted(inside)


def test_a_busy_device_is_put_in_order_by_stretches_not_by_readings(spark):
    rows = [("busy", s, 5, 5) for s in range(0, 7200, 2)]
    assert visit_parts(device_readings(pings_df(spark, rows))).count() == 4
