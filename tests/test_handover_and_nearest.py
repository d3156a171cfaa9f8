"""Latest earlier readings, nearest areas and stored summaries, against plain loops."""

import math
import random
import re
import uuid

from dwellscope import schemas
from dwellscope.operators.handover import collector_handover
from dwellscope.operators.nearest import nearest_area
from helpers import T0, areas_df, pings_df, square


def test_handover_equals_a_search_through_all_readings(spark):
    rng = random.Random(5)
    names = ["aa:01", "AA-01 ", "bb:02", "", "00:00:00:00:00:00", "only-docs"]
    main = [(rng.choice(names[:5]), 30 * rng.randrange(2000), rng.randrange(50), rng.randrange(50)) for _ in range(300)]
    main += main[:30] + [("bb:02", 60, "junk"), (None, 0, 1, 1), ("bb:02", None, 1, 1)]
    docs = [(f"d{i}", rng.choice(names), T0 + rng.randrange(-5000, 70000) + rng.choice([0.0, 0.25, 0.5]), ("3", "4")) for i in range(200)]
    docs += [("n1", None, float(T0), ("1", "1")), ("n2", "bb:02", None, ("1", "1")), ("n3", "bb:02", math.nan, ("1", "1")),
             ("late", "bb:02", float(T0 + 10 ** 7), None), ("nan", "bb:02", float(T0 + 10 ** 7), ("nan", "1"))]

    def one(name):
        return name.strip().lower().replace("-", ":")

    want = []
    for i, name, at, place in docs:
        if name is None or at is None or math.isnan(at):
            continue
        earlier = [(-r[1], f"{k:024x}", r) for k, r in enumerate(main)
                   if r[0] is not None and r[1] is not None and one(r[0]) == one(name) and T0 + r[1] <= at]
        if not earlier:
            want.append((i, one(name), None, None, None))
            continue
        back, ping_id, row = min(earlier, key=lambda e: e[:2])
        known = len(row) == 4 and place and place[0] != "nan"
        want.append((i, one(name), ping_id, round(at - T0 + back, 3), math.hypot(3 - row[2], 4 - row[3]) if known else None))
    found = collector_handover(pings_df(spark, main), spark.createDataFrame(docs, schemas.PING_DOCS))
    assert sorted(map(tuple, found.collect())) == sorted(want) and any(w[2] is None for w in want)
    assert collector_handover(pings_df(spark, []), spark.createDataFrame(docs, schemas.PING_DOCS)).where("ping_id is not null").isEmpty()


def test_handover_shuffles_readings_once(spark):
    docs = spark.createDataFrame([("d", "a", float(T0), ("3", "4"))], schemas.PING_DOCS)
    plan = collector_handover(pings_df(spark, [("a", 0, 1, 1)]), docs)._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    assert dealt and not any(re.search(r"\bus#", columns) for columns in dealt)


def to_edge(x, y, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    n = dx * dx + dy * dy
    t = min(1, max(0, ((x - a[0]) * dx + (y - a[1]) * dy) / n)) if n else 0
    return math.hypot(x - a[0] - t * dx, y - a[1] - t * dy)


def test_nearest_area_equals_the_smallest_distance_over_all_edges(spark):
    rng = random.Random(6)
    shapes = {i: square(x, y, x + rng.randrange(1, 40), y + rng.randrange(1, 40)) for i in range(20, 140)
              for x, y in [(rng.randrange(-900, 900), rng.randrange(-900, 900))]}
    shapes |= {1: square(0, 0, 10, 10), 2: square(0, 0, 10, 10), 3: [(500, 500), (501, 500)], 4: None, 5: "junk", 6: [],
               7: [(-30, -30), (-20, -30), (-25, -20), (-30, -30)], 14: square(-1e4, -1e4, 1e4, 1e4)}
    points = [(rng.uniform(-1000, 1000), rng.uniform(-1000, 1000)) for _ in range(600)]
    points += [(0, 5), (-3, 4), (1e6, -1e6), (-1e6, 77), (501, 501)]
    rows = [("a", 0, x, y) for x, y in points]
    skipped = [("a", 0, 1000001, 0), ("a", 0, "junk"), ("a", 0, "nan", 0), ("a", 0, 5, 5), ("a", 0, 500000, -1000001)]
    found = {r._id: (r.area_id, r.distance) for r in
             nearest_area(pings_df(spark, rows + skipped), areas_df(spark, shapes)).collect()}
    usable = {i: s for i, s in shapes.items() if isinstance(s, list) and len(s) > 2 and i != 14}
    boxes = [s for i, s in usable.items() if i != 7]

    def in_named(x, y):
        slanted = -30 < y <= -20 and -30 + (y + 30) / 2 < x <= -20 - (y + 30) / 2
        return slanted or any(s[0][0] < x <= s[2][0] and s[0][1] < y <= s[2][1] for s in boxes)

    outside = {f"{k:024x}": p for k, p in enumerate(points) if not in_named(*p)}
    assert set(found) == set(outside) and len(found) > 400
    for i, (x, y) in outside.items():
        far = {a: min(to_edge(x, y, s[k - 1], s[k]) for k in range(len(s))) for a, s in usable.items()}
        area, distance = found[i]
        assert abs(distance - min(far.values())) <= 0.00051 and far[area] <= min(far.values()) + 0.0011
    assert found[f"{600:024x}"] == (1, 0.0) and found[f"{601:024x}"][0] == 1  # equally near to areas 1 and 2
    nowhere = nearest_area(pings_df(spark, [("a", 0, 5, 5)]), areas_df(spark, {4: None})).collect()
    assert [tuple(r)[1:] for r in nowhere] == [(None, None)]
