"""Dwell and route semantics on hand-built devices."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dwellscope.functions.labels import dwell_label, dwell_minutes
from dwellscope.operators import dwell, routes
from dwellscope.operators.distributions import category_distribution
from helpers import areas_df, pings_df, square

L, R, O = (2, 5), (28, 5), (50, 50)


def _devices():
    rows = []
    def add(dev, *pts):
        for (x, y), t in pts:
            rows.append((dev, t, x, y))
    add("forward", (L, 0), (L, 30), (L, 60), (R, 150))
    add("reverse", (R, 0), (L, 90))
    add("tie", (L, 0), (R, 0))
    add("backtrack", (R, 0), (L, 30), (R, 60))
    add("duplicates", *[(L, 0)] * 5)
    add("revisit", (L, 0), (R, 30), (L, 3600))
    add("outside", (O, 0), (O, 30))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    areas = areas_df(spark, {10: square(0, 0, 10, 10), 20: square(20, 0, 30, 10)})
    return pings_df(spark, _devices()), areas


def test_dwell_totals(tables):
    pings, areas = tables
    rep = {r.climac: r for r in dwell.dwell_report(pings, areas, [10, 20]).collect()}
    expect = {"forward": (2, 2, 0), "reverse": (2, 0, 0), "tie": (0, 0, 0), "backtrack": (1, 0, 1),
              "duplicates": (0, 2, None), "revisit": (60, 1, 0), "outside": (0, None, None)}
    assert {k: (v.main_total, v.area1_total, v.area2_total) for k, v in rep.items()} == expect
    out = rep["outside"]
    assert out.area1_first_seen is None and out.area1_last_seen is None and out.area1_category is None
    assert rep["forward"].area1_first_seen == datetime(2024, 1, 1, 0, 0, 0)
    assert rep["forward"].area1_last_seen == datetime(2024, 1, 1, 0, 1, 0)


def test_route_matches(tables):
    pings, areas = tables
    names = lambda df: sorted(r.climac for r in df.collect())
    assert names(routes.route_report(pings, areas, [10, 20])) == ["forward", "revisit"]
    assert len(names(routes.route_report(pings, areas, [10]))) == 7
    assert names(routes.route_report(pings, areas, [10, 20, 10])) == []
    assert names(routes.route_report(pings, areas, [10, 999, 20])) == ["forward", "revisit"]


def test_route_rows_subset_of_dwell_and_funnel_monotone(tables):
    pings, areas = tables
    wide = dwell.assemble_wide(pings, areas, [10, 20])
    rr = routes.route_report(pings, areas, [10, 20])
    assert rr.subtract(wide).count() == 0
    steps = [r.devices for r in routes.route_funnel(pings, areas, [10, 20, 10]).orderBy("step").collect()]
    assert steps == [7, 2, 0]


def test_area_with_no_pings_keeps_schema(tables, spark):
    pings, _ = tables
    areas = areas_df(spark, {10: square(0, 0, 10, 10), 30: square(200, 200, 210, 210)})
    rr = routes.route_report(pings, areas, [10, 30])
    assert "area2_first_seen" in rr.columns and rr.count() == 0


def test_category_distribution_lists_all_labels(tables):
    pings, areas = tables
    dist = category_distribution(dwell.dwell_report(pings, areas, [10, 20]), 1)
    got = {r.label: (r.label_order, r.n) for r in dist.collect()}
    assert got["Just Seen"] == (1, 3) and got["1-9"] == (2, 3)
    assert sum(v[1] for v in got.values()) == 6 and len(got) == 7


def test_rounding_and_buckets(spark):
    counts = [1, 2, 3, 5, 18, 19, 37, 38, 39, 58, 59, 78, 79, 98, 99]
    minutes = [0, 1, 2, 2, 9, 10, 18, 19, 20, 29, 30, 39, 40, 49, 50]
    labels = ["Just Seen", "1-9", "1-9", "1-9", "1-9", "10-19", "10-19", "10-19", "20-29", "20-29",
              "30-39", "30-39", "40-49", "40-49", "50+"]
    df = spark.createDataFrame([(c,) for c in counts], "n long")
    out = df.select(dwell_minutes(F.col("n")).alias("m")).select("m", dwell_label(F.col("m")).alias("l")).collect()
    assert [r.m for r in out] == minutes and [r.l for r in out] == labels


def test_time_bounds_inclusive_and_single_bound_ignored(tables):
    pings, areas = tables
    t0 = 1704067200
    rep = dwell.dwell_report(pings, areas, [10], t0 + 30, t0 + 60)
    assert sorted(r.climac for r in rep.collect()) == ["backtrack", "forward", "outside", "revisit"]
    assert dwell.dwell_report(pings, areas, [10], t0 + 30, None).count() == 7


def test_null_device_and_time_dropped(spark):
    areas = areas_df(spark, {10: square(0, 0, 10, 10)})
    pings = pings_df(spark, [(None, 0, 2, 5), ("a", None, 2, 5), ("", 0, 2, 5), ("A", 0, 2, 5)])
    rep = dwell.dwell_report(pings, areas, [10])
    assert sorted(r.climac for r in rep.collect()) == ["", "A"]


def test_session_time_zone_does_not_move_values(spark, tables):
    pings, areas = tables
    before = sorted(dwell.dwell_report(pings, areas, [10, 20]).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = sorted(dwell.dwell_report(pings, areas, [10, 20]).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_visits_cross_day_boundaries(spark):
    from dwellscope.operators.activity import device_visits
    day = 86400
    rows = [("a", day - 600, *L), ("a", day + 600, *L), ("a", day + 600, *L),  # one visit over midnight
            ("a", 3 * day + 60, *L),                                               # alone, days later
            ("b", 2 * day - 3600, *L), ("b", 2 * day + 2400, *L)]                  # 100 min apart
    got = sorted((r.climac, r.readings, r.minutes) for r in device_visits(pings_df(spark, rows)).collect())
    assert got == [("a", 1, 0), ("a", 3, 20), ("b", 1, 0), ("b", 1, 0)]
