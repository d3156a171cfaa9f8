"""Scans, tags, per-device sums and value counts on nine readings, with every expected row written out."""

from datetime import datetime, timedelta

import pytest

from dwellscope import schemas
from dwellscope.operators import activity, distributions, dwell, geofence, routes
from dwellscope.sources import tables
from helpers import T0, areas_df, pings_df, square

ROWS = [("a", 0, 7, 5), ("a", 30, 2, 5), ("a", 90, 12, 5), ("A", 60, 2, 5), ("", 45, 50, 50), (None, 0, 2, 5),
        ("b", None, 2, 5), ("c", 10, "junk"), ("a", 30, 2, 5)]
AREAS = {2: square(0, 0, 10, 10), 3: square(5, 0, 15, 10), 5: square(90, 90, 99, 99), 8: None}
ROUTE = [3, 99, 2]  # area 99 is unknown, so area 2 is the second slot


def at(seconds):
    return datetime(2024, 1, 1) + timedelta(seconds=seconds)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def same(df, want):
    assert rows(df) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def pings(spark):
    return pings_df(spark, ROWS).checkpoint()


@pytest.fixture(scope="module")
def areas(spark):
    return areas_df(spark, AREAS)


def test_scans(spark, pings, areas):
    everything = [(r[0], None if r[1] is None else T0 + r[1]) for r in ROWS]
    scan = tables.ping_scan(pings)
    assert scan.columns == ["CLIMAC", "WINDOW_START", "POSITION"]
    same(scan.drop("POSITION"), everything)
    same(tables.ping_scan(pings, T0 + 30, T0 + 60).drop("POSITION"), [e for e in everything if e[1] in (T0 + 30, T0 + 45, T0 + 60)])
    same(tables.time_range(pings, T0 + 30, None).select("CLIMAC", "WINDOW_START"), everything)
    same(tables.area_lookup(areas, [8, 8, 99]), [(8, None)])


def test_stored_results(spark):
    schema = schemas.results_schema(2)
    made = [("a", at(0), at(60), 1, "1-9", None, None, None, None, 1), ("b", at(0), at(60), 1, "1-9", at(9), at(9), 0, "Just Seen", 1),
            ("a", None, None, None, None, at(9), at(9), 12, "10-19", 2)]
    results = spark.createDataFrame(made + made[:1], schema)
    same(tables.results_scan(results), made + made[:1])
    same(tables.results_scan(results, 2), made[2:])
    same(distributions.value_distribution(results), [(1, 3)])
    same(distributions.value_distribution(results, "area2_total"), [(0, 1), (12, 1)])
    with pytest.raises(ValueError, match="area9_total"):
        distributions.value_distribution(results, "area9_total")
    same(distributions.multi_distribution(results), [("area1_category", "1-9", 3), ("area2_category", "Just Seen", 1),
                                                     ("area2_category", "10-19", 1)])


def test_readings_inside_areas(pings, areas):
    inside_two, inside_three = {0, 1, 3, 5, 6, 8}, {0, 2}
    same(geofence.geofence_tag(pings, areas, ROUTE), [
        (f"{i:024x}", "in" if i in inside_three else "out", "in" if i in inside_two else "out") for i in range(9)])
    found = geofence.geofence_filter(pings, areas, 2)
    assert found.columns == pings.columns
    assert {int(r._id, 16) for r in found.collect()} == inside_two
    assert geofence.geofence_filter(pings, areas, 99).count() == geofence.geofence_filter(pings, areas, 8).count() == 0
    same(activity.ping_counts(pings, areas, ROUTE), [("all", 9), ("area1", 2), ("area2", 6)])
    same(activity.ping_counts(pings, areas, ROUTE, T0 + 30, T0 + 60), [("all", 4), ("area1", 0), ("area2", 3)])


def test_a_filter_by_area_decodes_positions_once(pings, areas):
    plan = geofence.geofence_filter(pings, areas, 2)._jdf.queryExecution().optimizedPlan().toString()
    conditions = [line for line in plan.splitlines() if "Filter" in line]
    assert conditions and not any("from_json" in c for c in conditions) and "from_json" in plan


def test_devices(pings, areas):
    same(dwell.distinct_devices(pings), [("a",), ("A",), ("",), ("c",)])
    same(dwell.overall_seen(pings), [("a", at(0), at(90)), ("A", at(60), at(60)), ("", at(45), at(45)), ("c", at(10), at(10))])
    same(dwell.overall_span(pings), [("a", 2), ("A", 0), ("", 0), ("c", 0)])
    same(dwell.area_seen(pings, areas, ROUTE), [("a", 1, at(0), at(90)), ("a", 2, at(0), at(30)), ("A", 2, at(60), at(60))])
    same(dwell.area_dwell(pings, areas, ROUTE), [("a", 1, 2, 1), ("a", 2, 3, 2), ("A", 2, 1, 0)])


def test_only_strictly_rising_times_match_a_route(spark):
    report = spark.createDataFrame(
        [("rising", at(0), at(30), at(60)), ("tie", at(0), at(30), at(30)), ("back", at(60), at(30), at(90)),
         ("missing", at(0), None, at(60)), ("none", None, None, None)],
        "climac string, area1_first_seen timestamp_ntz, area2_first_seen timestamp_ntz, area3_first_seen timestamp_ntz")
    same(routes.route_filter(report, 3), [("rising", at(0), at(30), at(60))])
    assert {r.climac for r in routes.route_filter(report, 2).collect()} == {"rising", "tie"}
