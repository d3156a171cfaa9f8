"""Crowding, storage delays, released readings, common routes and device groups on small tables."""

import numpy as np
from pyspark.sql import functions as F

from dwellscope import schemas
from dwellscope.operators import discovery, presence
from dwellscope.plans import reports
from dwellscope.plans.folder import TableFolder
from helpers import T0, areas_df, pings_df, square


def test_heatmap_squares_hold_their_lower_edges(spark):
    rows = [("a", 0, -0.5, 0), ("a", 30, 9.999999999999998, 10), ("b", 30, 10, 10), ("b", 3600, 10, 10),
            ("b", 60, 2e6, 0), ("b", 60, "nan", 0), ("b", 60, None), (None, 0, 1, 1)]
    got = {(r.cell_x, r.cell_y, r.hour.hour): (r.devices, r.readings)
           for r in presence.position_heatmap(pings_df(spark, rows)).collect()}
    assert got == {(-10, 0, 0): (1, 1), (0, 10, 0): (1, 1), (10, 10, 0): (1, 1), (10, 10, 1): (1, 1)}


def test_completeness_counts_readings_stored_in_time(spark):
    midnight = T0 + 86400
    rows = [(f"{midnight:08x}" + "0" * 16, "a", T0, None), (f"{midnight + 3601:08x}" + "0" * 16, "a", T0 + 30, None),
            (f"{midnight - 5:08X}" + "1" * 16, "b", T0, None), ("not a time", "c", T0, None)]
    got = presence.report_completeness(spark.createDataFrame(rows, schemas.PINGS)).orderBy("wait_hours").collect()
    assert [(r.wait_hours, r.readings, r.stored, r.devices, r.complete_devices) for r in got] == [
        (0, 4, 2, 3, 1), (1, 4, 2, 3, 1), (6, 4, 3, 3, 2), (24, 4, 3, 3, 2), (72, 4, 3, 3, 2)]


def test_tokens_change_with_day_and_secret_only(spark, data_dir):
    # The addresses and secrets are made up for the test.
    docs = TableFolder(spark, f"{data_dir}/odd").ping_docs().where("false")
    rows = [("AA-BB-CC-00-00-01", 0, 1, 1), (" aa:bb:cc:00:00:01", 30, 1, 1), ("aa:bb:cc:00:00:02", 30, 1, 1),
            ("aa:bb:cc:00:00:01", 86400, 1, 1), ("", 0, 1, 1), ("00:00:00:00:00:00", 0, 1, 1)]

    def tokens(secret):
        out = presence.pseudonymous_readings(pings_df(spark, rows), docs, secret)
        assert out.columns == ["day", "device", "ts", "x", "y"]
        return [r.device for r in out.collect()]

    one, again, other = tokens("one"), tokens("one"), tokens("other")
    assert one == again and one[0] == one[1] and one[4:] == [None, None]
    assert len({*one[1:4], *other[1:4]}) == 6 and tokens(None)[0] != tokens(None)[0]


def test_common_routes_need_strict_order(spark):
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(20, 0, 30, 10), 3: square(20, 0, 40, 10)})
    rows = [("a", 0, 5, 5), ("a", 30, 25, 5), ("b", 0, 5, 5), ("b", 30, 35, 5), ("b", 60, 25, 5), ("c", 0, 99, 99)]
    got = {(r.origin_id, r.destination_id): r.devices
           for r in discovery.route_discovery(pings_df(spark, rows), areas, share=0.3).collect()}
    # Device a enters areas 2 and 3 with one reading, so neither comes before the other.
    assert got == {(1, "[2]"): 2, (1, "[3]"): 2, (3, "[2]"): 1, (1, "[3, 2]"): 1}
    assert discovery.route_discovery(pings_df(spark, rows).where("false"), areas).count() == 0


def test_trips_stay_within_a_visit(spark):
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(20, 0, 30, 10)})
    rows = [("a", 3500, 5, 5), ("a", 3500, 5, 5), ("a", 3600, 25, 5), ("a", 9000, 5, 5), ("b", 3500, 5, 5),
            ("b", 3530, 25, 5), ("00:00:00:00:00:00", 0, 5, 5), ("00:00:00:00:00:00", 30, 25, 5)]
    got = discovery.transit_time_table(pings_df(spark, rows), areas).collect()
    assert [tuple(r) for r in got] == [(1, 2, 0, 2, 30, 100)]


def test_segments_are_tight(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    found = {r.climac: r.segment for r in reports.device_segments(spark, f"{data_dir}/sf0.001").collect()}
    tags = {}
    for zone in reports.ZONE_SET:
        for r in reports.geofence_filter(spark, f"{data_dir}/sf0.001", zone).groupBy("CLIMAC").count().collect():
            tags[r.CLIMAC, zone] = r["count"]
    readings = discovery.device_readings(t.pings()).where("x is not null and y is not null and not isnan(x + y)")
    total = {r.climac: r.n for r in readings.groupBy("climac").agg(F.count("*").alias("n")).collect()}
    assert set(found) == set(total) - {"00:00:00:00:00:00"} and set(found.values()) <= set(range(1, 7))
    profile = np.array([[tags.get((d, z), 0) / total[d] for z in reports.ZONE_SET] for d in found])
    label = np.array(list(found.values()))
    within = sum(((profile[label == s] - profile[label == s].mean(0)) ** 2).sum() for s in set(label))
    assert within <= 0.45 * ((profile - profile.mean(0)) ** 2).sum()
    empty = discovery.device_segments(t.pings().where("false"), t.areas(), reports.ZONE_SET)
    assert empty.count() == 0 and empty.columns == ["climac", "segment"]
