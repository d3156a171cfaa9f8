"""Containment on the plan: the even-odd rule and its boundary behaviour."""

import pytest
from pyspark.sql import functions as F

from dwellscope.functions.geometry import UNROLL_EDGE_LIMIT, contains_expr
from dwellscope.operators.geofence import geofence_join
from dwellscope.operators.readings import with_xy
from dwellscope.plans.folder import TableFolder
from helpers import areas_df, pings_df, square

SQUARE = square(0, 0, 10, 10)


def _inside(spark, pts, outline):
    pts = [tuple(None if v is None else float(v) for v in p) for p in pts]
    df = spark.createDataFrame(pts, "x double, y double")
    return [r.i for r in df.select(contains_expr(F.col("x"), F.col("y"), outline).alias("i")).collect()]


def test_square_boundaries(spark):
    inside = [(5, 5), (10, 5), (5, 10), (10, 10)]
    outside = [(0, 5), (5, 0), (0, 0), (10, 0), (0, 10), (11, 5)]
    assert _inside(spark, inside, SQUARE) == [True] * 4
    assert _inside(spark, outside, SQUARE) == [False] * 6


def test_nan_null_and_empty_outlines(spark):
    pts = [(float("nan"), 5.0), (5.0, None), (None, None)]
    assert _inside(spark, pts, SQUARE) == [False] * 3
    assert _inside(spark, [(5.0, 5.0)], []) == [False]
    assert _inside(spark, [(5.0, 5.0)], None) == [False]


def test_closing_vertex_is_harmless(spark):
    pts = [(5, 5), (10, 5), (0, 5), (3, 9)]
    assert _inside(spark, pts, SQUARE + [SQUARE[0]]) == _inside(spark, pts, SQUARE)


def test_concave_outline(spark):
    ell = [(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10)]
    assert _inside(spark, [(2, 8), (8, 2), (8, 8), (4, 8), (5, 8)], ell) == [True, True, False, True, False]


def test_large_outline_uses_index_and_agrees(spark):
    import math
    ring = [(50 + 40 * math.cos(2 * math.pi * k / 300), 50 + 40 * math.sin(2 * math.pi * k / 300))
            for k in range(300)]
    assert len(ring) > UNROLL_EDGE_LIMIT
    pts = [(x / 3.0, y / 3.0) for x in range(0, 300, 7) for y in range(0, 300, 11)]

    def brute(px, py):
        inside = False
        n = len(ring)
        for i in range(n):
            x1, y1 = ring[i]
            x2, y2 = ring[(i + 1) % n]
            if min(y1, y2) < py <= max(y1, y2) and px <= max(x1, x2):
                if x1 == x2 or px <= (py - y1) * (x2 - x1) / (y2 - y1) + x1:
                    inside = not inside
        return inside

    assert _inside(spark, pts, ring) == [brute(x, y) for x, y in pts]


def test_inline_and_band_join_agree(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    r = with_xy(t.pings()).select("_id", "x", "y")
    inline = geofence_join(r, t.areas(), key=["_id"], method="inline")
    band = geofence_join(r, t.areas(), key=["_id"], method="band")
    a = sorted(inline.select("_id", "area_id").collect())
    b = sorted(band.select("_id", "area_id").collect())
    assert a == b and len(a) > 0


def test_overlapping_areas_each_count(spark):
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(5, 0, 20, 10), 3: None, 4: "[]",
                             5: "not json"})
    pings = pings_df(spark, [("a", 0, 7, 5), ("a", 30, 2, 5), ("a", 60, 50, 50)])
    hits = geofence_join(with_xy(pings).select("_id", "x", "y"), areas, key=["_id"])
    got = sorted((r._id[-1], r.area_id) for r in hits.collect())
    assert got == [("0", 1), ("0", 2), ("1", 1)]


def test_outlines_of_any_size_match_a_plain_loop(spark):
    """Routes over outlines of 24,000 vertices in all work like any other."""
    import math
    from dwellscope.operators.dwell import dwell_report

    def star(cx, n):
        return [(cx + (20 + 10 * math.cos(17 * a)) * math.cos(a), 50 + (20 + 10 * math.cos(17 * a)) * math.sin(a))
                for a in (2 * math.pi * i / n for i in range(n))]

    def inside(x, y, ring):
        hits = 0
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if min(y1, y2) < y <= max(y1, y2) and x <= max(x1, x2):
                hits += x1 == x2 or x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1
        return hits % 2 == 1

    rings = {1: star(40, 12_000), 2: star(60, 12_000)}
    points = [(x + 0.37, y + 0.21) for x in range(0, 100, 7) for y in range(10, 90, 7)]
    pings = pings_df(spark, [(f"d{i}", 0, x, y) for i, (x, y) in enumerate(points)])
    rows = {r.climac: r for r in dwell_report(pings, areas_df(spark, rings), [1, 2]).collect()}
    for i, (x, y) in enumerate(points):
        got = [rows[f"d{i}"][f"area{s}_first_seen"] is not None for s in (1, 2)]
        assert got == [inside(x, y, rings[1]), inside(x, y, rings[2])]


def test_only_whole_lists_of_vertices_are_outlines(spark):
    """The texts are made up for the test."""
    texts = ['[{"lat": 1, "lng": 2}]', '{"lat": 1, "lng": 2}', '[{"lat": 1, "lng": 2}] junk', '[{"lat": "5d", "lng": 2}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, cordinate string")
    from dwellscope.functions.geometry import decode_vertices
    got = [r.v for r in df.orderBy("id").select(decode_vertices(F.col("cordinate")).alias("v")).collect()]
    assert got[0] == [(1.0, 2.0)] and got[1:] == [None, None, None]
