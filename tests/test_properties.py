"""Property checks: containment against a plain even-odd oracle, inline and band
paths agree, and the dwell report ignores row order and partitioning."""

import math

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from dwellscope.functions.geometry import contains_expr
from dwellscope.operators.dwell import dwell_report
from dwellscope.operators.geofence import geofence_join
from dwellscope.operators.readings import with_xy
from helpers import areas_df, pings_df

coord = st.integers(min_value=0, max_value=20).map(float)


def even_odd(px, py, ring):
    inside = False
    n = len(ring)
    for i in range(n):
        x1, y1 = ring[i]
        x2, y2 = ring[(i + 1) % n]
        if min(y1, y2) < py <= max(y1, y2) and px <= max(x1, x2):
            if x1 == x2 or px <= (py - y1) * (x2 - x1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def star(cx, cy, radii):
    """A simple polygon: vertices at increasing angles around a centre."""
    n = len(radii)
    return [(round(cx + r * math.cos(2 * math.pi * k / n), 3), round(cy + r * math.sin(2 * math.pi * k / n), 3))
            for k, r in enumerate(radii)]


rings = st.one_of(
    st.lists(st.tuples(coord, coord), min_size=3, max_size=8),
    st.builds(star, coord, coord, st.lists(st.integers(1, 9).map(float), min_size=3, max_size=70)),
)


@settings(max_examples=25, deadline=None)
@given(ring=rings, pts=st.lists(st.tuples(coord, coord), min_size=1, max_size=30))
def test_containment_matches_even_odd_oracle(spark, ring, pts):
    pts = pts + [ring[0], ring[-1]]
    df = spark.createDataFrame([(float(x), float(y)) for x, y in pts], "x double, y double")
    got = [r.i for r in df.select(contains_expr(F.col("x"), F.col("y"), ring).alias("i")).collect()]
    assert got == [even_odd(x, y, ring) for x, y in pts]


@settings(max_examples=8, deadline=None)
@given(outlines=st.lists(rings, min_size=1, max_size=4),
       pts=st.lists(st.tuples(coord, coord), min_size=1, max_size=25))
def test_inline_and_band_agree(spark, outlines, pts):
    areas = areas_df(spark, {i + 1: o for i, o in enumerate(outlines)})
    pings = pings_df(spark, [("d", 30 * i, x, y) for i, (x, y) in enumerate(pts)])
    r = with_xy(pings).select("_id", "x", "y")
    a = sorted(geofence_join(r, areas, key=["_id"], method="inline").select("_id", "area_id").collect())
    b = sorted(geofence_join(r, areas, key=["_id"], method="band").select("_id", "area_id").collect())
    assert a == b


def test_dwell_report_ignores_order_and_partitioning(spark, data_dir):
    from dwellscope.plans.folder import TableFolder
    t = TableFolder(spark, f"{data_dir}/sf0.001")
    base = sorted(dwell_report(t.pings(), t.areas(), [2, 3, 5, 8]).collect())
    shuffled = t.pings().orderBy(F.rand(7)).repartition(13)
    assert sorted(dwell_report(shuffled, t.areas(), [2, 3, 5, 8]).collect()) == base
