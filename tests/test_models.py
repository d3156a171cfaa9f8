"""Movement, overlap and forecast checks against brute force and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dwellscope.functions.polygons import shared_surface
from dwellscope.operators import movement, routes
from dwellscope.operators.overlap import area_overlap
from dwellscope.plans import reports
from dwellscope.plans.folder import TableFolder
from helpers import areas_df, pings_df, square

ZONES = [1, 2, 3, 5, 6, 7, 8, 9, 11]


def test_shared_surface_exact_cases():
    assert shared_surface(square(0, 0, 10, 10), square(5, 5, 15, 15)) == pytest.approx(25.0)
    assert shared_surface(square(0, 0, 10, 10), square(10, 0, 20, 10)) == 0.0
    assert shared_surface(square(0, 0, 10, 10), square(2, 2, 4, 4)) == pytest.approx(4.0)
    assert shared_surface([(0, 0), (10, 0), (5, 10)], square(0, 5, 10, 6)) == pytest.approx(4.5)
    ell = [(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10)]
    assert shared_surface(ell, square(2, 2, 8, 8)) == pytest.approx(36 - 16)


def test_area_overlap_pairs(spark):
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(5, 5, 15, 15), 3: square(10, 0, 20, 4),
                             4: square(2, 2, 4, 4), 5: None, 6: [(0, 0), (1, 1)]})
    got = {(r.area_a, r.area_b): r.overlap_m2 for r in area_overlap(areas).collect()}
    # 1 and 3 share only the edge x = 10; 2 and 3 are apart; 5 and 6 are not usable outlines.
    assert set(got) == {(1, 2), (1, 4)}
    assert got[(1, 2)] == pytest.approx(25) and got[(1, 4)] == pytest.approx(4)


def _brute_moves(spark, folder):
    """Zone moves with each device's readings sorted as a whole, in pandas."""
    t = TableFolder(spark, folder)
    from dwellscope.operators.geofence import route_slots
    from dwellscope.operators.readings import device_readings
    slots = route_slots(t.areas(), ZONES)
    pdf = device_readings(t.pings(), keep_id=True).select(
        "climac", "us", "_id", movement.zone_of(slots, F.col("x"), F.col("y")).alias("zone")).toPandas()
    pdf = pdf.sort_values(["climac", "us", "_id"])
    pdf["src"] = pdf.groupby("climac")["zone"].shift()
    moves = pdf.dropna(subset=["src"]).groupby(["src", "zone"]).size()
    return {(int(a), int(b)): int(n) for (a, b), n in moves.items()}


def test_zone_moves_match_whole_device_ordering(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    t = TableFolder(spark, folder)
    got = {(r.src, r.dst): r.n for r in movement.zone_moves(t.pings(), t.areas(), ZONES).collect()}
    assert got == _brute_moves(spark, folder)


def test_steady_state_is_stationary(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ss = {r.zone: r.share for r in reports.area_steady_state(spark, folder).collect()}
    moves = _brute_moves(spark, folder)
    zones = sorted(ss)
    m = np.array([[moves.get((a, b), 0) for b in zones] for a in zones], dtype=float)
    p = m / m.sum(axis=1, keepdims=True)
    pi = np.array([ss[z] for z in zones])
    assert pi.sum() == pytest.approx(1.0)
    assert np.allclose(pi @ p, pi, atol=1e-9)


def test_next_area_model_beats_most_common_new_area_on_held_out_devices(spark, data_dir):
    t = TableFolder(spark, f"{data_dir}/sf0.01")
    steps = movement.entry_steps(routes.first_seen_per_area(t.pings(), t.areas())).persist()
    held = F.pmod(F.xxhash64("climac"), F.lit(4)) == 0
    known, asked = steps.where(~held), steps.where(held & F.col("following").isNotNull())
    guesses = movement.predict_next_area(asked, movement.next_area_model(known))
    rows = asked.join(guesses, ["climac", "us"]).collect()
    order = [r.a for r in known.select(F.explode("following").alias("a")).groupBy("a").count()
             .orderBy(F.desc("count"), "a").collect()]
    steps.unpersist()
    assert len(rows) > 50 and not any(r.next_area in r.entered for r in rows)
    right = sum(r.next_area in r.following for r in rows)
    common = sum(next((a for a in order if a not in r.entered), None) in r.following for r in rows)
    assert right > common, (right, common, len(rows))


def test_next_area_leaves_out_areas_already_entered(spark):
    areas = areas_df(spark, {1: square(0, 0, 10, 10), 2: square(20, 0, 30, 10), 3: square(40, 0, 50, 10),
                             4: square(0, 0, 50, 10)})
    one, two, three = (5, 5), (25, 5), (45, 5)
    rows = [("a", 0, *one), ("a", 30, *two), ("b", 0, *one), ("b", 30, *two), ("c", 0, *one), ("c", 30, *three),
            ("d", 0, *two), ("d", 30, *one), ("e", 0, *one)]
    got = {r.climac: (r.last_area, r.next_area) for r in movement.next_area_report(pings_df(spark, rows), areas).collect()}
    # Area 4 lies around the others and is entered together with the first one, so it never comes next.
    assert got == {"a": (2, None), "b": (2, None), "c": (3, None), "d": (1, 3), "e": (1, 2)}


def test_forecast_beats_week_ago(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fc = reports.arrival_forecast(spark, folder).toPandas()
    act = reports.area_arrivals_by_hour(spark, folder).toPandas()
    assert (fc.predicted >= 0).all() and len(fc) == 48 * fc.area_id.nunique()
    m = fc.merge(act, on=["area_id", "hour"], how="left").fillna({"arrivals": 0})
    lag = act.assign(hour=act.hour + pd.Timedelta(days=7)).rename(columns={"arrivals": "naive"})
    m = m.merge(lag, on=["area_id", "hour"], how="left").fillna({"naive": 0})
    assert (m.predicted - m.arrivals).abs().sum() <= (m.naive - m.arrivals).abs().sum()
