"""Pairs of areas whose outlines overlap, with the shared surface.

Candidate pairs are found with an equi-join on the coarse grid cells each
outline's bounding box covers (a spatial join, no nested loop); each
candidate pair's outlines then meet in one ``applyInPandas`` group, where a
small exact polygon helper measures the shared surface.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import open_ring
from ..functions import polygons as _polygons
from ..functions.polygons import shared_surface
from .geofence import decoded_areas
from .quality import area_validation

GRID = 16

# The per-pair helper is shipped with the task itself, so executors need not
# have this package installed.

cloudpickle.register_pickle_by_value(_polygons)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _usable(areas: DataFrame) -> DataFrame:
    ok = area_validation(areas).where(F.col("status") == "ok").select(F.col("id").alias("area_id"))
    dec = decoded_areas(areas).join(ok, "area_id").withColumn("vertices", open_ring(F.col("vertices")))
    xs, ys = F.transform("vertices", lambda v: v.x), F.transform("vertices", lambda v: v.y)
    return dec.select("area_id", "vertices", F.array_min(xs).alias("x0"), F.array_max(xs).alias("x1"),
                      F.array_min(ys).alias("y0"), F.array_max(ys).alias("y1"))


def candidate_pairs(boxes: DataFrame, grid: int = GRID) -> DataFrame:
    """Pairs a < b whose bounding boxes share a grid cell (and overlap)."""
    ext = boxes.agg(F.min("x0"), F.max("x1"), F.min("y0"), F.max("y1")).first()
    gx0, gx1, gy0, gy1 = ext
    wx, wy = max((gx1 - gx0) / grid, 1e-9), max((gy1 - gy0) / grid, 1e-9)

    def cell(v, o, w):
        return F.least(F.floor((v - F.lit(o)) / F.lit(w)), F.lit(grid - 1)).cast("int")

    cells = boxes.select("area_id", "x0", "x1", "y0", "y1",
                         F.explode(F.sequence(cell(F.col("x0"), gx0, wx), cell(F.col("x1"), gx0, wx))).alias("cx"),
                         F.sequence(cell(F.col("y0"), gy0, wy), cell(F.col("y1"), gy0, wy)).alias("cys"))
    cells = cells.select("*", F.explode("cys").alias("cy")).drop("cys")
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in ["area_id", "x0", "x1", "y0", "y1"]], "cx", "cy")
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in ["area_id", "x0", "x1", "y0", "y1"]], "cx", "cy")
    pairs = a.join(b, ["cx", "cy"]).where(
        (F.col("a_area_id") < F.col("b_area_id")) & (F.col("a_x0") < F.col("b_x1")) & (F.col("b_x0") < F.col("a_x1"))
        & (F.col("a_y0") < F.col("b_y1")) & (F.col("b_y0") < F.col("a_y1")))
    return pairs.select(F.col("a_area_id").alias("area_a"), F.col("b_area_id").alias("area_b")).distinct()


def _measure(pdf: pd.DataFrame) -> pd.DataFrame:
    rows = {r.side: [(v["x"], v["y"]) for v in r.vertices] for r in pdf.itertuples()}
    # Measured from a corner of the pair, so that its place on the plan costs no precision.
    x0, y0 = (min(v[i] for side in rows.values() for v in side) for i in (0, 1))
    rows = {side: [(x - x0, y - y0) for x, y in outline] for side, outline in rows.items()}
    s = shared_surface(rows["a"], rows["b"])
    # Outlines that only touch share no surface, up to rounding at their size.
    widest = max(abs(c) for side in rows.values() for v in side for c in v)
    if s <= 1e-9 * widest * widest:
        s = 0.0
    return pd.DataFrame({"area_a": [pdf.area_a.iloc[0]], "area_b": [pdf.area_b.iloc[0]], "overlap_m2": [s]})


def area_overlap(areas: DataFrame) -> DataFrame:
    boxes = _usable(areas)
    pairs = candidate_pairs(boxes)
    outl = boxes.select("area_id", "vertices")
    sides = (pairs.join(outl.withColumnRenamed("area_id", "area_a"), "area_a").withColumn("side", F.lit("a"))
             .unionByName(pairs.join(outl.withColumnRenamed("area_id", "area_b"), "area_b")
                          .withColumn("side", F.lit("b"))))
    out = sides.groupBy("area_a", "area_b").applyInPandas(
        _measure, "area_a long, area_b long, overlap_m2 double")
    return out.where(F.col("overlap_m2") > 0)
