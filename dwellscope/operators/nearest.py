"""The nearest named area of readings that lie in none.

Outlines are searched through squares of the plan that get smaller step by step.  Only squares that hold readings
are followed, and each keeps just the edges that can be nearest to a point inside it, so a reading is measured
against the few edges near it, however many areas there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import decode_vertices, outline_status
from ..functions.positions import usable_xy
from ..session import checkpoint_root
from .geofence import all_outlines, inside_columns
from .readings import with_xy_once

#: Side lengths of the squares in metres, each a multiple of the next.
SQUARES = (2 ** 21, 2 ** 15, 2 ** 10, 2 ** 6, 2 ** 3)
DECIMALS = 3


def edges_of(areas: DataFrame) -> DataFrame:
    """(area_id, x1, y1, x2, y2) for every edge of every usable outline, the last vertex back to the first."""
    shape = decode_vertices(F.col("cordinate"))
    usable = (areas.select(F.col("id").alias("area_id"), "cordinate", shape.alias("v"))
              .where(outline_status(F.col("cordinate"), F.col("v")) == "ok"))
    ends = F.arrays_zip(F.col("v").alias("a"), F.concat(F.slice("v", 2, F.size("v")), F.slice("v", 1, 1)).alias("b"))
    return usable.select("area_id", F.explode(ends).alias("e")).select(
        "area_id", F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"), F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))


def edge_distance(x: Column, y: Column, edge: Column) -> Column:
    """Shortest distance from a point to any point of an edge."""
    x1, y1 = edge.getField("x1"), edge.getField("y1")
    dx, dy = edge.getField("x2") - x1, edge.getField("y2") - y1
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((x - x1) * dx + (y - y1) * dy) / length))) \
        .otherwise(F.lit(0.0))
    return F.hypot(x - x1 - along * dx, y - y1 - along * dy)


def _corner(c: Column, side: int) -> Column:
    return F.floor((c + F.lit(SQUARES[0] / 2)) / F.lit(side)).cast("long")


def edges_near(points: DataFrame, edges: DataFrame) -> DataFrame:
    """(cx, cy, edges) for each smallest square that holds points: all edges that may be nearest to one of them."""
    found = edges.agg(F.collect_list(F.struct(*edges.columns)).alias("edges")).select(
        F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"), "edges")
    smallest = SQUARES[-1]
    held = points.select(_corner(F.col("x"), smallest).alias("cx"), _corner(F.col("y"), smallest).alias("cy")).distinct()
    for above, side in zip(SQUARES, SQUARES[1:]):
        def inside(c: str, size: int) -> Column:
            return F.floor(F.col(c) / F.lit(size // smallest)).cast("long")

        squares = held.select(inside("cx", side).alias("sx"), inside("cy", side).alias("sy")).distinct()
        up = above // side
        joined = squares.join(found, (F.floor(F.col("sx") / up) == F.col("cx")) & (F.floor(F.col("sy") / up) == F.col("cy")))
        middle = [(F.col(c) + 0.5) * side - SQUARES[0] / 2 for c in ("sx", "sy")]
        measured = joined.select("sx", "sy", F.transform("edges", lambda e: F.struct(
            edge_distance(*middle, e).alias("d"), e.alias("e"))).alias("m"))
        # A point is at most half a diagonal from the middle; the rest is for rounding and for equal distances.
        reach = F.array_min(F.transform("m", lambda m: m.getField("d"))) + side * 2 ** 0.5 + 10.0 ** -DECIMALS * 2
        measured = measured.withColumn("reach", reach)
        near = F.filter("m", lambda m: m.getField("d") <= F.col("reach"))
        found = measured.select(F.col("sx").alias("cx"), F.col("sy").alias("cy"),
                                F.transform(near, lambda m: m.getField("e")).alias("edges"))
    return found


def nearest_area(pings: DataFrame, areas: DataFrame, ignore: tuple[int, ...] = (14,), farthest: float = 1e6) -> DataFrame:
    """(_id, area_id, distance) for every reading in no area, other than those in ``ignore``.

    The distance is that to the nearest edge, rounded to millimetres; of equally near areas the smallest id counts.
    Readings without a position, or more than ``farthest`` from zero, are left out.  Without any usable
    outline, area_id and distance are NULL.
    """
    named = areas.where(~F.col("id").isin(*ignore)) if ignore else areas
    x, y = F.col("x"), F.col("y")
    placed = with_xy_once(pings).select("_id", "x", "y").where(usable_xy(x, y) & (F.abs(x) <= farthest) & (F.abs(y) <= farthest))
    inside = list(inside_columns(x, y, [s for s in all_outlines(named) if s.vertices]).values())
    alone = (placed.where(~F.exists(F.array(F.lit(False), *inside), lambda f: f))
             .select("_id", "x", "y", _corner(x, SQUARES[-1]).alias("cx"), _corner(y, SQUARES[-1]).alias("cy")))
    checkpoint_root(pings.sparkSession)
    alone = alone.checkpoint()  # each size of square looks at these readings
    near = alone.join(edges_near(alone, edges_of(named)), ["cx", "cy"], "left")
    best = F.array_min(F.transform("edges", lambda e: F.struct(
        F.round(edge_distance(x, y, e), DECIMALS).alias("distance"), e.getField("area_id").alias("area_id"))))
    return near.select("_id", best.alias("best")).select("_id", "best.area_id", "best.distance")
