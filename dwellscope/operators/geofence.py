"""Geofencing: which readings lie inside which areas.

Areas are a small dimension table that people draw; readings are the fact
table.  The outlines a query asks for are collected once and become constants
(see ``functions.geometry.contains_expr``), however many vertices they have, so
tagging is a single projection with no shuffle.  ``geofence_join`` can also be
asked for a band join, which keeps outlines off the driver: edges are cut into
horizontal stripes, each reading meets only the edges of its own stripe, and
crossings are counted per reading and area.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import (Vertex, contains_expr, decode_vertices, edge_crossing_cols,
                                  outline_edges)
from ..functions.positions import usable_xy
from .readings import with_xy, with_xy_once

STRIPES = 512


@dataclass(frozen=True)
class Slot:
    """One route slot: its 1-based number, area id and outline (None = contains nothing)."""

    slot: int
    area_id: int
    vertices: tuple[Vertex, ...] | None


def decoded_areas(areas: DataFrame) -> DataFrame:
    """``area_id, vertices`` for every area row."""
    return areas.select(F.col("id").alias("area_id"), decode_vertices(F.col("cordinate")).alias("vertices"))


def resolve_route(areas: DataFrame, route: list[int], strict: bool = False) -> DataFrame:
    """Slots of a route: ``slot, area_id, position, vertices``.

    Ids are walked in order; each id found in ``areas`` takes the next slot,
    so unknown ids drop out and later slots shift, and repeated ids get a slot
    each time.  With ``strict`` an unknown id is an error.
    """
    spark = areas.sparkSession
    req = spark.createDataFrame([(i + 1, int(a)) for i, a in enumerate(route)],
                                "position int, area_id long")
    dec = decoded_areas(areas)
    if strict:
        unknown = [r.area_id for r in req.join(dec, "area_id", "left_anti").collect()]
        if unknown:
            raise ValueError(f"unknown area ids in route: {unknown}")
    joined = req.join(dec, "area_id", "inner")
    # The request frame has one row per route position, so this window is tiny.
    w = Window.orderBy("position")
    return joined.select(F.row_number().over(w).cast("int").alias("slot"), "area_id",
                         "position", "vertices")


def _collect_outlines(dec: DataFrame) -> dict[int, tuple | None]:
    """Outlines by area id."""
    return {r.area_id: (tuple((v.x, v.y) for v in r.vertices) if r.vertices is not None else None)
            for r in dec.select("area_id", "vertices").orderBy("area_id").collect()}


def route_slots(areas: DataFrame, route: list[int], strict: bool = False) -> list[Slot]:
    """The route's slots with their outlines; only the route's own areas are read."""
    ids = sorted({int(a) for a in route})
    outlines = _collect_outlines(decoded_areas(areas.where(F.col("id").isin(ids))))
    missing = [a for a in route if int(a) not in outlines]
    if strict and missing:
        raise ValueError(f"unknown area ids in route: {missing}")
    slots, n = [], 0
    for a in route:
        if int(a) in outlines:
            n += 1
            slots.append(Slot(n, int(a), outlines[int(a)]))
    return slots


def all_outlines(areas: DataFrame) -> list[Slot]:
    """Every area's outline."""
    outlines = _collect_outlines(decoded_areas(areas))
    return [Slot(i + 1, a, v) for i, (a, v) in enumerate(sorted(outlines.items()))]


def inside_columns(x: Column, y: Column, slots: list[Slot]) -> dict[int, Column]:
    """One containment column per distinct area of the slots, keyed by area id."""
    out: dict[int, Column] = {}
    for s in slots:
        if s.area_id not in out:
            out[s.area_id] = contains_expr(x, y, list(s.vertices) if s.vertices else None)
    return out


def geofence_tag(pings: DataFrame, areas: DataFrame, route: list[int]) -> DataFrame:
    """``_id`` and ``area{i}_in`` = 'in' / 'out' for every slot of the route."""
    slots = route_slots(areas, route)
    df = with_xy(pings)
    flags = inside_columns(F.col("x"), F.col("y"), slots)
    return df.select("_id", *[F.when(flags[s.area_id], "in").otherwise("out").alias(f"area{s.slot}_in")
                              for s in slots])


def geofence_filter(pings: DataFrame, areas: DataFrame, area_id: int) -> DataFrame:
    """The readings inside one area, with their stored columns."""
    slots = route_slots(areas, [area_id])
    if not slots or not slots[0].vertices:
        return pings.where(F.lit(False))
    df = with_xy_once(pings)
    inside = inside_columns(F.col("x"), F.col("y"), slots)[area_id]
    return df.where(inside).select(*pings.columns)


def inline_join(readings: DataFrame, outlines: list[Slot]) -> DataFrame:
    """Each reading paired with every outline that contains it.

    Positions are decoded below a generator, so once for each reading and not once for every edge.  The outlines
    hit are worked out in a projection of their own and without a lambda: Spark compiles only such expressions.
    """
    usable = [s for s in outlines if s.vertices]
    if not usable:
        return readings.withColumn("area_id", F.lit(None).cast("long")).where(F.lit(False))
    once = readings.select(*[c for c in readings.columns if c not in ("x", "y")], F.inline(F.array(F.struct("x", "y"))))
    flags = inside_columns(F.col("x"), F.col("y"), usable)
    hits = F.array_remove(F.array(*[F.when(flags[s.area_id], F.lit(i)).otherwise(F.lit(0))
                                    for i, s in enumerate(usable, 1)]), 0)
    ids = F.array(*[F.lit(s.area_id) for s in usable])
    return (once.select("*", hits.alias("_hits")).select(*readings.columns, F.explode("_hits").alias("_hit"))
            .select(*readings.columns, F.element_at(ids, F.col("_hit")).alias("area_id")))


def _band_join(readings: DataFrame, areas: DataFrame, key: list[str]) -> DataFrame:
    edges = outline_edges(decoded_areas(areas))
    bounds = edges.agg(F.min("lo").alias("y0"), F.max("hi").alias("y1")).first()
    if bounds["y0"] is None:
        return readings.withColumn("area_id", F.lit(None).cast("long")).where(F.lit(False))
    y0, h = bounds["y0"], max((bounds["y1"] - bounds["y0"]) / STRIPES, 1e-9)

    def stripe(c: Column) -> Column:
        return F.floor((c - F.lit(y0)) / F.lit(h)).cast("long")

    striped = edges.withColumn("stripe", F.explode(F.sequence(stripe(F.col("lo")), stripe(F.col("hi")))))
    pts = readings.where(usable_xy(F.col("x"), F.col("y"))).withColumn("stripe", stripe(F.col("y")))
    hit = pts.join(striped, "stripe").where(edge_crossing_cols(
        F.col("x"), F.col("y"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"),
        F.col("lo"), F.col("hi"), F.col("mx")))
    rest = [c for c in readings.columns if c not in key]
    odd = (hit.groupBy(*key, "area_id")
           .agg(F.count("*").alias("_n"), *[F.first(c).alias(c) for c in rest])
           .where(F.col("_n") % 2 == 1))
    return odd.select(*readings.columns, "area_id")


def geofence_join(readings: DataFrame, areas: DataFrame, key: list[str] | None = None,
                  method: str = "inline") -> DataFrame:
    """Each reading paired with every area containing it (adds ``area_id``).

    ``readings`` needs ``x`` and ``y``.  ``method`` is 'inline' or
    'band'.  The band join needs ``key``, columns that identify a reading.
    """
    if method == "inline":
        return inline_join(readings, all_outlines(areas))
    if not key:
        raise ValueError("the band join needs key columns that identify a reading")
    return _band_join(readings, areas, key)


def _sql(body: str) -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS, body)


def _tag_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    cols = ", ".join(
        f"CASE WHEN EXISTS (SELECT 1 FROM ping_hits h JOIN route_slots s ON s.area_id = h.area_id "
        f"WHERE h._id = p._id AND s.slot = {i}) THEN 'in' ELSE 'out' END AS area{i}_in"
        for i in range(1, len(route) + 1))
    return q.compose(q.HITS + [q.slot_cte(route)], f"SELECT p._id, {cols} FROM pings p")


# Reference SQL (DuckDB) for the geofence queries.
GEOFENCE_JOIN_SQL = _sql("SELECT _id, area_id FROM ping_hits")
GEOFENCE_FILTER_SQL = _sql("""
SELECT p._id, p.CLIMAC, p.WINDOW_START, p.POSITION FROM pings p JOIN ping_hits h ON h._id = p._id
WHERE h.area_id = 6""")
GEOFENCE_TAG_SQL = _tag_sql([2, 3, 5, 8])
