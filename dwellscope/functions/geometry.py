"""Area outlines and the even-odd containment rule, as Spark expressions.

An area row stores its outline as JSON text ``[{"lat": X, "lng": Y}, ...]``
where ``lat`` pairs with the plan's x and ``lng`` with y.  The plan is flat,
so containment is planar ray casting:

an edge ``(x1, y1)-(x2, y2)`` (each vertex to the next, last back to first)
counts as a crossing of the point ``(x, y)`` when all of

* ``min(y1, y2) < y <= max(y1, y2)``
* ``x <= max(x1, x2)``
* ``x1 = x2`` or ``x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1``

hold, evaluated in doubles in that order; an odd number of crossings means
inside.  On a rectangle the right and top edges are therefore inside and the
left and bottom edges outside; horizontal and zero-length edges never count.

Two physical forms are offered:

* ``contains_expr`` unrolls one outline into a literal expression (with a
  bounding-box guard), for the handful of areas of a route or an area table
  of bounded size: one projection, no shuffle, fully code-generated;
* ``outline_edges`` turns outlines into an edge table for a band join when the
  area set is too large to inline (see ``operators.geofence``).
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .positions import DECIMAL, usable_xy, whole_json

VERTEX_JSON_SCHEMA = "array<struct<lat:string,lng:string>>"
VERTEX_TYPE = "array<struct<x:double,y:double>>"

Vertex = tuple[float, float]


def decode_vertices(cordinate: Column) -> Column:
    """Outline JSON text as ``array<struct<x double, y double>>`` in stored order.

    Numbers written as text count as numbers.  NULL text gives NULL, ``[]``
    an empty list, and text that is not a list of objects with numeric
    ``lat`` and ``lng`` gives NULL.
    """
    raw = whole_json(cordinate, VERTEX_JSON_SCHEMA, {"mode": "PERMISSIVE"})

    def number(c: Column) -> Column:
        return F.when(c.rlike(DECIMAL), F.trim(c).try_cast("double"))

    verts = F.transform(raw, lambda v: F.struct(number(v.getField("lat")).alias("x"),
                                                number(v.getField("lng")).alias("y")))
    broken = F.exists(verts, lambda v: v.isNull() | v.getField("x").isNull()
                      | v.getField("y").isNull())
    return F.when(cordinate.isNull() | raw.isNull() | broken, F.lit(None).cast(VERTEX_TYPE)) \
        .otherwise(verts)


def ring_edges(vertices: list[Vertex]) -> list[tuple[float, float, float, float]]:
    """Edges of a closed ring that can ever count as a crossing (non-horizontal)."""
    n = len(vertices)
    edges = []
    for i in range(n):
        x1, y1 = vertices[i]
        x2, y2 = vertices[(i + 1) % n]
        if y1 != y2:
            edges.append((x1, y1, x2, y2))
    return edges


def balanced_sum(terms: list[Column]) -> Column:
    """Sum of columns as a balanced tree, so long outlines keep the plan shallow."""
    while len(terms) > 1:
        terms = [terms[i] + terms[i + 1] if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def _edge_crossing(x: Column, y: Column, x1: float, y1: float, x2: float, y2: float) -> Column:
    cond = (y > F.lit(min(y1, y2))) & (y <= F.lit(max(y1, y2))) & (x <= F.lit(max(x1, x2)))
    if x1 != x2:
        xint = (y - F.lit(y1)) * F.lit(x2 - x1) / F.lit(y2 - y1) + F.lit(x1)
        cond = cond & (x <= xint)
    return cond


# Outlines with more crossing edges than this are not unrolled: their edges go
# into a striped index and only the stripe of the point is scanned.
UNROLL_EDGE_LIMIT = 48
EDGES_PER_STRIPE = 4
EDGE_INDEX_TYPE = "array<array<struct<x1:double,y1:double,x2:double,y2:double>>>"


def _stripe_index(edges: list[tuple[float, float, float, float]], y0: float, h: float,
                  stripes: int) -> list[list[tuple[float, float, float, float]]]:
    index: list[list[tuple[float, float, float, float]]] = [[] for _ in range(stripes)]
    for e in edges:
        lo, hi = min(e[1], e[3]), max(e[1], e[3])
        first = min(max(math.floor((lo - y0) / h), 0), stripes - 1)
        last = min(max(math.floor((hi - y0) / h), 0), stripes - 1)
        for k in range(first, last + 1):
            index[k].append(e)
    return index


def _indexed_crossings(x: Column, y: Column, edges, y0: float, y1: float) -> Column:
    stripes = len(edges) // EDGES_PER_STRIPE
    h = (y1 - y0) / stripes
    index = _stripe_index(edges, y0, h, stripes)
    text = json.dumps([[{"x1": e[0], "y1": e[1], "x2": e[2], "y2": e[3]} for e in row]
                       for row in index])
    # from_json of a literal is folded into one constant by the optimizer.
    table = F.from_json(F.lit(text), EDGE_INDEX_TYPE)
    k = F.least(F.greatest(F.floor((y - F.lit(y0)) / F.lit(h)), F.lit(0)), F.lit(stripes - 1))
    cand = F.element_at(table, (k + 1).cast("int"))

    def step(acc: Column, e: Column) -> Column:
        ex1, ey1, ex2, ey2 = e.getField("x1"), e.getField("y1"), e.getField("x2"), e.getField("y2")
        hit = edge_crossing_cols(x, y, ex1, ey1, ex2, ey2, F.least(ey1, ey2),
                                 F.greatest(ey1, ey2), F.greatest(ex1, ex2))
        return acc + F.when(hit, F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(cand, F.lit(0), step)


def contains_expr(x: Column, y: Column, vertices: list[Vertex] | None) -> Column:
    """Boolean column: the point lies inside the outline (never NULL).

    NULL or NaN coordinates and NULL or empty outlines give false.  Small
    outlines are unrolled into literal comparisons; large ones scan only the
    edges of the point's horizontal stripe.
    """
    if not vertices:
        return F.lit(False)
    edges = ring_edges(vertices)
    if not edges:
        return F.lit(False)
    ys = [v[1] for v in vertices]
    xs = [v[0] for v in vertices]
    # Every counted edge needs min(y) < y <= max(y) and x <= max(x), and a point to
    # the left of all edges crosses an even number of them: a guard that skips the
    # edge tests for points clear of the outline.  The margin is for rounding.
    left = min(xs) - 1e-9 * (1 + max(map(abs, xs)))
    guard = (y > F.lit(min(ys))) & (y <= F.lit(max(ys))) & (x <= F.lit(max(xs))) & (x >= F.lit(left))
    if len(edges) <= UNROLL_EDGE_LIMIT:
        crossings = balanced_sum([F.when(_edge_crossing(x, y, *e), F.lit(1)).otherwise(F.lit(0))
                                  for e in edges])
    else:
        crossings = _indexed_crossings(x, y, edges, min(ys), max(ys))
    return F.when(usable_xy(x, y) & guard, (crossings % F.lit(2)) == F.lit(1)) \
        .otherwise(F.lit(False))


def vertex_count(vertices: Column) -> Column:
    """Vertices, not counting a closing vertex equal to the first."""
    n = F.size(vertices)
    closing = (n >= 2) & (F.element_at(vertices, -1) == F.element_at(vertices, 1))
    return F.when(vertices.isNull(), F.lit(None).cast("int")) \
        .otherwise((n - F.when(closing, 1).otherwise(0)).cast("int"))


def open_ring(vertices: Column) -> Column:
    """The outline without a closing vertex equal to the first."""
    n = F.size(vertices)
    closing = (n >= 2) & (F.element_at(vertices, -1) == F.element_at(vertices, 1))
    return F.when(closing, F.slice(vertices, 1, n - 1)).otherwise(vertices)


def outline_status(cordinate: Column, vertices: Column) -> Column:
    """'missing', 'unreadable', 'empty', 'too few vertices' or 'ok'."""
    distinct = F.size(F.array_distinct(open_ring(vertices)))
    return (F.when(cordinate.isNull(), "missing")
            .when(vertices.isNull(), "unreadable")
            .when(F.size(vertices) == 0, "empty")
            .when(distinct < 3, "too few vertices")
            .otherwise("ok"))


def outline_edges(areas: DataFrame) -> DataFrame:
    """Edge table ``(area_id, x1, y1, x2, y2, lo, hi, mx)`` of decoded outlines.

    ``areas`` has ``area_id`` and ``vertices``.  Horizontal and zero-length
    edges are left out because they never count as crossings.
    """
    pv = areas.where(F.size("vertices") > 0).select(
        "area_id", F.posexplode("vertices").alias("i", "v"), F.size("vertices").alias("n"),
        F.col("vertices"))
    e = pv.select(
        "area_id",
        F.col("v.x").alias("x1"), F.col("v.y").alias("y1"),
        F.element_at("vertices", (F.pmod(F.col("i") + 1, F.col("n")) + 1).cast("int")).alias("w"))
    e = e.select("area_id", "x1", "y1", F.col("w.x").alias("x2"), F.col("w.y").alias("y2"))
    return (e.where(F.col("y1") != F.col("y2"))
            .withColumn("lo", F.least("y1", "y2"))
            .withColumn("hi", F.greatest("y1", "y2"))
            .withColumn("mx", F.greatest("x1", "x2")))


def edge_crossing_cols(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column,
                       lo: Column, hi: Column, mx: Column) -> Column:
    """The crossing test of one edge against columns (used by the band join)."""
    xint = (y - y1) * (x2 - x1) / (y2 - y1) + x1
    return (y > lo) & (y <= hi) & (x <= mx) & ((x1 == x2) | (x <= xint))


# Reference SQL (DuckDB): outline vertices, crossing edges and the areas that
# contain each main-collector reading, found by joining readings to edges and
# keeping odd crossing counts.  Needs the pings_xy fragment.
AREA_EDGES_SQL = """
area_json AS (
  SELECT id, CASE WHEN json_valid(cordinate) AND json_type(cordinate) = 'ARRAY' THEN cordinate END AS c
  FROM area
),
area_idx AS (
  SELECT id, c, json_array_length(c) AS n, unnest(range(CAST(json_array_length(c) AS BIGINT))) AS i
  FROM area_json WHERE c IS NOT NULL
),
area_verts AS (
  SELECT id AS area_id, i, n,
         TRY_CAST(trim(json_extract_string(c, '$[' || i || '].lat')) AS DOUBLE) AS x,
         TRY_CAST(trim(json_extract_string(c, '$[' || i || '].lng')) AS DOUBLE) AS y
  FROM area_idx
),
area_good AS (
  SELECT area_id FROM area_verts GROUP BY area_id HAVING count(x) = count(*) AND count(y) = count(*)
),
area_edges AS (
  SELECT a.area_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
  FROM area_verts a JOIN area_verts b ON a.area_id = b.area_id AND b.i = (a.i + 1) % a.n
  WHERE a.area_id IN (SELECT area_id FROM area_good) AND a.y <> b.y
)"""

PING_HITS_SQL = """
ping_hits AS (
  SELECT p._id, e.area_id
  FROM pings_xy p JOIN area_edges e
    ON p.y > least(e.y1, e.y2) AND p.y <= greatest(e.y1, e.y2) AND p.x <= greatest(e.x1, e.x2)
   AND (e.x1 = e.x2 OR p.x <= (p.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1)
  WHERE NOT isnan(p.x) AND NOT isnan(p.y)
  GROUP BY p._id, e.area_id
  HAVING count(*) % 2 = 1
)"""
