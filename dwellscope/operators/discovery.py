"""Patterns found without naming a route first: travel times, common routes and kinds of devices."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.devices import PLACEHOLDER_MAC
from ..functions.positions import usable_xy
from ..functions.timefns import US_PER_HOUR, US_PER_SECOND
from ..session import checkpoint_root
from .activity import visit_part, visit_parts
from .geofence import geofence_join, inside_columns, route_slots
from .readings import device_readings
from .routes import exact_quantiles, first_seen_per_area


def transit_time_table(pings: DataFrame, areas: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Trips between every two areas by UTC hour of leaving: their number, median and 90th percentile.

    A trip joins the first entries of two areas within one visit.  A visit has one entry per area, so its
    trips are bounded by the area table, not by the readings.
    """
    readings = device_readings(pings, keep_id=True).where(F.col("climac") != PLACEHOLDER_MAC)
    visits = visit_parts(readings, gap_seconds).select("climac", "part", "visit_us")
    hits = (geofence_join(readings, areas, key=["_id"])
            .groupBy("climac", visit_part(F.col("us"), gap_seconds), "area_id").agg(F.min("us").alias("us")))
    entries = hits.join(visits, ["climac", "part"]).groupBy("climac", "visit_us", "area_id").agg(F.min("us").alias("us"))
    trips = (entries.groupBy("climac", "visit_us").agg(F.collect_list(F.struct("us", "area_id")).alias("all"))
             .select("all", F.explode("all").alias("a"))
             .select("a", F.explode(F.filter("all", lambda e: e.us > F.col("a.us"))).alias("b"))
             .select(F.col("a.area_id").alias("origin_id"), F.col("b.area_id").alias("destination_id"),
                     F.floor(F.pmod(F.col("a.us"), F.lit(24 * US_PER_HOUR)) / US_PER_HOUR).cast("int").alias("hour"),
                     ((F.col("b.us") - F.col("a.us")) / US_PER_SECOND).cast("long").alias("seconds")))
    keys = ["origin_id", "destination_id", "hour"]
    return (exact_quantiles(trips, keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9})
            .select(*keys, F.col("n").alias("trips"), "median_seconds", "p90_seconds"))


def route_discovery(pings: DataFrame, areas: DataFrame, share: float = 0.05, longest: int = 4) -> DataFrame:
    """Every route of two to ``longest`` areas that at least ``share`` of all devices followed in order.

    Routes grow one area at a time.  Whoever follows a route also follows its beginning, so only routes that
    are common enough are grown.
    """
    spark = pings.sparkSession
    checkpoint_root(spark)
    devices = device_readings(pings).select("climac").distinct().count()
    enough = ceil(Fraction(str(share)) * devices)
    entries = first_seen_per_area(pings, areas).groupBy("climac").agg(
        F.collect_list(F.struct("first_us", "area_id")).alias("ahead"))
    # One row per device and route followed so far, with the areas that the device entered later.
    followed = entries.select(F.array().cast("array<bigint>").alias("route"), "ahead").checkpoint()
    found = []
    for length in range(1, longest + 1):
        grown = followed.select("route", "ahead", F.explode("ahead").alias("e")).select(
            F.concat("route", F.array(F.col("e.area_id").cast("long"))).alias("route"),
            F.filter("ahead", lambda later: later.first_us > F.col("e.first_us")).alias("ahead"))
        common = grown.groupBy("route").agg(F.count("*").alias("devices")).where(F.col("devices") >= enough).checkpoint()
        if length > 1:
            found.append(common)
        followed = grown.join(common.select("route"), "route", "left_semi")
    routes = found[0]
    for more in found[1:]:
        routes = routes.unionByName(more)
    rest = F.slice("route", F.lit(2), F.size("route") - 1).cast("array<string>")
    return routes.select(F.col("route")[0].alias("origin_id"),
                         F.concat(F.lit("["), F.array_join(rest, ", "), F.lit("]")).alias("destination_id"), "devices")


def device_segments(pings: DataFrame, areas: DataFrame, zones: list[int], segments: int = 6) -> DataFrame:
    """Devices in up to ``segments`` groups by the share of their readings inside each of the zones (k-means).

    Devices without a usable position and the placeholder address belong to no group.
    """
    slots = route_slots(areas, sorted(set(zones)))
    flags = inside_columns(F.col("x"), F.col("y"), slots)
    readings = device_readings(pings).where(usable_xy(F.col("x"), F.col("y")) & (F.col("climac") != PLACEHOLDER_MAC))
    shares = [(F.count_if(inside) / F.count("*")).alias(f"in_{area}") for area, inside in flags.items()]
    profiles = readings.groupBy("climac").agg(F.lit(0.0).alias("none"), *shares)
    points = profiles.select("climac", array_to_vector(F.array(*profiles.columns[1:])).alias("features")).persist()
    try:
        if points.isEmpty():
            return points.select("climac", F.lit(1).alias("segment"))
        model = KMeans(k=segments, seed=1, maxIter=50, initSteps=5).fit(points)
    finally:
        points.unpersist()
    return model.transform(points).select("climac", (F.col("prediction") + 1).cast("int").alias("segment"))


def _transit_table_sql() -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS, """
, r AS (SELECT DISTINCT CLIMAC AS climac, WINDOW_START AS t FROM pings
        WHERE CLIMAC <> '00:00:00:00:00:00' AND WINDOW_START IS NOT NULL),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY climac ORDER BY t) <= 1800 THEN 0 ELSE 1 END AS new FROM r),
v AS (SELECT *, sum(new) OVER (PARTITION BY climac ORDER BY t) AS visit FROM g),
e AS (SELECT v.climac, v.visit, h.area_id, min(v.t) AS t
      FROM ping_hits h JOIN pings p ON p._id = h._id JOIN v ON v.climac = p.CLIMAC AND v.t = p.WINDOW_START
      GROUP BY 1, 2, 3)
SELECT a.area_id AS origin_id, b.area_id AS destination_id, CAST(a.t % 86400 // 3600 AS INTEGER) AS hour,
       count(*) AS trips, quantile_disc(b.t - a.t, 0.5) AS median_seconds, quantile_disc(b.t - a.t, 0.9) AS p90_seconds
FROM e a JOIN e b ON a.climac = b.climac AND a.visit = b.visit AND a.t < b.t GROUP BY 1, 2, 3""")


def _discovery_sql() -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS, """
, e AS (SELECT p.CLIMAC AS c, h.area_id AS a, min(p.WINDOW_START) AS t FROM ping_hits h JOIN pings p ON p._id = h._id
        WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL GROUP BY 1, 2),
r2 AS (SELECT x.c, x.a AS o, [y.a] AS d, y.t FROM e x JOIN e y ON x.c = y.c AND x.t < y.t),
r3 AS (SELECT r2.c, o, list_append(d, y.a) AS d, y.t FROM r2 JOIN e y ON r2.c = y.c AND r2.t < y.t),
r4 AS (SELECT r3.c, o, list_append(d, y.a) AS d, y.t FROM r3 JOIN e y ON r3.c = y.c AND r3.t < y.t)
SELECT o AS origin_id, CAST(d AS VARCHAR) AS destination_id, count(*) AS devices
FROM (SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4) GROUP BY 1, 2
HAVING count(*) * 20 >= (SELECT count(DISTINCT CLIMAC) FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL)""")


# Reference SQL (DuckDB) for travel times and common routes.
TRANSIT_TIME_TABLE_SQL = _transit_table_sql()
ROUTE_DISCOVERY_SQL = _discovery_sql()
