"""Activity over time: days, visits, hours, busiest devices and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.labels import dwell_label, dwell_minutes
from ..functions.positions import usable_xy
from ..functions.timefns import (US_PER_HOUR, US_PER_SECOND, floor_us,
                                 minutes_half_even, us_to_date, us_to_ts)
from .geofence import all_outlines, geofence_join, inside_columns, route_slots
from .readings import device_readings, with_us, with_xy
from ..sources.tables import time_range


def ping_counts(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                tz: str = "UTC") -> DataFrame:
    """Readings fetched ('all', every row) and readings inside each route slot."""
    slots = route_slots(areas, route)
    df = with_xy(time_range(pings, lo, hi, tz))
    flags = inside_columns(F.col("x"), F.col("y"), slots)
    row = df.agg(F.count("*").alias("all"),
                 *[F.count_if(flags[s.area_id]).alias(f"area{s.slot}") for s in slots])
    scopes = ["all"] + [f"area{s.slot}" for s in slots]
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("scope"), F.col(f"`{s}`").alias("n")) for s in scopes
    ])).alias("r")).select("r.scope", "r.n")


def daily_devices(pings: DataFrame) -> DataFrame:
    """Per UTC day: distinct devices, readings and devices first seen that day."""
    r = device_readings(pings).withColumn("day", us_to_date(F.col("us")))
    per = r.groupBy("day", "climac").agg(F.count("*").alias("n"))
    days = per.groupBy("day").agg(F.count("*").alias("devices"), F.sum("n").alias("readings"))
    first = per.groupBy("climac").agg(F.min("day").alias("day")) \
        .groupBy("day").agg(F.count("*").alias("new_devices"))
    return days.join(first, "day", "left").select(
        "day", "devices", "readings", F.coalesce("new_devices", F.lit(0)).alias("new_devices"))


def visit_part(us: Column, gap_seconds: int) -> Column:
    """The fixed stretch of time that a reading falls in, as long as the longest silence within a visit."""
    return floor_us(us, max(gap_seconds * US_PER_SECOND, 1)).alias("part")


def with_visits(parts: DataFrame, gap_seconds: int, first: str = "lo", last: str = "hi") -> DataFrame:
    """Adds ``visit_us``, the start of the visit, to the summed up readings of each device and ``visit_part``.

    Readings in one part are never further apart than the gap, so they belong to one visit and need no sorting.
    Only the parts, each with its ``first`` and ``last`` reading, are put in order: one row for each stretch in
    which the device was seen, however many readings it has.
    """
    device = Window.partitionBy("climac").orderBy("part")
    goes_on = F.col(first) - F.lag(last).over(device) <= F.lit(gap_seconds * US_PER_SECOND)
    start = F.when(goes_on, F.lit(None)).otherwise(F.col(first))
    return parts.withColumn("visit_us", start).withColumn("visit_us", F.last("visit_us", ignorenulls=True).over(
        device.rowsBetween(Window.unboundedPreceding, 0)))


def visit_parts(readings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """``(climac, part, lo, hi, n, visit_us)``: first, last and number of readings per device and part of a visit."""
    return with_visits(readings.groupBy("climac", visit_part(F.col("us"), gap_seconds)).agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.count("*").alias("n")), gap_seconds)


def device_visits(pings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Visits: maximal runs of a device's readings at most ``gap_seconds`` apart."""
    agg = visit_parts(device_readings(pings), gap_seconds).groupBy("climac", "visit_us").agg(
        F.max("hi").alias("hi"), F.sum("n").alias("readings"))
    return agg.select("climac", us_to_ts(F.col("visit_us")).alias("visit_start"),
                      us_to_ts(F.col("hi")).alias("visit_end"), "readings",
                      minutes_half_even((F.col("hi") - F.col("visit_us")) / F.lit(float(US_PER_SECOND)))
                      .alias("minutes"))


def visit_area_dwell(pings: DataFrame, areas: DataFrame, gap_seconds: int = 1800,
                     period_seconds: int = 30) -> DataFrame:
    """Per device visit and area entered during it: first and last seen inside,
    readings inside, minutes and dwell label.

    Readings inside an area are summed up per part of a visit before they meet the visits.
    """
    readings = device_readings(pings, keep_id=True)
    visits = visit_parts(readings, gap_seconds).select("climac", "part", "visit_us")
    inside = (geofence_join(readings, areas, key=["_id"])
              .groupBy("climac", visit_part(F.col("us"), gap_seconds), "area_id")
              .agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count("*").alias("n")))
    agg = inside.join(visits, ["climac", "part"]).groupBy("climac", "visit_us", "area_id").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("n").alias("readings"))
    total = dwell_minutes(F.col("readings"), period_seconds)
    return agg.select(
        "climac", us_to_ts(F.col("visit_us")).alias("visit_start"), "area_id",
        us_to_ts(F.col("lo")).alias("first_seen"), us_to_ts(F.col("hi")).alias("last_seen"),
        "readings", total.alias("total"), dwell_label(total).alias("category"))


def top_devices(pings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` devices by readings, ties by device in binary order."""
    counts = device_readings(pings).groupBy("climac").agg(F.count("*").alias("readings"))
    best = counts.orderBy(F.col("readings").desc(), F.col("climac").asc()).limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.col("readings").desc(), F.col("climac").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "climac", "readings")


def area_hourly_occupancy(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Distinct devices and readings inside each area per clock hour."""
    hits = geofence_join(device_readings(pings, keep_id=True), areas, key=["_id"])
    per = (hits.withColumn("hour_us", floor_us(F.col("us"), US_PER_HOUR))
           .groupBy("area_id", "hour_us", "climac").agg(F.count("*").alias("n")))
    agg = per.groupBy("area_id", "hour_us").agg(F.count("*").alias("devices"),
                                                F.sum("n").alias("readings"))
    return agg.select("area_id", us_to_ts(F.col("hour_us")).alias("hour"), "devices", "readings")


def area_arrivals_by_hour(pings: DataFrame, areas: DataFrame, lo=None, hi=None,
                          tz: str = "UTC") -> DataFrame:
    """Devices per area by the hour of their first reading inside it."""
    hits = geofence_join(device_readings(pings, lo, hi, tz, keep_id=True), areas, key=["_id"])
    first = hits.groupBy("climac", "area_id").agg(F.min("us").alias("us"))
    agg = (first.withColumn("hour_us", floor_us(F.col("us"), US_PER_HOUR))
           .groupBy("area_id", "hour_us").agg(F.count("*").alias("arrivals")))
    return agg.select("area_id", us_to_ts(F.col("hour_us")).alias("hour"), "arrivals")


def unzoned_pings(pings: DataFrame, areas: DataFrame, ignore: tuple[int, ...] = (14,)) -> DataFrame:
    """Per UTC day: all readings, readings placed in no named area (areas in
    ``ignore``, such as a whole-building outline, do not count) and readings
    that cannot be placed at all."""
    outlines = [s for s in all_outlines(areas) if s.area_id not in ignore and s.vertices]
    df = with_xy(with_us(pings.where(F.col("WINDOW_START").isNotNull())))
    usable = usable_xy(F.col("x"), F.col("y"))
    flags = list(inside_columns(F.col("x"), F.col("y"), outlines).values())
    inside_any = F.lit(False)
    for f in flags:
        inside_any = inside_any | f
    return (df.withColumn("day", us_to_date(F.col("us")))
            .groupBy("day").agg(F.count("*").alias("readings"),
                                F.count_if(usable & ~inside_any).alias("outside"),
                                F.count_if(~usable).alias("unplaced")))


def _hits_sql(body: str) -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS, body)


def _ping_counts_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS + [q.slot_cte(route)], """
SELECT 'all' AS scope, count(*) AS n FROM pings
UNION ALL
SELECT 'area' || s.slot AS scope, count(h._id) AS n
FROM route_slots s LEFT JOIN ping_hits h ON h.area_id = s.area_id GROUP BY s.slot""")


# Reference SQL (DuckDB) for the activity reports.
PING_COUNTS_SQL = _ping_counts_sql([2, 3, 5, 8])
DAILY_DEVICES_SQL = """
WITH r AS (SELECT CLIMAC AS climac, CAST(make_timestamp(WINDOW_START * 1000000) AS DATE) AS day
           FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL),
firsts AS (SELECT climac, min(day) AS day FROM r GROUP BY 1),
news AS (SELECT day, count(*) AS new_devices FROM firsts GROUP BY 1)
SELECT r.day, count(DISTINCT r.climac) AS devices, count(*) AS readings, coalesce(max(news.new_devices), 0) AS new_devices
FROM r LEFT JOIN news ON news.day = r.day GROUP BY r.day"""
DEVICE_VISITS_SQL = """
WITH r AS (SELECT CLIMAC AS climac, WINDOW_START AS t FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY climac ORDER BY t) IS NULL
                      OR t - lag(t) OVER (PARTITION BY climac ORDER BY t) > 1800 THEN 1 ELSE 0 END AS new FROM r),
v AS (SELECT *, sum(new) OVER (PARTITION BY climac ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g)
SELECT climac, make_timestamp(min(t) * 1000000) AS visit_start, make_timestamp(max(t) * 1000000) AS visit_end,
       count(*) AS readings, CAST(round_even((max(t) - min(t)) / 60.0, 0) AS BIGINT) AS minutes
FROM v GROUP BY climac, visit"""
TOP_DEVICES_SQL = """
WITH c AS (SELECT CLIMAC AS climac, count(*) AS readings FROM pings
           WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, climac) AS INTEGER) AS rank, climac, readings
FROM c ORDER BY readings DESC, climac LIMIT 10"""
AREA_HOURLY_OCCUPANCY_SQL = _hits_sql("""
SELECT h.area_id, make_timestamp((p.WINDOW_START - p.WINDOW_START % 3600) * 1000000) AS hour,
       count(DISTINCT p.CLIMAC) AS devices, count(*) AS readings
FROM ping_hits h JOIN pings_xy p ON p._id = h._id
WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL GROUP BY 1, 2""")
AREA_ARRIVALS_BY_HOUR_SQL = _hits_sql("""
, firsts AS (SELECT p.CLIMAC, h.area_id, min(p.WINDOW_START) AS t
             FROM ping_hits h JOIN pings_xy p ON p._id = h._id
             WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL GROUP BY 1, 2)
SELECT area_id, make_timestamp((t - t % 3600) * 1000000) AS hour, count(*) AS arrivals FROM firsts GROUP BY 1, 2""")
UNZONED_PINGS_SQL = _hits_sql("""
, named AS (SELECT DISTINCT _id FROM ping_hits WHERE area_id <> 14)
SELECT CAST(make_timestamp(p.WINDOW_START * 1000000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND NOT isnan(p.x) AND NOT isnan(p.y)
                        AND n._id IS NULL) AS outside,
       count(*) FILTER (WHERE p.x IS NULL OR p.y IS NULL OR isnan(p.x) OR isnan(p.y)) AS unplaced
FROM pings_xy p LEFT JOIN named n ON n._id = p._id
WHERE p.WINDOW_START IS NOT NULL GROUP BY 1""")


def _visit_area_sql() -> str:
    from ..functions import sqltext as q
    tot = "CAST(round_even(count(*) * 30 / 60.0, 0) AS BIGINT)"
    return q.compose(q.HITS, f"""
, r AS (SELECT DISTINCT CLIMAC AS climac, WINDOW_START AS t FROM pings
        WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY climac ORDER BY t) IS NULL
                      OR t - lag(t) OVER (PARTITION BY climac ORDER BY t) > 1800 THEN 1 ELSE 0 END AS new FROM r),
v AS (SELECT *, sum(new) OVER (PARTITION BY climac ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g),
vs AS (SELECT climac, visit, min(t) AS start FROM v GROUP BY 1, 2)
SELECT p.CLIMAC AS climac, make_timestamp(vs.start * 1000000) AS visit_start, h.area_id,
       make_timestamp(min(p.WINDOW_START) * 1000000) AS first_seen,
       make_timestamp(max(p.WINDOW_START) * 1000000) AS last_seen, count(*) AS readings,
       {tot} AS total, {q.label(tot)} AS category
FROM ping_hits h JOIN pings_xy p ON p._id = h._id
JOIN v ON v.climac = p.CLIMAC AND v.t = p.WINDOW_START
JOIN vs ON vs.climac = v.climac AND vs.visit = v.visit
WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL
GROUP BY p.CLIMAC, vs.start, h.area_id""")


# Reference SQL (DuckDB) for dwell per visit and area.
VISIT_AREA_DWELL_SQL = _visit_area_sql()
