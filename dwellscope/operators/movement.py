"""Movement between zones: transition counts, the long-run share of readings
per zone, and a next-area model.

Consecutive readings of one device are paired inside (device, hour) chunks,
and the pairs that straddle two chunks come from each chunk's first and last
reading.  So no task ever holds all readings of one device, however many a
device (such as the collector's placeholder address) has, and the result is
the same as ordering each device's readings as a whole.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import US_PER_HOUR, floor_us
from .geofence import inside_columns, route_slots
from .readings import device_readings
from .routes import first_seen_per_area

CHUNK_US = US_PER_HOUR


def zone_of(slots, x: Column, y: Column) -> Column:
    """The smallest area id whose outline contains the point, else 0."""
    flags = inside_columns(x, y, slots)
    expr = None
    for a in sorted(flags):
        expr = F.when(flags[a], F.lit(a)) if expr is None else expr.when(flags[a], F.lit(a))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("long")


def zone_moves(pings: DataFrame, areas: DataFrame, zones: list[int]) -> DataFrame:
    """Counts of moves ``(src, dst, n)`` between consecutive readings' zones."""
    slots = route_slots(areas, sorted(set(zones)))
    r = device_readings(pings, keep_id=True).select(
        "climac", "us", "_id", zone_of(slots, F.col("x"), F.col("y")).alias("zone"),
        floor_us(F.col("us"), CHUNK_US).alias("chunk"))
    order = ["us", "_id"]
    w = Window.partitionBy("climac", "chunk").orderBy(*order)
    inner = (r.withColumn("src", F.lag("zone").over(w)).where(F.col("src").isNotNull())
             .groupBy("src", F.col("zone").alias("dst")).agg(F.count("*").alias("n")))
    ends = r.groupBy("climac", "chunk").agg(
        F.min(F.struct(*order, "zone")).getField("zone").alias("first_zone"),
        F.max(F.struct(*order, "zone")).getField("zone").alias("last_zone"))
    wc = Window.partitionBy("climac").orderBy("chunk")
    across = (ends.withColumn("src", F.lag("last_zone").over(wc)).where(F.col("src").isNotNull())
              .groupBy("src", F.col("first_zone").alias("dst")).agg(F.count("*").alias("n")))
    return inner.unionByName(across).groupBy("src", "dst").agg(F.sum("n").alias("n"))


def stationary_shares(moves: DataFrame) -> DataFrame:
    """The distribution pi with pi = pi P for the row-normalised move counts.

    The count matrix has one row and column per zone (a handful), so it is
    solved on the driver.
    """
    rows = moves.collect()
    zones = sorted({r.src for r in rows} | {r.dst for r in rows})
    idx = {z: i for i, z in enumerate(zones)}
    m = np.zeros((len(zones), len(zones)))
    for r in rows:
        m[idx[r.src], idx[r.dst]] += r.n
    tot = m.sum(axis=1, keepdims=True)
    p = np.divide(m, tot, out=np.zeros_like(m), where=tot > 0)
    a = np.vstack([p.T - np.eye(len(zones)), np.ones(len(zones))])
    b = np.concatenate([np.zeros(len(zones)), [1.0]])
    pi = np.linalg.lstsq(a, b, rcond=None)[0]
    spark = moves.sparkSession
    return spark.createDataFrame([(int(z), float(pi[idx[z]])) for z in zones], "zone long, share double")


def area_steady_state(pings: DataFrame, areas: DataFrame, zones: list[int]) -> DataFrame:
    return stationary_shares(zone_moves(pings, areas, zones))


PART_US = 6 * US_PER_HOUR


def part_of_day(us: Column) -> Column:
    """0-3: night, morning, afternoon, evening (UTC)."""
    return F.floor(F.pmod(us, F.lit(24 * US_PER_HOUR)) / F.lit(PART_US)).cast("int")


def entry_steps(first_seen: DataFrame) -> DataFrame:
    """Each device's way through the areas: ``climac, us, areas, entered, following``.

    A step holds the areas first entered by one reading, such as a shop and the hall around it.  ``entered``
    has all areas up to the step, ``following`` those of the next one (NULL at the last).  ``first_seen`` has
    one row per device and area, so a device has at most one step per area.
    """
    w = Window.partitionBy("climac").orderBy("us")
    return (first_seen.groupBy("climac", F.col("first_us").alias("us"))
            .agg(F.array_sort(F.collect_list("area_id")).alias("areas"))
            .withColumn("entered", F.flatten(F.collect_list("areas").over(w.rowsBetween(Window.unboundedPreceding, 0))))
            .withColumn("following", F.lead("areas").over(w)))


def next_area_model(steps: DataFrame) -> DataFrame:
    """How likely each new area is after another: ``from_area, part, to_area, weight``.

    The weight is the number of moves in that part of the day plus the area's share of all moves at any time,
    which decides where a part of the day has no moves of its own.
    """
    moves = (steps.where("following is not null")
             .select(part_of_day(F.col("us")).alias("part"), F.explode("areas").alias("from_area"), "following")
             .select("part", "from_area", F.explode("following").alias("to_area"))
             .groupBy("from_area", "to_area", "part").agg(F.count("*").alias("n")))
    pairs = moves.groupBy("from_area", "to_area").agg(F.sum("n").alias("n"))
    shares = pairs.select("from_area", "to_area", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("part"),
                          (F.col("n") / F.sum("n").over(Window.partitionBy("from_area"))).alias("share"))
    return (shares.join(moves, ["from_area", "to_area", "part"], "left")
            .select("from_area", "part", "to_area", (F.col("share") + F.coalesce("n", F.lit(0))).alias("weight")))


def predict_next_area(steps: DataFrame, model: DataFrame) -> DataFrame:
    """For each step the likeliest area among those not entered yet: ``climac, us, next_area, probability``.

    Ties go to the smaller area id.  Both are NULL where nobody went on to an area that is new to the device.
    """
    ahead = (steps.select("climac", "us", "entered", part_of_day(F.col("us")).alias("part"),
                          F.explode("areas").alias("from_area"))
             .join(model, ["from_area", "part"])
             .where(~F.array_contains("entered", F.col("to_area")))
             .groupBy("climac", "us", "to_area").agg(F.sum("weight").alias("weight")))
    best = ahead.groupBy("climac", "us").agg(F.max(F.struct("weight", -F.col("to_area"))).alias("b"),
                                             F.sum("weight").alias("all"))
    best = best.select("climac", "us", (-F.col("b.col2")).alias("next_area"), (F.col("b.weight") / F.col("all")).alias("probability"))
    return steps.select("climac", "us").join(best, ["climac", "us"], "left")


def next_area_report(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per device: the area it entered last so far (the smallest id of its last step) and the predicted next one."""
    steps = entry_steps(first_seen_per_area(pings, areas))
    last = steps.where("following is null")
    return (last.select("climac", F.col("areas")[0].alias("last_area"))
            .join(predict_next_area(last, next_area_model(steps)).drop("us"), "climac"))


def _zone_moves_sql(zones: list[int]) -> str:
    from ..functions import sqltext as q
    ids = ", ".join(str(int(z)) for z in sorted(set(zones)))
    return q.compose(q.HITS, f"""
, z AS (
  SELECT p._id, p.CLIMAC, p.WINDOW_START,
         CAST(coalesce(min(h.area_id) FILTER (WHERE h.area_id IN ({ids})), 0) AS BIGINT) AS zone
  FROM pings_xy p LEFT JOIN ping_hits h ON h._id = p._id
  WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL
  GROUP BY 1, 2, 3
),
m AS (SELECT lag(zone) OVER (PARTITION BY CLIMAC ORDER BY WINDOW_START, _id) AS src, zone AS dst FROM z)
SELECT src, dst, count(*) AS n FROM m WHERE src IS NOT NULL GROUP BY 1, 2""")


# Reference SQL (DuckDB) for the zone moves over zones 1, 2, 3, 5, 6, 7, 8, 9, 11.
ZONE_MOVES_SQL = _zone_moves_sql([1, 2, 3, 5, 6, 7, 8, 9, 11])
