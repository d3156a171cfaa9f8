"""Routes: devices that first entered a sequence of areas in order.

A device matches a route when its first-seen time in every slot is present
and strictly increases from slot to slot (ties fail).  Only first-seen times
count, so later returns to an earlier area do not matter.  All measures come
from the same single per-device aggregate as the dwell report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import US_PER_SECOND
from .dwell import PERIOD_SECONDS, project_report, report_from_readings, slot_aggregates
from .geofence import Slot, geofence_join, route_slots
from .readings import device_readings


def ordered_condition(first_seen: list[Column]) -> Column:
    """All present and strictly increasing; true for zero or one column."""
    cond = F.lit(True)
    for a, b in zip(first_seen, first_seen[1:]):
        cond = cond & a.isNotNull() & b.isNotNull() & (a < b)
    return cond


def _agg_first(slots: list[Slot]) -> list[Column]:
    return [F.when(F.col(f"a{s.area_id}_n") > 0, F.col(f"a{s.area_id}_min")) for s in slots]


def route_report(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                 tz: str = "UTC", period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Devices whose first-seen times strictly increase along the route's slots,
    with each slot's first/last seen, minutes and label."""
    slots = route_slots(areas, route)
    report = report_from_readings(device_readings(pings, lo, hi, tz), slots, False, period_seconds)
    return report.where(ordered_condition([F.col(f"area{s.slot}_first_seen") for s in slots]))


def route_report_by_visit(pings: DataFrame, areas: DataFrame, route: list[int], gap_seconds: int = 1800,
                          period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Route matching inside each visit: one row per (device, visit) whose
    first-seen times in the route's slots strictly increase within that visit.

    The dwell aggregates are taken per part of a visit and then put together, so readings are read once.
    """
    from ..functions.timefns import us_to_ts
    from .activity import visit_part, with_visits
    slots = route_slots(areas, route)
    readings = device_readings(pings).withColumn("part", visit_part(F.col("us"), gap_seconds))
    parts = slot_aggregates(readings, slots, with_main=True, keys=("climac", "part"))
    whole = {"min": F.min, "max": F.max, "n": F.sum}
    agg = with_visits(parts, gap_seconds, "main_min", "main_max").groupBy("climac", "visit_us").agg(
        *[whole[c.rsplit("_", 1)[1]](c).alias(c) for c in parts.columns if c not in ("climac", "part")])
    report = project_report(agg, slots, False, period_seconds,
                            lead=[F.col("climac"), us_to_ts(F.col("main_min")).alias("visit_start")])
    return report.where(ordered_condition([F.col(f"area{s.slot}_first_seen") for s in slots]))


def route_filter(report: DataFrame, n_slots: int) -> DataFrame:
    """Rows of a dwell report whose first-seen times strictly increase across slots."""
    firsts = [f"area{i}_first_seen" for i in range(1, n_slots + 1)]
    return report.where(ordered_condition([F.col(c) for c in firsts])).select("climac", *firsts)


def route_funnel(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                 tz: str = "UTC") -> DataFrame:
    """Devices still matching after each successive slot is required (step, devices)."""
    slots = route_slots(areas, route)
    agg = slot_aggregates(device_readings(pings, lo, hi, tz), slots, with_main=False)
    firsts = _agg_first(slots)
    counts = [F.count_if(ordered_condition(firsts[:k])).alias(f"s{k}") for k in range(1, len(slots) + 1)]
    if not counts:
        return agg.sparkSession.createDataFrame([], "step int, devices long")
    row = agg.agg(*counts)
    steps = F.array(*[F.struct(F.lit(k).cast("int").alias("step"), F.col(f"s{k}").alias("devices"))
                      for k in range(1, len(slots) + 1)])
    return row.select(F.explode(steps).alias("r")).select("r.step", "r.devices")


def transit_times(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                  tz: str = "UTC") -> DataFrame:
    """Per matching device and consecutive slot pair: seconds between first entries."""
    slots = route_slots(areas, route)
    agg = slot_aggregates(device_readings(pings, lo, hi, tz), slots, with_main=False)
    firsts = _agg_first(slots)
    if len(slots) < 2:
        return agg.select("climac", F.lit(1).alias("from_slot"), F.lit(1).cast("long").alias("from_area"),
                          F.lit(1).cast("long").alias("to_area"),
                          F.lit(1).cast("long").alias("seconds")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(a.slot).cast("int").alias("from_slot"),
                               F.lit(a.area_id).cast("long").alias("from_area"),
                               F.lit(b.area_id).cast("long").alias("to_area"),
                               ((fb - fa) / F.lit(US_PER_SECOND)).cast("long").alias("seconds"))
                      for a, b, fa, fb in zip(slots, slots[1:], firsts, firsts[1:])])
    return (agg.where(ordered_condition(firsts))
            .select("climac", F.explode(pairs).alias("r")).select("climac", "r.*"))


def exact_quantiles(values: DataFrame, group: list[str], value: str, wanted: dict[str, float]) -> DataFrame:
    """Per group its number of rows, ``n``, and for each name in ``wanted`` the smallest value v with at
    least that share of the rows <= v.

    Exact and distributed: rows are first counted per (group, value), so a
    group only carries its distinct values into the ordered window.
    """
    counts = values.groupBy(*group, value).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy(*group)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_tot", F.sum("_c").over(wt))
    return cum.groupBy(*group).agg(F.max("_tot").alias("n"), *[
        F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_tot"), F.col(value))).alias(name) for name, q in wanted.items()])


def transit_time_stats(transits: DataFrame) -> DataFrame:
    """Per consecutive slot pair: devices, mean, median and 90th percentile of seconds."""
    keys = ["from_slot", "from_area", "to_area"]
    base = transits.groupBy(*keys).agg(F.count("*").alias("devices"),
                                       F.avg("seconds").alias("mean_seconds"))
    quantiles = exact_quantiles(transits, keys, "seconds", {"median_seconds": 0.5, "p90_seconds": 0.9})
    return base.join(quantiles, keys).select(
        *keys, "devices", "mean_seconds", "median_seconds", "p90_seconds")


def first_seen_per_area(pings: DataFrame, areas: DataFrame, lo=None, hi=None,
                        tz: str = "UTC") -> DataFrame:
    """Per device and area entered: the first reading inside (``first_us``)."""
    hits = geofence_join(device_readings(pings, lo, hi, tz, keep_id=True), areas, key=["_id"])
    return hits.groupBy("climac", "area_id").agg(F.min("us").alias("first_us"))


def od_matrix(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """For every ordered pair of areas, devices that first entered a strictly before b.

    Each device has at most one row per area, so the per-device pairing is
    bounded by the size of the area table, not by the readings.
    """
    fs = first_seen_per_area(pings, areas)
    a = fs.select("climac", F.col("area_id").alias("origin_id"), F.col("first_us").alias("ta"))
    b = fs.select("climac", F.col("area_id").alias("destination_id"), F.col("first_us").alias("tb"))
    return (a.join(b, "climac").where(F.col("ta") < F.col("tb"))
            .groupBy("origin_id", "destination_id").agg(F.count("*").alias("devices")))


def first_entry_sequence(pings: DataFrame, areas: DataFrame, area_set: list[int]) -> DataFrame:
    """Per device: the areas of the set in the order it first entered them."""
    ids = sorted({int(a) for a in area_set})
    fs = first_seen_per_area(pings, areas.where(F.col("id").isin(ids)))
    seq = fs.groupBy("climac").agg(
        F.array_sort(F.collect_list(F.struct("first_us", "area_id"))).alias("s"))
    return seq.select("climac", F.transform("s", lambda e: e.getField("area_id")).alias("sequence"))


def route_popularity(sequences: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most common first-entry sequences with their device counts."""
    counts = sequences.groupBy("sequence").agg(F.count("*").alias("devices"))
    best = counts.orderBy(F.col("devices").desc(), F.col("sequence").asc()).limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.col("devices").desc(), F.col("sequence").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "sequence", "devices")


def _route_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    cols, joins = q.wide_select(len(route), False)
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()],
                     f"SELECT {cols} FROM devices d\n{joins}\nWHERE {q.ordered(len(route))}")


def _first_seen_sql(body: str, area_filter: str = "") -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS + [f"""
first_seen AS (
  SELECT p.CLIMAC AS climac, h.area_id, min(p.WINDOW_START) AS t
  FROM ping_hits h JOIN pings_xy p ON p._id = h._id
  WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL {area_filter}
  GROUP BY 1, 2
)"""], body)


# Reference SQL (DuckDB) for the route reports, default route 2, 3, 5, 8.
ROUTE_REPORT_SQL = _route_sql([2, 3, 5, 8])


def _funnel_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    parts = []
    for k in range(1, len(route) + 1):
        _, joins = q.wide_select(k, False)
        parts.append(f"SELECT CAST({k} AS INTEGER) AS step, count(*) AS devices FROM devices d\n{joins}\n"
                     f"WHERE {q.ordered(k)}")
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()], "\nUNION ALL\n".join(parts))


def _transit_sql(route: list[int], stats: bool = False) -> str:
    from ..functions import sqltext as q
    n = len(route)
    _, joins = q.wide_select(n, False)
    firsts = ", ".join(f"s{i}.lo AS l{i}" for i in range(1, n + 1))
    pairs = "\nUNION ALL\n".join(
        f"SELECT climac, CAST({i} AS INTEGER) AS from_slot, CAST({route[i - 1]} AS BIGINT) AS from_area, "
        f"CAST({route[i]} AS BIGINT) AS to_area, CAST(l{i + 1} - l{i} AS BIGINT) AS seconds FROM matched"
        for i in range(1, n))
    body = (f", matched AS (SELECT d.climac, {firsts} FROM devices d\n{joins}\n"
            f"WHERE {q.ordered(n)})\n")
    if not stats:
        return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()], body + pairs)
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()], body + f""", tt AS ({pairs}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY from_slot ORDER BY seconds) AS rn,
         count(*) OVER (PARTITION BY from_slot) AS cnt FROM tt
)
SELECT from_slot, from_area, to_area, count(*) AS devices, avg(seconds) AS mean_seconds,
       min(seconds) FILTER (WHERE rn >= 0.5 * cnt) AS median_seconds,
       min(seconds) FILTER (WHERE rn >= 0.9 * cnt) AS p90_seconds
FROM ranked GROUP BY 1, 2, 3""")


ROUTE_FUNNEL_SQL = _funnel_sql([2, 3, 5, 8])
TRANSIT_TIMES_SQL = _transit_sql([2, 3, 5, 8])
TRANSIT_TIME_STATS_SQL = _transit_sql([2, 3, 5, 8], stats=True)
OD_MATRIX_SQL = _first_seen_sql("""
SELECT a.area_id AS origin_id, b.area_id AS destination_id, count(*) AS devices
FROM first_seen a JOIN first_seen b ON a.climac = b.climac AND a.t < b.t
GROUP BY 1, 2""")
FIRST_ENTRY_SEQUENCE_SQL = _first_seen_sql("""
SELECT climac, list(area_id ORDER BY t, area_id) AS sequence FROM first_seen GROUP BY 1""",
                                           "AND h.area_id IN (1, 2, 3, 5, 6, 8, 9, 11)")
ROUTE_POPULARITY_SQL = _first_seen_sql("""
, seqs AS (SELECT climac, list(area_id ORDER BY t, area_id) AS sequence FROM first_seen GROUP BY 1),
counts AS (SELECT sequence, count(*) AS devices FROM seqs GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY devices DESC, sequence) AS INTEGER) AS rank, sequence, devices
FROM counts ORDER BY devices DESC, sequence LIMIT 20""", "AND h.area_id IN (1, 2, 3, 5, 6, 8, 9, 11)")


def _route_filter_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    n = len(route)
    _, joins = q.wide_select(n, False)
    firsts = ", ".join(f"make_timestamp(s{i}.lo * 1000000) AS area{i}_first_seen" for i in range(1, n + 1))
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()],
                     f"SELECT d.climac, {firsts} FROM devices d\n{joins}\nWHERE {q.ordered(n)}")


def _case_stamp_sql(route: list[int], case_id: int | str) -> str:
    """Route rows with a case id; ``case_id`` is a number or a SQL expression."""
    from ..functions import sqltext as q
    cols, joins = q.wide_select(len(route), False)
    cid = f"CAST({int(case_id)} AS BIGINT)" if isinstance(case_id, int) else f"({case_id})"
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()],
                     f"SELECT {cols}, {cid} AS case_id FROM devices d\n{joins}\n"
                     f"WHERE {q.ordered(len(route))}")


ROUTE_FILTER_SQL = _route_filter_sql([2, 3, 5, 8])
CASE_STAMP_SQL = _case_stamp_sql([2, 3, 5, 8], 42)


def _route_by_visit_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    n = len(route)
    cols, _ = q.wide_select(n, False)
    cols = cols.replace("d.climac", "d.climac, make_timestamp(d.lo * 1000000) AS visit_start", 1)
    joins = "\n".join(f"LEFT JOIN dv s{i} ON s{i}.climac = d.climac AND s{i}.visit = d.visit AND s{i}.slot = {i}"
                      for i in range(1, n + 1))
    return q.compose(q.HITS + [q.slot_cte(route)], f"""
, r AS (SELECT DISTINCT CLIMAC AS climac, WINDOW_START AS t FROM pings
        WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY climac ORDER BY t) IS NULL
                      OR t - lag(t) OVER (PARTITION BY climac ORDER BY t) > 1800 THEN 1 ELSE 0 END AS new FROM r),
v AS (SELECT climac, t, sum(new) OVER (PARTITION BY climac ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit FROM g),
d AS (SELECT climac, visit, min(t) AS lo FROM v GROUP BY 1, 2),
dv AS (
  SELECT p.CLIMAC AS climac, v.visit, s.slot, min(p.WINDOW_START) AS lo, max(p.WINDOW_START) AS hi, count(*) AS n
  FROM ping_hits h JOIN pings_xy p ON p._id = h._id JOIN route_slots s ON s.area_id = h.area_id
  JOIN v ON v.climac = p.CLIMAC AND v.t = p.WINDOW_START
  WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT {cols} FROM d d
{joins}
WHERE {q.ordered(n)}""")


# Reference SQL (DuckDB) for route matching per visit, default route 2, 3, 5, 8.
ROUTE_REPORT_BY_VISIT_SQL = _route_by_visit_sql([2, 3, 5, 8])
