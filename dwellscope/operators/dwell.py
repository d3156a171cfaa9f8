"""Dwell: when each device was first and last seen, overall and per area.

The whole report is one pass over the readings: a projection decodes the
position and evaluates one containment flag per route area, then a single
``groupBy(climac)`` computes every measure with conditional aggregates.
Partial aggregation runs before the shuffle, so each map task ships at most
one row per device - a device that holds a third of all readings (the
collector's placeholder address) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.labels import dwell_label, dwell_minutes
from ..functions.timefns import minutes_half_even, us_to_ts, US_PER_SECOND
from .geofence import Slot, geofence_join, inside_columns, route_slots
from .readings import device_readings, unified_device_readings

PERIOD_SECONDS = 30


def slot_aggregates(readings: DataFrame, slots: list[Slot], with_main: bool = True,
                    keys: tuple[str, ...] = ("climac",)) -> DataFrame:
    """Per device (or per ``keys``): ``main_min, main_max`` and
    ``a{id}_min, a{id}_max, a{id}_n`` per area.

    ``readings`` has the keys, ``us``, ``x`` and ``y``.  Repeated areas share one flag.
    """
    keys = list(keys)
    flags = inside_columns(F.col("x"), F.col("y"), slots)
    tagged = readings.select(*keys, "us", *[f.alias(f"in_{a}") for a, f in flags.items()])
    aggs: list[Column] = []
    if with_main:
        aggs += [F.min("us").alias("main_min"), F.max("us").alias("main_max")]
    for a in flags:
        flag = F.col(f"in_{a}")
        aggs += [F.min(F.when(flag, F.col("us"))).alias(f"a{a}_min"),
                 F.max(F.when(flag, F.col("us"))).alias(f"a{a}_max"),
                 F.count_if(flag).alias(f"a{a}_n")]
    if not aggs:
        return tagged.select(*keys).distinct()
    return tagged.groupBy(*keys).agg(*aggs)


def slot_block(slot: int, area_id: int, period_seconds: int = PERIOD_SECONDS) -> list[Column]:
    """The four report columns of one slot, NULL when the device was never inside."""
    n = F.col(f"a{area_id}_n")
    seen = n > 0
    total = F.when(seen, dwell_minutes(n, period_seconds))
    return [
        us_to_ts(F.when(seen, F.col(f"a{area_id}_min"))).alias(f"area{slot}_first_seen"),
        us_to_ts(F.when(seen, F.col(f"a{area_id}_max"))).alias(f"area{slot}_last_seen"),
        total.alias(f"area{slot}_total"),
        dwell_label(total).alias(f"area{slot}_category"),
    ]


def main_block() -> list[Column]:
    """Overall first and last seen and the elapsed minutes between them."""
    span_s = (F.col("main_max") - F.col("main_min")) / F.lit(float(US_PER_SECOND))
    return [us_to_ts(F.col("main_min")).alias("main_first_seen"),
            us_to_ts(F.col("main_max")).alias("main_last_seen"),
            minutes_half_even(span_s).alias("main_total")]


def report_from_readings(readings: DataFrame, slots: list[Slot], with_main: bool = True,
                         period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The wide report (one row per device) from internal readings."""
    return project_report(slot_aggregates(readings, slots, with_main), slots, with_main, period_seconds)


def project_report(agg: DataFrame, slots: list[Slot], with_main: bool = True,
                   period_seconds: int = PERIOD_SECONDS, lead: list[Column] | None = None) -> DataFrame:
    """The report columns from per-device aggregates (see ``slot_aggregates``)."""
    cols: list[Column] = lead or [F.col("climac")]
    if with_main:
        cols += main_block()
    for s in slots:
        cols += slot_block(s.slot, s.area_id, period_seconds)
    return agg.select(*cols)


def dwell_report(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                 tz: str = "UTC", period_seconds: int = PERIOD_SECONDS,
                 strict: bool = False) -> DataFrame:
    """Per device: overall first/last seen and span, and per route slot the
    first/last seen inside, minutes (readings x period) and dwell label.

    ``lo``/``hi`` are inclusive bounds (epoch seconds or date-times in ``tz``)
    applied only when both are given.
    """
    slots = route_slots(areas, route, strict)
    readings = device_readings(pings, lo, hi, tz, strict=False)
    return report_from_readings(readings, slots, True, period_seconds)


def assemble_wide(pings: DataFrame, areas: DataFrame, route: list[int], lo=None, hi=None,
                  tz: str = "UTC", period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The slot columns of the dwell report for every device, without ``main_*``."""
    slots = route_slots(areas, route)
    readings = device_readings(pings, lo, hi, tz)
    return report_from_readings(readings, slots, False, period_seconds)


def dwell_report_all_sources(pings: DataFrame, docs: DataFrame, areas: DataFrame,
                             route: list[int], period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """The dwell report over both collectors, device spellings unified."""
    slots = route_slots(areas, route)
    return report_from_readings(unified_device_readings(pings, docs), slots, True, period_seconds)


def distinct_devices(pings: DataFrame) -> DataFrame:
    """Every device with readings (CLIMAC exactly as stored)."""
    return device_readings(pings).select("climac").distinct()


def overall_seen(pings: DataFrame) -> DataFrame:
    """Earliest and latest reading per device, whatever the position."""
    r = pings.where(F.col("CLIMAC").isNotNull() & F.col("WINDOW_START").isNotNull())
    agg = r.groupBy(F.col("CLIMAC").alias("climac")).agg(
        F.min("WINDOW_START").alias("lo"), F.max("WINDOW_START").alias("hi"))
    return agg.select("climac", us_to_ts(F.col("lo") * F.lit(US_PER_SECOND)).alias("first_seen"),
                      us_to_ts(F.col("hi") * F.lit(US_PER_SECOND)).alias("last_seen"))


def overall_span(pings: DataFrame) -> DataFrame:
    """Minutes between each device's first and last reading, half to even."""
    r = pings.where(F.col("CLIMAC").isNotNull() & F.col("WINDOW_START").isNotNull())
    agg = r.groupBy(F.col("CLIMAC").alias("climac")).agg(
        (F.max("WINDOW_START") - F.min("WINDOW_START")).alias("span"))
    return agg.select("climac", minutes_half_even(F.col("span")).alias("main_total"))


def _long_form(report: DataFrame, slots: list[Slot], cols: dict[str, str]) -> DataFrame:
    """Unpivot per-slot columns of a wide report to rows, dropping never-seen slots."""
    if not slots:
        return report.select("climac", F.lit(None).cast("int").alias("slot"),
                             *[F.lit(None).alias(k) for k in cols]).where(F.lit(False))
    structs = [F.struct(F.lit(s.slot).cast("int").alias("slot"),
                        *[F.col(tmpl.format(i=s.slot, a=s.area_id)).alias(k) for k, tmpl in cols.items()])
               for s in slots]
    return (report.select("climac", F.explode(F.array(*structs)).alias("r"))
            .select("climac", "r.*"))


def area_seen(pings: DataFrame, areas: DataFrame, route: list[int]) -> DataFrame:
    """Per device and slot with a reading inside: first and last seen (long form)."""
    slots = route_slots(areas, route)
    agg = slot_aggregates(device_readings(pings), slots, with_main=False)
    lf = _long_form(agg, slots, {"lo": "a{a}_min", "hi": "a{a}_max", "n": "a{a}_n"})
    return lf.where(F.col("n") > 0).select(
        "climac", "slot", us_to_ts(F.col("lo")).alias("first_seen"), us_to_ts(F.col("hi")).alias("last_seen"))


def area_dwell(pings: DataFrame, areas: DataFrame, route: list[int],
               period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """Per device and slot with n >= 1 readings inside: readings and minutes."""
    slots = route_slots(areas, route)
    agg = slot_aggregates(device_readings(pings), slots, with_main=False)
    lf = _long_form(agg, slots, {"n": "a{a}_n"})
    return lf.where(F.col("n") > 0).select(
        "climac", "slot", F.col("n").alias("readings"),
        dwell_minutes(F.col("n"), period_seconds).alias("total"))


def device_area_dwell(pings: DataFrame, areas: DataFrame,
                      period_seconds: int = PERIOD_SECONDS) -> DataFrame:
    """For every device and every area it entered: first/last seen, readings,
    minutes and label - all areas at once, nested and overlapping ones each counted."""
    hits = geofence_join(device_readings(pings, keep_id=True), areas, key=["_id"])
    agg = hits.groupBy("climac", "area_id").agg(
        F.min("us").alias("lo"), F.max("us").alias("hi"), F.count("*").alias("readings"))
    total = dwell_minutes(F.col("readings"), period_seconds)
    return agg.select("climac", "area_id", us_to_ts(F.col("lo")).alias("first_seen"),
                      us_to_ts(F.col("hi")).alias("last_seen"), "readings",
                      total.alias("total"), dwell_label(total).alias("category"))


def _dwell_sql(route: list[int], with_main: bool) -> str:
    from ..functions import sqltext as q
    cols, joins = q.wide_select(len(route), with_main)
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()],
                     f"SELECT {cols} FROM devices d\n{joins}")


def _long_sql(route: list[int], select: str) -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()], select)


# Reference SQL (DuckDB) for the reports of this module, default route 2, 3, 5, 8.
DWELL_REPORT_SQL = _dwell_sql([2, 3, 5, 8], True)
ASSEMBLE_WIDE_SQL = _dwell_sql([2, 3, 5, 8], False)
AREA_SEEN_SQL = _long_sql([2, 3, 5, 8], """
SELECT climac, slot, make_timestamp(lo * 1000000) AS first_seen, make_timestamp(hi * 1000000) AS last_seen
FROM dev_slot""")
AREA_DWELL_SQL = _long_sql([2, 3, 5, 8], """
SELECT climac, slot, n AS readings, CAST(round_even(n * 30 / 60.0, 0) AS BIGINT) AS total FROM dev_slot""")
DISTINCT_DEVICES_SQL = """
SELECT DISTINCT CLIMAC AS climac FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL"""
OVERALL_SEEN_SQL = """
SELECT CLIMAC AS climac, make_timestamp(min(WINDOW_START) * 1000000) AS first_seen,
       make_timestamp(max(WINDOW_START) * 1000000) AS last_seen
FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL GROUP BY 1"""
OVERALL_SPAN_SQL = """
SELECT CLIMAC AS climac, CAST(round_even((max(WINDOW_START) - min(WINDOW_START)) / 60.0, 0) AS BIGINT) AS main_total
FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL GROUP BY 1"""


def _device_area_sql() -> str:
    from ..functions import sqltext as q
    tot = "CAST(round_even(count(*) * 30 / 60.0, 0) AS BIGINT)"
    return q.compose(q.HITS, f"""
SELECT p.CLIMAC AS climac, h.area_id, make_timestamp(min(p.WINDOW_START) * 1000000) AS first_seen,
       make_timestamp(max(p.WINDOW_START) * 1000000) AS last_seen, count(*) AS readings,
       {tot} AS total, {q.label(tot)} AS category
FROM ping_hits h JOIN pings_xy p ON p._id = h._id
WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL
GROUP BY 1, 2""")


DEVICE_AREA_DWELL_SQL = _device_area_sql()


def _category_sql(route: list[int]) -> str:
    from ..functions import sqltext as q
    cols, joins = q.wide_select(len(route), True)
    labels = ", ".join(f"('{lab}', {i + 1})" for i, lab in enumerate(
        ["Just Seen", "1-9", "10-19", "20-29", "30-39", "40-49", "50+"]))
    return q.compose(q.HITS + [q.slot_cte(route), q.device_slot_cte()], f"""
, rep AS (SELECT {cols} FROM devices d
{joins}),
labels AS (SELECT * FROM (VALUES {labels}) t(label, label_order))
SELECT l.label, CAST(l.label_order AS INTEGER) AS label_order, count(r.climac) AS n
FROM labels l LEFT JOIN rep r ON r.area1_category = l.label GROUP BY 1, 2""")


CATEGORY_DISTRIBUTION_SQL = _category_sql([2, 3, 5, 8])

# The dwell report for route [2] with lower-case names and name-typed columns.
CONFORM_COLUMNS_SQL = _dwell_sql([2], True)
