"""Read-only reports over a folder of tables, with their standard parameters.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is written.  The route used by default is the
four-area route 2 -> 3 -> 5 -> 8.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity, approx, cases, distributions, dwell, forecast, geofence, movement
from ..operators import (companions, discovery, handover, nearest, overlap, presence, quality, readings, routes,
                         windows)
from ..sources import tables
from .folder import TableFolder

DEFAULT_ROUTE = [2, 3, 5, 8]
ZONE_SET = [1, 2, 3, 5, 6, 7, 8, 9, 11]
ENTRY_SET = [1, 2, 3, 5, 6, 8, 9, 11]


def _f(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


# Readings and positions

def ping_scan(spark: SparkSession, folder: str, lo=None, hi=None) -> DataFrame:
    return tables.ping_scan(_f(spark, folder).pings(), lo, hi)


def time_range(spark: SparkSession, folder: str, lo=1773014400, hi=1773100800) -> DataFrame:
    return tables.time_range(_f(spark, folder).pings(), lo, hi)


def decode_positions(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return readings.decode_positions(t.pings(), t.ping_docs())


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return readings.epoch_to_timestamp(t.pings(), t.ping_docs())


def unify_ping_sources(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return readings.unify_ping_sources(t.pings(), t.ping_docs()).drop("us")


def ping_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ping_dedup(_f(spark, folder).pings())


def ping_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return quality.ping_quality_report(t.pings(), t.ping_docs())


def position_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return presence.position_heatmap(_f(spark, folder).pings())


def report_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return presence.report_completeness(_f(spark, folder).pings())


def pseudonymous_readings(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    t = _f(spark, folder)
    return presence.pseudonymous_readings(t.pings(), t.ping_docs(), secret)


# Areas

def area_lookup(spark: SparkSession, folder: str, ids=(2, 3, 5, 8, 999)) -> DataFrame:
    return tables.area_lookup(_f(spark, folder).areas(), list(ids))


def decode_areas(spark: SparkSession, folder: str) -> DataFrame:
    return geofence.decoded_areas(_f(spark, folder).areas()).withColumnRenamed("area_id", "id")


def area_validation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.area_validation(_f(spark, folder).areas())


def resolve_route(spark: SparkSession, folder: str, route=(13, 999, 3, 5, 3)) -> DataFrame:
    return geofence.resolve_route(_f(spark, folder).areas(), list(route))


# Geofence

def geofence_tag(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return geofence.geofence_tag(t.pings(), t.areas(), list(route))


def geofence_filter(spark: SparkSession, folder: str, area_id: int = 6) -> DataFrame:
    t = _f(spark, folder)
    return geofence.geofence_filter(t.pings(), t.areas(), area_id)


def geofence_join(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    r = readings.with_xy(t.pings()).select("_id", "x", "y")
    return geofence.geofence_join(r, t.areas(), key=["_id"]).select("_id", "area_id")


# Dwell

def dwell_report(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, lo=None, hi=None) -> DataFrame:
    t = _f(spark, folder)
    return dwell.dwell_report(t.pings(), t.areas(), list(route), lo, hi)


def assemble_wide(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return dwell.assemble_wide(t.pings(), t.areas(), list(route))


def dwell_report_all_sources(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return dwell.dwell_report_all_sources(t.pings(), t.ping_docs(), t.areas(), list(route))


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    return dwell.distinct_devices(_f(spark, folder).pings())


def overall_seen(spark: SparkSession, folder: str) -> DataFrame:
    return dwell.overall_seen(_f(spark, folder).pings())


def overall_span(spark: SparkSession, folder: str) -> DataFrame:
    return dwell.overall_span(_f(spark, folder).pings())


def area_seen(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return dwell.area_seen(t.pings(), t.areas(), list(route))


def area_dwell(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return dwell.area_dwell(t.pings(), t.areas(), list(route))


def device_area_dwell(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return dwell.device_area_dwell(t.pings(), t.areas())


def ping_counts(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, lo=None, hi=None) -> DataFrame:
    t = _f(spark, folder)
    return activity.ping_counts(t.pings(), t.areas(), list(route), lo, hi)


def category_distribution(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, slot: int = 1) -> DataFrame:
    return distributions.category_distribution(dwell_report(spark, folder, route), slot)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    from .storage import conform_columns as conform
    report = dwell_report(spark, folder, [2])
    shouted = report.toDF(*[c.upper() for c in report.columns])
    return conform(shouted)


# Routes

def route_report(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, lo=None, hi=None) -> DataFrame:
    t = _f(spark, folder)
    return routes.route_report(t.pings(), t.areas(), list(route), lo, hi)


def route_report_by_visit(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, gap_seconds: int = 1800) -> DataFrame:
    t = _f(spark, folder)
    return routes.route_report_by_visit(t.pings(), t.areas(), list(route), gap_seconds)


def route_filter(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    report = dwell_report(spark, folder, route)
    return routes.route_filter(report, len(distributions.slot_numbers(report)))


def route_funnel(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return routes.route_funnel(t.pings(), t.areas(), list(route))


def case_stamp(spark: SparkSession, folder: str, route=DEFAULT_ROUTE, case_id: int = 42) -> DataFrame:
    from .storage import case_stamp as stamp
    return stamp(route_report(spark, folder, route), case_id)


def transit_times(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    t = _f(spark, folder)
    return routes.transit_times(t.pings(), t.areas(), list(route))


def transit_time_stats(spark: SparkSession, folder: str, route=DEFAULT_ROUTE) -> DataFrame:
    return routes.transit_time_stats(transit_times(spark, folder, route))


def od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return routes.od_matrix(t.pings(), t.areas())


def first_entry_sequence(spark: SparkSession, folder: str, area_set=ENTRY_SET) -> DataFrame:
    t = _f(spark, folder)
    return routes.first_entry_sequence(t.pings(), t.areas(), list(area_set))


def route_popularity(spark: SparkSession, folder: str, area_set=ENTRY_SET, top: int = 20) -> DataFrame:
    return routes.route_popularity(first_entry_sequence(spark, folder, area_set), top)


# Activity

def daily_devices(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_devices(_f(spark, folder).pings())


def device_visits(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    return activity.device_visits(_f(spark, folder).pings(), gap_seconds)


def visit_area_dwell(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    t = _f(spark, folder)
    return activity.visit_area_dwell(t.pings(), t.areas(), gap_seconds)


def top_devices(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return activity.top_devices(_f(spark, folder).pings(), top)


def area_hourly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return activity.area_hourly_occupancy(t.pings(), t.areas())


def area_arrivals_by_hour(spark: SparkSession, folder: str, lo=None, hi=None) -> DataFrame:
    t = _f(spark, folder)
    return activity.area_arrivals_by_hour(t.pings(), t.areas(), lo, hi)


def unzoned_pings(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return activity.unzoned_pings(t.pings(), t.areas())


# Approximate

def approx_area_devices(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return approx.approx_area_devices(t.pings(), t.areas())


def approx_hourly_devices(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_hourly_devices(_f(spark, folder).pings())


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_dwell_quantiles(device_area_dwell(spark, folder))


# Stored results and cases

def results_scan(spark: SparkSession, folder: str, case_id: int | None = None) -> DataFrame:
    return tables.results_scan(_f(spark, folder).results(), case_id)


def value_distribution(spark: SparkSession, folder: str, column: str = "area1_total") -> DataFrame:
    return distributions.value_distribution(_f(spark, folder).results(), column)


def multi_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.multi_distribution(_f(spark, folder).results())


def dwell_category(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.dwell_category(_f(spark, folder).results())


def origin_window(spark: SparkSession, folder: str, lo=datetime(2026, 3, 5), hi=datetime(2026, 3, 9),
                  case_id: int | None = None) -> DataFrame:
    return distributions.origin_window(_f(spark, folder).results(), lo, hi, case_id)


def first_seen_hours(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.first_seen_hours(_f(spark, folder).results())


def hourly_arrivals(spark: SparkSession, folder: str, lo=datetime(2026, 3, 2), hi=datetime(2026, 3, 16),
                    case_id: int | None = None) -> DataFrame:
    return distributions.hourly_arrivals(_f(spark, folder).results(), lo, hi, case_id)


def case_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return cases.case_summary(t.cases(), t.results())


def orphan_cases(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return cases.orphan_cases(t.cases(), t.results())


def results_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return cases.results_dedup(_f(spark, folder).results())


def request_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return quality.request_validation(t.requests(), t.areas())


# Movement and modelling

def area_steady_state(spark: SparkSession, folder: str, zones=ZONE_SET) -> DataFrame:
    t = _f(spark, folder)
    return movement.area_steady_state(t.pings(), t.areas(), list(zones))


def zone_moves(spark: SparkSession, folder: str, zones=ZONE_SET) -> DataFrame:
    t = _f(spark, folder)
    return movement.zone_moves(t.pings(), t.areas(), list(zones))


def next_area_model(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return movement.next_area_report(t.pings(), t.areas())


def transit_time_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return discovery.transit_time_table(t.pings(), t.areas())


def route_discovery(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    t = _f(spark, folder)
    return discovery.route_discovery(t.pings(), t.areas(), share)


def device_segments(spark: SparkSession, folder: str, zones=ZONE_SET) -> DataFrame:
    t = _f(spark, folder)
    return discovery.device_segments(t.pings(), t.areas(), list(zones))


def area_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.area_overlap(_f(spark, folder).areas())


def arrival_forecast(spark: SparkSession, folder: str, cut=datetime(2026, 3, 14), horizon_hours: int = 48) -> DataFrame:
    t = _f(spark, folder)
    arrivals = forecast.hourly_first_arrivals(routes.first_seen_per_area(t.pings(), t.areas()))
    return forecast.arrival_forecast(arrivals, cut, horizon_hours)


def co_travel_groups(spark: SparkSession, folder: str, shared: int = 10) -> DataFrame:
    t = _f(spark, folder)
    return companions.co_travel_groups(t.pings(), t.areas(), ZONE_SET, shared)


def collector_handover(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return handover.collector_handover(t.pings(), t.ping_docs())


def nearest_area(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return nearest.nearest_area(t.pings(), t.areas())


def case_window_traffic(spark: SparkSession, folder: str) -> DataFrame:
    t = _f(spark, folder)
    return windows.case_window_traffic(t.cases(), t.results(), t.pings())
