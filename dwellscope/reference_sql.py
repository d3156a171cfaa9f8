"""DuckDB SQL that states independently what some queries return.

Each statement runs over the stored tables registered as views under their
own names (pings, ping_docs, area, odcase, wifi_main, route_requests), with
the queries' standard parameters.  The statements live beside the code they
check; this module only gathers them by query name.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    from .operators import (activity, cases, discovery, distributions, dwell, geofence, movement, presence, quality,
                            readings, routes, windows)
    from .sources import tables
    from .streaming import ingest, reports as streams
    return {
        "case_window_traffic": windows.CASE_WINDOW_TRAFFIC_SQL,
        "position_heatmap": presence.POSITION_HEATMAP_SQL,
        "report_completeness": presence.REPORT_COMPLETENESS_SQL,
        "transit_time_table": discovery.TRANSIT_TIME_TABLE_SQL,
        "route_discovery": discovery.ROUTE_DISCOVERY_SQL,
        "zone_moves": movement.ZONE_MOVES_SQL,
        "visit_area_dwell": activity.VISIT_AREA_DWELL_SQL,
        "route_report_by_visit": routes.ROUTE_REPORT_BY_VISIT_SQL,
        "route_filter": routes.ROUTE_FILTER_SQL,
        "case_stamp": routes.CASE_STAMP_SQL,
        "conform_columns": dwell.CONFORM_COLUMNS_SQL,
        "ping_ingest": ingest.PING_INGEST_SQL,
        "ping_ingest_stream": ingest.PING_INGEST_SQL,
        "stream_dwell_report": dwell.DWELL_REPORT_SQL,
        "stream_route_matches": routes.ROUTE_REPORT_SQL,
        "stream_hourly_arrivals": activity.AREA_ARRIVALS_BY_HOUR_SQL,
        "stream_area_occupancy": streams.STREAM_AREA_OCCUPANCY_SQL,
        "geofence_join": geofence.GEOFENCE_JOIN_SQL,
        "geofence_filter": geofence.GEOFENCE_FILTER_SQL,
        "geofence_tag": geofence.GEOFENCE_TAG_SQL,
        "dwell_report": dwell.DWELL_REPORT_SQL,
        "assemble_wide": dwell.ASSEMBLE_WIDE_SQL,
        "area_seen": dwell.AREA_SEEN_SQL,
        "area_dwell": dwell.AREA_DWELL_SQL,
        "distinct_devices": dwell.DISTINCT_DEVICES_SQL,
        "overall_seen": dwell.OVERALL_SEEN_SQL,
        "overall_span": dwell.OVERALL_SPAN_SQL,
        "device_area_dwell": dwell.DEVICE_AREA_DWELL_SQL,
        "category_distribution": dwell.CATEGORY_DISTRIBUTION_SQL,
        "route_report": routes.ROUTE_REPORT_SQL,
        "route_funnel": routes.ROUTE_FUNNEL_SQL,
        "transit_times": routes.TRANSIT_TIMES_SQL,
        "transit_time_stats": routes.TRANSIT_TIME_STATS_SQL,
        "od_matrix": routes.OD_MATRIX_SQL,
        "first_entry_sequence": routes.FIRST_ENTRY_SEQUENCE_SQL,
        "route_popularity": routes.ROUTE_POPULARITY_SQL,
        "ping_counts": activity.PING_COUNTS_SQL,
        "daily_devices": activity.DAILY_DEVICES_SQL,
        "device_visits": activity.DEVICE_VISITS_SQL,
        "top_devices": activity.TOP_DEVICES_SQL,
        "area_hourly_occupancy": activity.AREA_HOURLY_OCCUPANCY_SQL,
        "area_arrivals_by_hour": activity.AREA_ARRIVALS_BY_HOUR_SQL,
        "unzoned_pings": activity.UNZONED_PINGS_SQL,
        "value_distribution": distributions.VALUE_DISTRIBUTION_SQL,
        "multi_distribution": distributions.MULTI_DISTRIBUTION_SQL,
        "dwell_category": distributions.DWELL_CATEGORY_SQL,
        "origin_window": distributions.ORIGIN_WINDOW_SQL,
        "first_seen_hours": distributions.FIRST_SEEN_HOURS_SQL,
        "hourly_arrivals": distributions.HOURLY_ARRIVALS_SQL,
        "ping_dedup": quality.PING_DEDUP_SQL,
        "ping_quality_report": quality.PING_QUALITY_REPORT_SQL,
        "area_validation": quality.AREA_VALIDATION_SQL,
        "case_summary": cases.CASE_SUMMARY_SQL,
        "orphan_cases": cases.ORPHAN_CASES_SQL,
        "results_dedup": cases.RESULTS_DEDUP_SQL,
        "decode_positions": readings.DECODE_POSITIONS_SQL,
        "unify_ping_sources": readings.UNIFY_PING_SOURCES_SQL,
        "epoch_to_timestamp": readings.EPOCH_TO_TIMESTAMP_SQL,
        "ping_scan": tables.PING_SCAN_SQL,
        "time_range": tables.TIME_RANGE_SQL,
        "area_lookup": tables.AREA_LOOKUP_SQL,
        "results_scan": tables.RESULTS_SCAN_SQL,
    }
