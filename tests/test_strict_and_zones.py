"""Strict options and session-zone independence of hour truncation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dwellscope.functions.positions import position_xy
from dwellscope.operators.distributions import first_seen_hours, hourly_arrivals
from dwellscope.operators.dwell import dwell_report
from dwellscope.operators.geofence import resolve_route
from dwellscope.schemas import results_schema
from helpers import areas_df, pings_df, square


def test_strict_positions_raise(spark):
    df = spark.createDataFrame([("{'X': '1', 'Y': '2'}",), ("junk",)], "POSITION string")
    x, _ = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType, strict=True)
    with pytest.raises(Exception, match="unreadable POSITION"):
        df.select(x).collect()


def test_strict_route_rejects_unknown_ids(spark):
    areas = areas_df(spark, {1: square(0, 0, 1, 1)})
    with pytest.raises(ValueError):
        resolve_route(areas, [1, 999], strict=True)
    with pytest.raises(ValueError):
        dwell_report(pings_df(spark, [("a", 0, 0.5, 0.5)]), areas, [1, 999], strict=True)


def test_hours_do_not_move_with_the_session_zone(spark):
    row = ["dev", datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 45), 1, "1-9"] + [None] * 12 + [7]
    results = spark.createDataFrame([tuple(row)], results_schema(4))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        hours = first_seen_hours(results).collect()[0]
        counts = hourly_arrivals(results, datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 45)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hours.area1_first_seen == datetime(2024, 3, 10, 2, 0)
    assert [(r.column, r.hour, r.n) for r in counts] == [("area1_first_seen", datetime(2024, 3, 10, 2, 0), 1)]
