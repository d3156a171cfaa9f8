"""Approximate reports stay within their stated error; request checks match a brute-force pass."""

import re

import pandas as pd
from pyspark.sql import functions as F

from dwellscope.operators.readings import device_readings
from dwellscope.plans import reports
from dwellscope.plans.folder import TableFolder


def test_area_devices_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r.area_id: r.devices for r in reports.approx_area_devices(spark, folder).collect()}
    exact = {r.area_id: r["count"] for r in reports.device_area_dwell(spark, folder).groupBy("area_id").count().collect()}
    assert set(est) == set(exact)
    assert all(abs(est[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_hourly_devices_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    est = {r.hour: r.devices for r in reports.approx_hourly_devices(spark, folder).collect()}
    r = device_readings(TableFolder(spark, folder).pings())
    exact = {x.h: x.n for x in r.groupBy(F.floor(F.col("us") / 3_600_000_000).alias("k")).agg(
        F.min("us").alias("u"), F.countDistinct("climac").alias("n")).select(
        F.timestamp_add("MICROSECOND", F.col("k") * 3_600_000_000, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")).alias("h"),
        "n").collect()}
    assert set(est) == set(exact)
    assert all(abs(est[h] - exact[h]) <= 0.02 * exact[h] for h in exact)


def test_dwell_quantiles_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    q = {r.area_id: r for r in reports.approx_dwell_quantiles(spark, folder).collect()}
    d = reports.device_area_dwell(spark, folder).select("area_id", "total").toPandas()
    for area, g in d.groupby("area_id"):
        n, vals = len(g), g.total.to_numpy()
        row = q[area]
        assert row.devices == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(vals)
            assert (vals < v).sum() <= p * n + 0.01 * n
            assert (vals <= v).sum() >= p * n - 0.01 * n


def test_request_validation_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = TableFolder(spark, folder)
    status = {r.id: r.status for r in reports.area_validation(spark, folder).collect()}
    got = {r.request_id: list(r.problems) for r in reports.request_validation(spark, folder).collect()}
    for r in t.requests().collect():
        ids = list(r.area_ids)
        checks = [
            ("empty route", len(ids) == 0),
            ("unknown area", any(i not in status for i in ids)),
            ("repeated area", len(set(ids)) < len(ids)),
            ("unusable area", any(i in status and status[i] != "ok" for i in ids)),
            ("one bound", (r.start_datetime is None) != (r.end_datetime is None)),
            ("start after end", r.start_datetime is not None and r.end_datetime is not None
             and r.start_datetime > r.end_datetime),
            ("bad table name", r.processing_choice == 1 and (
                r.table_name is None or not re.match(r"^[A-Za-z0-9_]+$", r.table_name))),
        ]
        assert got[r.request_id] == [k for k, v in checks if v]
