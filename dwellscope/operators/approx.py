"""Approximate distinct counts and quantiles with stated error bounds.

``approx_count_distinct`` is HyperLogLog++ (mergeable sketches, partial
aggregation before the shuffle); ``percentile_approx`` keeps a bounded
summary per group whose rank error is ``1 / accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefns import US_PER_HOUR, floor_us, us_to_ts
from .geofence import geofence_join
from .readings import device_readings


def approx_area_devices(pings: DataFrame, areas: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices ever inside each area (relative std. error ``rsd``)."""
    hits = geofence_join(device_readings(pings, keep_id=True), areas, key=["_id"])
    return hits.groupBy("area_id").agg(
        F.approx_count_distinct("climac", rsd).cast("double").alias("devices"))


def approx_hourly_devices(pings: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct devices per clock hour (relative std. error ``rsd``)."""
    r = device_readings(pings).withColumn("hour_us", floor_us(F.col("us"), US_PER_HOUR))
    agg = r.groupBy("hour_us").agg(F.approx_count_distinct("climac", rsd).cast("double").alias("devices"))
    return agg.select(us_to_ts(F.col("hour_us")).alias("hour"), "devices")


def approx_dwell_quantiles(dwell: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per area: devices and approximate 50th/90th/99th percentile of minutes."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = dwell.groupBy("area_id").agg(F.count("*").alias("devices"), q.alias("q"))
    return agg.select("area_id", "devices", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))
