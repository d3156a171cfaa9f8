"""A per-device, per-area dwell table kept up to date day by day.

Each day's readings are aggregated per (device, area) and merged into the
stored table: first seen is the minimum, last seen the maximum and readings
the sum.  Parquet has no in-place update, so a merge writes a new snapshot
of the table and then appends one row (day, snapshot) to a merge log; the
log row is the commit.  A day already in the log is skipped, and a merge that
stopped before its log row simply runs again, so no day is counted twice.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import dwell_label, dwell_minutes
from ..functions.timefns import us_to_date, us_to_ts
from ..operators.geofence import geofence_join
from ..operators.readings import device_readings
from ..streaming.sinks import path_exists

LOG_SCHEMA = "seq long, day date, snapshot string"
STATE_SCHEMA = "climac string, area_id long, lo long, hi long, readings long"


def daily_area_aggregates(pings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per (day, device, area): first and last reading inside and readings."""
    hits = geofence_join(device_readings(pings, keep_id=True), areas, key=["_id"])
    return (hits.withColumn("day", us_to_date(F.col("us")))
            .groupBy("day", "climac", "area_id")
            .agg(F.min("us").alias("lo"), F.max("us").alias("hi"), F.count("*").alias("readings")))


class DwellTable:
    """The stored table below ``root``: snapshots plus a merge log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log_path = f"{self.root}/merge_log"

    def log(self) -> DataFrame:
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def merged_days(self) -> set[date]:
        return {r.day for r in self.log().select("day").collect()}

    def current(self) -> DataFrame:
        last = self.log().orderBy(F.col("seq").desc()).limit(1).collect()
        if not last:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(last[0].snapshot)

    def merge_day(self, day: date, day_rows: DataFrame) -> bool:
        """Merge one day's aggregates; False when the day was merged before."""
        if day in self.merged_days():
            return False
        cur = self.current().alias("c")
        new = day_rows.select("climac", "area_id", "lo", "hi", "readings").alias("d")
        key = (F.col("c.climac") == F.col("d.climac")) & (F.col("c.area_id") == F.col("d.area_id"))
        merged = cur.join(new, key, "full_outer").select(
            F.coalesce("c.climac", "d.climac").alias("climac"),
            F.coalesce("c.area_id", "d.area_id").alias("area_id"),
            F.least("c.lo", "d.lo").alias("lo"), F.greatest("c.hi", "d.hi").alias("hi"),
            (F.coalesce("c.readings", F.lit(0)) + F.coalesce("d.readings", F.lit(0))).alias("readings"))
        snapshot = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        merged.write.parquet(snapshot)
        seq = int(self.log().agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]) + 1
        self.spark.createDataFrame([(seq, day, snapshot)], LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return True

    def report(self, period_seconds: int = 30) -> DataFrame:
        total = dwell_minutes(F.col("readings"), period_seconds)
        return self.current().select(
            "climac", "area_id", us_to_ts(F.col("lo")).alias("first_seen"), us_to_ts(F.col("hi")).alias("last_seen"),
            "readings", total.alias("total"))


def dwell_merge_upsert(pings: DataFrame, areas: DataFrame, root: str,
                       days: list[date] | None = None) -> DataFrame:
    """Merge the readings day by day (in order, or the given days) and return the table."""
    table = DwellTable(pings.sparkSession, root)
    daily = daily_area_aggregates(pings, areas).checkpoint(eager=True)
    todo = days if days is not None else [r.day for r in daily.select("day").distinct().orderBy("day").collect()]
    for d in todo:
        table.merge_day(d, daily.where(F.col("day") == F.lit(d)))
    return table.report()
