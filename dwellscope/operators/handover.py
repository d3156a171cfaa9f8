"""Each reading of the second collector beside the device's latest earlier one from the main collector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefns import US_PER_HOUR, US_PER_SECOND, floor_us
from .readings import unify_ping_sources


def collector_handover(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, climac, ping_id, seconds, distance) for every reading of ``docs`` with a device and a time.

    The main collector's readings are kept once per device and second, as one short list per device and hour,
    with the last reading before that hour beside it.  Readings of ``docs`` meet that row by an equality join, which
    Spark can split for a busy device, and are never sorted.  Without an earlier reading the last three are NULL.
    Of several readings at the same time the one with the smallest ``_id`` counts.
    """
    docs = docs.where(~F.isnan(F.col("WINDOW_START").cast("double")))
    both = (unify_ping_sources(pings, docs)
            .select("source", "_id", "climac", "us", floor_us(F.col("us"), US_PER_HOUR).alias("hour"), "x", "y"))
    late, main = both.where("source = 'ping_docs'"), both.where("source = 'pings'")
    # Dealt out by hour once: both sums below then find their rows together and shuffle nothing more.
    moments = main.repartition("climac", "hour").groupBy("climac", "hour", "us").agg(F.min_by(F.struct("_id", "x", "y"), "_id").alias("ping"))
    lists = moments.groupBy("climac", "hour").agg(
        F.collect_list(F.struct("us", "ping")).alias("pings"), F.max_by(F.struct("us", "ping"), "us").alias("last"))
    asked = late.select("climac", "hour").distinct()
    earlier = Window.partitionBy("climac").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    known = (lists.join(asked, ["climac", "hour"], "full")
             .withColumn("before", F.last("last", ignorenulls=True).over(earlier)).drop("last"))
    now = F.filter("pings", lambda p: p.getField("us") <= F.col("us"))
    # Structs compare by their first field, and a list holds each time once.
    found = late.join(known, ["climac", "hour"]).withColumn("at", F.coalesce(F.array_max(now), "before"))
    gap = (F.col("us") - F.col("at.us")) / F.lit(float(US_PER_SECOND))
    apart = F.hypot(F.col("x") - F.col("at.ping.x"), F.col("y") - F.col("at.ping.y"))
    return found.select(F.col("_id").alias("doc_id"), "climac", F.col("at.ping._id").alias("ping_id"),
                        F.round(gap, 3).alias("seconds"), F.when(~F.isnan(apart), apart).alias("distance"))
