"""Reports kept current while readings arrive.

The dwell and arrival reports keep their per-key aggregates (first and last
reading, counts) in Structured Streaming state, checkpointed in the given
folder.  There is no watermark: a row arriving days late still updates its
keys, which is what the reports promise.  State holds one entry per device, or
per device and area, never per reading.  Each micro-batch appends the keys it
changed with their full current values, and readers take the latest of each.
Occupancy has far more keys (area, window and device), so it keeps no state:
each micro-batch appends its own counts and readers add them up.  Either way a
restart neither loses nor double-counts rows.  Reading a report applies the
same final projection as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefns import US_PER_HOUR, floor_us, us_to_ts
from ..operators.dwell import project_report, slot_aggregates
from ..operators.geofence import all_outlines, inline_join, route_slots
from ..operators.readings import device_readings
from ..operators.routes import ordered_condition
from .sinks import BATCH, append_batch, read_latest


def _run(rows: DataFrame, mode: str, write, checkpoint: str,
         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    w = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
    return w.start()


def start_dwell(stream: DataFrame, areas: DataFrame, route: list[int], out_path: str,
                checkpoint: str, with_main: bool = True, **trigger) -> StreamingQuery:
    """Keep per-device dwell aggregates for a route current."""
    slots = route_slots(areas, route)
    agg = slot_aggregates(device_readings(stream), slots, with_main)
    return _run(agg, "update", lambda df, batch: append_batch(df, out_path, batch), checkpoint, **trigger)


def read_dwell(spark: SparkSession, areas: DataFrame, route: list[int], out_path: str,
               with_main: bool = True) -> DataFrame:
    """The dwell report as it stands."""
    slots = route_slots(areas, route)
    return project_report(read_latest(spark, out_path, ["climac"]), slots, with_main)


def read_route_matches(spark: SparkSession, areas: DataFrame, route: list[int], out_path: str) -> DataFrame:
    """Devices currently matching the route (from the dwell aggregates without main)."""
    slots = route_slots(areas, route)
    rep = project_report(read_latest(spark, out_path, ["climac"]), slots, False)
    return rep.where(ordered_condition([F.col(f"area{s.slot}_first_seen") for s in slots]))


def _stream_hits(stream: DataFrame, areas: DataFrame) -> DataFrame:
    # Streams use the inline form only: it is a per-row projection, no shuffle.
    return inline_join(device_readings(stream, keep_id=True), all_outlines(areas))


def start_area_occupancy(stream: DataFrame, areas: DataFrame, out_path: str, checkpoint: str,
                         window_seconds: int = 300, **trigger) -> StreamingQuery:
    """Readings per (area, window, device), kept current."""
    hits = _stream_hits(stream, areas).withColumn(
        "w_us", floor_us(F.col("us"), window_seconds * 1_000_000))

    def write(batch_hits: DataFrame, batch: int) -> None:
        append_batch(batch_hits.groupBy("area_id", "w_us", "climac").agg(F.count("*").alias("n")), out_path, batch)

    return _run(hits.select("area_id", "w_us", "climac"), "append", write, checkpoint, **trigger)


def read_area_occupancy(spark: SparkSession, out_path: str) -> DataFrame:
    """Distinct devices and readings per area and window."""
    key = ["area_id", "w_us", "climac"]
    once = spark.read.parquet(out_path).groupBy(*key, BATCH).agg(F.max("n").alias("n"))  # a replay stored the same rows
    t = once.groupBy(*key).agg(F.sum("n").alias("n"))
    return (t.groupBy("area_id", "w_us").agg(F.count("*").alias("devices"), F.sum("n").alias("readings"))
            .select("area_id", us_to_ts(F.col("w_us")).alias("window_start"), "devices", "readings"))


def start_first_arrivals(stream: DataFrame, areas: DataFrame, out_path: str, checkpoint: str,
                         **trigger) -> StreamingQuery:
    """Each device's first reading inside each area, kept current."""
    agg = _stream_hits(stream, areas).groupBy("climac", "area_id").agg(F.min("us").alias("first_us"))
    return _run(agg, "update", lambda df, batch: append_batch(df, out_path, batch), checkpoint, **trigger)


def read_hourly_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """Devices per area by hour of first arrival."""
    t = read_latest(spark, out_path, ["climac", "area_id"]).withColumn("h", floor_us(F.col("first_us"), US_PER_HOUR))
    return (t.groupBy("area_id", "h").agg(F.count("*").alias("arrivals"))
            .select("area_id", us_to_ts(F.col("h")).alias("hour"), "arrivals"))


def _occupancy_sql() -> str:
    from ..functions import sqltext as q
    return q.compose(q.HITS, """
SELECT h.area_id, make_timestamp((p.WINDOW_START - p.WINDOW_START % 300) * 1000000) AS window_start,
       count(DISTINCT p.CLIMAC) AS devices, count(*) AS readings
FROM ping_hits h JOIN pings_xy p ON p._id = h._id
WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL GROUP BY 1, 2""")


# Reference SQL (DuckDB) for the five-minute occupancy the stream maintains.
STREAM_AREA_OCCUPANCY_SQL = _occupancy_sql()
