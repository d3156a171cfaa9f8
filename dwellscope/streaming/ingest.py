"""Loading raw readings of both collectors into one clean table.

A row is rejected (with its reason) when its device is NULL or empty, its
time is NULL or its position gives no usable x and y.  Accepted rows that
repeat the same source, device, time and raw position are one reading: the
copy with the smallest ``_id`` is kept, whatever the arrival order.

The clean table is partitioned by day and loads only add files to it; of the
copies of a reading, whichever loads they came with, readers keep the one with
the smallest ``_id``.  The quarantine table is partitioned by load id and each
load replaces its own partition.  So a batch rerun or a replayed micro-batch
neither loses nor doubles rows.
"""

from __future__ import annotations

import zlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timefns import us_to_date, us_to_ts
from ..operators.readings import source_readings
from .sinks import path_exists

CLEAN_COLUMNS = ["_id", "source", "climac", "ts", "x", "y"]
REPEAT_KEY = ["source", "CLIMAC", "us", "raw_position"]
STORED = "_id string, source string, CLIMAC string, us long, raw_position string, x double, y double, day date"


def tagged(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """Both collectors' rows with a rejection ``reason`` (NULL when accepted)."""
    both = source_readings(pings, "pings").unionByName(source_readings(docs, "ping_docs"))
    c, x, y = F.col("CLIMAC"), F.col("x"), F.col("y")
    reason = (F.when(c.isNull(), "null device").when(c == "", "empty device")
              .when(F.col("us").isNull(), "null time")
              .when(x.isNull() | y.isNull(), "unreadable position")
              .when(F.isnan(x) | F.isnan(y), "nan position"))
    return both.withColumn("reason", reason)


def load_batch(rows: DataFrame, clean_path: str, quarantine_path: str, load_id: int) -> None:
    """Add one load (a batch or a micro-batch of tagged rows) to both tables."""
    # Read twice.  Kept on disk, the rows leave memory to the sort by day; a lost executor recomputes its part.
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        (rows.where(F.col("reason").isNull()).withColumn("day", us_to_date(F.col("us")))
         .select("_id", *REPEAT_KEY, "x", "y", "day").write.mode("append").partitionBy("day").parquet(clean_path))
        bad = rows.where(F.col("reason").isNotNull()).withColumn("load_id", F.lit(load_id).cast("long"))
        (bad.select("_id", "source", "CLIMAC", "us", "raw_position", "reason", "load_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_id").parquet(quarantine_path))
    finally:
        rows.unpersist()


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """The clean readings: _id, source, climac (as stored), ts, x, y."""
    if not path_exists(spark, clean_path):
        return spark.createDataFrame([], "_id string, source string, climac string, ts timestamp_ntz, "
                                         "x double, y double")
    # Few readings are repeats, so rows are dealt out first and sorted once, not also before the shuffle.
    t = (spark.read.schema(STORED).parquet(clean_path).repartition(*REPEAT_KEY).groupBy(*REPEAT_KEY)
         .agg(F.min(F.struct("_id", "x", "y")).alias("r")).select("r.*", *REPEAT_KEY))
    return t.select("_id", "source", F.col("CLIMAC").alias("climac"), us_to_ts(F.col("us")).alias("ts"),
                    "x", "y")


def ping_ingest(pings: DataFrame, docs: DataFrame, clean_path: str, quarantine_path: str,
                load_id: int) -> DataFrame:
    """Batch load of both collectors; returns the clean table.

    A rerun of a load passes the same ``load_id`` and replaces its rejects; a new load needs a new one.
    """
    load_batch(tagged(pings, docs), clean_path, quarantine_path, load_id)
    return read_clean(pings.sparkSession, clean_path)


def start_ingest(pings_stream: DataFrame, docs_stream: DataFrame, clean_path: str,
                 quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Continuous load: every micro-batch is added like a batch load.

    Its rejects are kept under a number made of the stream's checkpoint folder and the batch, so they replace
    neither those of other streams nor those of batch loads.
    """
    stream = (zlib.crc32(checkpoint.encode()) & 0x7FFFFFFF | 1) << 32
    w = (tagged(pings_stream, docs_stream).writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: load_batch(df, clean_path, quarantine_path, stream + batch_id)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _ingest_sql() -> str:
    from ..functions.positions import DOCS_XY_SQL, PINGS_XY_SQL
    return "WITH " + ",".join([PINGS_XY_SQL, DOCS_XY_SQL]) + """,
t AS (
  SELECT _id, 'pings' AS source, CLIMAC, WINDOW_START * 1000000 AS us, POSITION AS raw, x, y FROM pings_xy
  UNION ALL
  SELECT _id, 'ping_docs', CLIMAC, CAST(round(WINDOW_START * 1000000) AS BIGINT), CAST(POSITION AS VARCHAR), x, y
  FROM docs_xy
)
SELECT min(_id) AS _id, source, CLIMAC AS climac, make_timestamp(us) AS ts, any_value(x) AS x, any_value(y) AS y
FROM t
WHERE CLIMAC IS NOT NULL AND CLIMAC <> '' AND us IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
  AND NOT isnan(x) AND NOT isnan(y)
GROUP BY source, CLIMAC, us, raw"""


# Reference SQL (DuckDB) for the clean readings, batch or streamed.
PING_INGEST_SQL = _ingest_sql()
