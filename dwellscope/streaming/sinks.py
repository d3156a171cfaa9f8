"""Append-only tables for micro-batches and loads.

A batch only adds files; nothing that is stored is ever rewritten or removed, so a stop at any point loses
nothing and the bytes written follow the rows that changed.  Rows carry the number of their batch.  A batch that
is replayed after a restart stores the same rows again, and readers count them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def append_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Add the rows of one batch."""
    rows.withColumn(BATCH, F.lit(batch).cast("long")).write.mode("append").parquet(path)


def read_latest(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The row of each key from the last batch that held it."""
    rows = spark.read.parquet(path)
    others = [c for c in rows.columns if c not in key and c != BATCH]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), BATCH).alias("_r"))
    return latest.select(*key, "_r.*").select([c for c in rows.columns if c != BATCH])
