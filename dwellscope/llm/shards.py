"""Cutting a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def byte_shards(rows: DataFrame, size: str, order: list[str | Column], shards: int) -> DataFrame:
    """``rows`` with their ``shard`` (0 to ``shards`` - 1) and their ``slot`` in it (from 0, without gaps).

    The rows are put in order over range partitions.  The sizes of whole partitions add up to each
    partition's start in the corpus, and sums within a partition to each row's.  A shard is one stretch of
    this order; a row goes to the stretch that its middle byte falls in, so a shard is off its equal share
    by no more than a row at either end.  Rows that ``order`` leaves equal keep their stored order.

    ``size`` names a column of positive numbers; null counts as none.  Columns named ``shard`` and ``slot``
    are replaced.  Pass only the columns needed: the ordered rows are checkpointed.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.select(*kept, F.monotonically_increasing_id().alias("_stored"))
              .repartitionByRange(spread, *order, "_stored").withColumn("_part", F.spark_partition_id())
              .checkpoint())
    weight = F.coalesce(F.col(size), F.lit(0)).cast("long")
    # One row per partition.
    parts = placed.groupBy("_part").agg(F.sum(weight).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_byte0"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row0"))
    total = parts.agg(F.sum("_bytes")).first()[0] or 1
    inside = Window.partitionBy("_part").orderBy(*order, "_stored")
    middle = F.col("_byte0") + F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - weight / 2
    numbered = (placed.join(starts, "_part")
                .withColumn("_row", F.col("_row0") + F.row_number().over(inside) - 1)
                .withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")))
    firsts = numbered.groupBy("shard").agg(F.min("_row").alias("_first"))
    return numbered.join(F.broadcast(firsts), "shard").select(*kept, "shard", (F.col("_row") - F.col("_first")).alias("slot"))
