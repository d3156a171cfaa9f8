"""Distributions and read-back reports over stored route results."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import DWELL_LABELS, dwell_label
from ..functions.timefns import ntz_literal, truncate_ntz_to_hour

_SLOT_COL = re.compile(r"^area(\d+)_(first_seen|last_seen|total|category)$")


def slot_numbers(df: DataFrame, kind: str = "first_seen") -> list[int]:
    """Slot numbers i for which ``area{i}_{kind}`` is a column, ascending."""
    out = []
    for c in df.columns:
        m = _SLOT_COL.match(c)
        if m and m.group(2) == kind:
            out.append(int(m.group(1)))
    return sorted(out)


def value_distribution(df: DataFrame, column: str = "area1_total") -> DataFrame:
    """Rows per distinct non-NULL value of one column, repeats counted."""
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count("*").alias("n")))


def multi_distribution(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per (column, non-NULL value) for several columns of one type at once."""
    if columns is None:
        columns = [f"area{i}_category" for i in slot_numbers(df, "category")]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("r")).select("r.column", "r.value")
    return long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))


def label_table(spark) -> DataFrame:
    """The seven dwell labels with their order."""
    return spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(DWELL_LABELS)],
                                 "label string, label_order int")


def category_distribution(report: DataFrame, slot: int = 1) -> DataFrame:
    """Devices per dwell label of one slot, all seven labels listed, zeros included."""
    col = f"area{slot}_category"
    counts = report.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("label")) \
        .agg(F.count("*").alias("n"))
    labels = label_table(report.sparkSession)
    return (labels.join(counts, "label", "left")
            .select("label", "label_order", F.coalesce("n", F.lit(0)).alias("n")))


def dwell_category(results: DataFrame) -> DataFrame:
    """Per stored row and slot with a total: the total and its label (stored label ignored)."""
    slots = slot_numbers(results, "total")
    long = results.select("climac", "case_id", F.explode(F.array(*[
        F.struct(F.lit(i).cast("int").alias("slot"), F.col(f"area{i}_total").alias("total"))
        for i in slots])).alias("r")).select("climac", "case_id", "r.slot", "r.total")
    return long.where(F.col("total").isNotNull()).withColumn("label", dwell_label(F.col("total")))


def origin_window(results: DataFrame, lo, hi, case_id: int | None = None) -> DataFrame:
    """Stored rows whose origin visit lies inside [lo, hi] (untruncated times); all rows unless both are given."""
    df = results
    if lo is not None and hi is not None:
        df = df.where((F.col("area1_first_seen") >= ntz_literal(lo)) & (F.col("area1_last_seen") <= ntz_literal(hi)))
    if case_id is not None:
        df = df.where(F.col("case_id") == F.lit(case_id))
    return df


def first_seen_hours(results: DataFrame) -> DataFrame:
    """Each stored row's first-seen columns truncated to the hour."""
    return results.select(*[truncate_ntz_to_hour(F.col(f"area{i}_first_seen")).alias(f"area{i}_first_seen")
                            for i in slot_numbers(results)])


def hourly_arrivals(results: DataFrame, lo, hi, case_id: int | None = None,
                    max_slot: int | None = None) -> DataFrame:
    """Stored results counted by slot column and hour of first arrival.

    Rows are kept by ``origin_window``; every first-seen column up to
    ``max_slot`` is truncated to the hour and counted, NULLs left out.
    """
    kept = origin_window(results, lo, hi, case_id)
    slots = [i for i in slot_numbers(results) if max_slot is None or i <= max_slot]
    long = kept.select(F.explode(F.array(*[
        F.struct(F.lit(f"area{i}_first_seen").alias("column"),
                 truncate_ntz_to_hour(F.col(f"area{i}_first_seen")).alias("hour"))
        for i in slots])).alias("r")).select("r.column", "r.hour")
    return long.where(F.col("hour").isNotNull()).groupBy("column", "hour").agg(F.count("*").alias("n"))


# Reference SQL (DuckDB) for the read-back reports over stored results.
VALUE_DISTRIBUTION_SQL = """
SELECT area1_total AS value, count(*) AS n FROM wifi_main WHERE area1_total IS NOT NULL GROUP BY 1"""
MULTI_DISTRIBUTION_SQL = "\nUNION ALL\n".join(
    f"SELECT 'area{i}_category' AS \"column\", area{i}_category AS value, count(*) AS n "
    f"FROM wifi_main WHERE area{i}_category IS NOT NULL GROUP BY 2" for i in range(1, 5))
DWELL_CATEGORY_SQL = "\nUNION ALL\n".join(
    f"SELECT climac, case_id, CAST({i} AS INTEGER) AS slot, area{i}_total AS total, "
    f"CASE WHEN area{i}_total < 1 THEN 'Just Seen' WHEN area{i}_total < 10 THEN '1-9' "
    f"WHEN area{i}_total < 20 THEN '10-19' WHEN area{i}_total < 30 THEN '20-29' "
    f"WHEN area{i}_total < 40 THEN '30-39' WHEN area{i}_total < 50 THEN '40-49' ELSE '50+' END AS label "
    f"FROM wifi_main WHERE area{i}_total IS NOT NULL" for i in range(1, 5))
ORIGIN_WINDOW_SQL = """
SELECT * FROM wifi_main
WHERE area1_first_seen >= TIMESTAMP '2026-03-05 00:00:00' AND area1_last_seen <= TIMESTAMP '2026-03-09 00:00:00'"""
FIRST_SEEN_HOURS_SQL = "SELECT " + ", ".join(
    f"date_trunc('hour', area{i}_first_seen) AS area{i}_first_seen" for i in range(1, 5)) + " FROM wifi_main"
HOURLY_ARRIVALS_SQL = """
WITH kept AS (SELECT * FROM wifi_main WHERE area1_first_seen >= TIMESTAMP '2026-03-02 00:00:00'
                                        AND area1_last_seen <= TIMESTAMP '2026-03-16 00:00:00')
""" + "\nUNION ALL\n".join(
    f"SELECT 'area{i}_first_seen' AS \"column\", date_trunc('hour', area{i}_first_seen) AS hour, count(*) AS n "
    f"FROM kept WHERE area{i}_first_seen IS NOT NULL GROUP BY 2" for i in range(1, 5))
