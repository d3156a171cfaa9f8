"""Bookkeeping over stored cases and their results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def destination_ids(destination_id) -> "F.Column":
    """The JSON id list of a case as ``array<bigint>``."""
    return F.from_json(destination_id, "array<bigint>")


def case_summary(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Per case: route length, stored result rows and distinct devices."""
    per = (results.groupBy("case_id", "climac").agg(F.count("*").alias("rows"))
           .groupBy("case_id").agg(F.sum("rows").alias("stored_rows"),
                                   F.count("climac").alias("devices")))
    c = cases.select("id", (F.size(destination_ids(F.col("destination_id"))) + 1).cast("int")
                     .alias("route_length"))
    return (c.join(per, c["id"] == per["case_id"], "left")
            .select("id", "route_length", F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
                    F.coalesce("devices", F.lit(0)).cast("long").alias("devices")))


def orphan_cases(cases: DataFrame, results: DataFrame) -> DataFrame:
    """Cases stored without results, and result case ids without a case."""
    ids = results.select(F.col("case_id").alias("id")).distinct()
    c = cases.select("id").distinct()
    a = c.join(ids, "id", "left_anti").withColumn("kind", F.lit("case without results"))
    b = ids.join(c, "id", "left_anti").withColumn("kind", F.lit("results without case"))
    return a.unionByName(b)


def results_dedup(results: DataFrame) -> DataFrame:
    """Stored rows appended more than once collapse to one (NULL equals NULL)."""
    return results.distinct()


# Reference SQL (DuckDB) for the case bookkeeping reports.
CASE_SUMMARY_SQL = """
SELECT c.id, CAST(json_array_length(c.destination_id) + 1 AS INTEGER) AS route_length,
       count(w.case_id) AS stored_rows, count(DISTINCT w.climac) AS devices
FROM odcase c LEFT JOIN wifi_main w ON w.case_id = c.id GROUP BY c.id, c.destination_id"""
ORPHAN_CASES_SQL = """
SELECT id, 'case without results' AS kind FROM odcase WHERE id NOT IN (SELECT case_id FROM wifi_main)
UNION ALL
SELECT DISTINCT case_id AS id, 'results without case' AS kind FROM wifi_main
WHERE case_id NOT IN (SELECT id FROM odcase)"""
RESULTS_DEDUP_SQL = "SELECT DISTINCT * FROM wifi_main"
