"""Data quality: reading defects, re-sent copies, outline and request checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.devices import PLACEHOLDER_MAC
from ..functions.geometry import decode_vertices, outline_status, vertex_count
from ..sources.tables import dealt_out
from .readings import with_xy

# Defect kinds counted per collector, in report order.
ISSUES = ["null device", "empty device", "placeholder device", "capital letters", "null time",
          "no position", "unreadable position", "nan position", "repeat"]

TABLE_NAME_PATTERN = r"^[A-Za-z0-9_]+\z"

# Request problems, in report order.
REQUEST_PROBLEMS = ["empty route", "unknown area", "repeated area", "unusable area", "one bound",
                    "start after end", "bad table name"]


def _issue_flags(df: DataFrame) -> dict[str, Column]:
    c, x, y = F.col("CLIMAC"), F.col("x"), F.col("y")
    return {
        "null device": c.isNull(),
        "empty device": c == F.lit(""),
        "placeholder device": c == F.lit(PLACEHOLDER_MAC),
        "capital letters": c.rlike("[A-F]"),
        "null time": F.col("WINDOW_START").isNull(),
        "no position": F.col("POSITION").isNull(),
        "unreadable position": F.col("POSITION").isNotNull() & (x.isNull() | y.isNull()),
        "nan position": F.isnan(x) | F.isnan(y),
    }


def _source_quality(df: DataFrame, source: str) -> DataFrame:
    xy = with_xy(df)
    flags = _issue_flags(xy)
    row = xy.agg(*[F.count_if(f).alias(k) for k, f in flags.items()])
    counted = row.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("issue"), F.col(f"`{k}`").cast("long").alias("n"))
        for k in flags])).alias("r")).select("r.*")
    # A repeat is every copy after the earliest-stored one of a (device, time, position).  Few readings are repeats,
    # so rows are dealt out first: grouping each part of the files would only fill the memory of its task.
    reading = ["CLIMAC", "WINDOW_START", "POSITION"]
    repeats = (dealt_out(df.select(*reading), reading).groupBy(*reading).agg(F.count("*").alias("c"))
               .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).cast("long").alias("n"))
               .select(F.lit("repeat").alias("issue"), "n"))
    return counted.unionByName(repeats).select(F.lit(source).alias("source"), "issue", "n")


def ping_quality_report(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows per defect kind and collector, zeros included."""
    return _source_quality(pings, "pings").unionByName(_source_quality(docs, "ping_docs"))


def ping_dedup(pings: DataFrame) -> DataFrame:
    """One row per (CLIMAC, WINDOW_START, POSITION) as stored: the earliest-stored copy.

    Grouping keys are the row's own columns, so no join back is needed;
    NULLs group together, so NULL equals NULL.
    """
    return (pings.groupBy("CLIMAC", "WINDOW_START", "POSITION").agg(F.min("_id").alias("_id"))
            .select("_id", "CLIMAC", "WINDOW_START", "POSITION"))


def area_validation(areas: DataFrame) -> DataFrame:
    """Per area: vertex count (closing vertex not counted) and usability status."""
    v = decode_vertices(F.col("cordinate"))
    df = areas.select("id", "cordinate", v.alias("vertices"))
    return df.select("id", vertex_count(F.col("vertices")).alias("n_vertices"),
                     outline_status(F.col("cordinate"), F.col("vertices")).alias("status"))


def request_validation(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Per request: the list of problems found before running it, and validity."""
    status = area_validation(areas).select(F.col("id").alias("area_id"), "status")
    ids = requests.select("request_id", F.explode("area_ids").alias("area_id"))
    per_id = (ids.groupBy("request_id", "area_id").agg(F.count("*").alias("times"))
              .join(status, "area_id", "left"))
    flags = per_id.groupBy("request_id").agg(
        F.max(F.col("status").isNull()).alias("unknown"),
        F.max(F.col("times") > 1).alias("repeated"),
        F.max(F.col("status").isNotNull() & (F.col("status") != "ok")).alias("unusable"))
    r = requests.join(flags, "request_id", "left")
    start, end = F.col("start_datetime"), F.col("end_datetime")
    bad_name = (F.col("processing_choice") == 1) & (
        F.col("table_name").isNull() | ~F.col("table_name").rlike(TABLE_NAME_PATTERN))
    checks = {
        "empty route": F.coalesce(F.size("area_ids") == 0, F.lit(False)),
        "unknown area": F.coalesce(F.col("unknown"), F.lit(False)),
        "repeated area": F.coalesce(F.col("repeated"), F.lit(False)),
        "unusable area": F.coalesce(F.col("unusable"), F.lit(False)),
        "one bound": start.isNull() != end.isNull(),
        "start after end": F.coalesce(start > end, F.lit(False)),
        "bad table name": F.coalesce(bad_name, F.lit(False)),
    }
    problems = F.filter(F.array(*[F.when(checks[k], F.lit(k)) for k in REQUEST_PROBLEMS]),
                        lambda p: p.isNotNull())
    return r.select("request_id", (F.size(problems) == 0).alias("valid"), problems.alias("problems"))


# Reference SQL (DuckDB) for the quality reports.
PING_DEDUP_SQL = """
SELECT min(_id) AS _id, CLIMAC, WINDOW_START, POSITION FROM pings GROUP BY CLIMAC, WINDOW_START, POSITION"""


def _quality_sql() -> str:
    from ..functions.positions import DOCS_XY_SQL, PINGS_XY_SQL
    parts = []
    for src, rel in (("pings", "pings_xy"), ("ping_docs", "docs_xy")):
        checks = {
            "null device": "CLIMAC IS NULL", "empty device": "CLIMAC = ''",
            "placeholder device": "CLIMAC = '00:00:00:00:00:00'",
            "capital letters": "regexp_matches(CLIMAC, '[A-F]')", "null time": "WINDOW_START IS NULL",
            "no position": "POSITION IS NULL",
            "unreadable position": "POSITION IS NOT NULL AND (x IS NULL OR y IS NULL)",
            "nan position": "isnan(x) OR isnan(y)",
        }
        for issue, cond in checks.items():
            parts.append(f"SELECT '{src}' AS source, '{issue}' AS issue, count(*) FILTER (WHERE {cond}) AS n FROM {rel}")
        parts.append(f"SELECT '{src}' AS source, 'repeat' AS issue, coalesce(sum(c - 1), 0) AS n FROM "
                     f"(SELECT count(*) AS c FROM {rel} GROUP BY CLIMAC, WINDOW_START, POSITION)")
    return "WITH " + ",".join([PINGS_XY_SQL, DOCS_XY_SQL]) + "\n" + "\nUNION ALL\n".join(parts)


PING_QUALITY_REPORT_SQL = _quality_sql()


def _area_validation_sql() -> str:
    from ..functions.geometry import AREA_EDGES_SQL
    return "WITH " + AREA_EDGES_SQL + """
, v AS (SELECT area_id, list(struct_pack(x := x, y := y) ORDER BY i) AS vs FROM area_verts
        WHERE area_id IN (SELECT area_id FROM area_good) GROUP BY 1),
d AS (SELECT a.id, a.cordinate, j.c,
             CASE WHEN j.c IS NULL THEN NULL WHEN json_array_length(j.c) = 0 THEN [] ELSE v.vs END AS vs
      FROM area a JOIN area_json j ON j.id = a.id LEFT JOIN v ON v.area_id = a.id),
o AS (SELECT *, CASE WHEN len(vs) >= 2 AND vs[len(vs)] = vs[1] THEN vs[1:len(vs) - 1] ELSE vs END AS open FROM d)
SELECT id, CAST(len(open) AS INTEGER) AS n_vertices,
       CASE WHEN cordinate IS NULL THEN 'missing' WHEN vs IS NULL THEN 'unreadable'
            WHEN len(vs) = 0 THEN 'empty' WHEN len(list_distinct(open)) < 3 THEN 'too few vertices'
            ELSE 'ok' END AS status
FROM o"""


AREA_VALIDATION_SQL = _area_validation_sql()
