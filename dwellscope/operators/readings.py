"""Readings: raw collector rows turned into (device, time, x, y).

Internally a reading carries ``us``, its window start in epoch microseconds,
so that spans, hour floors and day numbers stay exact whatever the source's
time type; timestamps are produced only in final projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.devices import unified_mac
from ..functions.positions import position_xy
from ..functions.timefns import epoch_us, us_to_ts
from ..sources.tables import time_range, valid_device


def with_xy(df: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``x`` and ``y`` decoded from ``POSITION`` (text, struct or map)."""
    x, y = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType, strict)
    return df.withColumns({"x": x, "y": y})


def with_xy_once(df: DataFrame) -> DataFrame:
    """``with_xy`` for rows that are filtered by position next.

    Spark moves a filter below a projection by repeating the projected expressions in it, once for every edge
    tested.  It doesn't move one below a generator, so here each position is decoded once.
    """
    x, y = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType)
    return df.select("*", F.inline(F.array(F.struct(x.alias("x"), y.alias("y")))))


def with_us(df: DataFrame) -> DataFrame:
    """Add ``us``: WINDOW_START as epoch microseconds."""
    return df.withColumn("us", epoch_us(F.col("WINDOW_START"), df.schema["WINDOW_START"].dataType))


def device_readings(pings: DataFrame, lo=None, hi=None, tz: str = "UTC",
                    keep_id: bool = False, strict: bool = False) -> DataFrame:
    """Readings that belong to a device, optionally in an inclusive time range.

    Rows with NULL CLIMAC or NULL WINDOW_START are dropped; the device is
    CLIMAC exactly as stored.  Columns: [_id,] climac, us, x, y.
    """
    df = time_range(pings, lo, hi, tz)
    df = df.where(valid_device(F.col("CLIMAC"), F.col("WINDOW_START")))
    df = with_xy(with_us(df), strict)
    cols = (["_id"] if keep_id else []) + [F.col("CLIMAC").alias("climac"), "us", "x", "y"]
    return df.select(*cols)


def decode_positions(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """x and y of every reading of both collectors, NULL where unreadable."""
    a = with_xy(pings).select("_id", F.lit("pings").alias("source"), "x", "y")
    b = with_xy(docs).select("_id", F.lit("ping_docs").alias("source"), "x", "y")
    return a.unionByName(b)


def epoch_to_timestamp(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """Window starts of both collectors as zone-less UTC timestamps."""
    a = with_us(pings).select("_id", us_to_ts(F.col("us")).alias("ts"))
    b = with_us(docs).select("_id", us_to_ts(F.col("us")).alias("ts"))
    return a.unionByName(b)


def source_readings(df: DataFrame, source: str) -> DataFrame:
    """One collector's rows as ``_id, source, CLIMAC, us, x, y, raw_position``.

    ``raw_position`` is the stored position as text (nested positions as
    JSON), used only to recognise re-sent copies of a reading.
    """
    pos = F.col("POSITION")
    raw = pos if df.schema["POSITION"].dataType.simpleString() == "string" else F.to_json(pos)
    return with_xy(with_us(df)).select(
        "_id", F.lit(source).alias("source"), "CLIMAC", "us", "x", "y",
        raw.alias("raw_position"))


def unify_ping_sources(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """Both collectors as one reading table with one spelling per device.

    Keeps every row with CLIMAC and WINDOW_START; the device becomes trimmed,
    lower-case and ':'-separated; ``ts`` keeps fractions to the microsecond.
    Columns: _id, source, climac, ts, x, y, us.
    """
    both = source_readings(pings, "pings").unionByName(source_readings(docs, "ping_docs"))
    both = both.where(F.col("CLIMAC").isNotNull() & F.col("us").isNotNull())
    return both.select("_id", "source", unified_mac(F.col("CLIMAC")).alias("climac"),
                       us_to_ts(F.col("us")).alias("ts"), "x", "y", "us")


def unified_device_readings(pings: DataFrame, docs: DataFrame) -> DataFrame:
    """Unified readings in the internal form ``climac, us, x, y``."""
    return unify_ping_sources(pings, docs).select("climac", "us", "x", "y")


def _sql(body: str, *frags: str) -> str:
    return "WITH " + ",".join(frags) + "\n" + body


def _positions_sql() -> str:
    from ..functions.positions import DOCS_XY_SQL, PINGS_XY_SQL
    return _sql("""
SELECT _id, 'pings' AS source, x, y FROM pings_xy
UNION ALL SELECT _id, 'ping_docs' AS source, x, y FROM docs_xy""", PINGS_XY_SQL, DOCS_XY_SQL)


def _unify_sql() -> str:
    from ..functions.positions import DOCS_XY_SQL, PINGS_XY_SQL
    return _sql("""
SELECT _id, 'pings' AS source, replace(lower(trim(CLIMAC)), '-', ':') AS climac,
       make_timestamp(WINDOW_START * 1000000) AS ts, x, y
FROM pings_xy WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL
UNION ALL
SELECT _id, 'ping_docs' AS source, replace(lower(trim(CLIMAC)), '-', ':') AS climac,
       make_timestamp(CAST(round(WINDOW_START * 1000000) AS BIGINT)) AS ts, x, y
FROM docs_xy WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL""", PINGS_XY_SQL, DOCS_XY_SQL)


# Reference SQL (DuckDB) for decoded readings.
DECODE_POSITIONS_SQL = _positions_sql()
UNIFY_PING_SOURCES_SQL = _unify_sql()
EPOCH_TO_TIMESTAMP_SQL = """
SELECT _id, make_timestamp(WINDOW_START * 1000000) AS ts FROM pings
UNION ALL
SELECT _id, make_timestamp(CAST(round(WINDOW_START * 1000000) AS BIGINT)) AS ts FROM ping_docs"""
