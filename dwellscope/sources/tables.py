"""Reading pings, areas, cases, results and requests.

Each reader takes a path (or a catalog table name) and a format, applies the
table's explicit schema and returns a lazy DataFrame; filters and column
selections applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.timefns import to_epoch_seconds


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Read ``path`` in ``fmt`` with an explicit schema."""
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(path)


def spread(df: DataFrame, key: str = "_id", min_tasks: int | None = None) -> DataFrame:
    """Give a coarse scan at least as many tasks as the session has cores.

    Parquet splits only at row-group boundaries, so a table stored as one
    large row group is read by one task and every per-row step after it runs
    on one core.  Then the rows are hash-spread on ``key``.  An input of many
    files already has more scan tasks than cores, and is returned unchanged.
    """
    if df.isStreaming:
        return df
    try:
        target = min_tasks or df.sparkSession.sparkContext.defaultParallelism
        tasks = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if tasks >= target:
        return df
    return df.repartition(target, key)


def dealt_out(df: DataFrame, keys: list[str], finer: int = 8) -> DataFrame:
    """Rows shuffled by ``keys`` into ``finer`` times as many parts as ``df`` has, so that parts stay small as it grows."""
    try:
        return df.repartition(finer * df.rdd.getNumPartitions(), *keys)
    except Exception:
        # Sessions without RDD access (Spark Connect) use their usual number of parts.
        return df.repartition(*keys)


def read_pings(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Raw readings of the main collector (text positions)."""
    return read_table(spark, path, schemas.PINGS, fmt, options)


def read_ping_docs(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Raw readings of the document collector (nested positions)."""
    return read_table(spark, path, schemas.PING_DOCS, fmt, options)


def read_areas(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Area outlines as stored (id, JSON cordinate text)."""
    return read_table(spark, path, schemas.AREA, fmt, options)


def read_cases(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stored origin-destination cases."""
    return read_table(spark, path, schemas.ODCASE, fmt, options)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Stored analysis requests."""
    return read_table(spark, path, schemas.ROUTE_REQUESTS, fmt, options)


def read_results(spark: SparkSession, path: str, fmt: str = "parquet",
                 merge_schema: bool = True) -> DataFrame:
    """Stored route results; files written at different widths are merged."""
    return spark.read.format(fmt).option("mergeSchema", str(merge_schema).lower()).load(path)


def time_range(pings: DataFrame, lo=None, hi=None, tz: str = "UTC",
               column: str = "WINDOW_START") -> DataFrame:
    """Keep readings with ``lo <= WINDOW_START <= hi``; no filter unless both are given.

    Bounds are epoch seconds or date-times; naive date-times are read in ``tz``.
    The comparison is on the raw epoch column, so it reaches the Parquet scan.
    """
    lo_s, hi_s = to_epoch_seconds(lo, tz), to_epoch_seconds(hi, tz)
    if lo_s is None or hi_s is None:
        return pings
    return pings.where(F.col(column).between(F.lit(lo_s), F.lit(hi_s)))


def ping_scan(pings: DataFrame, lo=None, hi=None, tz: str = "UTC") -> DataFrame:
    """Device, window start and position of each reading, optionally in a time range."""
    return time_range(pings, lo, hi, tz).select("CLIMAC", "WINDOW_START", "POSITION")


def area_lookup(areas: DataFrame, ids: list[int]) -> DataFrame:
    """The areas whose id is in ``ids`` (each once), as stored."""
    wanted = sorted({int(i) for i in ids})
    return areas.where(F.col("id").isin(wanted)).select("id", "cordinate")


def results_scan(results: DataFrame, case_id: int | None = None) -> DataFrame:
    """Stored route results of one case, or of all cases."""
    return results if case_id is None else results.where(F.col("case_id") == F.lit(case_id))


def valid_device(climac: Column, window_start: Column) -> Column:
    """Readings that belong to a device: CLIMAC and WINDOW_START present."""
    return climac.isNotNull() & window_start.isNotNull()


# Reference SQL (DuckDB) for the scans, with their standard parameters.
PING_SCAN_SQL = "SELECT CLIMAC, WINDOW_START, POSITION FROM pings"
TIME_RANGE_SQL = "SELECT * FROM pings WHERE WINDOW_START BETWEEN 1773014400 AND 1773100800"
AREA_LOOKUP_SQL = "SELECT id, cordinate FROM area WHERE id IN (2, 3, 5, 8, 999)"
RESULTS_SCAN_SQL = "SELECT * FROM wifi_main"
