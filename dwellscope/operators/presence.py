"""Where and when readings are present: a crowding grid, storage delays and a release without addresses."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.devices import PLACEHOLDER_MAC
from ..functions.positions import PINGS_XY_SQL
from ..functions.timefns import US_PER_DAY, US_PER_HOUR, US_PER_SECOND, floor_us, us_to_date, us_to_ts
from ..sources.tables import valid_device
from .readings import device_readings, unify_ping_sources, with_us

WAIT_HOURS = (0, 1, 6, 24, 72)


def position_heatmap(pings: DataFrame, metres: int = 10, farthest: float = 1e6) -> DataFrame:
    """Distinct devices and readings per square of the plan and hour.

    A square is named by its lower corner, a multiple of ``metres``, and holds its left and lower edges.
    Positions that are unreadable or more than ``farthest`` from zero are left out.
    """
    def corner(axis: str):
        whole = F.floor(axis)
        return (whole - F.pmod(whole, F.lit(metres))).alias(f"cell_{axis}")

    near = (F.abs("x") <= farthest) & (F.abs("y") <= farthest)
    per = (device_readings(pings).where(near)
           .groupBy(corner("x"), corner("y"), floor_us(F.col("us"), US_PER_HOUR).alias("h"), "climac")
           .agg(F.count("*").alias("n")))
    return (per.groupBy("cell_x", "cell_y", "h").agg(F.count("*").alias("devices"), F.sum("n").alias("readings"))
            .select("cell_x", "cell_y", us_to_ts(F.col("h")).alias("hour"), "devices", "readings"))


def report_completeness(pings: DataFrame, wait_hours: tuple[int, ...] = WAIT_HOURS) -> DataFrame:
    """Per UTC day and wait after its end: readings stored by then, and devices whose readings all were.

    The first eight hexadecimal digits of ``_id`` are the epoch second a reading was stored; a reading
    without them never counts as stored.
    """
    rows = with_us(pings.where(valid_device(F.col("CLIMAC"), F.col("WINDOW_START"))))
    stored = F.when(F.col("_id").rlike(r"\A[0-9A-Fa-f]{8}"), F.conv(F.substring("_id", 1, 8), 16, 10).cast("long"))
    day_end = floor_us(F.col("us"), US_PER_DAY) + US_PER_DAY
    late = stored * US_PER_SECOND - day_end
    per = rows.groupBy(us_to_date(F.col("us")).alias("day"), "CLIMAC").agg(
        F.count("*").alias("n"), *[F.count_if(late <= h * US_PER_HOUR).alias(f"by_{h}") for h in wait_hours])
    days = per.groupBy("day").agg(
        F.sum("n").alias("readings"), F.count("*").alias("devices"),
        F.array(*[F.struct(F.lit(h).alias("wait_hours"), F.sum(f"by_{h}").alias("stored"),
                           F.count_if(F.col(f"by_{h}") == F.col("n")).alias("complete_devices"))
                  for h in wait_hours]).alias("waits"))
    return (days.select("*", F.explode("waits").alias("w"))
            .select("day", "w.wait_hours", "readings", "w.stored", "devices", "w.complete_devices"))


def pseudonymous_readings(pings: DataFrame, docs: DataFrame, secret: str | None = None) -> DataFrame:
    """Readings of both collectors with a token for the device that changes every UTC day.

    The token is a keyed hash of day and address: the same ``secret`` gives the same tokens on every run,
    and nobody without it can find the token of an address.  Without one, the run draws a secret of its own
    and forgets it.  The secret is part of the query plan, so keep plans and event logs as safe as the
    secret.  Missing and placeholder addresses have no token.
    """
    key = F.lit(secret if secret is not None else secrets.token_hex(32))
    key = F.sha2(key, 256)  # of fixed length, so that key and message cannot run into each other
    day = us_to_date(F.col("us"))
    named = ~F.col("climac").isin("", PLACEHOLDER_MAC)
    inner = F.sha2(F.concat(key, day.cast("string"), "climac"), 256)
    return unify_ping_sources(pings, docs).select(
        day.alias("day"), F.when(named, F.sha2(F.concat(key, inner), 256)).alias("device"), "ts", "x", "y")


# Reference SQL (DuckDB) for the crowding grid and the storage delays.
POSITION_HEATMAP_SQL = f"""WITH {PINGS_XY_SQL}
SELECT CAST(floor(floor(x) / 10) * 10 AS BIGINT) AS cell_x, CAST(floor(floor(y) / 10) * 10 AS BIGINT) AS cell_y,
       make_timestamp((WINDOW_START - WINDOW_START % 3600) * 1000000) AS hour,
       count(DISTINCT CLIMAC) AS devices, count(*) AS readings
FROM pings_xy
WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL AND x BETWEEN -1e6 AND 1e6 AND y BETWEEN -1e6 AND 1e6
GROUP BY 1, 2, 3"""
REPORT_COMPLETENESS_SQL = """
WITH r AS (
  SELECT CLIMAC, WINDOW_START // 86400 AS d,
         CASE WHEN regexp_matches(_id, '^[0-9A-Fa-f]{8}') THEN CAST('0x' || substr(_id, 1, 8) AS BIGINT) END AS stored
  FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL
),
per AS (
  SELECT d, w, CLIMAC, count(*) AS n, count(*) FILTER (WHERE stored <= (d + 1) * 86400 + w * 3600) AS k
  FROM r, (VALUES (0), (1), (6), (24), (72)) v(w) GROUP BY 1, 2, 3
)
SELECT CAST(make_timestamp(d * 86400000000) AS DATE) AS day, w AS wait_hours, sum(n) AS readings, sum(k) AS stored,
       count(*) AS devices, count(*) FILTER (WHERE k = n) AS complete_devices
FROM per GROUP BY 1, 2"""
