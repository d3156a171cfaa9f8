"""Epoch and zone-less timestamp helpers that never depend on the session zone.

Readings carry epoch seconds.  Internally they become epoch microseconds
(``long``) so that differences, hour floors and day numbers are exact
integer arithmetic, and only the final projection turns them into
``TIMESTAMP_NTZ`` values (UTC wall-clock, no zone attached).
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_us(seconds: Column, dtype: T.DataType) -> Column:
    """Epoch seconds (integral or fractional) as whole epoch microseconds."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return seconds.cast("long") * F.lit(US_PER_SECOND)
    return F.round(seconds.cast("double") * F.lit(float(US_PER_SECOND))).cast("long")


def us_to_ts(us: Column) -> Column:
    """Epoch microseconds as a zone-less UTC timestamp."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH))


def seconds_to_ts(seconds: Column, dtype: T.DataType) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, fractions kept to the microsecond."""
    return us_to_ts(epoch_us(seconds, dtype))


def floor_us(us: Column, step_us: int) -> Column:
    """Floor epoch microseconds to a multiple of ``step_us``."""
    return us - F.pmod(us, F.lit(step_us))


def us_to_date(us: Column) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(F.floor(us / F.lit(US_PER_DAY)).cast("int"))


def truncate_ntz_to_hour(ts: Column) -> Column:
    """Set minutes, seconds and fractions of a zone-less timestamp to zero.

    Built from its own fields, so no session zone or daylight-saving rule can
    move the value into another hour.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minutes_half_even(seconds: Column) -> Column:
    """Seconds as whole minutes, rounded half to even."""
    return F.bround(seconds / F.lit(60.0), 0).cast("long")


def to_epoch_seconds(value: datetime | int | float | None, tz: str = "UTC") -> int | float | None:
    """A bound as epoch seconds; naive date-times are read in zone ``tz``."""
    if value is None:
        return None
    if isinstance(value, (int, float)):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(tz) if tz != "UTC" else timezone.utc)
    ts = value.timestamp()
    return int(ts) if ts == int(ts) else ts


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a date-time or ISO text, independent of
    the session time zone (a plain ``lit`` of a date-time would shift)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
