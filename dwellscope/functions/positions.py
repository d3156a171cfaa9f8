"""Reading X/Y coordinates out of stored positions.

The main collector stores positions as Python-literal text such as
``{'X': '512.37', 'Y': '88.10'}``; a second collector stores a struct with
text fields ``X`` and ``Y``.  Both are decoded with built-in expressions:
text is parsed as a JSON object (single quotes allowed) and the two fields
are read as text, trimmed and cast to double.  Anything that cannot be read
becomes NULL instead of failing the job; keys are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POSITION_JSON_SCHEMA = "X string, Y string"
DECIMAL = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[nN][aA][nN]) *\z"
JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def _try_double(c: Column) -> Column:
    # Numbers are taken as they are; text is trimmed and read as a decimal
    # (so ' 1e1 ' is 10 and 'nan' is NaN); other text gives NULL.
    return F.trim(c).try_cast(T.DoubleType())


# The collector's usual text, {'X': '<digits>', 'Y': '<digits>'}.  For such text
# a JSON parser returns exactly these two substrings, so they are taken directly;
# any other text goes through the JSON parser.
CANONICAL_POSITION = r"^\{'X': '(-?[0-9.]+)', 'Y': '(-?[0-9.]+)'\}$"


def _decimal(c: Column) -> Column:
    """The text if it is a decimal number or nan."""
    return F.when(c.rlike(DECIMAL), c)


def whole_json(text: Column, kind: str, options: dict[str, str]) -> Column:
    """``text`` parsed as a value of type ``kind``; NULL unless all of it is one such JSON value.

    It is parsed as one field of a larger object whose last field has to be there, and as the only item
    of a list, so that anything after the value makes the text unreadable.
    """
    s = F.from_json(F.concat(F.lit('{"value": '), text, F.lit(', "end": 1}')), f"value {kind}, end int", options)
    alone = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", options)) == 1
    return F.when((s.getField("end") == 1) & alone, s.getField("value"))


def _decimals(s: Column) -> Column:
    return F.struct(_decimal(s.getField("X")).alias("X"), _decimal(s.getField("Y")).alias("Y"))


def position_struct(position: Column, dtype: T.DataType) -> Column:
    """The position as a ``struct<X: string, Y: string>`` for any stored type."""
    if isinstance(dtype, T.StringType):
        canonical = F.struct(F.regexp_extract(position, CANONICAL_POSITION, 1).alias("X"),
                             F.regexp_extract(position, CANONICAL_POSITION, 2).alias("Y"))
        return F.when(position.rlike(CANONICAL_POSITION), canonical) \
            .otherwise(_decimals(whole_json(position, f"struct<{POSITION_JSON_SCHEMA}>", JSON_OPTIONS)))
    if isinstance(dtype, T.StructType):
        names = set(dtype.fieldNames())
        fx = position.getField("X").cast("string") if "X" in names else F.lit(None).cast("string")
        fy = position.getField("Y").cast("string") if "Y" in names else F.lit(None).cast("string")
        return F.when(position.isNotNull(), F.struct(_decimal(fx).alias("X"), _decimal(fy).alias("Y")))
    if isinstance(dtype, T.MapType):
        return F.when(position.isNotNull(), F.struct(
            _decimal(F.try_element_at(position, F.lit("X")).cast("string")).alias("X"),
            _decimal(F.try_element_at(position, F.lit("Y")).cast("string")).alias("Y")))
    raise TypeError(f"unsupported POSITION type {dtype.simpleString()}")


def position_xy(position: Column, dtype: T.DataType, strict: bool = False) -> tuple[Column, Column]:
    """``(x, y)`` double columns decoded from a stored position.

    With ``strict`` the job fails on a position that is present but unreadable,
    instead of giving NULL coordinates.
    """
    s = position_struct(position, dtype)
    x = _try_double(s.getField("X"))
    y = _try_double(s.getField("Y"))
    if strict:
        bad = position.isNotNull() & (x.isNull() | y.isNull())
        x = F.when(bad, F.raise_error(F.lit("unreadable POSITION"))).otherwise(x)
    return x, y


def usable_xy(x: Column, y: Column) -> Column:
    """True when both coordinates are present and not NaN."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


# Reference SQL (DuckDB) for decoded positions of the main collector: text is
# read as a JSON object once single quotes become double quotes; a trailing
# comma or anything that is not a JSON object gives NULL coordinates.
PINGS_XY_SQL = """
pings_json AS (
  SELECT *, CASE WHEN json_valid(replace(POSITION, '''', '"'))
                  AND NOT regexp_matches(replace(POSITION, '''', '"'), ',\\s*[}\\]]')
                 THEN replace(POSITION, '''', '"') END AS j
  FROM pings
),
pings_xy AS (
  SELECT _id, CLIMAC, WINDOW_START, POSITION,
         CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(j, '$.X')) AS DOUBLE) END AS x,
         CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(trim(json_extract_string(j, '$.Y')) AS DOUBLE) END AS y
  FROM pings_json
)"""

# Reference SQL (DuckDB) for decoded positions of the document collector.
DOCS_XY_SQL = """
docs_xy AS (
  SELECT _id, CLIMAC, WINDOW_START, POSITION,
         TRY_CAST(trim(POSITION.X) AS DOUBLE) AS x, TRY_CAST(trim(POSITION.Y) AS DOUBLE) AS y
  FROM ping_docs
)"""
