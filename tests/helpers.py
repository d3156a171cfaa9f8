"""Small builders for hand-made test tables."""

from __future__ import annotations

import json

from dwellscope import schemas

T0 = 1704067200  # 2024-01-01 00:00:00 UTC


def square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


def areas_df(spark, outlines: dict[int, list | None | str]):
    rows = []
    for i, v in outlines.items():
        if v is None or isinstance(v, str):
            rows.append((i, v))
        else:
            rows.append((i, json.dumps([{"lat": x, "lng": y} for x, y in v])))
    return spark.createDataFrame(rows, schemas.AREA)


def pos(x, y) -> str:
    return "{'X': '%s', 'Y': '%s'}" % (x, y)


def pings_df(spark, rows: list[tuple]):
    """rows of (device, seconds after T0, x, y) or (device, seconds, raw position text)."""
    out = []
    for i, r in enumerate(rows):
        if len(r) == 4:
            dev, dt, x, y = r
            p = pos(x, y)
        else:
            dev, dt, p = r
        out.append((f"{i:024x}", dev, None if dt is None else T0 + dt, p))
    return spark.createDataFrame(out, schemas.PINGS)
