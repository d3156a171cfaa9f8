"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pandas as pd

TABLES = ["pings", "ping_docs", "area", "odcase", "wifi_main", "route_requests"]


def duckdb_over(folder: str) -> "duckdb.DuckDBPyConnection":
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("~",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return ("d",) + tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return ("d",) + tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("s", str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both give the same multiset of rows, else a short description."""
    cols, want = rows_of_duckdb(con, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = rows_of_spark(spark_df)
    if got == want:
        return None
    from collections import Counter
    g, w = Counter(got), Counter(want)
    extra, missing = list((g - w).elements())[:limit], list((w - g).elements())[:limit]
    return f"{len(got)} vs {len(want)} rows; only in spark {extra}; only in sql {missing}"
