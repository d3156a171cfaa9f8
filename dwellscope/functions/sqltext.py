"""Helpers to compose reference SQL text from shared fragments."""

from __future__ import annotations

from .geometry import AREA_EDGES_SQL, PING_HITS_SQL
from .positions import DOCS_XY_SQL, PINGS_XY_SQL

HITS = [PINGS_XY_SQL, AREA_EDGES_SQL, PING_HITS_SQL]

LABEL_CASE = """CASE WHEN {t} IS NULL THEN NULL WHEN {t} < 1 THEN 'Just Seen' WHEN {t} < 10 THEN '1-9'
  WHEN {t} < 20 THEN '10-19' WHEN {t} < 30 THEN '20-29' WHEN {t} < 40 THEN '30-39'
  WHEN {t} < 50 THEN '40-49' ELSE '50+' END"""


def compose(fragments: list[str], body: str) -> str:
    """``WITH`` the fragments, then the body (which may add its own CTEs after a comma)."""
    return "WITH " + ",".join(fragments) + "\n" + body


def ts(seconds: str) -> str:
    """Epoch seconds (integral) as a timestamp."""
    return f"make_timestamp(CAST({seconds} AS BIGINT) * 1000000)"


def label(total: str) -> str:
    return LABEL_CASE.format(t=total)


def route_values(route: list[int]) -> str:
    return ", ".join(f"({i + 1}, {int(a)})" for i, a in enumerate(route))


def slot_cte(route: list[int]) -> str:
    """``route_slots(slot, area_id)`` for a route: known ids renumbered in order."""
    return f"""
route_slots AS (
  SELECT CAST(row_number() OVER (ORDER BY r.pos) AS INTEGER) AS slot, r.area_id
  FROM (VALUES {route_values(route)}) r(pos, area_id) JOIN area a ON a.id = r.area_id
)"""


def device_slot_cte() -> str:
    """``dev_slot(climac, slot, lo, hi, n)``: per device and slot, readings inside."""
    return """
dev_slot AS (
  SELECT p.CLIMAC AS climac, s.slot, min(p.WINDOW_START) AS lo, max(p.WINDOW_START) AS hi, count(*) AS n
  FROM ping_hits h JOIN pings_xy p ON p._id = h._id JOIN route_slots s ON s.area_id = h.area_id
  WHERE p.CLIMAC IS NOT NULL AND p.WINDOW_START IS NOT NULL
  GROUP BY 1, 2
),
devices AS (
  SELECT CLIMAC AS climac, min(WINDOW_START) AS lo, max(WINDOW_START) AS hi
  FROM pings WHERE CLIMAC IS NOT NULL AND WINDOW_START IS NOT NULL GROUP BY 1
)"""


def wide_select(n_slots: int, with_main: bool) -> tuple[str, str]:
    """Select list and joins of a wide report over ``devices d`` and ``dev_slot``."""
    cols = ["d.climac"]
    if with_main:
        cols += [f"{ts('d.lo')} AS main_first_seen", f"{ts('d.hi')} AS main_last_seen",
                 "CAST(round_even((d.hi - d.lo) / 60.0, 0) AS BIGINT) AS main_total"]
    joins = []
    for i in range(1, n_slots + 1):
        tot = f"CAST(round_even(s{i}.n * 30 / 60.0, 0) AS BIGINT)"
        cols += [f"{ts(f's{i}.lo')} AS area{i}_first_seen", f"{ts(f's{i}.hi')} AS area{i}_last_seen",
                 f"{tot} AS area{i}_total", f"{label(tot)} AS area{i}_category"]
        joins.append(f"LEFT JOIN dev_slot s{i} ON s{i}.climac = d.climac AND s{i}.slot = {i}")
    return ", ".join(cols), "\n".join(joins)


def ordered(n_slots: int) -> str:
    conds = [f"s{i}.lo < s{i + 1}.lo" for i in range(1, n_slots)]
    return " AND ".join(conds) if conds else "TRUE"
