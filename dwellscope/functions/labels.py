"""Dwell labels: minutes bucketed into seven left-closed ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven dwell labels, in order, and the lower bound in minutes of each.
DWELL_LABELS = ["Just Seen", "1-9", "10-19", "20-29", "30-39", "40-49", "50+"]
DWELL_LOWER_BOUNDS = [0, 1, 10, 20, 30, 40, 50]


def dwell_label(minutes: Column) -> Column:
    """Label of a rounded minute total; NULL stays NULL."""
    expr = None
    for label, lower, upper in zip(DWELL_LABELS, DWELL_LOWER_BOUNDS,
                                   DWELL_LOWER_BOUNDS[1:] + [None]):
        cond = minutes >= F.lit(lower)
        if upper is not None:
            cond = cond & (minutes < F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def dwell_minutes(readings: Column, period_seconds: int = 30) -> Column:
    """Readings times the reporting period, in minutes rounded half to even."""
    return F.bround(readings * F.lit(period_seconds) / F.lit(60.0), 0).cast("long")
