"""What the classifiers share: joining measurements to labels, and turning raw scores into probabilities."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Equal steps into which raw scores are counted before a curve is fitted to them.
STEPS = 2000


def hash_fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(key) if isinstance(key, str) else key, F.lit("")).cast("string")
                   .cast("binary")) % folds


def label_rows(labels: DataFrame, key: str, label: str) -> DataFrame:
    """One row (key, y) per labelled key; keys whose labels disagree and null labels are left out."""
    return (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key)
            .agg(F.min(label).alias("y"), F.max(label).alias("_most")).where("y = _most")
            .select(key, F.col("y").cast("double")))


def score_counts(scored: DataFrame, raw: str, y: str, low: float, high: float) -> tuple[np.ndarray, ...]:
    """(score, rows, positives) per step of raw scores; at most ``STEPS`` + 1 rows reach the caller."""
    width = max(high - low, 1e-9) / STEPS
    step = F.floor((F.least(F.greatest(F.col(raw), F.lit(low)), F.lit(high)) - low) / width)
    rows = scored.groupBy(step.alias("step")).agg(F.avg(raw), F.count("*"), F.sum(y)).orderBy("step").collect()
    return tuple(np.array([r[i] for r in rows], float) for i in (1, 2, 3))


def isotonic(x: Sequence[float], n: Sequence[float], positives: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step means closest to the counted rates: block centres and their rates.

    Each rate is drawn slightly towards one half, by one made-up row of either class per block.
    """
    blocks: list[list[float]] = []
    for score, rows, hits in zip(x, n, positives):
        blocks.append([score * rows, rows, hits])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    b = np.array(blocks).reshape(-1, 3)
    return b[:, 0] / b[:, 1], np.maximum.accumulate((b[:, 2] + 1) / (b[:, 1] + 2)) if len(b) else b[:, 0]


def sigmoid_fit(x: np.ndarray, n: np.ndarray, positives: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counted rates, by Newton's method."""
    mid, scale = np.average(x, weights=n), max(np.std(x), 1e-9)
    z = np.column_stack([(x - mid) / scale, np.ones_like(x)])
    # Smoothed targets keep the slope finite where the classes are fully apart.
    total, hits = n.sum(), positives.sum()
    y = (positives * (hits + 1) / (hits + 2) + (n - positives) / (total - hits + 2)) / n
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (n * (p - y)) + 1e-6 * w
        step = np.linalg.solve((z * (n * p * (1 - p))[:, None]).T @ z + 1e-6 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return w[0] / scale, w[1] - w[0] * mid / scale
