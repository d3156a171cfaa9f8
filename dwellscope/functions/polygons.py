"""Exact surface shared by two simple polygons (a small per-pair helper).

The plane is cut into horizontal slabs at every vertex height of both
polygons and at every height where an edge of one crosses an edge of the
other.  Inside a slab no boundary starts, ends or crosses another, so the
length of the shared cross-section is linear in y and the slab's shared
surface is that length at mid-height times the slab height.
"""

from __future__ import annotations

import numpy as np


def _edges(poly: np.ndarray) -> np.ndarray:
    nxt = np.roll(poly, -1, axis=0)
    e = np.hstack([poly, nxt])
    return e[e[:, 1] != e[:, 3]]


def _crossing_heights(ea: np.ndarray, eb: np.ndarray) -> np.ndarray:
    if len(ea) == 0 or len(eb) == 0:
        return np.empty(0)
    p = ea[:, None, 0:2]
    r = ea[:, None, 2:4] - p
    q = eb[None, :, 0:2]
    s = eb[None, :, 2:4] - q
    denom = r[..., 0] * s[..., 1] - r[..., 1] * s[..., 0]
    qp = q - p
    with np.errstate(divide="ignore", invalid="ignore"):
        t = (qp[..., 0] * s[..., 1] - qp[..., 1] * s[..., 0]) / denom
        u = (qp[..., 0] * r[..., 1] - qp[..., 1] * r[..., 0]) / denom
    ok = (denom != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
    y = (p[..., 1] + t * r[..., 1])
    return y[ok]


def _intervals(edges: np.ndarray, y: float) -> np.ndarray:
    lo = np.minimum(edges[:, 1], edges[:, 3])
    hi = np.maximum(edges[:, 1], edges[:, 3])
    e = edges[(lo < y) & (y <= hi)]
    xs = np.sort(e[:, 0] + (y - e[:, 1]) * (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1]))
    return xs.reshape(-1, 2) if len(xs) % 2 == 0 else np.empty((0, 2))


def _shared_length(a: np.ndarray, b: np.ndarray) -> float:
    total, i, j = 0.0, 0, 0
    while i < len(a) and j < len(b):
        lo, hi = max(a[i, 0], b[j, 0]), min(a[i, 1], b[j, 1])
        if hi > lo:
            total += hi - lo
        if a[i, 1] < b[j, 1]:
            i += 1
        else:
            j += 1
    return total


def shared_surface(pa: list[tuple[float, float]], pb: list[tuple[float, float]]) -> float:
    """Surface of the intersection of two simple polygons given by their rings."""
    a, b = np.asarray(pa, dtype=float), np.asarray(pb, dtype=float)
    ea, eb = _edges(a), _edges(b)
    ys = np.unique(np.concatenate([a[:, 1], b[:, 1], _crossing_heights(ea, eb)]))
    lo = max(a[:, 1].min(), b[:, 1].min())
    hi = min(a[:, 1].max(), b[:, 1].max())
    ys = ys[(ys >= lo) & (ys <= hi)]
    area = 0.0
    for y0, y1 in zip(ys[:-1], ys[1:]):
        if y1 <= y0:
            continue
        ym = 0.5 * (y0 + y1)
        area += _shared_length(_intervals(ea, ym), _intervals(eb, ym)) * (y1 - y0)
    return area
