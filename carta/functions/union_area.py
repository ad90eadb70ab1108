"""Planar area that several polygons cover together, overlaps counted once.

Vertical cuts through every vertex and every crossing of two outlines leave strips in
which no outlines cross.  In a strip, each polygon's edges open and close it by turns
from the bottom up, so a running count says how many polygons cover each trapezoid.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carta.functions.wkb import parse_wkb

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Strips handled at once, which bounds memory for long outlines.
STRIPS = 2048
#: Cuts closer than this are one.
NEAR = 1e-12


def _edges(rings: list[np.ndarray]) -> np.ndarray:
    """Edges (x0, y0, x1, y1) of the rings from left to right, without vertical ones."""
    found = np.concatenate([np.c_[ring, np.roll(ring, -1, axis=0)] for ring in rings])
    found = found[found[:, 0] != found[:, 2]]
    return np.where((found[:, 0] > found[:, 2])[:, None], found[:, [2, 3, 0, 1]], found)


def height(edges: np.ndarray, x: np.ndarray) -> np.ndarray:
    """y of each edge at x."""
    x0, y0, x1, y1 = edges.T
    return y0 + (y1 - y0) * ((x - x0) / (x1 - x0))


def _crossings(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Where edges of two polygons cross, looked for in the box that both reach into."""
    low = max(a[:, 0].min(), b[:, 0].min()), max(a[:, [1, 3]].min(), b[:, [1, 3]].min())
    high = min(a[:, 2].max(), b[:, 2].max()), min(a[:, [1, 3]].max(), b[:, [1, 3]].max())
    a, b = (
        e[(e[:, 0] <= high[0]) & (e[:, 2] >= low[0]) & (e[:, [1, 3]].min(axis=1) <= high[1]) & (e[:, [1, 3]].max(axis=1) >= low[1])]
        for e in (a, b)
    )
    found = []
    for edge in a:
        near = b[(b[:, 0] < edge[2]) & (b[:, 2] > edge[0])]
        left, right = np.maximum(near[:, 0], edge[0]), np.minimum(near[:, 2], edge[2])
        before, after = (height(near, x) - height(edge[None], x) for x in (left, right))
        cross = before * after < 0
        found.append((left + (right - left) * (before / np.where(cross, before - after, 1)))[cross])
    return found


def _cuts(corners: np.ndarray, crossings: np.ndarray) -> np.ndarray:
    """All corners, and the crossings that aren't nearly at another cut, which rounding may cause."""
    corners, crossings = np.unique(corners), np.unique(crossings)
    at = np.searchsorted(corners, crossings).clip(1, len(corners) - 1)
    crossings = crossings[np.minimum(abs(crossings - corners[at - 1]), abs(crossings - corners[at])) > NEAR]
    return np.unique(np.r_[corners, crossings[np.diff(crossings, prepend=-np.inf) > NEAR]])


def covered_strips(polygons: list[list[np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
    """What the polygons cover, as trapezoids between upright cuts.

    Yields arrays, one entry a trapezoid: x of its left and right side, and the edges
    (x0, y0, x1, y1) below and above it.  Polygons are lists of rings (outer ring and
    holes) as rows of x and y.
    """
    edges = [e for e in map(_edges, polygons) if len(e)]
    if not edges:
        return
    crossings = [np.zeros(0)]
    for k, a in enumerate(edges):
        for b in edges[:k]:
            if a[:, 0].min() < b[:, 2].max() and b[:, 0].min() < a[:, 2].max():
                crossings += _crossings(a, b)
    x = _cuts(np.concatenate([e[:, [0, 2]].ravel() for e in edges]), np.concatenate(crossings))
    owner = np.repeat(np.arange(len(edges)), [len(e) for e in edges])
    flat = np.concatenate(edges)
    first, last = np.searchsorted(x, flat[:, 0]), np.searchsorted(x, flat[:, 2])
    for start in range(0, len(x) - 1, STRIPS):
        low, high = np.maximum(first, start), np.minimum(last, start + STRIPS)
        own = np.flatnonzero(low < high)
        n = high[own] - low[own]
        edge = np.repeat(own, n)
        strip = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[own], n)
        y = height(flat[edge], (x[strip] + x[strip + 1]) / 2)
        order = np.lexsort((y, owner[edge], strip))  # a polygon has an even number of edges in each strip
        step = np.empty(len(order), np.int64)
        step[order] = 1 - 2 * (np.arange(len(order)) % 2)
        order = np.lexsort((-step, y, strip))
        covering = np.cumsum(step[order])
        above = order[covering == 0]
        below = order[np.r_[True, covering[:-1] == 0][: len(order)]]
        yield x[strip[below]], x[strip[below] + 1], flat[edge[below]], flat[edge[above]]


def union_area(polygons: list[list[np.ndarray]]) -> float:
    """Area of the union of polygons, each a list of its rings (outer ring and holes) as rows of x and y."""
    total = 0.0
    for left, right, below, above in covered_strips(polygons):
        middle = (left + right) / 2
        total += float(((height(above, middle) - height(below, middle)) * (right - left)).sum())
    return total


@F.arrow_udf(T.DoubleType())
def area_of_union(geometries: pa.Array) -> pa.Array:
    """The area that the polygons of each WKB geometry cover, 0 without any; null for null."""
    found = []
    for geometry in geometries.to_pylist():
        polygons: dict[int, list[np.ndarray]] = {}
        for part, _, dim, xy in parse_wkb(geometry)[1] if geometry is not None else []:
            if dim == 2 and len(xy):
                polygons.setdefault(part, []).append(xy)
        found.append(None if geometry is None else union_area(list(polygons.values())))
    return pa.array(found, pa.float64())
