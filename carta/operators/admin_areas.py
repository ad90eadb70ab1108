"""Country and province boundaries made from the administrative areas of the polygon layer.

An area may be in several datasets, whole or cut differently, so its shape is the union
of all its rows.  The union is put together from trapezoids (see
:mod:`carta.functions.union_area`): sides that two of them share cancel out, and what is
left is the outline.
"""

from __future__ import annotations

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carta.functions.union_area import covered_strips, height, union_area
from carta.functions.wkb import EARTH_RADIUS, parse_wkb
from carta.operators.multipolygons import multipolygon_wkb, nest_rings

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Heights are rounded to this part of a degree (a tenth of a micrometre), so that sides meet exactly.
HEIGHT_STEP = 2.0**-40
#: Heights up to this many steps apart are equal but for rounding.
CLOSE = 16
#: Provinces and countries that may overlap are found by the squares of a grid, in degrees.
CELL = 1.0
#: A province is in a country if they share more than this, in square degrees.
LEAST_SHARED = 1e-9

SHAPE = T.StructType([T.StructField("the_geom", T.BinaryType()), *(T.StructField(c, T.DoubleType()) for c in ("area", "xmin", "ymin", "xmax", "ymax"))])

Node = tuple[float, int]


def _joined(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``y`` as numbers of steps; those of one ``x`` that differ by rounding only become equal."""
    y = np.rint(y / HEIGHT_STEP).astype(np.int64)
    order = np.lexsort((y, x))
    fresh = np.r_[True, (np.diff(x[order]) != 0) | (np.diff(y[order]) > CLOSE)][: len(y)]
    y[order] = y[order][fresh][np.cumsum(fresh) - 1]
    return y


def _sides(polygons: list[list[np.ndarray]]) -> list[tuple[Node, Node, tuple]]:
    """Directed sides (from, to, line they lie on) around the union, which is always to their left."""
    parts = [(left, right, edges, np.full(len(left), sign)) for left, right, below, above in covered_strips(polygons) for edges, sign in ((below, 1), (above, -1))]
    if not parts:
        return []
    left, right, edges, signs = map(np.concatenate, zip(*parts, strict=True))
    ends = [np.where(x == edges[:, 0], edges[:, 1], np.where(x == edges[:, 2], edges[:, 3], height(edges, x))) for x in (left, right)]
    at_left, at_right = np.split(_joined(np.r_[left, right], np.concatenate(ends)), 2)

    net: dict[tuple, int] = defaultdict(int)
    lines: dict[tuple, tuple] = {}
    upright: dict[float, dict[int, int]] = defaultdict(lambda: defaultdict(int))
    for x0, x1, y0, y1, edge, sign in zip(*(c.tolist() for c in (left, right, at_left, at_right, edges, signs)), strict=True):
        side = (x0, y0), (x1, y1)
        net[side] += sign
        lines[side] = tuple(edge)
        upright[x0][y0] -= sign
        upright[x1][y1] += sign
    found = [(a, b, lines[a, b]) if n > 0 else (b, a, lines[a, b]) for (a, b), n in net.items() if n]
    for x, steps in upright.items():
        heights, up = sorted(steps), 0
        for y, above in zip(heights, heights[1:]):
            up += steps[y]
            if up:
                found.append(((x, y), (x, above), (x,)) if up > 0 else ((x, above), (x, y), (x,)))
    return found


def _angle(a: Node, b: Node) -> float:
    return float(np.arctan2((b[1] - a[1]) * HEIGHT_STEP, b[0] - a[0]))


def union_rings(polygons: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Closed rings around the union of polygons and its holes; none meets itself."""
    leaving: dict[Node, list[tuple[Node, tuple]]] = defaultdict(list)
    for a, b, line in _sides(polygons):
        leaving[a].append((b, line))
    rings, crowded = [], {node for node, ways in leaving.items() if len(ways) > 1}  # where rings may touch
    for start in list(leaving):
        while leaving[start]:
            path, lines, place, came = [start], [], {start: 0}, None
            while path:
                here, ways = path[-1], leaving[path[-1]]
                if not ways:
                    break
                turn = 0
                if len(ways) > 1 and came:  # stay with the area to the left: the first way clockwise from where we came
                    back = _angle(here, came)
                    turn = min(range(len(ways)), key=lambda k: (back - _angle(here, ways[k][0])) % (2 * np.pi))
                there, line = ways.pop(turn)
                lines.append(line)
                came = here
                if there not in place:
                    place[there] = len(path)
                    path.append(there)
                    continue
                at = place[there]
                loop, own = path[at:], lines[at:]
                corners = [node for k, node in enumerate(loop) if own[k] != own[k - 1] or node in crowded]
                if len(corners) > 2:
                    rings.append(np.array([(x, y * HEIGHT_STEP) for x, y in [*corners, corners[0]]]))
                for node in loop[1:]:
                    del place[node]
                del path[at + 1 :], lines[at:]
    return rings


def _polygons(way: bytes, mercator: bool) -> list[list[np.ndarray]]:
    """The polygons of a WKB geometry in lon/lat, each a list of rings."""
    found: dict[int, list[np.ndarray]] = defaultdict(list)
    for part, _, dim, xy in parse_wkb(way)[1]:
        if dim == 2 and len(xy):
            if mercator:
                xy = np.degrees(np.c_[xy[:, 0] / EARTH_RADIUS, np.arctan(np.sinh(xy[:, 1] / EARTH_RADIUS))])
            found[part].append(xy)
    return list(found.values())


@F.arrow_udf(SHAPE)
def _union(ways: pa.Array) -> pa.Array:
    rows = []
    for shapes in ways.to_pylist():
        polygons = [p for way in shapes for p in _polygons(way, True)]
        rings = union_rings(polygons)
        xy = np.concatenate(rings) if rings else np.full((1, 2), np.nan)
        box = [None if np.isnan(v) else float(v) for v in (*xy.min(axis=0), *xy.max(axis=0))]
        rows.append(dict(zip(SHAPE.names, (multipolygon_wkb(nest_rings(rings)), union_area(polygons), *box), strict=True)))
    return pa.array(rows, pa.struct([("the_geom", pa.binary()), *((c, pa.float64()) for c in SHAPE.names[1:])]))


@F.arrow_udf(T.DoubleType())
def _area_with(one: pa.Array, other: pa.Array) -> pa.Array:
    """Area that two lon/lat WKB geometries cover together."""
    pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
    return pa.array([union_area(_polygons(a, False) + _polygons(b, False)) for a, b in pairs], pa.float64())


def _cells(low: str, high: str) -> Column:
    return F.sequence(F.floor(F.col(low) / CELL), F.floor(F.col(high) / CELL))


def admin_boundaries(polygons: DataFrame, country_level: int = 2, province_level: int = 4) -> DataFrame:
    """Per country and province: level, osm_id, name, country, area and the_geom.

    Takes named polygons tagged as administrative boundaries of the two levels.  The
    shape, in lon/lat, is the union of all rows with one id; ``area`` is in square
    degrees.  Of several names the first in code-point order stays.  A province's
    ``country`` is that which covers most of it, of equal ones that with the least id;
    null if none does.
    """
    admin_level = F.trim("admin_level")
    level = F.when(admin_level == str(country_level), "country").when(admin_level == str(province_level), "province")
    named = polygons.where((F.col("boundary") == "administrative") & F.col("osm_id").isNotNull() & (F.trim("name") != ""))
    rows = named.select(level.alias("level"), "osm_id", "name", "way").where("level IS NOT NULL")
    shapes = rows.groupBy("level", "osm_id").agg(F.min("name").alias("name"), F.collect_set("way").alias("ways"))  # as many as datasets cut it differently
    areas = shapes.select("level", "osm_id", "name", _union("ways").alias("shape")).select("level", "osm_id", "name", "shape.*")

    squares = areas.select("level", "osm_id", F.explode(_cells("xmin", "xmax")).alias("cx"), "ymin", "ymax")
    squares = squares.select("level", "osm_id", "cx", F.explode(_cells("ymin", "ymax")).alias("cy"))
    provinces, countries = (squares.where(F.col("level") == kind).select(F.col("osm_id").alias(kind), "cx", "cy") for kind in ("province", "country"))
    near = provinces.join(countries, ["cx", "cy"]).select("province", "country").distinct()
    for kind in ("province", "country"):
        own = areas.where(F.col("level") == kind)
        near = near.join(own.select(F.col("osm_id").alias(kind), F.struct("name", "area", "the_geom").alias(f"{kind}_is")), kind)
    shared = F.col("province_is.area") + F.col("country_is.area") - _area_with("province_is.the_geom", "country_is.the_geom")
    met = near.select("province", "country", F.col("country_is.name").alias("name"), shared.alias("shared")).where(F.col("shared") > LEAST_SHARED)
    most = met.groupBy("province").agg(F.max_by("name", F.struct("shared", -F.col("country"))).alias("country"))
    of_province = most.select(F.lit("province").alias("level"), F.col("province").alias("osm_id"), "country")
    return areas.join(of_province, ["level", "osm_id"], "left").select("level", "osm_id", "name", "country", "area", "the_geom")
