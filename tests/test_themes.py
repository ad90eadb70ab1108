"""Themed and stale extracts and road lengths, against plain loops with the JTS library bundled with Spark."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from carta.functions.tags import filter_tags
from carta.functions.wkb import mercator_to_lonlat, parse_wkb
from carta.operators import extract as X
from carta.operators import spatial as S
from carta.plans import theme_jobs
from carta.plans.spatial_jobs import extract_name
from carta.sources.tables import read_table, scan_layer
from helpers import box, wkb_line, wkb_point, wkb_polygon

RADIUS = 6371008.8


def _arc(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * RADIUS * math.asin(math.sqrt(h))


@pytest.fixture(scope="module")
def jts(spark, data_dir):
    """The smallest sample's folder, a reader of lon/lat WKB, and the countries by name."""
    root, reader = str(data_dir / "sf0.001"), spark._jvm.org.locationtech.jts.io.WKBReader()
    countries = defaultdict(list)
    for r in read_table(spark, root, "country_bounds").collect():
        if r.name is not None:
            countries[r.name].append(reader.read(bytes(r.the_geom)))
    return root, reader, dict(countries)


def _lonlat(reader, way):
    """A layer geometry in lon/lat, and its box."""
    kind, rings = parse_wkb(bytes(way))
    shapes = defaultdict(list)
    for part, _, dim, xy in rings:
        shapes[part].append((dim, [mercator_to_lonlat(*p) for p in xy]))
    out = []
    for (dim, first), *holes in shapes.values():
        out.append(wkb_point(*first[0], mercator=False) if dim == 0 else wkb_line(first, mercator=False) if dim == 1 else wkb_polygon(first, [h for _, h in holes], mercator=False))
    return [reader.read(g) for g in out]


def test_lengths_of_lines_cut_by_an_outline_with_a_hole(spark):
    outlines = [("in", wkb_polygon(box(0, 0, 10, 10), [box(4, 4, 6, 6)], mercator=False)), ("in", wkb_polygon(box(8, 0, 12, 10), mercator=False)), ("other", wkb_polygon(box(11, 4, 14, 6), mercator=False))]
    bounds = X.with_boundary_ids(spark.createDataFrame(outlines, "name string, the_geom binary"))
    line = [(-3, 5), (3, 5), (20, 5)]
    decoded = S.decode_features(spark.createDataFrame([(wkb_line(line),), (wkb_line([(4, 20), (5, 21)]),)], "way binary"))
    found = S.lengths_inside(decoded, X.boundary_index(bounds), bounds.selectExpr("bid", "name AS owner"), RADIUS)
    lengths = {r.owner: r.length for r in found.collect()}
    stretches = {"in": [(0, 4), (6, 12)], "other": [(11, 14)]}
    expected = {k: sum(_arc((a, 5), (b, 5)) for a, b in parts) for k, parts in stretches.items()}
    assert lengths == pytest.approx(expected, rel=1e-3)  # a long piece is shorter on the sphere than in parts


def test_road_lengths_agree_with_jts(spark, jts):
    root, reader, countries = jts
    classes = {f"{c}{end}": c for c in theme_jobs.ROAD_CLASSES for end in ("", "_link")} | {c: c for c in theme_jobs.MINOR_CLASSES}
    expected = Counter()
    for r in scan_layer(spark, root, "line").drop("dataset").distinct().collect():
        if r.highway in classes:
            for line in _lonlat(reader, r.way):
                for name, shapes in countries.items():
                    met = [s for s in shapes if s.intersects(line)]
                    if met:
                        area = met[0] if len(met) == 1 else met[0].union(met[1])
                        cut = area.intersection(line)
                        for k in range(cut.getNumGeometries()):
                            points = [(p.getX(), p.getY()) for p in cut.getGeometryN(k).getCoordinates()]
                            expected[name, classes[r.highway]] += sum(map(_arc, points, points[1:])) / 1000
    found = {(r.country, r["class"]): r.km for r in theme_jobs.road_lengths(spark, root).collect()}
    assert found == pytest.approx({k: v for k, v in expected.items() if v >= 0.001}, rel=1e-5, abs=1e-3)
