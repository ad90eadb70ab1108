"""Spatial predicates and joins, against hand-worked cases and the JTS library bundled with Spark."""

from __future__ import annotations

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from carta.operators import extract as X
from carta.operators import spatial as S
from helpers import box, wkb_collection, wkb_line, wkb_multipolygon, wkb_point, wkb_polygon

# The boundary: square (0,0)-(10,10) with the hole (4,4)-(6,6).
SQUARE = wkb_polygon(box(0, 0, 10, 10), [box(4, 4, 6, 6)], mercator=False)

# (name, layer, geometry, intersects, touches, distance, kept by the layer's join)
CASES = [
    ("pt_inside", "point", wkb_point(1, 1), True, False, 0.0, True),
    ("pt_outline", "point", wkb_point(10, 5), True, True, 0.0, True),
    ("pt_hole_edge", "point", wkb_point(4, 5), True, True, 0.0, True),
    ("pt_in_hole", "point", wkb_point(5, 5), False, False, 1.0, False),
    ("pt_outside", "point", wkb_point(11, 5), False, False, 1.0, False),
    ("ln_crossing", "line", wkb_line([(-1, 1), (11, 1)]), True, False, 0.0, True),
    ("ln_corner", "line", wkb_line([(10, 10), (12, 12)]), True, True, 0.0, True),
    ("ln_boxes_only", "line", wkb_line([(9, 12), (12, 9)]), False, False, 0.70710678, False),
    ("pg_shared_edge", "polygon", wkb_polygon(box(10, 0, 12, 2)), True, True, 0.0, False),
    ("pg_shared_corner", "polygon", wkb_polygon(box(10, 10, 12, 12)), True, True, 0.0, False),
    ("pg_fills_hole", "polygon", wkb_polygon(box(4, 4, 6, 6)), True, True, 0.0, False),
    ("pg_inside_on_outline", "polygon", wkb_polygon(box(0, 0, 2, 2)), True, False, 0.0, True),
    ("pg_contains", "polygon", wkb_polygon(box(-1, -1, 11, 11)), True, False, 0.0, True),
    ("pg_crosses", "polygon", wkb_polygon(box(-1, 1, 11, 2)), True, False, 0.0, True),
    ("pg_itself", "polygon", wkb_polygon(box(0, 0, 10, 10), [box(4, 4, 6, 6)]), True, False, 0.0, True),
]


@pytest.fixture(scope="module")
def square(spark):
    bounds = X.with_boundary_ids(spark.createDataFrame([("sq", SQUARE)], "name string, the_geom binary"))
    return bounds, X.boundary_index(bounds, cell=1.0)


def _features(spark, layer):
    rows = [(i, name, geom) for i, (name, kind, geom, *_rest) in enumerate(CASES) if kind == layer]
    return spark.createDataFrame(rows, "osm_id long, dataset string, way binary")


@pytest.mark.parametrize("layer", ["point", "line", "polygon"])
def test_join_keeps_expected_features(spark, square, layer):
    bounds, index = square
    got = {r.dataset for r in X.spatial_join(_features(spark, layer), layer, bounds, index).collect()}
    want = {name for name, kind, *_r, kept in CASES if kind == layer and kept}
    assert got == want


@pytest.mark.parametrize("layer", ["point", "line", "polygon"])
def test_intersects_and_touches(spark, square, layer):
    bounds, index = square
    feats = _features(spark, layer)
    decoded = S.decode_features(feats.select("way"))
    flags = S.match_features(decoded, index, polygons=True)
    keyed = feats.select("dataset", *S.geometry_key(F.col("way")))
    got = {r.dataset: (r.hit, r.strict) for r in keyed.join(flags, ["gk1", "gk2"]).collect()}
    for name, kind, _g, inter, touch, _d, _k in CASES:
        if kind != layer:
            continue
        assert (name in got) == inter, name
        if inter and layer == "polygon":
            assert (not got[name][1]) == touch, name


def test_distances(spark, square):
    bounds, index = square
    for layer in ("point", "line", "polygon"):
        feats = _features(spark, layer)
        got = {r.dataset: r.distance for r in X.distance_join(feats, layer, bounds, index, 2.0).collect()}
        for name, kind, _g, _i, _t, dist, _k in CASES:
            if kind == layer:
                assert got[name] == pytest.approx(dist, abs=1e-6), name


def test_radius_in_degrees_and_polygon_strictness(spark, square):
    bounds, index = square
    feats = spark.createDataFrame(
        [(1, "near", wkb_polygon(box(10.5, 0, 11, 1))), (2, "far", wkb_polygon(box(11, 0, 12, 1)))],
        "osm_id long, dataset string, way binary",
    )
    got = {r.dataset for r in X.distance_join(feats, "polygon", bounds, index, 0.5).collect()}
    # Polygons need a distance below the radius; exactly 0.5 away is out.
    assert got == set()
    got = {r.dataset for r in X.distance_join(feats, "polygon", bounds, index, 0.6).collect()}
    assert got == {"near"}


def test_collection_boundary_and_cell_size_invariance(spark):
    # A region made of two polygons sharing an edge, as a geometry collection.
    region = wkb_collection(
        [wkb_polygon(box(0, 0, 5, 5), mercator=False), wkb_polygon(box(5, 0, 10, 5), mercator=False)]
    )
    bounds = X.with_boundary_ids(spark.createDataFrame([("r", region)], "name string, the_geom binary"))
    feats = spark.createDataFrame(
        [(i, f"p{i}", wkb_point(x, y)) for i, (x, y) in enumerate([(1, 1), (5, 2), (9, 4), (11, 1), (5, 6)])],
        "osm_id long, dataset string, way binary",
    )
    results = []
    for cell in (0.3, 1.0, 4.0):
        index = X.boundary_index(bounds, cell=cell)
        results.append(sorted(r.dataset for r in X.spatial_join(feats, "point", bounds, index).collect()))
    assert results[0] == ["p0", "p1", "p2"]
    assert all(r == results[0] for r in results)


def test_repeated_rows_keep_multiplicity(spark, square):
    bounds, index = square
    g = wkb_point(1, 1)
    feats = spark.createDataFrame([(1, "a", g), (1, "a", g), (2, "b", g)], "osm_id long, dataset string, way binary")
    twice = bounds.unionByName(bounds)
    got = X.spatial_join(feats, "point", twice, index).count()
    assert got == 6


def _jts(spark):
    jvm = spark._jvm
    return jvm.org.locationtech.jts.io.WKBReader()


def _random_cases(seed: int):
    rnd = random.Random(seed)
    step = 0.25

    def pt():
        return rnd.randint(-4, 44) * step, rnd.randint(-4, 44) * step

    feats = []
    for i in range(60):
        feats.append(("point", wkb_point(*pt(), mercator=False)))
    for i in range(60):
        feats.append(("line", wkb_line([pt() for _ in range(rnd.randint(2, 4))], mercator=False)))
    for i in range(60):
        x0, y0 = pt()
        w, h = rnd.randint(1, 12) * step, rnd.randint(1, 12) * step
        feats.append(("polygon", wkb_polygon(box(x0, y0, x0 + w, y0 + h), mercator=False)))
    shell = [(0, 0), (8, 0), (8, 3), (5, 3), (5, 8), (0, 8)]
    boundary = wkb_multipolygon([(shell, [box(1, 1, 3, 3)]), (box(6, 5, 10, 9), [])], mercator=False)
    return feats, boundary


@pytest.mark.parametrize("seed", [1, 2])
def test_agrees_with_jts_on_a_lattice(spark, seed):
    feats, boundary = _random_cases(seed)
    reader = _jts(spark)
    b = reader.read(boundary)
    bounds = X.with_boundary_ids(spark.createDataFrame([("b", boundary)], "name string, the_geom binary"))
    index = X.boundary_index(bounds, cell=0.5)
    rows = [(i, kind, geom) for i, (kind, geom) in enumerate(feats)]
    df = spark.createDataFrame(rows, "osm_id long, dataset string, way binary")
    decoded = S.decode_features(df.select("way"), mercator=False)
    flags = S.match_features(decoded, index, polygons=True)
    keyed = df.select("osm_id", "dataset", *S.geometry_key(F.col("way")))
    got = {r.osm_id: (r.hit, r.strict) for r in keyed.join(flags, ["gk1", "gk2"]).collect()}
    for i, (kind, geom) in enumerate(feats):
        g = reader.read(geom)
        assert (i in got) == bool(g.intersects(b)), (kind, g.toText())
        if kind == "polygon" and i in got:
            assert got[i][1] == (not g.touches(b)), (kind, g.toText())


def test_metres_buffer_agrees_with_sampled_haversine(spark, data_dir):
    import numpy as np
    import pyarrow.parquet as pq

    from carta.functions.wkb import mercator_to_lonlat, parse_wkb
    from carta.plans import spatial_jobs

    root = str(data_dir / "sf0.001")
    radius = 5000.0
    got = {
        (r.osm_id, r.dataset, r.country)
        for r in spatial_jobs.spatial_join_buffered_metres(spark, root, radius).where("layer = 'points'").collect()
    }
    reader = _jts(spark)
    wktr = spark._jvm.org.locationtech.jts.io.WKTReader()
    countries = pq.read_table(f"{root}/country_bounds.parquet").to_pylist()
    outlines = []
    for c in countries:
        _, rings = parse_wkb(c["the_geom"])
        dense = []
        for *_ids, xy in rings:
            for (x1, y1), (x2, y2) in zip(xy[:-1], xy[1:]):
                t = np.linspace(0.0, 1.0, 100)
                dense.append(np.column_stack([x1 + t * (x2 - x1), y1 + t * (y2 - y1)]))
        outlines.append((c["name"], reader.read(c["the_geom"]), np.radians(np.vstack(dense))))
    points = pq.read_table(f"{root}/map_points.parquet", columns=["osm_id", "dataset", "way"]).to_pylist()
    checked = 0
    for p in points:
        _, rings = parse_wkb(p["way"])
        lon, lat = mercator_to_lonlat(*rings[0][3][0])
        pt = wktr.read(f"POINT ({lon!r} {lat!r})")
        for name, geom, dense in outlines:
            if geom.intersects(pt):
                d = 0.0
            else:
                dl = dense[:, 1] - np.radians(lat)
                dn = dense[:, 0] - np.radians(lon)
                a = np.sin(dl / 2) ** 2 + np.cos(np.radians(lat)) * np.cos(dense[:, 1]) * np.sin(dn / 2) ** 2
                d = float(np.min(2 * 6371008.8 * np.arcsin(np.sqrt(a))))
            if abs(d - radius) < 0.005 * radius:
                continue
            checked += 1
            assert ((p["osm_id"], p["dataset"], name) in got) == (d <= radius), (p["osm_id"], name, d)
    assert checked > 0


def _triangle(rnd, size=6):
    while True:
        (ax, ay), (bx, by), (cx, cy) = corners = [(rnd.randint(0, size), rnd.randint(0, size)) for _ in range(3)]
        if (bx - ax) * (cy - ay) != (by - ay) * (cx - ax):
            return corners


@pytest.mark.parametrize("cell", [0.7, 3.0])
def test_slanted_polygons_with_shared_corners_agree_with_jts(spark, cell):
    rnd, reader = random.Random(11), _jts(spark)
    outlines = [box(1, 1, 5, 5), [(3, 0), (6, 3), (3, 6), (0, 3)], *(_triangle(rnd) for _ in range(5))]
    shapes = [[(1, 1), (5, 5), (1, 9)], box(0, 0, 6, 6), *(_triangle(rnd) for _ in range(70))]
    bounds = X.with_boundary_ids(
        spark.createDataFrame([(str(k), wkb_polygon(o, mercator=False)) for k, o in enumerate(outlines)], "name string, the_geom binary")
    )
    feats = spark.createDataFrame([(k, wkb_polygon(s, mercator=False)) for k, s in enumerate(shapes)], "k long, way binary")
    flags = S.match_features(S.decode_features(feats.select("way"), mercator=False), X.boundary_index(bounds, cell=cell), polygons=True)
    keyed = feats.select("k", *S.geometry_key(F.col("way"))).join(flags, ["gk1", "gk2"]).join(bounds.select("bid", "name"), "bid")
    got = {(r.k, int(r["name"])): r.strict for r in keyed.collect()}
    want = {}
    for k, shape in enumerate(shapes):
        a = reader.read(wkb_polygon(shape, mercator=False))
        for n, outline in enumerate(outlines):
            b = reader.read(wkb_polygon(outline, mercator=False))
            if a.intersects(b):
                want[k, n] = not a.touches(b)
    assert got == want


@pytest.mark.parametrize("cell", [0.1, 0.25])
def test_slanted_lines_near_a_finely_cut_outline_agree_with_jts(spark, cell):
    rnd, reader = random.Random(5), _jts(spark)
    turn = [2 * math.pi * k / 90 for k in range(90)]
    outline = wkb_polygon([(10.07 + 0.1 * math.cos(t), 10.03 + 0.1 * math.sin(t)) for t in turn], mercator=False)
    bounds = X.with_boundary_ids(spark.createDataFrame([("round", outline)], "name string, the_geom binary"))

    def place():
        return rnd.uniform(9.5, 10.6), rnd.uniform(9.5, 10.6)

    lines = [wkb_line([place(), place()], mercator=False) for _ in range(150)]
    feats = spark.createDataFrame([(k, w) for k, w in enumerate(lines)], "k long, way binary")
    near = S.distance_features(S.decode_features(feats.select("way"), mercator=False), X.boundary_index(bounds, cell=cell), 0.05, polygons=False)
    got = {r.k: r.distance for r in feats.select("k", *S.geometry_key(F.col("way"))).join(near, ["gk1", "gk2"]).collect()}
    shape = reader.read(outline)
    want = {k: d for k, line in enumerate(lines) if (d := reader.read(line).distance(shape)) <= 0.05}
    assert got == pytest.approx(want, abs=1e-9)


def test_short_features_away_from_outlines_are_tested_as_points(spark, square):
    _bounds, index = square
    shapes = {
        "inside": wkb_line([(2.2, 2.2), (2.4, 2.3), (2.6, 2.2)]), "outside": wkb_polygon(box(12.2, 2.2, 12.4, 2.4)),
        "beside_outline": wkb_polygon(box(9.6, 2.2, 9.8, 2.4)), "on_outline": wkb_line([(9.8, 2.2), (10, 2.3), (9.8, 2.4)]),
        "two_cells": wkb_line([(2.2, 2.2), (2.4, 2.3), (3.2, 2.2)]),
    }
    feats = spark.createDataFrame(list(shapes.items()), "name string, way binary")
    reduced = S.away_from_outlines_as_points(S.decode_features(feats.select("way")), index)
    sizes = reduced.select("gk1", F.size(F.flatten("g.rings.xs")).alias("n"))
    got = {r["name"]: r.n for r in feats.select("name", *S.geometry_key(F.col("way"))).join(sizes, "gk1").collect()}
    assert got == {"inside": 1, "outside": 1, "beside_outline": 1, "on_outline": 3, "two_cells": 3}


def test_the_jvm_can_compile_the_tests_of_lines(spark, square, capsys):
    _bounds, index = square
    decoded = S.decode_features(_features(spark, "line").select("way"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # with it, code is generated only as the stages run
    try:
        S.match_features(decoded, index, polygons=False).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
