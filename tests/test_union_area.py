"""Area of overlapping polygons, against hand-worked cases and the JTS library bundled with Spark."""

from __future__ import annotations

import random

import numpy as np
import pytest

from carta.functions.union_area import union_area
from carta.operators.boundaries import normalize_boundary
from helpers import box, wkb_collection, wkb_line, wkb_polygon


def _area(*polygons):
    return union_area([[np.array(ring, float) for ring in rings] for rings in polygons])


def test_overlaps_count_once():
    assert _area([box(0, 0, 2, 2)], [box(1, 1, 3, 3)]) == pytest.approx(7)
    assert _area([box(0, 0, 2, 2)], [box(2, 0, 3, 2)]) == pytest.approx(6)
    assert _area([box(0, 0, 2, 2)], [box(0, 0, 2, 2)]) == pytest.approx(4)


def test_holes_are_left_out_unless_another_polygon_covers_them():
    ring = [box(0, 0, 4, 4), box(1, 1, 3, 3)]
    assert _area(ring) == pytest.approx(12)
    assert _area(ring, [box(1, 1, 2, 3)]) == pytest.approx(14)
    assert _area() == 0


@pytest.mark.parametrize("size", [4, 1000])
def test_random_triangles_agree_with_jts(spark, size):
    rnd, reader = random.Random(size), spark._jvm.org.locationtech.jts.io.WKBReader()
    for _ in range(30):
        shapes = []
        while len(shapes) < 6:
            (ax, ay), (bx, by), (cx, cy) = corners = [(rnd.randint(0, size), rnd.randint(0, size)) for _ in range(3)]
            if (bx - ax) * (cy - ay) != (by - ay) * (cx - ax):
                shapes.append(corners)
        union = reader.read(wkb_polygon(shapes[0], mercator=False))
        for shape in shapes[1:]:
            union = union.union(reader.read(wkb_polygon(shape, mercator=False)))
        assert _area(*([s] for s in shapes)) == pytest.approx(union.getArea(), rel=1e-9)


def test_collections_keep_their_areas_only(spark):
    both = wkb_collection([wkb_polygon(box(0, 0, 2, 2), mercator=False), wkb_polygon(box(1, 0, 3, 2), mercator=False), wkb_line([(0, 0), (9, 9)], False)])
    rows = spark.createDataFrame([("both", both), ("line", wkb_line([(0, 0), (1, 1)], False)), ("none", None)], "name string, the_geom binary")
    got = {r.name: r for r in normalize_boundary(rows, ["name"]).collect()}
    assert got["both"].area == pytest.approx(6) and (got["both"].xmin, got["both"].xmax) == (0, 3)
    assert got["line"].area is None and got["none"].area is None
