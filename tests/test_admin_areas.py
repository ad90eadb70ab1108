"""Boundaries made from administrative areas, and the shape of overlapping polygons against JTS."""

from __future__ import annotations

import random

import numpy as np
import pytest
from carta.operators.admin_areas import admin_boundaries
from carta.sources.tables import read_table
from helpers import box, wkb_multipolygon, wkb_polygon

SCHEMA = "osm_id long, name string, boundary string, admin_level string, way binary, dataset string"


def _jts(spark, wkb):
    return spark._jvm.org.locationtech.jts.io.WKBReader().read(wkb)


def test_provinces_get_the_country_that_covers_most_of_them(spark):
    def row(osm_id, name, level, *shape, boundary="administrative", dataset="a"):
        return osm_id, name, boundary, level, wkb_polygon(*shape), dataset

    rows = [
        row(1, "West", "2", box(0, 0, 2, 2)),
        row(1, "West", "2", box(0, 0, 2, 2)),
        row(1, " Western", " 2", box(1, 0, 3, 2), dataset="b"),
        row(2, "East", "2 ", box(3, 0, 6, 2)),
        row(10, "Border", "4", box(2.5, 0, 4, 1)),
        row(10, "Border", "4", box(2.5, 0, 4, 1), dataset="b"),
        row(11, "Even", "4", box(2.5, 0, 3.5, 1)),
        row(12, "Beyond", "4", box(6, 0, 7, 1)),
        (13, "Islands", "administrative", "4", wkb_multipolygon([(box(0, 0, 1, 1), []), (box(4, 0, 4.5, 1), [])]), "a"),
        row(14, " ", "4", box(0, 0, 1, 1)),
        row(15, None, "4", box(0, 0, 1, 1)),
        row(None, "No id", "4", box(0, 0, 1, 1)),
        row(16, "Park", "4", box(0, 0, 1, 1), boundary="national_park"),
        row(17, "Town", "8", box(0, 0, 1, 1)),
    ]
    found = {(r.level, r.osm_id): r for r in admin_boundaries(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r.name, r.country) for k, r in found.items()} == {
        ("country", 1): (" Western", None),
        ("country", 2): ("East", None),
        ("province", 10): ("Border", "East"),
        ("province", 11): ("Even", " Western"),
        ("province", 12): ("Beyond", None),
        ("province", 13): ("Islands", " Western"),
    }
    assert found["country", 1].area == pytest.approx(6)
    for r in found.values():
        assert _jts(spark, bytes(r.the_geom)).getArea() == pytest.approx(r.area, rel=1e-9)
