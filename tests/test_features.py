"""Building point, line and polygon features from element tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carta.functions.wkb import decode_mercator, parse_wkb
from carta.plans import sync_jobs

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
NODE_SCHEMA = "id long, dataset string, version int, ts timestamp, uid long, user string, changeset long, lon double, lat double, tags array<struct<key:string,value:string>>"
WAY_SCHEMA = "id long, dataset string, version int, ts timestamp, uid long, user string, changeset long, nodes array<bigint>, tags array<struct<key:string,value:string>>"


def tags(**kv):
    return [{"key": k.replace("__", ":"), "value": v} for k, v in kv.items()]


@pytest.fixture(scope="module")
def elements(spark):
    coords = {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (1.0, 1.0), 4: (0.0, 1.0), 5: (2.0, 2.0)}
    nodes = [(i, "d", 1, TS, 1, "u", 1, x, y, []) for i, (x, y) in coords.items()]
    nodes.append((6, "d", 1, TS, 1, "u", 1, 5.0, 5.0, tags(amenity="cafe", name="Café", addr__housename="Old Mill")))
    ways = [
        (10, "d", 1, TS, 1, "u", 1, [1, 2, 3, 4, 1], tags(building="yes")),  # closed, area key: polygon
        (11, "d", 1, TS, 1, "u", 1, [1, 2, 3, 4, 1], tags(building="yes", area="no")),  # area=no: line
        (12, "d", 1, TS, 1, "u", 1, [1, 2, 3, 4, 1], tags(highway="pedestrian", area="yes")),  # area=yes: polygon
        (13, "d", 1, TS, 1, "u", 1, [1, 2, 2, 99, 5], tags(highway="track")),  # repeated and missing nodes
        (14, "d", 1, TS, 1, "u", 1, [1, 98], tags(highway="path")),  # one vertex left: dropped
        (15, "d", 1, TS, 1, "u", 1, [1, 2, 3], []),  # untagged: no feature
        (16, "d", 1, TS, 1, "u", 1, [1, 2, 3, 1], tags(highway="residential")),  # closed but no area key: line
        (17, "d", 1, TS, 1, "u", 1, [99, 1, 2, 3], tags(building="yes")),  # an area that isn't closed: line
        (18, "d", 1, TS, 1, "u", 1, [99, 1, 2, 3, 1], tags(building="yes")),  # closed by the nodes that exist: polygon
    ]
    return spark.createDataFrame(nodes, NODE_SCHEMA), spark.createDataFrame(ways, WAY_SCHEMA)


def _lonlat(way: bytes):
    _, rings = parse_wkb(way)
    from carta.functions.wkb import mercator_to_lonlat

    return [tuple(round(v, 9) for v in mercator_to_lonlat(x, y)) for x, y in rings[0][3]]


def test_built_polygons_agree_with_way_area(spark, data_dir):
    root = str(data_dir / "sf0.001")
    polys = sync_jobs.build_polygons(spark, root).select(F.col("osm_id").alias("id"), "dataset", "way_area", "way")
    areas = sync_jobs.way_area(spark, root).withColumnRenamed("way_area", "expected")
    joined = polys.join(areas, ["dataset", "id"]).collect()
    assert joined
    for r in joined:
        assert r.way_area == pytest.approx(r.expected, rel=1e-9)
    decoded = polys.select(decode_mercator("way")["gtype"].alias("t")).distinct().collect()
    assert [r.t for r in decoded] == [3]


REL_SCHEMA = "id long, dataset string, version int, ts timestamp, uid long, user string, changeset long, members array<struct<type:string,ref:bigint,role:string>>, tags array<struct<key:string,value:string>>"
