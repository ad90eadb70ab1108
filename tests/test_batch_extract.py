"""Batch extracts of many geographies, and the decoding of geometries that they rest on."""

import struct

import pyarrow as pa
import pytest

from carta.functions.wkb import _decode_batch
from carta.operators import extract as X
from helpers import box, wkb_collection, wkb_line, wkb_multipolygon, wkb_point, wkb_polygon


@pytest.fixture()
def without_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_equal_rows_are_found_without_another_shuffle(spark, without_broadcast, capsys):
    schema = "osm_id long, name string, way_area double, way binary, dataset string"
    inside, outside = wkb_point(1, 1), wkb_point(9, 9)
    rows = [(1, "a", 0.0, inside, "x"), (1, "a", -0.0, inside, "y"), (1, None, None, inside, "y"), (2, "a", 0.0, outside, "x")]
    resolved = spark.createDataFrame(
        [(s, "f", wkb_polygon(box(0, 0, size, size), mercator=False)) for s, size in (("small", 2), ("large", 3))],
        "stem string, folder string, the_geom binary",
    )
    found = X.batch_extract({"point": spark.createDataFrame(rows, schema)}, resolved, n_datasets=2)["points"]
    assert found.columns == ["stem", "folder", "osm_id", "name", "way_area", "way"]
    assert sorted((r.stem, r.osm_id, str(r.name)) for r in found.collect()) == [
        ("large", 1, "None"), ("large", 1, "a"), ("small", 1, "None"), ("small", 1, "a")
    ]
    found.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("stem" in line for line in shuffles)


def test_mixed_geometries_are_decoded_as_each_alone():
    ring = box(0, 0, 2, 2)
    values = [
        wkb_point(1, 2), None, wkb_line([(0, 0), (1, 1), (2, 5)]), wkb_polygon(ring), wkb_polygon(box(0, 0, 9, 9), [ring]),
        wkb_multipolygon([(ring, []), (box(4, 4, 5, 5), [])]), wkb_collection([wkb_point(3, 3)]), wkb_line([]),
        struct.pack("<BIdd", 1, 1, float("nan"), float("nan")), struct.pack(">BIdd", 0, 1, 5.0, 6.0), wkb_point(7, 8),
    ]
    batch = _decode_batch(pa.array([b"", *values], pa.binary())[1:], mercator=True).to_pylist()
    alone = [_decode_batch(pa.array([v], pa.binary()), mercator=True).to_pylist()[0] for v in values]
    assert batch == alone
    assert [None if g is None else len(g["rings"]) for g in batch] == [1, None, 1, 1, 2, 2, 1, 1, 0, 1, 1]
