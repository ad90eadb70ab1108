"""What mirrors lack, and datasets merged into one, on small hand-made tables."""

from __future__ import annotations
from carta.operators.element_extracts import element_extracts
from carta.sources.tables import read_table
from helpers import box, wkb_polygon

ELEMENTS = "dataset string, type string, id long, nodes array<long>, members array<struct<type:string,ref:long,role:string>>"


def test_areas_hold_complete_ways_and_nested_relations(spark):
    frame = wkb_polygon(box(0, 0, 4, 4), [box(1, 1, 3, 3)], mercator=False)
    areas = spark.createDataFrame([("A", frame), ("B", wkb_polygon(box(4, 0, 8, 4), mercator=False)), ("B", wkb_polygon(box(9, 0, 10, 4), mercator=False))], "name string, the_geom binary")
    places = {1: (0.5, 0.5), 2: (2, 2), 3: (4, 2), 4: (9.5, 1), 5: (20, 20)}
    nodes = spark.createDataFrame([("x", i, float(a), float(b)) for i, (a, b) in places.items()] + [("y", 1, 20.0, 20.0)], "dataset string, id long, lon double, lat double")
    ways = spark.createDataFrame([("x", 1, [1, 2, 77]), ("x", 2, [2, 5]), ("x", 3, [4, 5]), ("y", 1, [1]), ("x", 4, [])], "dataset string, id long, nodes array<long>")
    members = {1: [("node", 2, "")], 2: [("way", 3, "")], 3: [("relation", 2, "")], 4: [("relation", 3, ""), ("relation", 5, "")], 5: [("relation", 4, "")], 6: [("way", 2, ""), ("relation", 1, "")]}
    relations = spark.createDataFrame([("x", i, m) for i, m in members.items()], "dataset string, id long, members array<struct<type:string,ref:long,role:string>>")
    rows = [tuple(r) for r in element_extracts(nodes, ways, relations, areas).collect()]
    assert len(rows) == len(set(rows)) and {r[1] for r in rows} == {"x"}
    assert {r[2:] for r in rows if r[0] == "A"} == {("node", 1), ("node", 2), ("node", 3), ("way", 1)}
    assert {r[2:] for r in rows if r[0] == "B"} == {("node", 3), ("node", 4), ("node", 5), ("way", 3), *(("relation", k) for k in (2, 3, 4, 5))}
