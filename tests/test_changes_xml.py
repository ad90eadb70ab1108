"""Reading change files in the OsmChange XML format."""

from __future__ import annotations

import gzip
import os
from carta.sources.changes_xml import file_seq, scan_changes

# A made-up change file for the test: one created node with tags, a modified way,
# a relation and a delete.
OSC = """<?xml version="1.0" encoding="UTF-8"?>
<osmChange version="0.6" generator="test">
  <create>
    <node id="7" version="1" timestamp="2026-06-02T10:00:00Z" uid="5" user="ana" changeset="900" lat="1.5" lon="-2.25">
      <tag k="amenity" v="café "/>
      <tag k="name" v="Chez L'Ami"/>
    </node>
  </create>
  <modify>
    <way id="70" version="3" timestamp="2026-06-02T10:05:00Z" uid="5" user="ana" changeset="900">
      <nd ref="7"/><nd ref="8"/><nd ref="7"/>
      <tag k="highway" v="residential"/>
    </way>
    <relation id="700" version="2" timestamp="2026-06-02T10:06:00Z" uid="6" user="bo" changeset="901">
      <member type="way" ref="70" role="outer"/>
      <member type="node" ref="7" role=""/>
      <tag k="type" v="multipolygon"/>
    </relation>
  </modify>
  <delete>
    <node id="8" version="2" timestamp="2026-06-02T10:07:00Z" uid="6" user="bo" changeset="901" lat="0" lon="0"/>
  </delete>
</osmChange>
"""


def test_reads_all_actions_and_numbers(spark, scratch):
    folder = os.path.join(scratch, "005")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "001.osc.gz"), "wt", encoding="utf-8") as fh:
        fh.write(OSC)
    with open(os.path.join(scratch, "4990.osc"), "w", encoding="utf-8") as fh:
        fh.write(OSC)
    rows = scan_changes(spark, [f"{folder}/*.osc.gz", f"{scratch}/*.osc"], "region/test").collect()
    assert len(rows) == 8
    by = {(r.seq, r.action, r.type, r.id): r for r in rows}
    node = by[(5001, "create", "node", 7)]
    assert (node.lon, node.lat, node.version, node.user) == (-2.25, 1.5, 1, "ana")
    assert [(t.key, t.value) for t in node.tags] == [("amenity", "café "), ("name", "Chez L'Ami")]
    way = by[(4990, "modify", "way", 70)]
    assert way.nodes == [7, 8, 7] and way.lon is None
    rel = by[(5001, "modify", "relation", 700)]
    assert [(m.type, m.ref, m.role) for m in rel.members] == [("way", 70, "outer"), ("node", 7, "")]
    assert (4990, "delete", "node", 8) in by


def test_file_numbers_leave_out_the_folders_above(spark):
    numbers = {
        "file:/feed/2026/000/005/001.osc.gz": 5001,
        "/feed/123/000/005/001.osc": 5001,
        "005/001.osc": 5001,
        "/feed/123/4990.osc": 4990,
        "/feed/state.txt": None,
    }
    paths = spark.createDataFrame([(p,) for p in numbers], "path string")
    assert {r.path: r.seq for r in paths.select("path", file_seq(paths.path).alias("seq")).collect()} == numbers
