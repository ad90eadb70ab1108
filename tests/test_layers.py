"""Stored layers after changes, first loads, road networks and boundaries that don't close."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from carta.functions.wkb import parse_wkb
from carta.operators.networks import open_boundaries, road_networks
from carta.sources.tables import read_table

TS = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
META = "version int, ts timestamp, uid long, user string, changeset long"
TAGS = "tags array<struct<key:string,value:string>>"


def tags(**kv):
    return [(k, v) for k, v in kv.items()]


def nodes_of(spark, coords, dataset="d"):
    rows = [(i, dataset, 1, TS, 1, "u", 1, float(x), float(y), []) for i, (x, y) in coords.items()]
    return spark.createDataFrame(rows, f"id long, dataset string, {META}, lon double, lat double, {TAGS}")


def ways_of(spark, lists, dataset="d", **kv):
    rows = [(i, dataset, 1, TS, 1, "u", 1, nodes, tags(**kv)) for i, nodes in lists.items()]
    return spark.createDataFrame(rows, f"id long, dataset string, {META}, nodes array<long>, {TAGS}")


def test_road_networks_equal_a_plain_union(spark, data_dir):
    root = str(data_dir / "sf0.01")
    ways = read_table(spark, root, "osm_ways")
    roads = {(r.dataset, r.id): set(r.nodes) for r in ways.collect() if any(t.key == "highway" for t in r.tags)}
    at = defaultdict(list)
    for (dataset, way), nodes in roads.items():
        for n in nodes:
            at[dataset, n].append((dataset, way))
    root_of = {k: k for k in roads}

    def find(k):
        while root_of[k] != k:
            k = root_of[k]
        return k

    for met in at.values():
        for other in met[1:]:
            a, b = sorted((find(met[0]), find(other)))
            root_of[b] = a
    sizes = Counter(find(k) for k in roads)
    main = {d: min((k for k in sizes if k[0] == d), key=lambda k: (-sizes[k], k)) for d in {k[0] for k in roads}}
    expected = {(d, i, find((d, i))[1], sizes[find((d, i))], find((d, i)) == main[d]) for d, i in roads}
    found = road_networks(ways).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    odd = ways_of(spark, {1: [], 2: [7, 8], 3: [8, 7, 8], 4: [9]}, highway="x").unionByName(ways_of(spark, {9: [7]}, "e", highway="x"))
    assert {tuple(r) for r in road_networks(odd).collect()} == {("d", 1, 1, 1, False), ("d", 2, 2, 2, True), ("d", 3, 2, 2, True), ("d", 4, 4, 1, False), ("e", 9, 9, 1, True)}


def test_open_boundaries(spark):
    coords = {n: (n % 5, n // 5) for n in range(1, 20)}
    lists = {
        1: [1, 2, 3], 2: [6, 3], 3: [1, 6],  # closes, in any order and direction
        4: [7, 8], 5: [8, 9], 6: [9, 99],  # open; the last way has one node left
        7: [11, 12, 13, 11],  # a ring of its own
        8: [8, 14], 9: [14, 7, 7],  # with way 4 a ring, but way 5 hangs on it
    }
    members = {1: [3, 1, 2], 2: [4, 5, 6, 7, 5], 3: [1, 2, 3, 4, 5, 8, 9], 4: [77]}
    rows = [(i, "d", [("way", w, "outer" if w % 2 else "") for w in ids] + [("node", 1, "label")], tags(boundary="administrative")) for i, ids in members.items()]
    rows.append((9, "d", [("way", 4, "outer")], tags(boundary="Administrative")))
    relations = spark.createDataFrame(rows, f"id long, dataset string, members array<struct<type:string,ref:long,role:string>>, {TAGS}")
    found = {r.id: r for r in open_boundaries(relations, ways_of(spark, lists), nodes_of(spark, coords)).collect()}
    assert {k: (r.n_ways, r.open_ends) for k, r in found.items()} == {2: (2, 2), 3: (4, 2)}
    kind, parts = parse_wkb(found[2].way)
    assert kind == 5 and len(parts) == 2
    length = sum(((p[3][1:] - p[3][:-1]) ** 2).sum(axis=1).__pow__(0.5).sum() for p in parts)
    assert found[2].length == pytest.approx(length) and length > 2 * 111_000
