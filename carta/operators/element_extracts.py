"""Nodes, ways and relations of many areas at once, with complete ways.

Only nodes are tested for their place, all areas in one grid join.  Ways and relations
follow by their references, joined on dataset and id, so an area that holds a third of
all nodes is spread over tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carta.operators import spatial as S
from carta.operators.extract import boundary_index, with_boundary_ids
from carta.sinks.paths import run_dir

HELD = ["name", "dataset", "type", "id"]


def nodes_inside(nodes: DataFrame, areas: DataFrame) -> DataFrame:
    """(name, dataset, id) of the nodes in or on the areas (name, the_geom); areas of one name count together."""
    keyed = with_boundary_ids(areas)
    position = F.struct(
        F.lit(0).alias("part"), F.lit(0).alias("ring"), F.lit(0).alias("dim"), F.array("lon").alias("xs"), F.array("lat").alias("ys")
    )
    placed = nodes.select("dataset", "id", F.xxhash64("dataset").alias("gk1"), F.col("id").alias("gk2"), F.struct(F.lit(1).alias("gtype"), F.array(position).alias("rings")).alias("g"))
    met = S.match_features(placed.select("gk1", "gk2", "g"), boundary_index(keyed), polygons=False, points=True).where("hit").select("gk1", "gk2", "bid")
    named = met.join(keyed.select("bid", "name"), "bid").select("gk1", "gk2", "name").distinct()
    return placed.select("dataset", "id", "gk1", "gk2").distinct().join(named, ["gk1", "gk2"]).select("name", "dataset", "id")


def element_extracts(nodes: DataFrame, ways: DataFrame, relations: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area and element in it: name, dataset, type and id.

    An area holds the nodes in it or on its outline, the ways that list any of them, all
    other nodes of these ways, the relations with any of these members but the nodes
    outside, and the relations with those as members, over any number of steps.
    """
    spark, folder = nodes.sparkSession, run_dir(nodes.sparkSession, "element-extracts")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    inside = stored(nodes_inside(nodes, areas), "nodes")
    listed = ways.select("dataset", F.col("id").alias("way"), F.explode("nodes").alias("id")).distinct()
    own_ways = stored(listed.join(inside, ["dataset", "id"]).select("name", "dataset", F.col("way").alias("id")).distinct(), "ways")
    completing = listed.join(own_ways.withColumnRenamed("id", "way"), ["dataset", "way"]).select("name", "dataset", "id")
    completing = completing.join(nodes.select("dataset", "id"), ["dataset", "id"], "left_semi").select("name", "dataset", "id")

    def typed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("name", "dataset", F.lit(name).alias("type"), "id")

    members = relations.select("dataset", F.col("id").alias("relation"), F.explode("members").alias("m"))
    members = members.select("dataset", "relation", F.col("m.type").alias("type"), F.col("m.ref").alias("id")).distinct()
    found, latest, held = typed(inside, "node").unionByName(typed(own_ways, "way")), None, None
    while latest is None or not latest.isEmpty():  # as often as relations are nested
        owners = members.join(found if latest is None else latest, ["dataset", "type", "id"]).select("name", "dataset", F.lit("relation").alias("type"), F.col("relation").alias("id")).distinct()
        if held is not None:
            owners = owners.join(held, HELD, "left_anti")
        step = 0 if latest is None else step + 1
        latest = stored(owners.select(HELD), f"relations/step={step}")
        held = latest if held is None else held.unionByName(latest)
    return typed(inside.unionByName(completing).distinct(), "node").unionByName(typed(own_ways, "way")).unionByName(held)
