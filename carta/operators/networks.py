"""Connected ways: road networks, and boundaries that don't close.

Both are components of a graph whose links come from shared nodes (see
:mod:`carta.operators.graph`).  At each node only links to one way or end are made, so
a busy junction adds as many links as it has ways, not pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.functions.elements import has_tag
from carta.functions.wkb import encode_wkb, multi_line
from carta.operators.features import resolve_ways
from carta.operators.graph import components


def road_networks(ways: DataFrame) -> DataFrame:
    """Per road (a way tagged ``highway``): dataset, id, network, n_roads and main.

    Roads of one dataset that list a common node are in one network, and so are those
    linked through others.  ``network`` is its smallest way id, ``n_roads`` its size;
    ``main`` marks the largest of the dataset, of equal ones that with the smallest id.
    """
    roads = ways.where(has_tag("tags", "highway")).select("dataset", "id", "nodes").dropDuplicates(["dataset", "id"])
    listed = roads.select("dataset", "id", F.explode("nodes").alias("node")).distinct()
    least = listed.groupBy("dataset", "node").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = listed.join(least, ["dataset", "node"]).where("id != least")
    found = components(links.select(F.struct("dataset", "id").alias("a"), F.struct("dataset", F.col("least").alias("id")).alias("b")))
    networks = found.select("node.dataset", "node.id", F.col("root.id").alias("network"))
    numbered = roads.select("dataset", "id").join(networks, ["dataset", "id"], "left").select("dataset", "id", F.coalesce("network", "id").alias("network"))
    sizes = numbered.groupBy("dataset", "network").agg(F.count("*").alias("n_roads"))
    largest = sizes.groupBy("dataset").agg(F.max(F.struct("n_roads", -F.col("network"))).alias("m")).select("dataset", (-F.col("m.col2")).alias("main"))
    return numbered.join(sizes, ["dataset", "network"]).join(largest, "dataset").select("dataset", "id", "network", "n_roads", (F.col("network") == F.col("main")).alias("main"))


def _length(xs: Column, ys: Column) -> Column:
    """Planar length of a line."""
    steps = F.sequence(F.lit(1), F.size(xs) - 1)
    return F.aggregate(steps, F.lit(0.0), lambda sum_, i: sum_ + F.hypot(F.get(xs, i) - F.get(xs, i - 1), F.get(ys, i) - F.get(ys, i - 1)))


def open_boundaries(relations: DataFrame, ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Administrative boundaries that can't be closed, as lines in spherical Mercator.

    Member ways that share an end node form a group.  A group closes if an even number
    of ends meets at each of its end nodes.  Per relation with an open group: dataset,
    id, n_ways and length (of its open groups), open_ends (nodes where an odd number of
    ends meets) and way (their lines as one WKB multi-line).  The order of members and
    their roles don't matter.
    """
    administrative = F.exists("tags", lambda t: (t["key"] == "boundary") & (t["value"] == "administrative"))
    members = relations.where(administrative).select("dataset", F.col("id").alias("relation"), F.explode("members").alias("m"))
    members = members.where("m.type = 'way'").select("dataset", "relation", F.col("m.ref").alias("id")).distinct()
    held = ways.select("dataset", "id", "nodes").join(members, ["dataset", "id"], "left_semi")
    lines = members.join(resolve_ways(held, nodes).where("n_vertices >= 2"), ["dataset", "id"])

    def end(name: str) -> Column:
        return F.struct("dataset", "relation", F.col(name).alias("node"))

    ends = lines.select(F.explode(F.array(end("first"), end("last"))).alias("node")).groupBy("node").agg((F.count("*") % 2).alias("odd"))
    groups = components(lines.select(end("first").alias("a"), end("last").alias("b")))
    marked = ends.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_groups = marked.groupBy("root").agg(F.sum("odd").alias("open_ends")).where("open_ends > 0")
    of_end = marked.select("node", "root").join(open_groups, "root")
    open_lines = lines.withColumn("node", end("first")).join(of_end, "node")
    found = open_lines.groupBy("dataset", "relation").agg(
        F.count("*").cast("int").alias("n_ways"),
        F.sum(_length(F.col("xs"), F.col("ys"))).alias("length"),
        F.sort_array(F.collect_list(encode_wkb(F.lit(2), F.col("xs"), F.col("ys")))).alias("parts"),  # one relation's members
    )
    counts = open_groups.groupBy(F.col("root.dataset").alias("dataset"), F.col("root.relation").alias("relation")).agg(F.sum("open_ends").cast("int").alias("open_ends"))
    return found.join(counts, ["dataset", "relation"]).select("dataset", F.col("relation").alias("id"), "n_ways", "open_ends", "length", multi_line(F.col("parts")).alias("way"))
