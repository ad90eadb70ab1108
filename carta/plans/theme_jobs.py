"""Extract jobs for many geographies at once: by theme, by what changed, and road lengths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.functions.geometry_sql import MEAN_EARTH_RADIUS
from carta.functions.tagsets import TagSet, preset
from carta.operators import boundaries as B
from carta.operators import changes as C
from carta.operators import extract as X
from carta.operators import spatial as S
from carta.operators.layers import Elements, touched_elements
from carta.plans.spatial_jobs import boundaries, count_datasets
from carta.sinks.extracts import write_extracts
from carta.sinks.paths import run_dir
from carta.sources.tables import read_table, scan_elements, scan_layer, scan_layers

ROAD_CLASSES = ("motorway", "trunk", "primary", "secondary", "tertiary")
MINOR_CLASSES = ("unclassified", "residential", "service", "track")


def themed_batch_extract(
    spark: SparkSession,
    root: str,
    level: str = "country",
    datasets: list[str] | None = None,
    tagset: TagSet | None = None,
    radius: float = 0.05,
    out: str | None = None,
) -> DataFrame:
    """Every geography's features of one theme (default: waterways), up to ``radius`` degrees beyond its outline.

    Writes one output per extract and layer under ``out``.  Names that select the same
    boundaries and have one file name share an output; nothing is written if different
    selections would.  Returns name, country, layer, osm_id and way of all extracts.
    """
    folder, bounds = out or run_dir(spark, f"themed-{level}"), boundaries(spark, root)
    names = B.extract_names(B.list_geographies(bounds, level), level)
    outputs = B.one_per_output(names, bounds, level)
    layers = scan_layers(spark, root, datasets)
    n_datasets = len(set(datasets)) if datasets else count_datasets(layers)
    rows = X.batch_extract(layers, B.resolve_geographies(outputs, bounds, level), tagset or preset("waterways"), n_datasets, radius=radius)
    stored = {}
    for layer, df in rows.items():
        df.write.parquet(f"{folder}/_rows/{layer}")
        stored[layer] = spark.read.parquet(f"{folder}/_rows/{layer}")
    write_extracts(spark, stored, outputs.select("stem", "folder"), folder)

    def of_all_names(layer: str, df: DataFrame) -> DataFrame:
        own = df.select(F.col("stem").alias("_stem"), F.col("folder").alias("_folder"), "osm_id", "way")
        joined = own.join(names, (F.col("stem") == F.col("_stem")) & F.col("folder").eqNullSafe(F.col("_folder")))
        return joined.select("name", "country", F.lit(layer).alias("layer"), "osm_id", "way")

    return reduce(DataFrame.unionByName, [of_all_names(layer, df) for layer, df in stored.items()])


def road_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres of road per country and road class, with roads cut at the border.

    Rows that differ only in their dataset count once, and so do overlapping outlines of
    one country.
    """
    roads = scan_layer(spark, root, "line").drop("dataset").distinct()
    kind = F.regexp_replace("highway", "_link$", "")
    wanted = kind.isin(*ROAD_CLASSES) | F.col("highway").isin(*MINOR_CLASSES)
    counted = roads.where(wanted).select(*S.geometry_key(F.col("way")), kind.alias("class"), "way")
    countries = X.with_boundary_ids(boundaries(spark, root).where("level = 'country' AND name IS NOT NULL"))
    owners = countries.select("bid", F.col("name").alias("owner")).distinct()
    inside = S.lengths_inside(S.decode_features(counted.select("way").distinct()), X.boundary_index(countries), owners, MEAN_EARTH_RADIUS)
    per_class = counted.groupBy("gk1", "gk2", "class").agg(F.count("*").alias("n"))
    found = per_class.join(inside, ["gk1", "gk2"]).groupBy(F.col("owner").alias("country"), "class").agg((F.sum(F.col("n") * F.col("length")) / 1000).alias("km"))
    return found.where("km >= 0.001")


def _boxes(elements: Elements, touched: DataFrame) -> DataFrame:
    """dataset, type, id and the lon/lat box x0, y0, x1, y1 of touched elements that have a place."""
    nodes, ways, relations = elements
    key = ["dataset", "type", "id"]

    def box(x0: str, y0: str, x1: str, y1: str) -> list[Column]:
        return [F.min(x0).alias("x0"), F.min(y0).alias("y0"), F.max(x1).alias("x1"), F.max(y1).alias("y1")]

    points = nodes.select("dataset", F.lit("node").alias("type"), "id", F.col("lon").alias("x0"), F.col("lat").alias("y0"), F.col("lon").alias("x1"), F.col("lat").alias("y1"))
    members = relations.select("dataset", F.col("id").alias("relation"), F.explode("members").alias("m")).select("dataset", "relation", "m.type", F.col("m.ref").alias("id"))
    held = touched.where("type = 'relation'").select("dataset", F.col("id").alias("relation"))
    members = members.join(held, ["dataset", "relation"], "left_semi").distinct()
    needed = touched.select(*key).unionByName(members.select(*key)).where("type = 'way'").select("dataset", "id").distinct()
    listed = ways.join(needed, ["dataset", "id"], "left_semi").select("dataset", F.col("id").alias("way"), F.explode("nodes").alias("id"))
    lines = listed.join(points, ["dataset", "id"]).groupBy("dataset", F.col("way").alias("id")).agg(*box("x0", "y0", "x1", "y1")).withColumn("type", F.lit("way"))
    placed = points.unionByName(lines)
    areas = members.join(placed, key).groupBy("dataset", F.col("relation").alias("id")).agg(*box("x0", "y0", "x1", "y1")).withColumn("type", F.lit("relation"))
    return placed.unionByName(areas).join(touched, key, "left_semi")


def stale_extracts(spark: SparkSession, root: str, level: str = "province") -> DataFrame:
    """Which extracts the pending changes may alter: name, country, n_elements and stale, for every geography.

    An extract is stale if the box around a touched element, before or after the
    changes, meets its boundary.  So none that changes is missed, and a few that don't
    are made again.
    """
    before = scan_elements(spark, root)
    pending = C.pending_changes(read_table(spark, root, "osm_changes"), read_table(spark, root, "sync_state"))
    after = C.split_elements(C.apply_changes(C.unify_elements(*before), pending))
    touched = touched_elements(after[1], after[2], pending)
    tagged = reduce(DataFrame.unionByName, [e[0].where(F.size("tags") > 0).select("dataset", "id") for e in (before, after)]).withColumn("type", F.lit("node"))
    touched = touched.where("type != 'node'").unionByName(touched.join(tagged, ["dataset", "type", "id"], "left_semi"))
    folder = run_dir(spark, "stale-extracts")
    _boxes(before, touched).unionByName(_boxes(after, touched), allowMissingColumns=True).distinct().write.parquet(folder)
    boxes = spark.read.parquet(folder)

    x0, y0, x1, y1 = (F.col(c) for c in ("x0", "y0", "x1", "y1"))
    flat = (x0 == x1) | (y0 == y1)
    ring = F.struct(
        F.when((x0 == x1) & (y0 == y1), 0).when(flat, 1).otherwise(2).alias("dim"), F.lit(0).alias("ring"),
        F.when(flat, F.array(x0, x1)).otherwise(F.array(x0, x1, x1, x0, x0)).alias("xs"), F.when(flat, F.array(y0, y1)).otherwise(F.array(y0, y0, y1, y1, y0)).alias("ys"),
    )
    corners = ["x0", "y0", "x1", "y1"]
    shapes = boxes.select(*corners).distinct().select(F.xxhash64(*corners).alias("gk1"), F.hash(*corners).alias("gk2"), F.struct(F.array(ring).alias("rings")).alias("g"))
    bounds = X.with_boundary_ids(boundaries(spark, root).where((F.col("level") == B.check_level(level)) & F.col("name").isNotNull()))
    met = S.match_features(shapes, X.boundary_index(bounds), polygons=True, interiors=False).where("hit").select("gk1", "gk2", "bid")

    folded = [F.lower("name").alias("lower_name"), F.lower("country").alias("lower_country")]
    of_name = bounds.select("bid", *folded).distinct()
    elements = boxes.select("dataset", "type", "id", F.xxhash64(*corners).alias("gk1"), F.hash(*corners).alias("gk2")).join(met, ["gk1", "gk2"])
    counts = elements.join(of_name, "bid").select("lower_name", "lower_country", "dataset", "type", "id").distinct().groupBy("lower_name", "lower_country").agg(F.count("*").alias("n"))
    geographies = B.list_geographies(bounds, level).select("name", "country", *folded)
    same = (geographies["lower_name"] == counts["lower_name"]) & geographies["lower_country"].eqNullSafe(counts["lower_country"])
    n = F.coalesce("n", F.lit(0))
    return geographies.join(counts, same, "left").select("name", "country", n.alias("n_elements"), (n > 0).alias("stale"))
