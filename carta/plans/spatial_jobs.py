"""Boundary, geometry and extract jobs over the mirror's layers and boundary tables.

Country, region and province tables are small and fixed in size; feature layers
grow.  Every job here reads each layer once and meets the boundaries through
the grid index, whose measured size decides between a broadcast and a
shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.functions.tagsets import preset
from carta.functions.wkb import decode_mercator, force_collection as _force_collection
from carta.operators import boundaries as B
from carta.operators import extract as X
from carta.operators import spatial as S
from carta.schema import PLURAL
from carta.sinks.extracts import write_extracts
from carta.sinks.paths import run_dir
from carta.sources.tables import read_table, scan_layer, scan_layers


def boundaries(spark: SparkSession, root: str) -> DataFrame:
    return B.scan_boundaries(
        read_table(spark, root, "region_bounds"),
        read_table(spark, root, "country_bounds"),
        read_table(spark, root, "province_bounds"),
    )


def count_datasets(layers: dict[str, DataFrame]) -> int:
    """Number of distinct datasets across the layers (a small aggregate)."""
    names = reduce(DataFrame.unionByName, [df.select("dataset") for df in layers.values()])
    return names.distinct().count()


def scan_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return boundaries(spark, root)


def select_boundary(spark: SparkSession, root: str, level: str = "country", pattern: str = "tessaly") -> DataFrame:
    return B.select_boundary(boundaries(spark, root), level, pattern)


def select_province(spark: SparkSession, root: str, pattern: str = "eastern", country: str | None = "norvania") -> DataFrame:
    return B.select_province(boundaries(spark, root), pattern, country)


def list_geographies(spark: SparkSession, root: str, level: str = "province") -> DataFrame:
    return B.list_geographies(boundaries(spark, root), level)


def extract_name(spark: SparkSession, root: str, level: str = "province") -> DataFrame:
    return B.extract_names(B.list_geographies(boundaries(spark, root), level), level).select(
        "name", "country", "stem", "folder"
    )


def normalize_boundary(spark: SparkSession, root: str) -> DataFrame:
    return B.normalize_boundary(read_table(spark, root, "region_bounds"), ["name"])


def reproject(spark: SparkSession, root: str) -> DataFrame:
    """Point geometry in longitude and latitude degrees."""
    points = scan_layer(spark, root, "point")
    g = points.select("osm_id", "dataset", decode_mercator(F.col("way"))["rings"].alias("r"))
    first = F.get(F.col("r"), 0)
    return g.select("osm_id", "dataset", F.get(first["xs"], 0).alias("lon"), F.get(first["ys"], 0).alias("lat"))


def force_collection(spark: SparkSession, root: str) -> DataFrame:
    polygons = scan_layer(spark, root, "polygon")
    geom, n = _force_collection(F.col("way"))
    return polygons.select("osm_id", "dataset", n.alias("n_members"), geom.alias("geom"))


def extract_all(spark: SparkSession, root: str, datasets: list[str] | None = None) -> DataFrame:
    layers = scan_layers(spark, root, datasets)
    n = len(datasets) if datasets else count_datasets(layers)
    return X.stack(X.extract(layers, None, "all", n_datasets=n), ["osm_id", "way"])


def _countries(spark: SparkSession, root: str) -> DataFrame:
    b = boundaries(spark, root).where(F.col("level") == "country")
    return X.with_boundary_ids(b)


def _layer_join(spark: SparkSession, root: str, layer: str, how: str = "inner") -> DataFrame:
    countries = _countries(spark, root)
    index = X.boundary_index(countries)
    return X.spatial_join(scan_layer(spark, root, layer), layer, countries, index, how=how)


def spatial_join_points(spark: SparkSession, root: str) -> DataFrame:
    return _layer_join(spark, root, "point").select("osm_id", "dataset", F.col("boundary_name").alias("country"))


def spatial_join_lines(spark: SparkSession, root: str) -> DataFrame:
    return _layer_join(spark, root, "line").select("osm_id", "dataset", F.col("boundary_name").alias("country"))


def spatial_join_polygons(spark: SparkSession, root: str) -> DataFrame:
    return _layer_join(spark, root, "polygon").select("osm_id", "dataset", F.col("boundary_name").alias("country"))


def spatial_join_semi(spark: SparkSession, root: str) -> DataFrame:
    return _layer_join(spark, root, "line", how="semi").select("osm_id", "dataset", "way")


def spatial_join_buffered(spark: SparkSession, root: str, radius: float = 0.05) -> DataFrame:
    countries = _countries(spark, root)
    index = X.boundary_index(countries)
    parts = []
    for kind, df in scan_layers(spark, root).items():
        if radius > 0:
            rows = X.distance_join(df, kind, countries, index, radius)
        else:
            rows = X.spatial_join(df, kind, countries, index)
        parts.append(rows.select(F.lit(PLURAL[kind]).alias("layer"), "osm_id", "dataset", F.col("boundary_name").alias("country")))
    return reduce(DataFrame.unionByName, parts)


def spatial_join_buffered_metres(spark: SparkSession, root: str, radius: float = 5000.0) -> DataFrame:
    countries = _countries(spark, root)
    index = X.boundary_index(countries)
    parts = []
    for kind in ("point", "line"):
        df = scan_layer(spark, root, kind)
        rows = X.distance_join(df, kind, countries, index, radius, unit="metres")
        parts.append(rows.select(F.lit(PLURAL[kind]).alias("layer"), "osm_id", "dataset", F.col("boundary_name").alias("country")))
    return reduce(DataFrame.unionByName, parts)


def _pairs(spark: SparkSession, root: str, layer: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features keyed by geometry, country attributes, per-geometry match flags on box pairs)."""
    countries = _countries(spark, root)
    index = X.boundary_index(countries)
    features = scan_layer(spark, root, layer)
    decoded = S.decode_features(features.select("way"))
    geoms = countries.select("bid", "the_geom").dropDuplicates(["bid"])
    pairs = S.box_pairs(decoded, geoms, index.cell)
    flags = S.match_features(decoded, index, polygons=layer == "polygon")
    pairs = pairs.join(flags, ["gk1", "gk2", "bid"], "left")
    keyed = features.select("osm_id", "dataset", *S.geometry_key(F.col("way")))
    attrs = countries.select("bid", F.col("name").alias("country"))
    return keyed, attrs, pairs


def intersects_pairs(spark: SparkSession, root: str) -> DataFrame:
    keyed, attrs, pairs = _pairs(spark, root, "line")
    out = keyed.join(pairs, ["gk1", "gk2"]).join(F.broadcast(attrs), "bid")
    return out.select("osm_id", "dataset", "country", F.coalesce(F.col("hit"), F.lit(False)).alias("intersects"))


def touches_pairs(spark: SparkSession, root: str) -> DataFrame:
    keyed, attrs, pairs = _pairs(spark, root, "polygon")
    out = keyed.join(pairs.where(F.col("hit")), ["gk1", "gk2"]).join(F.broadcast(attrs), "bid")
    return out.select("osm_id", "dataset", "country", (~F.col("strict")).alias("touches"))


def within_distance(spark: SparkSession, root: str, radius: float = 0.05) -> DataFrame:
    countries = _countries(spark, root)
    index = X.boundary_index(countries)
    rows = X.distance_join(scan_layer(spark, root, "point"), "point", countries, index, radius)
    return rows.select("osm_id", "dataset", F.col("boundary_name").alias("country"), "distance")


def roads_in_country(spark: SparkSession, root: str, country: str = "Dunmere") -> DataFrame:
    """All roads in one country, from every dataset: the roads tag set on all three layers."""
    layers = scan_layers(spark, root)
    ex = X.extract(layers, boundaries(spark, root), "country", country, tagset=preset("roads"), n_datasets=count_datasets(layers))
    return X.stack(ex, ["osm_id", "highway", "way"])


def province_extract(spark: SparkSession, root: str, province: str = "Eastern", country: str = "Norvania") -> DataFrame:
    layers = scan_layers(spark, root)
    ex = X.extract(layers, boundaries(spark, root), "province", province, country, n_datasets=count_datasets(layers))
    return X.stack(ex, ["osm_id", "way"])


def batch_extract(spark: SparkSession, root: str, level: str = "country") -> dict[str, DataFrame]:
    """Every geography's extract at a level, as rows carrying stem and folder."""
    bounds = boundaries(spark, root)
    geos = B.extract_names(B.list_geographies(bounds, level), level)
    resolved = B.resolve_geographies(B.one_per_output(geos, bounds, level), bounds, level)
    layers = scan_layers(spark, root)
    return X.batch_extract(layers, resolved, n_datasets=count_datasets(layers))


def write_extracts_job(spark: SparkSession, root: str, level: str = "country", out: str | None = None) -> DataFrame:
    rows = batch_extract(spark, root, level)
    bounds = boundaries(spark, root)
    geos = B.extract_names(B.list_geographies(bounds, level), level).select("stem", "folder").distinct()
    return write_extracts(spark, rows, geos, out or run_dir(spark, f"extracts-{level}"))


# DuckDB statements of what the boundary jobs return, over views named after the tables.
SCAN_BOUNDARIES_SQL = """
SELECT 'region' AS level, name, NULL::VARCHAR AS country, the_geom FROM region_bounds
UNION ALL SELECT 'country', name, NULL, the_geom FROM country_bounds
UNION ALL SELECT 'province', name_1, name_0, the_geom FROM province_bounds
"""
SELECT_BOUNDARY_SQL = (
    "SELECT 'country' AS level, name, NULL::VARCHAR AS country, the_geom FROM country_bounds WHERE name ILIKE 'tessaly'"
)
SELECT_PROVINCE_SQL = (
    "SELECT 'province' AS level, name_1 AS name, name_0 AS country, the_geom FROM province_bounds "
    "WHERE name_1 ILIKE 'eastern' AND name_0 ILIKE 'norvania'"
)
LIST_GEOGRAPHIES_SQL = "SELECT DISTINCT name_1 AS name, name_0 AS country FROM province_bounds WHERE name_1 IS NOT NULL"


def _slug_sql(col: str) -> str:
    punct = "[!-/:-@\\[-`{-~]"
    return (
        f"translate(translate(regexp_replace(replace({col}, '&', 'and'), '{punct}', '', 'g'), ' ', '-'), "
        "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


EXTRACT_NAME_SQL = f"""
SELECT name, country, {_slug_sql('country')} || '_' || {_slug_sql('name')} AS stem,
       translate(country, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folder
FROM (SELECT DISTINCT name_1 AS name, name_0 AS country FROM province_bounds WHERE name_1 IS NOT NULL)
"""


def stack_layers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct union of the three layers in one wide table, geometry as a collection.

    Columns a layer lacks are NULL; ``source_layer`` says where a row came from.
    """
    parts = []
    for kind, df in scan_layers(spark, root).items():
        geom, _n = _force_collection(F.col("way"))
        parts.append(df.withColumn("way", geom).withColumn("source_layer", F.lit(PLURAL[kind])))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.distinct()


def write_province_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every province's extract, written in a folder per country, with its manifest."""
    return write_extracts_job(spark, root, "province", out)
