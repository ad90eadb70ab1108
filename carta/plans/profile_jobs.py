"""Tag profiling jobs over the three feature layers.

The layers are unpivoted once into (layer, dataset, osm_id, tag, value) cells and
aggregated; the catalogue variants and the wide layout are small regroupings of
that aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.operators import profile as P
from carta.schema import LAYERS, profiled_tags
from carta.sinks.catalogue import write_catalogue_csv
from carta.sinks.paths import run_dir
from carta.sources.tables import scan_layer, scan_layers


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return P.unpivot_layers(scan_layers(spark, root))


def unpivot_tags(spark: SparkSession, root: str) -> DataFrame:
    return _cells(spark, root).select("layer", "dataset", "osm_id", "tag", "value")


def distinct_tag_values(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_tag_values(_cells(spark, root)).select("layer", "tag", "value", "pair")


def tag_value_counts(spark: SparkSession, root: str, threshold: int = 1) -> DataFrame:
    return P.tag_value_counts(_cells(spark, root), threshold).select("dataset", "layer", "tag", "value", "n")


def tag_catalogue(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return P.tag_catalogue(_cells(spark, root), threshold).select("layer", "tag", "value", "n")


def tag_catalogue_summed(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return P.tag_catalogue(_cells(spark, root), threshold, mode="documented").select("layer", "tag", "value", "n")


def tag_summary(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    return P.tag_summary(P.tag_catalogue(_cells(spark, root), threshold)).select("layer", "tag", "n_values")


def tag_catalogue_wide(spark: SparkSession, root: str, threshold: int = 10, layer: str = "point") -> DataFrame:
    df = scan_layer(spark, root, layer)
    catalogue = P.tag_catalogue(P.unpivot_tags(df, layer), threshold)
    return P.catalogue_wide(P.catalogue_long(catalogue), profiled_tags(df))


def _write_catalogues(spark: SparkSession, root: str, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Write ``<layer>_tags_<threshold>.csv`` for each layer; return (long rows, manifest)."""
    if threshold < 1:
        raise ValueError("threshold must be at least 1")
    layers = scan_layers(spark, root)
    long = P.catalogue_long(P.tag_catalogue(P.unpivot_layers(layers), threshold)).cache()
    folder = run_dir(spark, "tag-catalogue")
    manifest = []
    try:
        for kind in LAYERS:
            tags = profiled_tags(layers[kind])
            wide = P.catalogue_wide(long.where(F.col("layer") == kind), tags)
            path = write_catalogue_csv(spark, wide, folder, kind, threshold)
            n_rows = long.where(F.col("layer") == kind).agg(F.max("rn")).first()[0] or 0
            manifest.append((kind, path.rsplit("/", 1)[-1], int(n_rows), len(tags), path))
    finally:
        long.unpersist()
    schema = "layer string, file string, n_rows int, n_columns int, path string"
    return long, spark.createDataFrame(manifest, schema)


def tag_profile(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Write the per-layer catalogue files and return their cells in long form."""
    _write_catalogues(spark, root, threshold)
    layers = scan_layers(spark, root)
    long = P.catalogue_long(P.tag_catalogue(P.unpivot_layers(layers), threshold))
    return long.select("layer", F.col("rn").cast("int").alias("rn"), "tag", "value")


def write_tag_catalogue(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    _, manifest = _write_catalogues(spark, root, threshold)
    return manifest.select("layer", "file", "n_rows", "n_columns")



# DuckDB statements of what these jobs return, over views named after the tables.
_NOT_PROFILED = (
    "osm_id, z_order, way, dataset, addr_housename, addr_housenumber, addr_interpolation, "
    "layer, name, population, ref, width"
)
_CELLS_CTE = f"""cells AS (
  SELECT 'point' AS layer, dataset, osm_id, tag, value FROM (
    UNPIVOT (SELECT * EXCLUDE (way, z_order) FROM map_points)
    ON COLUMNS(* EXCLUDE ({_NOT_PROFILED.replace('z_order, way, ', '')})) INTO NAME tag VALUE value)
  UNION ALL
  SELECT 'line', dataset, osm_id, tag, value FROM (
    UNPIVOT (SELECT * EXCLUDE (way, z_order, way_area) FROM map_lines)
    ON COLUMNS(* EXCLUDE ({_NOT_PROFILED.replace('z_order, way, ', '')})) INTO NAME tag VALUE value)
  UNION ALL
  SELECT 'polygon', dataset, osm_id, tag, value FROM (
    UNPIVOT (SELECT * EXCLUDE (way, z_order, way_area) FROM map_polygons)
    ON COLUMNS(* EXCLUDE ({_NOT_PROFILED.replace('z_order, way, ', '')})) INTO NAME tag VALUE value))"""

UNPIVOT_TAGS_SQL = f"WITH {_CELLS_CTE} SELECT layer, dataset, osm_id, tag, value FROM cells"
DISTINCT_TAG_VALUES_SQL = f"WITH {_CELLS_CTE} SELECT DISTINCT layer, tag, value, tag || '=' || value AS pair FROM cells"
TAG_VALUE_COUNTS_SQL = f"""WITH {_CELLS_CTE}
SELECT dataset, layer, tag, value, count(osm_id) AS n FROM cells GROUP BY ALL HAVING count(osm_id) >= 1"""
TAG_CATALOGUE_SQL = f"""WITH {_CELLS_CTE},
c AS (SELECT dataset, layer, tag, value, count(osm_id) AS n FROM cells GROUP BY ALL HAVING count(osm_id) >= 10)
SELECT layer, tag, value, max(n) AS n FROM c GROUP BY ALL"""
TAG_CATALOGUE_SUMMED_SQL = f"""WITH {_CELLS_CTE},
c AS (SELECT dataset, layer, tag, value, count(osm_id) AS n FROM cells GROUP BY ALL HAVING count(osm_id) >= 1)
SELECT layer, tag, value, sum(n) AS n FROM c GROUP BY ALL HAVING sum(n) >= 10"""
TAG_SUMMARY_SQL = f"""WITH {_CELLS_CTE},
c AS (SELECT dataset, layer, tag, value, count(osm_id) AS n FROM cells GROUP BY ALL HAVING count(osm_id) >= 10),
cat AS (SELECT layer, tag, value FROM c GROUP BY ALL)
SELECT layer, tag, count(*) AS n_values FROM cat GROUP BY ROLLUP (layer, tag)"""
