"""Jobs that filter or derive columns from the feature layers by their tags.

Each job reads the tables under ``root`` and returns a lazy DataFrame; the
defaults are the everyday settings (the roads tag set on lines, and so on).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.functions import tags as T
from carta.functions.tagsets import TagSet, ValueRule, preset
from carta.operators import recipes
from carta.schema import PLURAL
from carta.sources.tables import read_table, scan_layer, scan_layers


def _rules(rules) -> list[ValueRule]:
    return [r if isinstance(r, ValueRule) else ValueRule(r[0], tuple(r[1])) for r in rules]


def include_by_presence(spark: SparkSession, root: str, layer: str = "map_lines", tags=("highway", "poi")) -> DataFrame:
    df = scan_layer(spark, root, layer)
    return df.select("osm_id", "dataset", T.include_by_presence(df, layer, list(tags)).alias("matched"))


def include_by_value(
    spark: SparkSession,
    root: str,
    layer: str = "map_lines",
    rules=(("surface", ("paved", "asphalt")), ("highway", ("primary",))),
) -> DataFrame:
    df = scan_layer(spark, root, layer)
    return df.select("osm_id", "dataset", T.include_by_value(df, layer, _rules(rules)).alias("matched"))


def exclude_by_presence(spark: SparkSession, root: str, layer: str = "map_lines", tags=("railway",)) -> DataFrame:
    df = scan_layer(spark, root, layer)
    return df.select("osm_id", "dataset", T.exclude_by_presence(df, layer, list(tags)).alias("kept"))


def exclude_by_value(
    spark: SparkSession,
    root: str,
    layer: str = "map_lines",
    rules=(("highway", ("footway", "cycleway")), ("disused", ("yes",))),
) -> DataFrame:
    df = scan_layer(spark, root, layer)
    return df.select("osm_id", "dataset", T.exclude_by_value(df, layer, _rules(rules)).alias("kept"))


def filter_tags(
    spark: SparkSession, root: str, layer: str = "map_lines", tagset: TagSet | None = None, mode: str = "established"
) -> DataFrame:
    df = scan_layer(spark, root, layer)
    tagset = tagset if tagset is not None else preset("roads")
    return T.filter_tags(df, layer, tagset, mode).select("osm_id", "dataset", "highway", "way")


def filter_tags_documented(spark: SparkSession, root: str, layer: str = "map_lines", tagset: TagSet | None = None) -> DataFrame:
    return filter_tags(spark, root, layer, tagset, mode="documented")


def preset_on_layers(
    spark: SparkSession, root: str, name: str, columns: list[str], mode: str = "established"
) -> DataFrame:
    """A shipped tag set applied to all three layers, with a plural layer label."""
    tagset = preset(name)
    parts = []
    for kind, df in scan_layers(spark, root).items():
        kept = T.filter_tags(df, kind, tagset, mode)
        parts.append(kept.select(F.lit(PLURAL[kind]).alias("layer"), "osm_id", "dataset", *columns))
    return reduce(DataFrame.unionByName, parts)


def preset_roads(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "roads", ["highway"])


def preset_mainroads(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "mainroads", ["highway", "disused"])


def preset_waterways(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "waterways", ["waterway", "water", "natural"])


def preset_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "boundaries", ["boundary"])


def preset_all_domestic_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "alldomesticboundaries", ["boundary", "admin_level"])


def preset_main_domestic_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "maindomesticboundaries", ["boundary", "admin_level"])


def preset_country_borders(spark: SparkSession, root: str) -> DataFrame:
    return preset_on_layers(spark, root, "countryborders", ["boundary", "admin_level"])


def preset_boundary_level(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    return preset_on_layers(spark, root, f"boundaries_lvl{n}", ["boundary", "admin_level"])


def has_tag_affirmative(spark: SparkSession, root: str, layer: str = "map_lines", tag: str = "bicycle") -> DataFrame:
    df = scan_layer(spark, root, layer)
    return df.select("osm_id", "dataset", T.has_tag_affirmative(tag).alias("present"))


_THIN_COLUMNS = ["osm_id", "dataset", "culvert", "intermittent", "lock", "toll"]


def thin_features(spark: SparkSession, root: str, layer: str = "map_points") -> DataFrame:
    return recipes.thin_features(scan_layer(spark, root, layer)).select(*_THIN_COLUMNS)


def thin_features_documented(spark: SparkSession, root: str, layer: str = "map_points") -> DataFrame:
    return recipes.thin_features(scan_layer(spark, root, layer), mode="documented").select(*_THIN_COLUMNS)


def road_class(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    lines = scan_layer(spark, root, "line")
    return recipes.road_class(lines, k).select("osm_id", "dataset", "highway", "tracktype", "rank")


def classify_areas(spark: SparkSession, root: str, max_level: int = 4) -> DataFrame:
    polygons = scan_layer(spark, root, "polygon")
    return recipes.classify_areas(polygons, max_level).select("osm_id", "dataset", "class")


def clean_numeric_tags(spark: SparkSession, root: str) -> DataFrame:
    points = scan_layer(spark, root, "point")
    return recipes.clean_numeric_tags(points).select("osm_id", "dataset", "population_num", "ele_num")


def thematic_layers(spark: SparkSession, root: str) -> DataFrame:
    layers = scan_layers(spark, root)
    return recipes.thematic_layers(layers["point"], layers["line"], layers["polygon"])


def build_roads(spark: SparkSession, root: str) -> DataFrame:
    lines = scan_layer(spark, root, "line")
    return recipes.build_roads(lines).select("osm_id", "dataset", "highway", "railway", "boundary", "way")


def z_order(spark: SparkSession, root: str) -> DataFrame:
    return recipes.z_order(read_table(spark, root, "osm_ways"))



# DuckDB statements of what these jobs return, over views named after the tables.
def _ilike_any(col: str, values: list[str]) -> str:
    return "(" + " OR ".join(f"{col} ILIKE '%{v}%'" for v in values) + ")"


_ROADS_V_COMMON = [
    _ilike_any("surface", ["paved", "asphalt", "cobblestone", "cobblestone:flattened", "concrete", "paving_stones", "metal"]),
    _ilike_any("route", ["road"]),
    _ilike_any("bridge", ["culvert", "low_water_crossing", "viaduct", "covered", "yes", "suspension", "movable"]),
    _ilike_any("tunnel", ["yes", "building_passage"]),
]
_ROADS_V_LINES = " OR ".join([_ilike_any("tracktype", ["grade1", "grade2", "grade3", "grade4", "grade5"]), *_ROADS_V_COMMON])
# Points have no tracktype column, so that rule is skipped there.
_ROADS_V_POINTS = " OR ".join(_ROADS_V_COMMON)
_ROADS_XV = "(" + _ilike_any("highway", ["cycleway", "bridleway", "footway", "pedestrian", "dummy"]) + " OR " + _ilike_any("disused", ["yes"]) + ")"

FILTER_TAGS_ROADS_LINES_SQL = f"""
SELECT osm_id, dataset, highway, way FROM map_lines
WHERE highway IS NOT NULL OR (({_ROADS_V_LINES}) AND NOT (railway IS NOT NULL) AND NOT {_ROADS_XV})
"""

FILTER_TAGS_ROADS_LINES_DOCUMENTED_SQL = f"""
SELECT osm_id, dataset, highway, way FROM map_lines
WHERE coalesce(highway IS NOT NULL OR ({_ROADS_V_LINES}), false)
  AND NOT (railway IS NOT NULL) AND NOT coalesce({_ROADS_XV}, false)
"""

PRESET_ROADS_SQL = f"""
SELECT 'points' AS layer, osm_id, dataset, highway FROM map_points
WHERE highway IS NOT NULL OR (({_ROADS_V_POINTS}) AND NOT (railway IS NOT NULL) AND NOT {_ROADS_XV})
UNION ALL
SELECT 'lines', osm_id, dataset, highway FROM map_lines
WHERE highway IS NOT NULL OR (({_ROADS_V_LINES}) AND NOT (railway IS NOT NULL) AND NOT {_ROADS_XV})
UNION ALL
SELECT 'polygons', osm_id, dataset, highway FROM map_polygons
WHERE highway IS NOT NULL OR (({_ROADS_V_LINES}) AND NOT (railway IS NOT NULL) AND NOT {_ROADS_XV})
"""

_MAIN_V = _ilike_any("highway", ["motorway", "trunk", "primary", "secondary", "tertiary"])
PRESET_MAINROADS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, osm_id, dataset, highway, disused FROM {table} "
    f"WHERE {_MAIN_V} AND NOT (railway IS NOT NULL) AND NOT {_ROADS_XV}"
    for layer, table in (("points", "map_points"), ("lines", "map_lines"), ("polygons", "map_polygons"))
)

_WATER = (
    "waterway IS NOT NULL OR water IS NOT NULL OR "
    + _ilike_any("\"natural\"", ["water", "wadi", "waterfall"]) + " OR "
    + _ilike_any("bridge", ["aqueduct"]) + " OR " + _ilike_any("landuse", ["reservoir"])
)
PRESET_WATERWAYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, osm_id, dataset, waterway, water, \"natural\" FROM {table} WHERE {_WATER}"
    for layer, table in (("points", "map_points"), ("lines", "map_lines"), ("polygons", "map_polygons"))
)

PRESET_BOUNDARIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, osm_id, dataset, boundary FROM {table} WHERE boundary IS NOT NULL"
    for layer, table in (("points", "map_points"), ("lines", "map_lines"), ("polygons", "map_polygons"))
)

_B = _ilike_any("boundary", ["administrative", "political", "political_fraction"])


def _level_sql(levels: list[int], excluded: list[int]) -> str:
    cond = f"({_B} OR {_ilike_any('admin_level', [str(i) for i in levels])})"
    if excluded:
        cond += f" AND NOT {_ilike_any('admin_level', [str(i) for i in excluded])}"
    return "\nUNION ALL\n".join(
        f"SELECT '{layer}' AS layer, osm_id, dataset, boundary, admin_level FROM {table} WHERE {cond}"
        for layer, table in (("points", "map_points"), ("lines", "map_lines"), ("polygons", "map_polygons"))
    )


PRESET_ALL_DOMESTIC_BOUNDARIES_SQL = _level_sql(list(range(12)), [])
PRESET_MAIN_DOMESTIC_BOUNDARIES_SQL = _level_sql([3, 4, 5, 6], [2, 7, 8, 9, 10, 11])
PRESET_COUNTRY_BORDERS_SQL = _level_sql([2], [3, 4, 5, 6, 7, 8, 9, 10, 11])
PRESET_BOUNDARY_LEVEL_4_SQL = _level_sql([4], [2, 3, 5, 6, 7, 8, 9, 10, 11])

INCLUDE_BY_PRESENCE_SQL = "SELECT osm_id, dataset, highway IS NOT NULL AS matched FROM map_lines"
INCLUDE_BY_VALUE_SQL = (
    "SELECT osm_id, dataset, (surface ILIKE '%paved%' OR surface ILIKE '%asphalt%' OR highway ILIKE '%primary%') "
    "AS matched FROM map_lines"
)
EXCLUDE_BY_PRESENCE_SQL = "SELECT osm_id, dataset, NOT (railway IS NOT NULL) AS kept FROM map_lines"
EXCLUDE_BY_VALUE_SQL = (
    "SELECT osm_id, dataset, NOT (highway ILIKE '%footway%' OR highway ILIKE '%cycleway%' OR disused ILIKE '%yes%') "
    "AS kept FROM map_lines"
)
HAS_TAG_AFFIRMATIVE_SQL = "SELECT osm_id, dataset, coalesce(bicycle IS NOT NULL AND bicycle <> 'no', false) AS present FROM map_lines"

THIN_FEATURES_SQL = """
SELECT osm_id, dataset,
  CASE WHEN culvert = 'yes' THEN true END AS culvert,
  CASE WHEN intermittent = 'no' THEN false ELSE true END AS intermittent,
  CASE WHEN "lock" = 'yes' THEN true WHEN "lock" = 'no' THEN false END AS "lock",
  CASE WHEN toll = 'no' THEN false ELSE true END AS toll
FROM map_points
"""
THIN_FEATURES_DOCUMENTED_SQL = """
SELECT osm_id, dataset,
  CASE WHEN culvert = 'yes' THEN true END AS culvert,
  CASE WHEN intermittent IS NULL THEN NULL WHEN intermittent = 'no' THEN false ELSE true END AS intermittent,
  CASE WHEN "lock" = 'yes' THEN true WHEN "lock" = 'no' THEN false END AS "lock",
  CASE WHEN toll IS NULL THEN NULL WHEN toll = 'no' THEN false ELSE true END AS toll
FROM map_points
"""

ROAD_CLASS_SQL = """
SELECT * FROM (
  SELECT osm_id, dataset, highway, tracktype,
    CASE regexp_replace(highway, '_link$', '')
      WHEN 'motorway' THEN 1 WHEN 'trunk' THEN 2 WHEN 'primary' THEN 3 WHEN 'secondary' THEN 4
      WHEN 'tertiary' THEN 5 WHEN 'unclassified' THEN 6 WHEN 'residential' THEN 7 WHEN 'service' THEN 8
      WHEN 'track' THEN CASE tracktype WHEN 'grade1' THEN 9 WHEN 'grade2' THEN 10 WHEN 'grade3' THEN 11
                                       WHEN 'grade4' THEN 12 WHEN 'grade5' THEN 13 ELSE 14 END
    END AS rank
  FROM map_lines) WHERE rank IS NOT NULL AND rank <= 5
"""

CLASSIFY_AREAS_SQL = """
SELECT osm_id, dataset, 'admin' AS class FROM map_polygons
WHERE boundary = 'administrative' AND regexp_matches(trim(admin_level), '^[+-]?[0-9]{1,9}$')
  AND CAST(trim(admin_level) AS INTEGER) <= 4
UNION ALL SELECT osm_id, dataset, 'protected' FROM map_polygons WHERE boundary IN ('protected_area', 'national_park')
UNION ALL SELECT osm_id, dataset, 'canal' FROM map_polygons WHERE waterway = 'canal'
UNION ALL SELECT osm_id, dataset, 'intermittent_water' FROM map_polygons
WHERE intermittent = 'yes' AND (waterway IS NOT NULL OR water IS NOT NULL OR "natural" = 'water')
"""

THEMATIC_LAYERS_SQL = """
SELECT 'buildings' AS theme, 'polygons' AS layer, osm_id, dataset FROM map_polygons WHERE building IS NOT NULL
UNION ALL SELECT 'landuse', 'polygons', osm_id, dataset FROM map_polygons WHERE landuse IS NOT NULL
UNION ALL SELECT 'places', 'points', osm_id, dataset FROM map_points WHERE place IS NOT NULL
UNION ALL SELECT 'points', 'points', osm_id, dataset FROM map_points WHERE place IS NULL
UNION ALL SELECT 'roads', 'lines', osm_id, dataset FROM map_lines WHERE highway IS NOT NULL
UNION ALL SELECT 'railways', 'lines', osm_id, dataset FROM map_lines WHERE railway IS NOT NULL
"""

BUILD_ROADS_SQL = """
SELECT osm_id, dataset, highway, railway, boundary, way FROM map_lines
WHERE highway IN ('motorway', 'motorway_link', 'trunk', 'trunk_link', 'primary', 'primary_link', 'secondary', 'secondary_link')
   OR railway IS NOT NULL OR boundary = 'administrative'
"""

Z_ORDER_SQL = """
WITH t AS (
  SELECT dataset, id,
    list_filter(tags, lambda x: x.key = 'layer')[1].value AS layer,
    list_filter(tags, lambda x: x.key = 'highway')[1].value AS highway,
    len(list_filter(tags, lambda x: x.key = 'railway')) > 0 AS rail,
    list_filter(tags, lambda x: x.key = 'bridge')[1].value AS bridge,
    list_filter(tags, lambda x: x.key = 'tunnel')[1].value AS tunnel
  FROM osm_ways)
SELECT dataset, id, CAST(
  10 * CASE WHEN regexp_matches(trim(layer), '^[+-]?[0-9]{1,9}$') THEN CAST(trim(layer) AS INTEGER) ELSE 0 END
  + CASE regexp_replace(highway, '_link$', '') WHEN 'motorway' THEN 9 WHEN 'trunk' THEN 8 WHEN 'primary' THEN 7
      WHEN 'secondary' THEN 6 WHEN 'tertiary' THEN 4 WHEN 'residential' THEN 3 WHEN 'unclassified' THEN 3
      WHEN 'road' THEN 3 ELSE 0 END
  + CASE WHEN rail THEN 5 ELSE 0 END
  + CASE WHEN bridge IN ('yes', 'true', '1') THEN 10 ELSE 0 END
  - CASE WHEN tunnel IN ('yes', 'true', '1') THEN 10 ELSE 0 END AS INTEGER) AS z_order
FROM t
"""
