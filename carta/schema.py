"""Column conventions of the feature layers and the element tables.

A feature layer (point, line or polygon) is a wide table: ``osm_id``, one nullable
string column per tag, ``z_order``, ``way_area`` (lines and polygons), the WKB
geometry ``way`` and the ``dataset`` it came from.  Everything that is neither an
id, a derived number, the geometry nor the dataset is a tag column, so the tag
lists below are derived from a DataFrame's schema rather than hard-coded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Columns of a feature layer that are not tags.
NON_TAG_COLUMNS = ("osm_id", "z_order", "way_area", "way", "dataset")

# Tag columns that a tag set can never filter on, per layer family.  Points also
# refuse ``ele`` and ``ref``; lines and polygons accept ``ref``.
UNFILTERABLE_COMMON = ("access", "brand", "layer", "name", "operator", "population", "width")
UNFILTERABLE_POINT_ONLY = ("ele", "ref")

# Tag columns left out of the tag profile: free text and numbers, not categories.
UNPROFILED = (
    "addr_housename",
    "addr_housenumber",
    "addr_interpolation",
    "layer",
    "name",
    "population",
    "ref",
    "width",
)

# Singular layer names (profiles) and plural layer names (extracts).
LAYERS = ("point", "line", "polygon")
LAYER_TABLES = {"point": "map_points", "line": "map_lines", "polygon": "map_polygons"}
PLURAL = {"point": "points", "line": "lines", "polygon": "polygons"}
SINGULAR = {v: k for k, v in PLURAL.items()}

TAG_STRUCT = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
MEMBER_STRUCT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("ref", T.LongType()),
        T.StructField("role", T.StringType()),
    ]
)


def layer_kind(layer: str) -> str:
    """Normalise 'points', 'map_points' or 'point' to 'point' (and so on)."""
    name = layer.removeprefix("map_")
    name = SINGULAR.get(name, name)
    if name not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return name


def tag_column(tag: str) -> str:
    """Map a tag key as written in a tag set (``tower:type``) to its column name."""
    return tag.replace(":", "_")


def tag_columns(df: DataFrame) -> list[str]:
    """All tag columns of a layer, in the layer's column order."""
    return [f.name for f in df.schema.fields if f.name not in NON_TAG_COLUMNS and isinstance(f.dataType, T.StringType)]


def filterable_tags(df: DataFrame, layer: str) -> list[str]:
    """Tag columns a tag set may filter on in this layer."""
    kind = layer_kind(layer)
    refused = set(UNFILTERABLE_COMMON)
    if kind == "point":
        refused |= set(UNFILTERABLE_POINT_ONLY)
    return [c for c in tag_columns(df) if c not in refused and not c.startswith("addr_")]


def profiled_tags(df: DataFrame) -> list[str]:
    """Tag columns that the tag profile reports on."""
    return [c for c in tag_columns(df) if c not in UNPROFILED]
