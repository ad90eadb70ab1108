"""Derived columns and thematic selections over feature layers and ways.

All of these are single-pass projections or filters: no shuffle, codegen only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.functions.elements import has_tag, leading_number, tag_value, whole_integer

# Draw-order rank of highway classes; an ``X_link`` ranks as ``X``.
HIGHWAY_Z_RANK = {
    "motorway": 9,
    "trunk": 8,
    "primary": 7,
    "secondary": 6,
    "tertiary": 4,
    "residential": 3,
    "unclassified": 3,
    "road": 3,
}

# Road hierarchy used for map generalisation, most important first.
ROAD_CLASS_RANK = {
    "motorway": 1,
    "trunk": 2,
    "primary": 3,
    "secondary": 4,
    "tertiary": 5,
    "unclassified": 6,
    "residential": 7,
    "service": 8,
}
TRACK_GRADE_RANK = {"grade1": 9, "grade2": 10, "grade3": 11, "grade4": 12, "grade5": 13}
OTHER_TRACK_RANK = 14

# Highway classes kept in the roads layer, with railways and administrative boundaries.
ROADS_LAYER_HIGHWAYS = (
    "motorway",
    "motorway_link",
    "trunk",
    "trunk_link",
    "primary",
    "primary_link",
    "secondary",
    "secondary_link",
)

TRUTHY = ("yes", "true", "1")


def _lookup(c: Column, table: dict) -> Column:
    """``table[c]`` as a map lookup; NULL for keys not in the table."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in table.items() for x in kv]), c)


def _unlinked(c: Column) -> Column:
    return F.regexp_replace(c, r"_link$", "")


def z_order_from_tags(tags: Column | str) -> Column:
    """Draw order of an element from its tag list; null if its layer is too large for one."""
    layer = F.coalesce(whole_integer(tag_value(tags, "layer")), F.lit(0))
    highway = tag_value(tags, "highway")
    rank = F.coalesce(_lookup(_unlinked(highway), HIGHWAY_Z_RANK), F.lit(0))
    railway = F.when(has_tag(tags, "railway"), 5).otherwise(0)
    bridge = F.when(tag_value(tags, "bridge").isin(*TRUTHY), 10).otherwise(0)
    tunnel = F.when(tag_value(tags, "tunnel").isin(*TRUTHY), -10).otherwise(0)
    return (F.lit(10) * layer.cast("long") + rank + railway + bridge + tunnel).try_cast("int")


def z_order(ways: DataFrame) -> DataFrame:
    return ways.select("dataset", "id", z_order_from_tags("tags").alias("z_order"))


def road_rank(highway: Column, tracktype: Column) -> Column:
    base = _unlinked(highway)
    ranked = _lookup(base, ROAD_CLASS_RANK)
    grade = _lookup(tracktype, TRACK_GRADE_RANK)
    track = F.when(base == F.lit("track"), F.coalesce(grade, F.lit(OTHER_TRACK_RANK)))
    return F.coalesce(ranked, track).cast("int")


def road_class(lines: DataFrame, k: int = 5) -> DataFrame:
    """Lines ranked in the road hierarchy, keeping rank <= k."""
    ranked = lines.withColumn("rank", road_rank(F.col("highway"), F.col("tracktype")))
    return ranked.where(F.col("rank").isNotNull() & (F.col("rank") <= F.lit(k)))


def build_roads(lines: DataFrame) -> DataFrame:
    """The roads layer: major roads, railways and administrative boundaries."""
    cond = (
        F.col("highway").isin(*ROADS_LAYER_HIGHWAYS)
        | F.col("railway").isNotNull()
        | (F.col("boundary") == F.lit("administrative"))
    )
    return lines.where(F.coalesce(cond, F.lit(False)))


def thin_features(df: DataFrame, mode: str = "established") -> DataFrame:
    """Drop ``poi`` and reduce culvert, lock, intermittent and toll to booleans.

    ``established`` mode: a missing intermittent or toll becomes true (its NULL
    comparison never matched); ``documented`` mode keeps it NULL.
    """
    out = df.drop("poi")
    out = out.withColumn("culvert", F.when(F.col("culvert") == "yes", F.lit(True)))
    out = out.withColumn(
        "lock", F.when(F.col("lock") == "yes", F.lit(True)).when(F.col("lock") == "no", F.lit(False))
    )
    for c in ("intermittent", "toll"):
        if mode == "documented":
            expr = F.when(F.col(c).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(c) != F.lit("no"))
        else:
            expr = F.when(F.col(c) == F.lit("no"), F.lit(False)).otherwise(F.lit(True))
        out = out.withColumn(c, expr)
    return out


def clean_numeric_tags(points: DataFrame) -> DataFrame:
    """Add population_num and ele_num: the free-text tags read as numbers."""
    return points.withColumn("population_num", leading_number(F.col("population"))).withColumn(
        "ele_num", leading_number(F.col("ele"))
    )


def classify_areas(polygons: DataFrame, max_level: int = 4) -> DataFrame:
    """One row per (polygon, class) for admin, protected, canal and intermittent water areas."""
    admin = (F.col("boundary") == "administrative") & (whole_integer(F.col("admin_level")) <= F.lit(max_level))
    protected = F.col("boundary").isin("protected_area", "national_park")
    canal = F.col("waterway") == "canal"
    wet = F.col("waterway").isNotNull() | F.col("water").isNotNull() | (F.col("natural") == "water")
    intermittent = (F.col("intermittent") == "yes") & wet
    labels = F.array(
        *[
            F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
            for name, cond in (
                ("admin", admin),
                ("protected", protected),
                ("canal", canal),
                ("intermittent_water", intermittent),
            )
        ]
    )
    return polygons.withColumn("class", F.explode(F.filter(labels, lambda x: x.isNotNull())))


def thematic_layers(points: DataFrame, lines: DataFrame, polygons: DataFrame) -> DataFrame:
    """Rows of the three layers labelled with the download themes they fall in."""

    def themed(df: DataFrame, layer: str, themes: list[tuple[str, Column]]) -> DataFrame:
        labels = F.array(*[F.when(cond, F.lit(name)) for name, cond in themes])
        return df.select(
            F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("theme"),
            F.lit(layer).alias("layer"),
            "osm_id",
            "dataset",
        )

    parts = [
        themed(polygons, "polygons", [("buildings", F.col("building").isNotNull()), ("landuse", F.col("landuse").isNotNull())]),
        themed(points, "points", [("places", F.col("place").isNotNull()), ("points", F.col("place").isNull())]),
        themed(lines, "lines", [("roads", F.col("highway").isNotNull()), ("railways", F.col("railway").isNotNull())]),
    ]
    return reduce(DataFrame.unionByName, parts)
