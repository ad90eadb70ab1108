"""Boundary tables: normalisation, selection by name, geography lists and names.

Boundaries arrive as three user tables (regions, countries, provinces) with
configurable name fields.  They are brought into one ``(level, name, country,
the_geom)`` table; every selection is a case-insensitive whole-string LIKE on
the names, as users type them on the command line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carta.functions.tags import like_pattern
from carta.functions.union_area import area_of_union
from carta.functions.wkb import decode_lonlat
from carta.operators.spatial import ring_signed_area

LEVELS = ("region", "country", "province")


def check_level(level: str) -> str:
    if level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")
    return level


def scan_boundaries(
    regions: DataFrame | None,
    countries: DataFrame | None,
    provinces: DataFrame | None,
    region_name: str = "name",
    country_name: str = "name",
    province_name: str = "name_1",
    province_country: str = "name_0",
    geom: str = "the_geom",
) -> DataFrame:
    """One boundary table: level, name, country (provinces only) and the WKB geometry."""
    parts = []
    if regions is not None:
        parts.append(regions.select(F.lit("region").alias("level"), F.col(region_name).alias("name"),
                                    F.lit(None).cast("string").alias("country"), F.col(geom).alias("the_geom")))
    if countries is not None:
        parts.append(countries.select(F.lit("country").alias("level"), F.col(country_name).alias("name"),
                                      F.lit(None).cast("string").alias("country"), F.col(geom).alias("the_geom")))
    if provinces is not None:
        parts.append(provinces.select(F.lit("province").alias("level"), F.col(province_name).alias("name"),
                                      F.col(province_country).alias("country"), F.col(geom).alias("the_geom")))
    return reduce(DataFrame.unionByName, parts)


def _whole_ilike(c: Column, pattern: str) -> Column:
    """Case-insensitive LIKE over the whole value (``%`` and ``_`` are wildcards)."""
    p = like_pattern(pattern)[1:-1]
    return F.coalesce(c.ilike(p), F.lit(False))


def select_boundary(bounds: DataFrame, level: str, pattern: str) -> DataFrame:
    """Region or country rows whose name matches ``pattern`` as a whole, ignoring case."""
    if check_level(level) == "province":
        raise ValueError("use select_province for provinces")
    return bounds.where((F.col("level") == level) & _whole_ilike(F.col("name"), pattern))


def select_province(bounds: DataFrame, pattern: str, country_pattern: str | None = None) -> DataFrame:
    """Provinces by name and, optionally, by country name."""
    cond = (F.col("level") == "province") & _whole_ilike(F.col("name"), pattern)
    if country_pattern is not None:
        cond = cond & _whole_ilike(F.col("country"), country_pattern)
    return bounds.where(cond)


def list_geographies(bounds: DataFrame, level: str) -> DataFrame:
    """Distinct geographies at a level: names, or (province, country) pairs, compared exactly."""
    rows = bounds.where((F.col("level") == check_level(level)) & F.col("name").isNotNull())
    if level == "province":
        return rows.select("name", "country").distinct()
    return rows.select("name", F.lit(None).cast("string").alias("country")).distinct()


_ASCII_PUNCT = r"[!-/:-@\[-`{-~]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(c: Column) -> Column:
    """Lowercase ASCII letters only; other letters keep their case."""
    return F.translate(c, _UPPER, _UPPER.lower())


def slug(c: Column) -> Column:
    """File-safe name: '&' → 'and', ASCII punctuation removed, space → '-', ASCII lowercase."""
    s = F.replace(c, F.lit("&"), F.lit("and"))
    s = F.regexp_replace(s, _ASCII_PUNCT, "")
    s = F.translate(s, " ", "-")
    return ascii_lower(s)


def extract_names(geographies: DataFrame, level: str) -> DataFrame:
    """Add stem and folder: provinces are ``<country slug>_<province slug>`` in a country folder."""
    if check_level(level) == "province":
        stem = F.concat(slug(F.col("country")), F.lit("_"), slug(F.col("name")))
        folder = ascii_lower(F.col("country"))
    else:
        stem = slug(F.col("name"))
        folder = F.lit(None).cast("string")
    return geographies.withColumn("stem", stem).withColumn("folder", folder)


def resolve_geographies(geographies: DataFrame, bounds: DataFrame, level: str) -> DataFrame:
    """Boundary rows each geography selects, with its names reused as ILIKE patterns.

    Both sides are boundary-sized (one row per geography or boundary row), so
    the pattern join is a broadcast nested loop over a few hundred rows.
    """
    b = bounds.where(F.col("level") == check_level(level)).select(
        F.col("name").alias("b_name"), F.col("country").alias("b_country"), "the_geom"
    )
    cond = F.expr("b_name ILIKE name")
    if level == "province":
        cond = cond & F.expr("b_country ILIKE country")
    return geographies.join(F.broadcast(b), cond, "inner")


def one_per_output(geographies: DataFrame, bounds: DataFrame, level: str) -> DataFrame:
    """One geography for each extract name; names that select the same boundaries share an extract.

    Raises ``ValueError`` if different boundaries would go to one extract, or if a
    name leaves nothing to call its extract by.
    """
    chosen = F.sort_array(F.collect_set(F.xxhash64("b_name", "b_country", "the_geom"))).alias("chosen")
    picked = resolve_geographies(geographies, bounds, level).groupBy("folder", "stem", "name", "country").agg(chosen)
    outputs = picked.groupBy("folder", "stem").agg(F.count_distinct("chosen").alias("n"), F.sort_array(F.collect_set("name")).alias("names"))
    clashes = [r["names"] for r in outputs.where("n > 1 OR coalesce(stem, '') = ''").collect()]  # geographies only
    if clashes:
        raise ValueError(f"no extract name of their own: {clashes}")
    first = Window.partitionBy("folder", "stem").orderBy("name", "country")
    return geographies.withColumn("_k", F.row_number().over(first)).where(F.col("_k") == 1).drop("_k")


def normalize_boundary(bounds: DataFrame, keep: list[str]) -> DataFrame:
    """Area (square degrees, holes subtracted) and lon/lat box of each polygonal boundary.

    Non-areal members of a collection and parts whose outer ring has zero area
    are dropped; where parts overlap, the overlap counts once.
    """
    decoded = bounds.select(*keep, decode_lonlat(F.col("the_geom")).alias("_g"), area_of_union("the_geom").alias("_area"))
    rings = F.col("_g.rings")
    valid = F.transform(
        F.filter(
            rings,
            lambda r: (r["dim"] == 2) & (r["ring"] == 0) & (F.size(r["xs"]) >= 3)
            & (ring_signed_area(r["xs"], r["ys"]) != 0),
        ),
        lambda r: r["part"],
    )
    kept = F.filter(rings, lambda r: (r["dim"] == 2) & (F.size(r["xs"]) >= 3) & F.array_contains(valid, r["part"]))
    return decoded.select(*keep, "_area", F.when(F.size(kept) > 0, kept).alias("_k")).select(
        *keep,
        F.when(F.col("_k").isNotNull(), F.col("_area")).alias("area"),
        F.array_min(F.transform("_k", lambda r: F.array_min(r["xs"]))).alias("xmin"),
        F.array_min(F.transform("_k", lambda r: F.array_min(r["ys"]))).alias("ymin"),
        F.array_max(F.transform("_k", lambda r: F.array_max(r["xs"]))).alias("xmax"),
        F.array_max(F.transform("_k", lambda r: F.array_max(r["ys"]))).alias("ymax"),
    )
