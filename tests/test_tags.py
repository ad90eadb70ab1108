"""Tag-set filters: rule blocks, three-valued logic and the two combination modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carta.functions import tags as T
from carta.operators import recipes



def _lines(spark, rows):
    schema = "osm_id long, highway string, railway string, disused string, surface string, tracktype string"
    return spark.createDataFrame(rows, schema)


# (highway, railway, disused, surface) -> roads and mainroads results, established / documented mode.
TRUTH = [
    (("primary", None, None, None), (True, True), (False, True)),
    (("primary", None, "no", None), (True, True), (True, True)),
    (("primary", None, "yes", None), (True, False), (False, False)),
    (("footway", None, None, None), (True, False), (False, False)),
    (("primary", "rail", "no", None), (True, False), (False, False)),
    ((None, None, None, "unpaved"), (False, True), (False, False)),
    (("Trunk_Link", None, "no", None), (True, True), (True, True)),
    ((None, None, None, None), (False, False), (False, False)),
]


def test_value_match_is_substring_and_case_insensitive(spark):
    df = _lines(spark, [(1, "primary_link", None, None, None, None), (2, "Secondary", None, None, None, None),
                        (3, "unclassified", None, None, None, None), (4, None, None, None, None, None)])
    m = {r.osm_id: r.m for r in df.select("osm_id", T.include_by_value(df, "line", [("highway", ["primary", "SECONDARY"])]).alias("m")).collect()}
    assert m == {1: True, 2: True, 3: False, 4: None}


def test_wildcards_and_backslashes_in_values():
    assert T.like_pattern("a_b") == "%a_b%"
    assert T.like_pattern("50\\%") == "%50\\%%"
    assert T.like_pattern("a\\b") == "%ab%"
    assert T.like_pattern("end\\") == "%end\\\\%"


def test_exclusion_on_absent_tag(spark):
    df = _lines(spark, [(1, "primary", None, None, None, None), (2, "primary", None, "no", None, None)])
    kept = {r.osm_id: r.k for r in df.select("osm_id", T.exclude_by_value(df, "line", [("disused", ["yes"])]).alias("k")).collect()}
    assert kept == {1: None, 2: True}
    doc = {r.osm_id: r.k for r in df.select("osm_id", T.exclude_by_value(df, "line", [("disused", ["yes"])], "documented").alias("k")).collect()}
    assert doc == {1: True, 2: True}


def test_has_tag_affirmative(spark):
    df = spark.createDataFrame([(1, "yes"), (2, "no"), (3, "No"), (4, None)], "osm_id long, bicycle string")
    got = {r.osm_id: r.p for r in df.select("osm_id", T.has_tag_affirmative("bicycle").alias("p")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False}


def test_thinning_modes(spark):
    schema = "osm_id long, culvert string, lock string, intermittent string, toll string, poi string"
    df = spark.createDataFrame([(1, "yes", "yes", "no", None, "x"), (2, "no", "no", None, "yes", None), (3, None, "maybe", "yes", "no", None)], schema)
    ref = {r.osm_id: tuple(r)[1:] for r in recipes.thin_features(df).collect()}
    assert ref == {1: (True, True, False, True), 2: (None, False, True, True), 3: (None, None, True, False)}
    doc = {r.osm_id: tuple(r)[1:] for r in recipes.thin_features(df, "documented").collect()}
    assert doc == {1: (True, True, False, None), 2: (None, False, None, True), 3: (None, None, True, False)}
    assert "poi" not in recipes.thin_features(df).columns


def test_numeric_cleaning(spark):
    df = spark.createDataFrame([("ca. 5,000",), ("12 000",), ("1,760 m",), ("3.5 m",), ("unknown",), (None,), ("-12",), ("1 2 3",)], "population string")
    got = [r.v for r in df.select(recipes.leading_number(F.col("population")).alias("v")).collect()]
    assert got == [5000.0, 12000.0, 1760.0, 3.5, None, None, -12.0, 123.0]


def test_road_class_ranks(spark):
    df = spark.createDataFrame([("motorway_link", None), ("track", "grade2"), ("track", None), ("Secondary", None), ("service", None)],
                               "highway string, tracktype string")
    got = [r.r for r in df.select(recipes.road_rank(F.col("highway"), F.col("tracktype")).alias("r")).collect()]
    assert got == [1, 10, 14, None, 8]


def test_z_order_from_tags(spark):
    def tags(**kv):
        return [{"key": k, "value": v} for k, v in kv.items()]

    rows = [(1, tags(highway="primary_link", bridge="yes", layer="1")), (2, tags(railway="rail", tunnel="true")),
            (3, tags(highway="Motorway", layer="x")), (4, [])]
    df = spark.createDataFrame(rows, "id long, tags array<struct<key:string,value:string>>").withColumn("dataset", F.lit("d"))
    got = {r.id: r.z_order for r in recipes.z_order(df).collect()}
    assert got == {1: 27, 2: -5, 3: 0, 4: 0}
