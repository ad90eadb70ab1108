"""Writers read back what they were given, also when run twice or over empty layers."""

import csv

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carta.operators import boundaries as B
from carta.operators.recipes import z_order_from_tags
from carta.sinks.catalogue import write_catalogue_csv
from carta.sinks.extracts import write_extracts
from helpers import box, wkb_polygon


def test_a_layer_without_any_match_gets_empty_extracts(spark, scratch):
    rows = spark.createDataFrame([], "osm_id long, stem string, folder string")
    names = spark.createDataFrame([("here", None)], "stem string, folder string")
    assert [tuple(r) for r in write_extracts(spark, {"points": rows}, names, scratch).collect()] == [("here", "points", "here_points", 0)]
    assert spark.read.parquet(f"{scratch}/here_points").columns == ["osm_id"]


def test_catalogue_values_keep_blanks_and_quotes(spark, scratch):
    values = [("sand ", ' "old" mill'), (" a,b", "back\\slash")]
    wide = spark.createDataFrame([(k, *v) for k, v in enumerate(values)], "rn int, surface string, name string")
    with open(write_catalogue_csv(spark, wide, scratch, "point", 1).removeprefix("file:"), newline="", encoding="utf-8") as file:
        assert [tuple(row) for row in csv.reader(file)] == [("surface", "name"), *values]


def test_names_share_an_extract_only_if_they_select_the_same(spark):
    shape, other = wkb_polygon(box(0, 0, 1, 1)), wkb_polygon(box(2, 2, 3, 3))
    bounds = spark.createDataFrame([("country", "Caldoria", None, shape), ("country", "CALDORIA", None, other)], "level string, name string, country string, the_geom binary")
    names = B.extract_names(B.list_geographies(bounds, "country"), "country")
    assert [r.stem for r in B.one_per_output(names, bounds, "country").collect()] == ["caldoria"]
    clash = bounds.withColumn("name", F.when(F.col("name") == "CALDORIA", "Cal.doria").otherwise(F.col("name")))
    with pytest.raises(ValueError, match="Cal.doria"):
        B.one_per_output(B.extract_names(B.list_geographies(clash, "country"), "country"), clash, "country")


def test_draw_order_of_odd_layers(spark):
    rows = spark.createDataFrame([("300000000",), ("0000000002",), ("x",)], "v string")
    tags = F.array(F.struct(F.lit("layer").alias("key"), F.col("v").alias("value")))
    assert [r.z for r in rows.withColumn("tags", tags).select(z_order_from_tags("tags").alias("z")).collect()] == [None, 20, 0]
