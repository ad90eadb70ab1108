"""Tag profile thresholds and layouts, and the writers (catalogue CSV, mirror, extracts)."""

from __future__ import annotations

import csv
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carta.operators import profile as P
from carta.plans import profile_jobs, spatial_jobs, sync_jobs
from carta.sinks.catalogue import write_catalogue_csv

POINT_SCHEMA = "osm_id long, amenity string, shop string, name string, dataset string"


def _points(spark, rows):
    return spark.createDataFrame(rows, POINT_SCHEMA)


def test_catalogue_threshold_per_dataset_and_summed(spark):
    rows = [(i, "cafe", None, "x", "a") for i in range(60)] + [(i, "cafe", None, "x", "b") for i in range(60)]
    rows += [(i, "bank", None, None, "a") for i in range(100)]
    rows += [(None, "pub", None, None, "a") for _ in range(150)]  # no id: not counted
    cells = P.unpivot_tags(_points(spark, rows), "point")
    ref = {(r.tag, r.value): r.n for r in P.tag_catalogue(cells, 100).collect()}
    assert ref == {("amenity", "bank"): 100}
    doc = {(r.tag, r.value): r.n for r in P.tag_catalogue(cells, 100, mode="documented").collect()}
    assert doc == {("amenity", "bank"): 100, ("amenity", "cafe"): 120}


def test_unpivot_keeps_empty_strings_and_skips_free_text(spark):
    cells = P.unpivot_tags(_points(spark, [(1, "", "bakery", "Name", "a")]), "point")
    got = sorted((r.tag, r.value) for r in cells.collect())
    assert got == [("amenity", ""), ("shop", "bakery")]


def test_wide_layout_and_summary(spark):
    rows = [(i, "cafe" if i % 2 else "bank", "bakery" if i < 3 else None, None, "a") for i in range(6)]
    cells = P.unpivot_tags(_points(spark, rows), "point")
    cat = P.tag_catalogue(cells, 1)
    wide = P.catalogue_wide(P.catalogue_long(cat), ["amenity", "shop", "name"]).orderBy("rn").collect()
    assert [tuple(r) for r in wide] == [(1, "bank", "bakery", None), (2, "cafe", None, None)]
    summary = {(r.layer, r.tag): r.n_values for r in P.tag_summary(cat).collect()}
    assert summary == {("point", "amenity"): 2, ("point", "shop"): 1, ("point", None): 3, (None, None): 3}


def test_catalogue_csv_has_header_and_blank_cells(spark, scratch):
    wide = spark.createDataFrame([(2, "cafe", None), (1, "bank", "bakery")], "rn int, amenity string, shop string")
    path = write_catalogue_csv(spark, wide, scratch, "point", 10)
    with open(path, encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert Path(path).name == "point_tags_10.csv"
    assert rows == [["amenity", "shop"], ["bank", "bakery"], ["cafe", ""]]


def test_write_tag_catalogue_manifest(spark, data_dir, scratch):
    spark.conf.set("carta.output.dir", scratch)
    try:
        manifest = {r.layer: r for r in profile_jobs.write_tag_catalogue(spark, str(data_dir / "sf0.01"), 10).collect()}
    finally:
        spark.conf.unset("carta.output.dir")
    assert set(manifest) == {"point", "line", "polygon"}
    files = list(Path(scratch).rglob("point_tags_10.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert len(lines) == manifest["point"].n_rows + 1
    assert len(lines[0].split(",")) == manifest["point"].n_columns


def test_write_mirror_round_trip(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    counts = {(r.table, r.dataset): r.n_rows for r in sync_jobs.write_mirror_job(spark, root, out=scratch).collect()}
    for table in ("osm_nodes", "map_points"):
        src = pq.read_table(f"{root}/{table}.parquet").to_pandas()
        back = spark.read.parquet(f"{scratch}/{table}.parquet")
        assert back.count() == len(src)
        for ds, n in src.groupby("dataset").size().items():
            assert counts[(table, ds)] == n
        one = spark.read.parquet(f"{scratch}/{table}.parquet").where(F.col("dataset") == src["dataset"].iloc[0])
        assert one.count() == int((src["dataset"] == src["dataset"].iloc[0]).sum())


def test_write_extracts_one_output_per_extract_and_layer(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    manifest = spatial_jobs.write_extracts_job(spark, root, "country", out=scratch).collect()
    geos = spatial_jobs.extract_name(spark, root, "country").select("stem").distinct().count()
    assert len(manifest) == 3 * geos
    rows = spatial_jobs.batch_extract(spark, root, "country")
    expected = {
        (layer, r.stem): r.n for layer, df in rows.items() for r in df.groupBy("stem").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    for m in manifest:
        assert m.n_features == expected.get((m.layer, m.stem), 0)
    for m in [m for m in manifest if m.n_features][:3] + [m for m in manifest if not m.n_features][:1]:
        assert spark.read.parquet(f"{scratch}/{m.path}").count() == m.n_features
