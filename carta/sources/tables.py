"""Readers for the mirror's tables.

A table is either one Parquet file ``<root>/<name>.parquet`` or a folder of that
name (for example one written by :func:`carta.sinks.mirror.write_mirror`,
partitioned by ``dataset``).  Reads are lazy; filters on ``dataset`` prune
partitions and other simple predicates reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.schema import LAYER_TABLES, layer_kind


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def scan_layer(spark: SparkSession, root: str, layer: str, datasets: list[str] | None = None) -> DataFrame:
    """One feature layer, optionally restricted to some datasets."""
    df = read_table(spark, root, LAYER_TABLES[layer_kind(layer)])
    if datasets:
        df = df.where(F.col("dataset").isin(*datasets))
    return df


def scan_layers(spark: SparkSession, root: str, datasets: list[str] | None = None) -> dict[str, DataFrame]:
    """The three feature layers keyed by 'point', 'line' and 'polygon'."""
    return {kind: scan_layer(spark, root, kind, datasets) for kind in LAYER_TABLES}


def scan_elements(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The node, way and relation snapshot tables."""
    return (
        read_table(spark, root, "osm_nodes"),
        read_table(spark, root, "osm_ways"),
        read_table(spark, root, "osm_relations"),
    )
