"""Write the wide tag catalogue as one CSV file per layer.

A catalogue has as many rows as the longest tag's list of values, which the
threshold bounds, so each file is written by one task: ``repartition(1)`` plus a
sort on ``rn``, then the single part file is renamed to
``<layer>_tags_<threshold>.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.sinks.paths import publish_single_file


def write_catalogue_csv(spark: SparkSession, wide: DataFrame, folder: str, layer: str, threshold: int) -> str:
    """Write one layer's wide catalogue (``rn`` plus a column per tag); return the file path."""
    name = f"{layer}_tags_{threshold}.csv"
    staging = f"{folder}/_staging_{layer}"
    tags = [c for c in wide.columns if c != "rn"]
    (
        wide.repartition(1)
        .sortWithinPartitions("rn")
        .select(*[F.col(c) for c in tags])
        .write.option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(staging)
    )
    target = f"{folder}/{name}"
    publish_single_file(spark, staging, target, ".csv")
    return target
