"""Tag profiling: which values each tag takes, and how often.

The whole profile is one pass per layer: an ``inline`` of the non-null tag cells,
one partial/final aggregation on (dataset, layer, tag, value), and small
regroupings of the aggregated counts.  Nothing is collected to the driver; the
wide catalogue is a pivot over a list of tag names known from the schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carta.schema import layer_kind, profiled_tags

MODES = ("established", "documented")


def unpivot_tags(df: DataFrame, layer: str, tags: list[str] | None = None) -> DataFrame:
    """One row per feature row and profiled tag that is set (empty strings kept)."""
    kind = layer_kind(layer)
    tags = tags if tags is not None else profiled_tags(df)
    cells = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(t).alias("value")) for t in tags])
    return df.select(
        F.lit(kind).alias("layer"),
        "dataset",
        "osm_id",
        F.inline(F.filter(cells, lambda c: c["value"].isNotNull())),
    )


def unpivot_layers(layers: dict[str, DataFrame]) -> DataFrame:
    """unpivot_tags over several layers, keyed by layer name."""
    return reduce(DataFrame.unionByName, [unpivot_tags(df, name) for name, df in layers.items()])


def distinct_tag_values(cells: DataFrame) -> DataFrame:
    return (
        cells.select("layer", "tag", "value")
        .distinct()
        .withColumn("pair", F.concat(F.col("tag"), F.lit("="), F.col("value")))
    )


def tag_value_counts(cells: DataFrame, threshold: int = 1) -> DataFrame:
    """Rows per (dataset, layer, tag, value) with non-null osm_id, kept at n >= threshold."""
    counts = cells.groupBy("dataset", "layer", "tag", "value").agg(F.count("osm_id").alias("n"))
    return counts.where(F.col("n") >= F.lit(threshold))


def tag_catalogue(cells: DataFrame, threshold: int = 10, mode: str = "established") -> DataFrame:
    """Merge per-dataset counts into one (layer, tag, value, n) catalogue.

    ``established``: listed when any single dataset reaches the threshold; n is the
    largest such count.  ``documented``: the threshold applies to the sum.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if mode == "established":
        return (
            tag_value_counts(cells, threshold)
            .groupBy("layer", "tag", "value")
            .agg(F.max("n").alias("n"))
        )
    summed = tag_value_counts(cells, 1).groupBy("layer", "tag", "value").agg(F.sum("n").alias("n"))
    return summed.where(F.col("n") >= F.lit(threshold))


def tag_summary(catalogue: DataFrame) -> DataFrame:
    """Listed values per (layer, tag), listed pairs per layer and the grand total."""
    return catalogue.rollup("layer", "tag").agg(F.count(F.lit(1)).alias("n_values"))


def catalogue_long(catalogue: DataFrame) -> DataFrame:
    """Catalogue values numbered per (layer, tag) in ascending code-point order."""
    w = Window.partitionBy("layer", "tag").orderBy("value")
    return catalogue.select("layer", "tag", "value").withColumn("rn", F.row_number().over(w))


def catalogue_wide(long: DataFrame, tags: list[str]) -> DataFrame:
    """One row per rn, one column per tag (all of ``tags``, even those with no value)."""
    wide = long.groupBy("rn").pivot("tag", tags).agg(F.first("value"))
    return wide.select(F.col("rn").cast("int"), *[F.col(t) for t in tags])
