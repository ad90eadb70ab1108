"""Connected components of a graph given as links, in rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carta.sinks.paths import run_dir


def _towards_least(links: DataFrame, wider: bool) -> DataFrame:
    """Link each node's larger (``wider``) or smaller neighbours to the least node among it and them."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not wider:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.hint("merge").join(least, "a")
    stars = moved.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if wider else moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not wider:
        stars = stars.unionByName(least.select("a", F.col("least").alias("b")))
    return stars.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every node of ``links`` (a, b).

    Nodes are of any type that can be ordered, also structs.  Each round halves the distances to the roots at least, whatever the shape of the
    graph, no node's neighbours are ever gathered in one row, and no table of links in one process.  Links of a node
    with itself and repeated links change nothing.
    """
    spark, folder, number, last = links.sparkSession, run_dir(links.sparkSession, "components"), 0, None
    links = links.select("a", "b").filter("a != b").distinct()
    while True:
        links = _towards_least(_towards_least(links, True), False)
        links.write.parquet(f"{folder}/{number}")
        links = spark.read.parquet(f"{folder}/{number}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        number, last = number + 1, state
