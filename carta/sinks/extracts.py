"""Write batch extracts: one Parquet output per (extract stem, layer), plus a manifest.

Each layer is written once for all extracts with ``partitionBy`` on a numeric
output key, so executors write every extract in parallel and Spark's output
committer guarantees that a retried task leaves no partial or duplicate file.
After the job has committed, each partition folder is renamed to its public name
``[<folder>/]<stem>_<layer>`` (a metadata operation).  Extracts whose layer came
out empty get an empty output with the layer's schema.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.sinks.paths import copy, exists, remove_staging, rename

RENAMES_AT_ONCE = 16


def _relative_path(folder, stem: str, layer: str) -> str:
    name = f"{stem}_{layer}"
    return f"{folder}/{name}" if folder else name


def _out_key(path_col) -> F.Column:
    return F.abs(F.xxhash64(path_col))


def write_extracts(spark: SparkSession, rows: dict[str, DataFrame], extracts: DataFrame, root: str) -> DataFrame:
    """Write ``rows`` (per plural layer, with ``stem`` and ``folder``) under ``root``.

    ``extracts`` lists every (stem, folder) that must get an output, so empty
    layers are written too.  Returns (stem, layer, path, n_features).
    """
    # The extract list is boundary-sized metadata (one row per geography).
    wanted = [(r["stem"], r["folder"]) for r in extracts.select("stem", "folder").distinct().collect()]
    rels = [(_relative_path(f, s, layer),) for s, f in wanted for layer in rows]
    keys = {
        r["rel"]: r["k"]
        for r in spark.createDataFrame(rels, "rel string").select("rel", _out_key(F.col("rel")).alias("k")).collect()
    }
    manifest = []
    for layer, df in rows.items():
        path_col = F.when(
            F.col("folder").isNotNull(), F.concat(F.col("folder"), F.lit("/"), F.col("stem"), F.lit("_" + layer))
        ).otherwise(F.concat(F.col("stem"), F.lit("_" + layer)))
        staging = f"{root}/_staging_{layer}"
        keyed = df.withColumn("_out", _out_key(path_col)).drop("stem", "folder")
        keyed.hint("rebalance", "_out").sortWithinPartitions("_out").write.mode("errorifexists").partitionBy("_out").parquet(staging)
        counts = {
            r["_out"]: r["n"]
            for r in spark.read.schema(keyed.schema).parquet(staging).groupBy("_out").agg(F.count(F.lit(1)).alias("n")).collect()
        }
        empty = f"{root}/_staging_empty_{layer}"
        spark.createDataFrame([], keyed.drop("_out").schema).write.mode("errorifexists").parquet(empty)

        def publish(stem: str, folder: str | None) -> tuple[str, str, str, int]:
            rel = _relative_path(folder, stem, layer)
            if exists(spark, f"{root}/{rel}"):
                raise RuntimeError(f"two extracts write {rel}")
            if keys[rel] in counts:
                rename(spark, f"{staging}/_out={keys[rel]}", f"{root}/{rel}")
            else:
                copy(spark, empty, f"{root}/{rel}")
            return stem, layer, rel, int(counts.get(keys[rel], 0))

        with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:  # each only waits for the file system
            manifest += pool.map(lambda names: publish(*names), wanted)
        remove_staging(spark, staging)
        remove_staging(spark, empty)
    return spark.createDataFrame(manifest, "stem string, layer string, path string, n_features bigint")
