"""Numbers for rows, where ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carta.sinks.paths import run_dir


def keyed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of its own for each row in the new column ``name``, the same at every read.

    Rows of a table as read from its files are told apart by their place in them.  Any
    others are written once.
    """
    if rows._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation" and "_metadata" not in rows.columns:
        return rows.withColumn(name, F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    folder = run_dir(rows.sparkSession, "keyed-rows")
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as make it new to ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
