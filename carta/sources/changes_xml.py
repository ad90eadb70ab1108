"""Read OsmChange (``.osc`` / ``.osc.gz``) change files into change rows.

Spark's XML source reads each action element (``create``, ``modify``,
``delete``) as a row with an explicit schema; its node, way and relation
children are exploded and unioned into the change-row layout of the mirror
(``seq, dataset, file_ts, action, type, id, version, ts, uid, user, changeset,
lon, lat, nodes, members, tags``).  Gzip is decoded by the reader, files are
split across tasks, and the file number comes from the file path:
``.../005/001.osc.gz`` is 5001, ``4990.osc`` is 4990.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ACTIONS = ("create", "modify", "delete")

_COMMON = "_id BIGINT, _version INT, _timestamp STRING, _uid BIGINT, _user STRING, _changeset BIGINT, tag ARRAY<STRUCT<_k: STRING, _v: STRING>>"
ACTION_SCHEMA = (
    f"node ARRAY<STRUCT<{_COMMON}, _lat DOUBLE, _lon DOUBLE>>, "
    f"way ARRAY<STRUCT<{_COMMON}, nd: ARRAY<STRUCT<_ref: BIGINT>>>>, "
    f"relation ARRAY<STRUCT<{_COMMON}, member: ARRAY<STRUCT<_type: STRING, _ref: BIGINT, _role: STRING>>>>"
)


def file_seq(path: F.Column) -> F.Column:
    """File number from the end of the path: ``2026/000/005/001.osc.gz`` is 5001, ``4990.osc`` 4990.

    At most three parts of three digits make a number; folders above them don't count.
    """
    digits = F.regexp_extract(path, r"(?:^|/)((?:[0-9]{3}/){0,2}[0-9]{3}|[0-9]+)\.osc(?:\.gz)?$", 1)
    return F.regexp_replace(digits, "/", "").try_cast("long")


def _tags(col: F.Column) -> F.Column:
    return F.transform(F.coalesce(col, F.array()), lambda t: F.struct(t["_k"].alias("key"), t["_v"].alias("value")))


def scan_changes(spark: SparkSession, paths: str | list[str], dataset: str) -> DataFrame:
    """Change rows of one dataset's change files (globs allowed)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = []
    for action in ACTIONS:
        rows = (
            spark.read.format("xml")
            .option("rowTag", action)
            .option("ignoreSurroundingSpaces", "false")
            .schema(ACTION_SCHEMA)
            .load(paths)
            .select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_modification_time").alias("_mtime"))
        )
        base = [
            file_seq(F.col("_path")).alias("seq"),
            F.lit(dataset).alias("dataset"),
            F.col("_mtime").alias("file_ts"),
            F.lit(action).alias("action"),
        ]

        def element(e, kind, lon=None, lat=None, nodes=None, members=None):
            return [
                F.lit(kind).alias("type"),
                e["_id"].alias("id"),
                e["_version"].alias("version"),
                F.to_timestamp(e["_timestamp"]).alias("ts"),
                e["_uid"].alias("uid"),
                e["_user"].alias("user"),
                e["_changeset"].alias("changeset"),
                (lon if lon is not None else F.lit(None).cast("double")).alias("lon"),
                (lat if lat is not None else F.lit(None).cast("double")).alias("lat"),
                (nodes if nodes is not None else F.lit(None).cast("array<bigint>")).alias("nodes"),
                (members if members is not None else F.lit(None).cast("array<struct<type:string,ref:bigint,role:string>>")).alias(
                    "members"
                ),
                _tags(e["tag"]).alias("tags"),
            ]

        n = rows.select(*base, F.explode("node").alias("e"))
        parts.append(n.select("seq", "dataset", "file_ts", "action",
                              *element(F.col("e"), "node", F.col("e._lon"), F.col("e._lat"))))
        w = rows.select(*base, F.explode("way").alias("e"))
        parts.append(w.select("seq", "dataset", "file_ts", "action",
                              *element(F.col("e"), "way", nodes=F.transform(F.col("e.nd"), lambda d: d["_ref"]))))
        r = rows.select(*base, F.explode("relation").alias("e"))
        members = F.transform(
            F.col("e.member"), lambda m: F.struct(m["_type"].alias("type"), m["_ref"].alias("ref"), m["_role"].alias("role"))
        )
        parts.append(r.select("seq", "dataset", "file_ts", "action", *element(F.col("e"), "relation", members=members)))
    return reduce(DataFrame.unionByName, parts)
