"""Resumable catch-up of the mirror from the change feed with Structured Streaming.

The change feed is read with the file source (``readStream.parquet``), one or
more change files per micro-batch.  ``foreachBatch`` applies each batch with the
same operators as the nightly batch job (latest change per element, orphan pruning
when due) and writes a complete new mirror version into its own folder.  Only when
the version is complete is a commit marker written; it names the version, the
checkpoint and the batch id.

As each batch writes the whole mirror, it takes as many waiting files as are together
as large as the mirror's elements.  The work then grows with the changes and the mirror,
not with their product.

Files may land in any order.  Rows count if they are above the cursor that the
mirror had at the start, and each version keeps the latest change of every element
changed so far (``applied_changes``), deletions included, so an older file that
lands late neither overwrites nor revives anything.

Exactly-once across stops and restarts comes from two places: the streaming
checkpoint records which files each batch id read, and a batch that has a marker
for its checkpoint is skipped when Spark replays it after a failure.  A version
folder without a marker is simply ignored, so a crash mid-write leaves the
current mirror untouched.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.operators import changes as C
from carta.sinks.mirror import write_table
from carta.sinks.paths import _fs, run_dir
from carta.sources.tables import read_table, table_path

COMMITS, APPLIED = "_commits", "applied_changes"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".tmp-" + uuid.uuid4().hex[:8])
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise RuntimeError(f"could not write {path}")


def _read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def _markers(spark: SparkSession, out: str) -> dict[int, list[str]]:
    """Version folder, checkpoint key and batch id of every commit, by its number."""
    fs, jdir = _fs(spark, f"{out}/{COMMITS}")
    if not fs.exists(jdir):
        return {}
    found = {}
    for status in fs.listStatus(jdir):
        name = status.getPath().getName()
        if name.isdigit():
            found[int(name)] = _read_text(spark, f"{out}/{COMMITS}/{name}").split()
    return found


def committed_versions(spark: SparkSession, out: str) -> dict[int, str]:
    """The version folder of every commit, by its number."""
    return {number: marker[0] for number, marker in _markers(spark, out).items()}


def current_mirror(spark: SparkSession, base_root: str, out: str) -> str:
    """Folder of the newest committed mirror version, or the base mirror."""
    versions = committed_versions(spark, out)
    return f"{out}/{versions[max(versions)]}" if versions else base_root


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, base_root: str, out: str, clean_interval: int, checkpoint: str
) -> None:
    """Apply one micro-batch of change rows and publish a new mirror version."""
    markers = _markers(spark, out)
    own = [hashlib.sha256(checkpoint.encode()).hexdigest()[:16], str(batch_id)]
    if any(marker[1:] == own for marker in markers.values()):
        return  # replay of a batch that was already applied
    current = current_mirror(spark, base_root, out)
    state = read_table(spark, current, "sync_state")
    pending = C.pending_changes(batch, read_table(spark, base_root, "sync_state"))
    number = max(markers, default=-1) + 1
    version = f"v-{number:08d}-{uuid.uuid4().hex[:8]}"
    folder = f"{out}/{version}"

    latest = C.latest_changes(pending)
    if markers:
        latest = C.latest_changes(latest.unionByName(read_table(spark, current, APPLIED)))
    latest = spark.read.parquet(write_table(spark, latest, folder, APPLIED, partition_by=None))

    report = spark.read.parquet(
        write_table(spark, C.advance_cursor(pending, state, clean_interval), folder, "_sync_report", partition_by=None)
    )
    elements = C.unify_elements(
        read_table(spark, current, "osm_nodes"),
        read_table(spark, current, "osm_ways"),
        read_table(spark, current, "osm_relations"),
    )
    keys = ["dataset", "type", "id"]
    elements = C.apply_changes(elements, latest.join(pending.select(*keys).distinct(), keys, "left_semi"))
    nodes, ways, rels = C.split_elements(elements)
    due = report.where(F.col("cleanup_due")).select("dataset")

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(write_table(spark, df, folder, name))

    def cleaned(df: DataFrame, prune: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return prune(df.join(due, "dataset", "left_semi")).select(df.columns).unionByName(df.join(due, "dataset", "left_anti").select(df.columns))

    # Each table is pruned by those already written, so that none is worked out again.
    nodes = store(nodes, "osm_nodes")
    ways = store(cleaned(ways, lambda df: C.prune_orphan_ways(df, nodes)), "osm_ways")
    store(cleaned(rels, lambda df: C.prune_orphan_relations(df, nodes, ways)), "osm_relations")
    new_state = report.select(
        "dataset", "last_seq", "applied_since_cleanup", F.current_timestamp().alias("updated_at")
    )
    write_table(spark, new_state, folder, "sync_state", partition_by=None)
    _write_text(spark, f"{out}/{COMMITS}/{number}", " ".join([version, *own]))


def _element_bytes(spark: SparkSession, root: str) -> int:
    """Size on disk of the element tables at ``root``."""
    places = [_fs(spark, table_path(root, name)) for name in ("osm_nodes", "osm_ways", "osm_relations")]
    return sum(fs.getContentSummary(path).getLength() for fs, path in places)


def _change_source(spark: SparkSession, base_root: str, changes_root: str, max_files: int | None) -> DataFrame:
    schema = read_table(spark, changes_root, "osm_changes").schema
    fs, jpath = _fs(spark, f"{changes_root.rstrip('/')}/osm_changes.parquet")
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", _element_bytes(spark, base_root))
    reader = spark.readStream.schema(schema).option(*limit)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(f"{changes_root.rstrip('/')}/osm_changes.parquet")
    return reader.option("pathGlobFilter", "osm_changes.parquet").parquet(changes_root)


def start_sync_stream(
    spark: SparkSession,
    base_root: str,
    out: str,
    checkpoint: str,
    changes_root: str | None = None,
    clean_interval: int = C.CLEAN_INTERVAL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the catch-up stream; returns the StreamingQuery.

    A batch takes at most ``max_files_per_trigger`` files; without it, files up to the
    size of the element tables.
    """
    source = _change_source(spark, base_root, changes_root or base_root, max_files_per_trigger)
    writer = source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: apply_batch(spark, df, batch_id, base_root, out, clean_interval, checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def sync_stream(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    checkpoint: str | None = None,
    changes_root: str | None = None,
    clean_interval: int = C.CLEAN_INTERVAL,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch the mirror at ``root`` up with every available change file; return the final cursor."""
    out = out or run_dir(spark, "sync-stream")
    checkpoint = checkpoint or f"{out}/_checkpoint"
    query = start_sync_stream(spark, root, out, checkpoint, changes_root, clean_interval, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    final = current_mirror(spark, root, out)
    return read_table(spark, final, "sync_state").select("dataset", "last_seq", "applied_since_cleanup")
