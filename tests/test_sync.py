"""The nightly sync job and the streaming catch-up: results, idempotence and restarts."""

from __future__ import annotations
from carta.sources.tables import read_table
from carta.streaming import sync as streaming


def test_a_batch_takes_files_up_to_the_size_of_the_mirror(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    read_table(spark, root, "osm_changes").repartition(4).write.parquet(f"{scratch}/feed/osm_changes.parquet")
    streaming.sync_stream(spark, root, out=f"{scratch}/mirror", changes_root=f"{scratch}/feed")
    assert len(streaming.committed_versions(spark, f"{scratch}/mirror")) == 1
