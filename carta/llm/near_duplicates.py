"""Near-duplicate documents by a chosen-path join on five-word shingles.

Two documents are linked if the Jaccard similarity of their shingle sets is at least
``SIMILARITY``.  Documents with equal sets are copies; one stands for all of them.

In each run every set walks down a tree: at each level it samples one of its shingles,
so that two sets sample the same one as often as they are similar, and sets that did
stay together.  A bucket of at most ``SMALL`` sets is compared pair by pair; larger
ones split again, up to ``DEPTH`` times.  Sets that still share a larger bucket are
compared too, in blocks spread over tasks, so no group is cut.  Runs repeat with other
samples until a pair at the threshold is found with the target recall even if all
its buckets split to the end; more similar pairs are found more surely.

A pair that meets in several runs counts in the first.  Tasks return, per set, how many
others it is linked to and one link towards its group, so output grows with documents,
not pairs.  Linked documents, and those linked through others, form a class.

Words are lower-cased and cut at white space; a text of fewer than five words is one
shingle.  Null and empty texts and rows without an id are linked to nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carta.operators.graph import components
from carta.llm.word_hashes import mix, run_hashes, word_hashes
from carta.sinks.paths import run_dir

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.99
DEPTH, SMALL, BLOCK = 3, 50, 500
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))


def shingles(text: str | None) -> np.ndarray:
    """The set of shingle hashes of a text, ascending."""
    words = word_hashes((text or "").lower())
    return np.unique(run_hashes(words, min(SHINGLE, len(words)) or 1))


def _samples(found: np.ndarray) -> np.ndarray:
    """The sampled shingle of every run and level."""
    seeds = mix(np.arange(1, RUNS * DEPTH + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.array([mix(found ^ seed).min() for seed in seeds], np.uint64)


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document with words: doc_id, two digests of its set, and its samples."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first, second, samples = [], [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if len(found := shingles(text.as_py())):
                    ids.append(doc)
                    first.append(found.sum().view(np.int64))
                    second.append(mix(found).sum().view(np.int64))
                    samples.append(_samples(found).view(np.int64))
            flat = np.concatenate([np.zeros(0, np.int64), *samples])
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * RUNS * DEPTH, pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()), column], ["doc_id", "d1", "d2", "samples"])

    return docs.mapInArrow(run, "doc_id long, d1 long, d2 long, samples array<long>")


def _leaves(sets: DataFrame) -> DataFrame:
    """Per set and run: the last bucket of its path, larger ones split as far as they go."""
    levels = [F.xxhash64("run", F.slice("path", 1, k + 1)).alias(f"b{k}") for k in range(DEPTH)]
    paths = F.transform(F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.struct(r.alias("run"), F.slice("samples", r * DEPTH + 1, DEPTH).alias("path")))
    rows = sets.select("doc_id", F.inline(paths)).select("doc_id", "run", *levels)
    leaf = F.col(f"b{DEPTH - 1}")
    for k in reversed(range(DEPTH - 1)):
        large = rows.groupBy(f"b{k}").count().filter(F.col("count") > SMALL).select(f"b{k}", F.lit(True).alias(f"large{k}"))
        rows = rows.join(large, f"b{k}", "left")
        leaf = F.when(F.col(f"large{k}"), leaf).otherwise(F.col(f"b{k}"))
    return rows.select("doc_id", "run", leaf.alias("leaf"))


def _tasks(leaves: DataFrame) -> DataFrame:
    """Per set that shares a bucket: its buckets by run, and the comparisons it takes part in."""
    # Buckets of other runs with the same sets in them would only repeat the comparison.
    own = leaves.groupBy("leaf").agg(F.min("run").alias("run"), F.count("*").alias("n"), F.sum(F.xxhash64("doc_id").cast("decimal(38,0)")).alias("digest"), F.min("doc_id").alias("least"))
    once = own.filter("n > 1").groupBy("n", "digest", "least").agg(F.min(F.struct("run", "leaf")).alias("first")).select("n", "first.leaf")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), parts).cast("int")

    shared = leaves.join(own.filter("n > 1").select("leaf"), "leaf").join(once, "leaf", "left")
    shared = shared.withColumn("parts", parts).withColumn("block", block)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(
            F.xxhash64("leaf", F.least("block", other), F.greatest("block", other)).alias("task"), F.col("run"), F.col("block"), (F.col("parts") > 1).alias("split")
        ),
    )
    grouped = shared.select("doc_id", F.struct("run", "leaf").alias("path"), F.when(F.col("n").isNotNull(), pairs).alias("pairs")).groupBy("doc_id")
    return grouped.agg(F.collect_list("path").alias("paths"), F.flatten(F.collect_list("pairs")).alias("pairs")).filter("size(pairs) > 0")  # at most RUNS of each


def _similar(sets: list[np.ndarray]) -> np.ndarray:
    """Which of the sets have at least the threshold similarity."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[number]
    row = np.repeat(np.arange(len(sets)), sizes)[column >= 0]
    column = column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(64, (1 << 22) // len(sets))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        own = slice(*np.searchsorted(column, [at, at + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[row[own], column[own] - at] = 1
        common += held @ held.T
    return common >= SIMILARITY * (sizes[:, None] + sizes - common) - 1e-3


def _compare(rows: list[tuple]) -> tuple[list[int], list[int], list[int]]:
    """Compare the sets of one task: ids, links that count here, and the least id each is linked to, also through others."""
    _, run, block, split, ids, paths, sets = zip(*rows, strict=True)
    linked = _similar([np.frombuffer(s, np.uint64) for s in sets])
    np.fill_diagonal(linked, False)
    if split[0] and len(set(block)) > 1:
        linked &= np.array(block)[:, None] != np.array(block)
    fresh = linked.copy()
    for earlier in range(run[0]):
        leaf = np.array([p.get(earlier, -k - 1) for k, p in enumerate(paths)], object)
        fresh &= leaf[:, None] != leaf
    least = np.array(ids)
    while True:
        near = np.minimum(least, np.where(linked, least, np.iinfo(np.int64).max).min(axis=1))
        if (near == least).all():
            return list(ids), fresh.sum(axis=1).tolist(), least.tolist()
        least = near


def _links(docs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per set and comparison with a link: doc_id, n_links, root."""

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py()).tobytes() for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets, *batch.columns[2:]], ["doc_id", "shingles", "paths", "pairs"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                *plain, paths, sets = batch.columns
                for *own, path, found in zip(*(c.to_pylist() for c in plain), paths.to_pylist(), sets.to_pylist(), strict=True):
                    yield (*own, {p["run"]: p["leaf"] for p in path}, found)

        for _, group in groupby(rows(), key=lambda r: r[0]):
            group = list(group)
            if len(group) > 1:
                found = [x for x in zip(*_compare(group), strict=True) if x[1] or x[0] != x[2]]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["doc_id", "n_links", "root"])

    wanted = docs.join(tasks, "doc_id").select("doc_id", "text", "paths", "pairs")
    path, pair = "array<struct<run int, leaf long>>", "array<struct<task long, run int, block int, split boolean>>"
    sets = wanted.mapInArrow(with_sets, f"doc_id long, shingles binary, paths {path}, pairs {pair}")
    spread = sets.select(F.inline("pairs"), "doc_id", "paths", "shingles").repartition("task").sortWithinPartitions("task")
    return spread.mapInArrow(compare, "doc_id long, n_links long, root long")


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, class_id (the least id of its class) and n_links (different texts it is linked to)."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    _signatures(texts.filter("doc_id IS NOT NULL")).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    sets = signed.groupBy("d1", "d2").agg(F.min("doc_id").alias("doc_id"), F.first("samples").alias("samples"))

    _leaves(sets).write.parquet(f"{folder}/leaves")
    _links(texts, _tasks(spark.read.parquet(f"{folder}/leaves"))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    roots = components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    of_set = signed.groupBy("d1", "d2").agg(F.min("doc_id").alias("first_id"))
    of_set = of_set.join(roots.withColumnRenamed("node", "first_id"), "first_id", "left").join(counts.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
    classes = signed.select("doc_id", "d1", "d2").distinct().join(of_set, ["d1", "d2"]).select("doc_id", F.coalesce("root", "first_id").alias("class_id"), "n_links")
    found = texts.select("doc_id").join(classes.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links")), "doc_id", "left")
    return found.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
