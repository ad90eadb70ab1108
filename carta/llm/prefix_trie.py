"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns; its members are the conversations that
start with it.  Conversations are sorted by their turns, so that the members of every
node stand together.  The longest common prefixes (LCPs) of neighbours then say where
a node begins and ends: each candidate prefix searches its extent to the left and to
the right on its own, by halving steps over a sparse table of range minima.  Counts
come from running sums over the sorted rows, so no task walks a tree.

Sorted rows are dealt to tasks in ranges of about ``TURNS`` turns, and however many
conversations share an opening, they spread over tasks.  Only the nodes at the two ends
of a range can go on in another.  Tasks return their share of those; the shares are
added up, with what the rows on both sides of each border have in common.

A turn is its role and text, null as empty, told apart by 128-bit digests; texts are
read once and never shuffled.  Turns are taken by number, those without one first, ties
by digest.  Rows without a conversation id are left out.  An empty table has no nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carta.sinks.paths import run_dir

#: Turns in one task, about.
TURNS = 400_000
DIGEST = 16
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_SHARES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, key string, parent_key string"
_EDGES = "part int, first binary, first_bytes array<long>, last binary"


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: row k holds the least of every 2^k neighbouring values, by the first of them."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _extent(lcp: list[np.ndarray], row: np.ndarray, depth: np.ndarray, right: bool) -> np.ndarray:
    """The furthest row to one side that shares its first ``depth`` turns with ``row``."""
    at, n = row.copy(), len(lcp[0])
    for k in reversed(range(len(lcp))):
        step = 1 << k
        first = at + 1 if right else at - step + 1  # the LCPs that lie between the rows
        fits = (first + step <= n) if right else (first >= 1)
        fits[fits] = lcp[k][first[fits]] >= depth[fits]
        at[fits] += step if right else -step
    return at


def _least(minima: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value from ``first`` to ``last``."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), np.int64)
    for k in range(len(minima)):
        own = level == k
        out[own] = np.minimum(minima[k][first[own]], minima[k][last[own] - (1 << k) + 1])
    return out


def _common_prefixes(turns: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    both = np.minimum(size[1:], size[:-1])
    row = np.repeat(np.arange(1, len(size)), both)
    k = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    other = np.flatnonzero(turns[start[row] + k] != turns[start[row - 1] + k])
    lcp = np.r_[-1, both]
    rows, first = np.unique(row[other], return_index=True)
    lcp[rows] = k[other[first]]
    return lcp


def _prefix_keys(path: bytes) -> list[str]:
    """A digest of every prefix of a path, from none of its turns to all."""
    digest = md5()
    keys = [digest.hexdigest()]
    for at in range(0, len(path), DIGEST):
        digest.update(path[at : at + DIGEST])
        keys.append(digest.hexdigest())
    return keys


def _ids_digest(ids: list[int]) -> str:
    return sha256(",".join(map(str, ids)).encode()).hexdigest()


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of sorted conversations; those at its ends carry keys."""
    own = [b for b in batches if b.num_rows]
    if not own:
        return
    table = pa.Table.from_batches(own)
    n = table.num_rows
    conv, paths = table["conv_id"].to_numpy(), table["path"].to_pylist()
    size = np.fromiter((len(p) // DIGEST for p in paths), np.int64, n)
    start = np.cumsum(size) - size
    lcp = _common_prefixes(np.frombuffer(b"".join(paths), f"V{DIGEST}"), start, size)
    minima = _range_minima(lcp)

    # A row opens a node for every prefix that it doesn't share with the row before.
    new = size - lcp
    base = np.cumsum(new) - new
    row = np.repeat(np.arange(n), new)
    depth = np.arange(len(row)) - base[row] + lcp[row] + 1
    last = _extent(minima, row, depth, right=True)
    holder = _extent(minima, row, np.maximum(depth - 1, 0), right=False)
    parent = np.where(depth > 0, base[holder] + depth - 2 - lcp[holder], -1)

    held = np.r_[0, np.cumsum(table["bytes"].combine_chunks().flatten().to_numpy(zero_copy_only=False))].astype(np.int64)

    def upto(rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Bytes of the first turns of rows."""
        return held[start[rows] + np.maximum(turns, 0)] - held[start[rows]]

    shared = np.cumsum(upto(np.arange(n), lcp))
    leaves = np.r_[0, np.cumsum(np.r_[lcp[1:], -1] < size)]
    least = _least(_range_minima(conv), row, last)

    ends = np.full(len(row), None, object)
    runs = np.flatnonzero(lcp < size)  # the first row of each run of equal conversations
    ids = conv.tolist()
    for a, b in zip(runs.tolist(), [*runs[1:].tolist(), n], strict=True):
        ends[base[a] + new[a] - 1] = _ids_digest(ids[a:b])
    key = np.full(len(row), None, object)
    for border, at in ((n - 1, last == n - 1), (0, row == 0)):
        key[at] = np.array(_prefix_keys(paths[border]), object)[depth[at]]

    columns = {
        "conv_id": least, "depth": depth, "parent_conv_id": pa.array(least[parent], mask=parent < 0), "n_convs": last - row + 1,
        "n_children": np.bincount(parent[parent >= 0], minlength=len(row)), "n_leaves": leaves[last + 1] - leaves[row],
        "saved_tokens": shared[last] - shared[row] - (last - row) * upto(row, depth - 1),
        "ends_sha256": pa.array(ends, pa.string()), "key": pa.array(key, pa.string()), "parent_key": pa.array(np.where(parent < 0, None, key[parent]), pa.string()),
    }
    # The root comes first and also tells what stands at the borders.
    none = [None] * (len(row) - 1)
    edges = [pa.array([table["part"][0].as_py(), *none], pa.int32()), pa.array([paths[0], *none], pa.binary()), pa.array([table["bytes"][0].as_py(), *none], pa.list_(pa.int64())), pa.array([paths[-1], *none], pa.binary())]
    names = [*columns, "part", "first", "first_bytes", "last"]
    whole = pa.RecordBatch.from_arrays([*(c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()), *edges], names)
    for at in range(0, len(row), 50_000):
        yield whole.slice(at, 50_000)


def _border_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per border and node that crosses it: what its shares on both sides counted twice or missed."""
    for batch in batches:
        for before, first, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            common = 0
            while common < len(sizes) and before[common * DIGEST :][:DIGEST] == first[common * DIGEST :][:DIGEST]:
                common += 1
            upto = np.r_[0, np.cumsum(sizes[:common], dtype=np.int64)]
            depth = np.arange(common + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_prefix_keys(first[: common * DIGEST])),
                    pa.array(-(depth < common).astype(np.int64)),
                    pa.array(np.full(common + 1, -int(common * DIGEST == len(before)))),
                    pa.array(upto[common] - upto[np.maximum(depth - 1, 0)]),
                ],
                ["key", "n_children", "n_leaves", "saved_tokens"],
            )


def _streamed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per key: the digest of its ids, read one by one; rows come sorted."""
    rows = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
    for key, group in groupby(rows, key=lambda r: r[0]):
        digest = sha256(str(next(group)[1]).encode())
        for _, conv_id in group:
            digest.update(b",%d" % conv_id)
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation: the digests of its turns end to end, and the bytes of their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(F.col("turn").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    grouped = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # one conversation's digests
    return grouped.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.bytes").alias("bytes"))


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id, turn, role, text), one row each.

    ``conversations`` (conv_id) may list more conversations, which have no turns.
    Columns: conv_id (the smallest member), depth, parent_conv_id (that of the node one
    turn shorter; null for the root), n_convs (members), n_children, n_leaves (nodes
    without children from here on), saved_tokens (bytes that need no second encoding
    when members share their opening, from here on) and ends_sha256 (a digest of the ids
    of the members with no further turn, ascending).
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-trie")
    _paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    n_convs, n_turns = paths.agg(F.count("*"), F.sum(F.size("bytes"))).first()
    parts = max(min(spark.sparkContext.defaultParallelism, n_convs // 1000), ((n_turns or 0) + n_convs) // TURNS) + 1
    dealt = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    dealt.select(F.spark_partition_id().alias("part"), "conv_id", "path", "bytes").mapInArrow(_shares, f"{_SHARES}, {_EDGES}").write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    # One row for each range of rows.
    edges = shares.filter("first IS NOT NULL").select(F.lag("last").over(Window.orderBy("part")).alias("before"), "first", "first_bytes").filter("before IS NOT NULL")
    sums = edges.mapInArrow(_border_sums, "key string, n_children long, n_leaves long, saved_tokens long")
    split = shares.filter("key IS NOT NULL").select("key", "parent_key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")
    split = split.unionByName(sums, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    ending = paths.select(F.md5("path").alias("key"), "conv_id").join(split.select("key"), "key", "left_semi")
    ending = ending.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_streamed_digests, "key string, ends_sha256 string")

    above = split.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    inner = shares.filter("key IS NULL")
    nodes = split.join(ending, "key", "left").join(above, "parent_key", "left").withColumnRenamed("parent", "parent_conv_id")
    below = inner.filter("parent_key IS NOT NULL").join(above, "parent_key").withColumn("parent_conv_id", F.col("parent"))
    found = nodes.select(COLUMNS).unionByName(below.select(COLUMNS)).unionByName(inner.filter("parent_key IS NULL").select(COLUMNS))
    return found.fillna(_ids_digest([]), "ends_sha256")
