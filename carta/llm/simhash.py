"""Near duplicates by 64-bit SimHash fingerprints, searched with Golay-code keys.

A bit of a text's fingerprint is 1 if it is set in over half of the hashes of the
text's four-word shingles.  Two fingerprints are linked if at most ``ERRORS`` bits
differ; linked texts, and those linked through others, form a component.

The search needs keys that any two linked fingerprints share.  The 64 bits are cut
into three segments of two halves.  The binary Golay code puts every 23-bit word
within three bits of exactly one codeword, and two words that differ in at most two
bits always have a codeword within four bits of both: a word has one such codeword,
or six.  However four errors fall on the three segments, one segment has at most two
of them while two halves of the others have none.  So a key is a segment's codeword
with two halves from the other segments, 33 bits or more, for every segment,
codeword and choice of halves.

Only distinct fingerprints are searched, so copies cost nothing.  A key held by more
than ``BLOCK`` fingerprints is compared in pairs of blocks spread over tasks; no task
holds more than two blocks.  Tasks return links that join what they found into trees,
not all pairs.  Keys are many times larger than the fingerprints they are made of, which
Spark can't foresee, so their joins are merge joins: no table is gathered in one process.

Words are runs of anything but ASCII white space, A-Z in lower case.  A text of fewer
than four words is one shingle; null, empty and blank texts have fingerprint zero and
are linked like any other.  Every input row gives one output row; rows without an id
take part, and a component of only such rows has no id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carta.operators.graph import components
from carta.sinks.paths import run_dir

SHINGLE, SEED, ERRORS = 4, 42, 4
BLOCK = 8192
#: First bit and width of the halves; two by two they make the segments.
HALVES = ((0, 10), (10, 11), (21, 10), (31, 11), (42, 11), (53, 11))
_GOLAY = 0b110001110101  # generator polynomial of the 23-bit code


def fingerprint(text: bytes | None) -> int:
    """The SimHash of a text in UTF-8."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(SHINGLE, len(words))
    stops = (ends[size - 1 :] - 1).tolist()
    starts = [0, *ends[: len(stops) - 1].tolist()]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(stops), 1 << 16):
        part = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<u8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words by the generator; zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (_GOLAY << (bit - 11))
    return words


def _error_patterns() -> tuple[np.ndarray, np.ndarray]:
    """By syndrome: up to six changes that lead to a codeword within four bits, and their number."""
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        changes = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), weight)], np.int64)
        for syndrome, change in zip(_syndrome(changes).tolist(), changes.tolist(), strict=True):
            found[syndrome].append(change)
    return np.array([f + [0] * (6 - len(f)) for f in found], np.int64), np.array([len(f) for f in found])


_CHANGES, _NUMBER = _error_patterns()


def keys(fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of 64-bit fingerprints, and the row of the fingerprint that each belongs to."""
    half = [(fingerprints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in HALVES]
    family = 0
    for s in (0, 2, 4):
        segment = half[s] | half[s + 1] << HALVES[s][1]
        syndrome = _syndrome(segment)
        row, which = np.nonzero(np.arange(6) < _NUMBER[syndrome][:, None])
        codeword = (segment[row] ^ _CHANGES[syndrome[row], which]) >> 11
        for a, b in combinations([h for h in range(6) if h not in (s, s + 1)], 2):
            yield ((family << 12 | codeword) << 11 | half[a][row]) << 11 | half[b][row], row
            family += 1


def trees(members: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints just as all links among them do: each with the first of its component."""
    links, left = [], members
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= ERRORS
            if near.any():
                reached.extend(left[near])
                links.extend((x, root) for x in left[near])
                left = left[~near]
    return links


def _links(found: DataFrame) -> DataFrame:
    """Links a, b between distinct fingerprints (a column ``print``, as signed numbers)."""

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for key, row in keys(own.view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(own[row])], ["key", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, own = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            task = np.concatenate([task, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy().view(np.uint64)])
            if task[0] != task[-1]:  # the last task may go on in the next batch
                whole = int(np.searchsorted(task, task[-1]))
                yield _as_batch(task[:whole], own[:whole])
                task, own = task[whole:], own[whole:]
        if len(task):
            yield _as_batch(task, own)

    parallel = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = found.select("print").repartition(parallel, "print").mapInArrow(with_keys, "key long, print long")
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("print"), parts).cast("int")
    rows = keyed.hint("merge").join(shared, "key").withColumn("parts", parts).withColumn("block", block)
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64("key", F.least("block", other), F.greatest("block", other)))
    dealt = rows.select(F.explode(pairs).alias("task"), "print").repartition("task").sortWithinPartitions("task")
    return dealt.mapInArrow(compare, "a long, b long")


def _as_batch(task: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
    """Links within each task; rows of a task stand together."""
    starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]])
    sizes = np.diff(np.r_[starts, len(task)])
    pair = starts[sizes == 2]
    pair = pair[np.bitwise_count(own[pair] ^ own[pair + 1]) <= ERRORS]
    links = [(own[pair], own[pair + 1])]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        if tree := trees(own[start : start + size]):
            links.append(tuple(np.array(tree, np.uint64).T))
    columns = [np.concatenate(side).view(np.int64) for side in zip(*links, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b"])


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the least id of its component."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "simhash")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").cast("binary").alias("text"))
    texts.mapInArrow(sign, "doc_id long, print long").write.parquet(f"{folder}/prints")
    signed = spark.read.parquet(f"{folder}/prints")
    signed.groupBy("print").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    found = spark.read.parquet(f"{folder}/distinct")
    _links(found).distinct().write.parquet(f"{folder}/links")

    roots = components(spark.read.parquet(f"{folder}/links")).withColumnRenamed("node", "print")
    labelled = found.join(roots, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    ids = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    by_print = labelled.join(ids, "root").select("print", "component_id")
    return signed.hint("merge").join(by_print, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
