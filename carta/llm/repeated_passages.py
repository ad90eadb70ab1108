"""Repeated passages: which words lie in a run of ``WINDOW`` words that starts earlier too.

Documents are indexed by blocks of ``BLOCK`` words that don't overlap, and probed with
the runs of ``BLOCK`` words at every place.  ``WINDOW`` words hold a whole block
wherever they start, so a window that occurs twice is hit at both places.  Only words
around hits are looked at again: their windows are compared whole, and each one that
isn't the first of its kind, by document id and place, has its words removed.
Documents with the words of an earlier one lose all of them without that.

Probes travel in arrays of 64-bit numbers, one for each batch of texts and bucket of
hashes, with the place in the batch.  Runs that repeat within a batch are hits at once,
and travel once, so a passage that fills a third of the corpus meets in one task only
once a batch.  Answers are lists of places, resolved to documents batch by batch.

Windows are compared by 64-bit hashes.  Words are runs of anything but ASCII white
space, unchanged.  Null and empty texts have none.  Repeated rows (same id and text)
count as one document, and each keeps its row.  Rows without an id have no place in
the order: they lose nothing, and nothing is removed because of them.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carta.llm.word_hashes import mix, run_hashes, word_hashes
from carta.llm.word_memo import text_lists
from carta.sinks.paths import run_dir

WINDOW, BLOCK = 20, 10
#: Bits of a probe for its place in the batch; one marks a block, the rest are its hash's.
PLACE = 28
PROBES, DOCUMENTS, HITS = 0, 1, 2
_MESSAGE = "bucket int, batch long, kind int, data binary"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("n_words", "<i8"), ("sha256", "S64")])


def _probe(ids: pa.Array, texts: list[str], batch: int, buckets: int) -> pa.RecordBatch:
    """The messages of one batch of texts: its documents, its hits within itself, and its probes by bucket."""
    words = [word_hashes(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    documents = np.zeros(len(texts), _DOCUMENT)
    documents["doc_id"], documents["start"], documents["n_words"] = ids.to_numpy(), starts, sizes
    documents["sha256"] = [hashlib.sha256(b" ".join(t.encode("utf-8", "replace").split())).hexdigest().encode() for t in texts]

    hashes = run_hashes(np.concatenate([np.zeros(0, np.uint64), *words]), BLOCK)
    left = np.repeat(starts + sizes, sizes)[: len(hashes)] - np.arange(len(hashes))
    place = np.flatnonzero(left >= BLOCK)
    order = np.argsort(hashes[place])
    place = place[order]
    hashes = hashes[place]
    aligned = (place - np.repeat(starts, sizes)[place]) % BLOCK == 0
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    times = np.diff(np.r_[first, len(hashes)])
    here = place[np.repeat(times > 1, times)]
    block = np.logical_or.reduceat(aligned, first) if len(first) else aligned
    probes = (hashes[first] << np.uint64(PLACE + 1)) | (block.astype(np.uint64) << np.uint64(PLACE)) | place[first].astype(np.uint64)
    # Buckets split the range of the upper half of the hashes, which are in order.
    bucket = ((hashes[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    parts = [p.tobytes() for p in np.split(probes, cuts[1:])] if len(cuts) else []
    own = batch % buckets
    return pa.RecordBatch.from_arrays(
        [
            pa.array([own, own, *bucket[cuts].tolist()], pa.int32()),
            pa.array([batch] * (len(parts) + 2), pa.int64()),
            pa.array([DOCUMENTS, HITS] + [PROBES] * len(parts), pa.int32()),
            pa.array([documents.tobytes(), here.astype("<i8").tobytes(), *parts], pa.binary()),
        ],
        ["bucket", "batch", "kind", "data"],
    )


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find equal probes of which one is a block; return their places to their batches."""
    names, waiting = ["bucket", "batch", "kind", "data"], defaultdict(list)
    for rows in batches:
        for bucket, batch, kind, data in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            if kind == PROBES:
                waiting[bucket].append((batch, np.frombuffer(data, np.uint64)))
            else:
                yield pa.RecordBatch.from_pylist([dict(zip(names, (bucket, batch, kind, data), strict=True))], pa.schema([("bucket", pa.int32()), ("batch", pa.int64()), ("kind", pa.int32()), ("data", pa.binary())]))
    for bucket in list(waiting):
        owners, parts = zip(*waiting.pop(bucket), strict=True)
        probes = np.concatenate(parts)
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(probes >> np.uint64(PLACE + 1), kind="stable")
        probes, owner = probes[order], owner[order]
        hashes = probes >> np.uint64(PLACE + 1)
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        times = np.diff(np.r_[first, len(hashes)])
        block = np.logical_or.reduceat((probes >> np.uint64(PLACE)) & np.uint64(1) > 0, first)
        hit = np.repeat((times > 1) & block, times)
        place, owner = (probes[hit] & np.uint64((1 << PLACE) - 1)).astype("<i8"), owner[hit]
        order = np.argsort(owner, kind="stable")
        place, owner = place[order], owner[order]
        cuts = np.searchsorted(owner, np.arange(len(parts) + 1))
        found = [(owners[k], place[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        if found:
            n = len(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket] * n, pa.int32()), pa.array([f[0] for f in found], pa.int64()), pa.array([HITS] * n, pa.int32()), pa.array([f[1] for f in found], pa.binary())], names
            )


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each batch: its id, words, digest, and the places in it that were hit."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, messages in groupby(rows, key=lambda row: row[0]):
        (_, _, documents), *hits = messages
        documents = np.frombuffer(documents, _DOCUMENT)
        place = np.unique(np.concatenate([np.frombuffer(h[2], "<i8") for h in hits]))
        cuts = np.searchsorted(place, np.r_[documents["start"], np.iinfo(np.int64).max])
        spots = [(place[a:b] - s).tobytes() if b > a else None for a, b, s in zip(cuts[:-1], cuts[1:], documents["start"], strict=True)]
        digests = [d.decode() for d in documents["sha256"].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(documents["doc_id"]), pa.array(documents["n_words"]), pa.array(digests, pa.string()), pa.array(spots, pa.binary())], ["doc_id", "n_words", "sha256", "spots"]
        )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows around the hits of each text.

    Of equal windows in one list of texts only the first has to meet those elsewhere
    (``run`` 0).  The others start later for sure, and go out as runs of ``run`` places.
    """
    for batch in batches:
        at = 0
        for texts in text_lists(batch.column(1), 4_000_000):
            window, doc, start = [], [], []
            own = batch.slice(at, len(texts))
            for text, name, spots in zip(texts, own.column(0).to_pylist(), own.column(2), strict=True):
                hashes = run_hashes(word_hashes(text), WINDOW)
                near = (np.frombuffer(spots.as_py(), "<i8")[:, None] - np.arange(WINDOW - BLOCK + 1)).ravel()
                near = np.unique(near[(near >= 0) & (near < len(hashes))])
                window.append(hashes[near])
                doc.append(np.full(len(near), name))
                start.append(near)
            window, doc, start = map(np.concatenate, (window, doc, start))
            order = np.lexsort((start, doc, window))
            later = np.zeros(len(order), bool)
            later[order[1:]] = window[order[1:]] == window[order[:-1]]
            place = np.flatnonzero(later)
            place = place[np.lexsort((start[place], doc[place]))]
            fresh = np.flatnonzero(np.r_[True, (doc[place[1:]] != doc[place[:-1]]) | (start[place[1:]] != start[place[:-1]] + 1)][: len(place)])
            run, first = np.diff(np.r_[fresh, len(place)]), place[fresh]
            key = mix(mix(doc[first].astype(np.uint64)) ^ start[first].astype(np.uint64))  # spreads the runs
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.r_[window[~later], key].view(np.int64)),
                    pa.array(np.r_[doc[~later], doc[first]]),
                    pa.array(np.r_[start[~later], start[first]], pa.int32()),
                    pa.array(np.r_[np.zeros((~later).sum(), np.int64), run], pa.int32()),
                ],
                ["window", "doc_id", "start", "run"],
            )
            at += len(texts)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words of the windows that start in the given runs of places."""
    for batch in batches:
        removed, kept = [], []
        for text, starts in zip(batch.column(1), batch.column(2), strict=True):
            words = np.array(text.as_py().encode("utf-8", "replace").split(), object)
            start, run = (starts.values.field(k).to_numpy() for k in (0, 1))
            ends = np.bincount(start, minlength=len(words) + 1) - np.bincount(start + run - 1 + WINDOW, minlength=len(words) + 1)
            gone = np.cumsum(ends)[: len(words)] > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words[~gone].tolist()).decode("utf-8"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_removed", "kept"])


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, n_removed, ``kept`` (the text left, null where nothing goes) and kept_sha256."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated-passages")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for part in text_lists(batch.column(1), 4_000_000):
                yield _probe(batch.column(0).slice(at, len(part)), part, number, buckets)
                at, number = at + len(part), number + 1

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    answers = stored(texts.filter("doc_id IS NOT NULL").mapInArrow(probe, _MESSAGE).repartition(buckets, "bucket").mapInArrow(_answer, _MESSAGE), "answers")
    by_batch = answers.select("batch", "kind", "data").repartition("batch").sortWithinPartitions("batch", "kind")
    judged = stored(by_batch.mapInArrow(_resolve, "doc_id long, n_words long, sha256 string, spots binary"), "documents")

    # Of documents with the same words, the later ones lose all, as long as they hold a window.
    hit = judged.filter(F.col("spots").isNotNull() & (F.col("n_words") >= WINDOW))
    same = hit.groupBy("sha256").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most").drop("most")
    judged = judged.join(same, "sha256", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("least"), F.lit(False)))
    hit = judged.filter(F.col("spots").isNotNull() & (F.col("n_words") >= WINDOW) & ~F.col("copy")).select("doc_id", "spots").dropDuplicates(["doc_id"])
    near = stored(texts.join(hit, "doc_id").select("doc_id", "text", "spots").dropDuplicates(["doc_id"]), "texts")
    windows = near.mapInArrow(_windows, "window long, doc_id long, start int, run int")
    number = F.row_number().over(Window.partitionBy("window").orderBy("doc_id", "start"))
    later = windows.withColumn("number", number).filter("number > 1 OR run > 0")
    later = later.groupBy("doc_id").agg(F.collect_list(F.struct("start", F.greatest("run", F.lit(1)).alias("run"))).alias("starts"))  # no more than the document's words
    changed = near.select("doc_id", "text").join(later, "doc_id").mapInArrow(_remove, "doc_id long, n_removed long, kept string")
    kept = F.when(F.col("copy"), "").otherwise(F.col("kept"))
    removed = F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0)))
    found = judged.join(changed, "doc_id", "left").withColumn("kept", kept).select(
        "doc_id", "n_words", removed.alias("n_removed"), "kept", F.coalesce(F.sha2(F.col("kept").cast("binary"), 256), "sha256").alias("kept_sha256")
    )
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    unnamed = texts.filter("doc_id IS NULL").select("doc_id", words.alias("words"))
    digest = F.sha2(F.array_join("words", " ").cast("binary"), 256)
    return found.unionByName(
        unnamed.select("doc_id", F.size("words").cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit(None).cast("string").alias("kept"), digest.alias("kept_sha256"))
    )
