"""Token ids as flat binary files with document offsets, written and memory-mapped back.

Documents are range-partitioned and sorted by id, so that the shards, read in
turn, hold them in ascending order.  Each task writes one shard:

* ``NNNNN.bin``: the ids of its documents end to end, little-endian unsigned, two
  bytes each if the vocabulary fits them, else four;
* ``NNNNN.idx``: little-endian 64-bit pairs of document id and the offset of the
  document's end in the shard.

``manifest.json`` names the width and, per shard, its documents, tokens and base:
the tokens in all shards before it, a prefix sum over one count per shard.  A
document begins at its shard's base plus the previous end.

A shard is written under a name of its own for each attempt and then renamed, so
that a lost executor or a repeated task leaves whole files only.  Null texts are
empty; each document still gets its end id.  Repeated ids keep all their rows.
Documents without an id come first, and are read back without one.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carta.llm.word_memo import WordMemo, text_lists

#: Byte-level BPE always cuts before a single space between two other characters, and special tokens hold no space.
_CUTS = re.compile(r"(?<=\S)(?= \S)")
#: White space other than blanks and line ends, and the mark that ``_words`` uses.
_RARE = re.compile("[\0\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Stands in the index for a missing document id.
_NO_ID = np.iinfo(np.int64).min


def _words(text: str) -> list[str]:
    """The text cut where the tokenizer cuts too; plain string work where all blanks stand alone."""
    if "  " in text or "\n " in text or " \n" in text or text[:1] == " " or text[-1:] == " " or _RARE.search(text):
        return _CUTS.split(text) if text else []
    return text.replace(" ", "\0 ").split("\0") if text else []


@lru_cache(maxsize=2)
def tokenizer(file: str) -> tuple[WordMemo, int]:
    """The memo over a byte-level BPE tokenizer file, and the size of its vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(file)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in library.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.cumsum([len(ids) for ids in found])

    return WordMemo(encode), library.get_vocab_size()


def _open(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system and path of a folder URI; local files are memory-mapped."""
    found, path = arrow_fs.FileSystem.from_uri(folder)
    return (arrow_fs.LocalFileSystem(use_mmap=True) if isinstance(found, arrow_fs.LocalFileSystem) else found), path


def write(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id`` to each document and write the shards to ``folder``.

    ``folder`` is new and lies where all executors reach it.
    """
    spark = docs.sparkSession
    store, path = _open(folder)
    store.create_dir(path)
    width = "<u2" if tokenizer(tokenizer_file)[1] <= 1 << 16 else "<u4"

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, _ = tokenizer(tokenizer_file)
        store, path = _open(folder)
        number, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        n_docs = n_tokens = 0
        with store.open_output_stream(f"{path}/{own}.bin") as ids_file, store.open_output_stream(f"{path}/{own}.idx") as index:
            for batch in batches:
                at = 0
                for texts in text_lists(batch.column(1)):
                    ids, offsets = memo.ids(map(_words, texts))
                    ids_file.write(np.insert(ids, offsets[1:], end_id).astype(width).tobytes())
                    ends = n_tokens + offsets[1:] + np.arange(1, len(texts) + 1)
                    index.write(np.stack([batch.column(0).slice(at, len(texts)).fill_null(_NO_ID).to_numpy(), ends], axis=1).astype("<i8").tobytes())
                    n_docs, n_tokens, at = n_docs + len(texts), int(ends[-1]), at + len(texts)
        for kind in ("bin", "idx"):
            store.move(f"{path}/{own}.{kind}", f"{path}/{number:05}.{kind}")
        yield pa.RecordBatch.from_pydict({"shard": [number], "docs": [n_docs], "tokens": [n_tokens]})

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).repartitionByRange(n, doc_id).sortWithinPartitions(doc_id)
    shards = sorted(map(tuple, ranged.mapInArrow(shard, "shard long, docs long, tokens long").collect()))  # one row a shard
    base, rows = 0, []
    for number, n_docs, n_tokens in shards:
        rows.append({"shard": number, "docs": n_docs, "tokens": n_tokens, "base": base})
        base += n_tokens
    with store.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps({"width": width, "shards": rows}).encode())


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its id, start (ids before it), n_tokens, and the CRC-32 of its ids as 32-bit integers."""
    store, path = _open(folder)
    with store.open_input_stream(f"{path}/manifest.json") as file:
        manifest = json.loads(file.read())
    shards = [(s["shard"], s["base"]) for s in manifest["shards"] if s["docs"]]

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for shard, base in ((s, b) for batch in batches for s, b in zip(*map(pa.Array.to_pylist, batch.columns), strict=True)):
            with store.open_input_file(f"{path}/{shard:05}.idx") as file:
                index = np.frombuffer(file.read_buffer(), "<i8").reshape(-1, 2)
            with store.open_input_file(f"{path}/{shard:05}.bin") as file:
                ids = np.frombuffer(file.read_buffer(), manifest["width"])
                for a in range(0, len(index), 4096):
                    doc, ends = index[a : a + 4096].T
                    starts = np.r_[index[a - 1, 1] if a else 0, ends[:-1]]
                    sums = [zlib.crc32(ids[s:e].astype("<u4").tobytes()) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc, mask=doc == _NO_ID), "start": base + starts, "n_tokens": ends - starts, "ids_crc32": pa.array(sums, pa.int64())})

    listed = spark.createDataFrame(shards, "shard long, base long").repartition(max(1, len(shards)))
    return listed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
