"""Quality rules: how well a text compresses, beside counts of words, symbols and repeats.

The zstandard ratio (compressed to plain size) of the whole text and of each fixed
chunk must lie in a band; what is left at the end belongs to the last chunk.  Text below its band repeats itself; text above it is
noise, such as hashes or encoded data.  Short texts compress less, so each band holds
from a least size on (``BANDS``).  A text is rejected if its whole ratio is out of
band, or if over ``CHUNK_SHARE`` of its chunks are.

The plain rules: fewer than ``MIN_WORDS`` words, or over ``REPEAT_PERCENT`` percent
of words inside 8-word windows that occur twice or more in the text.

Words are runs of anything but ASCII white space.  Null and empty texts have none
and are rejected.  Every input row gives one output row, repeated rows included.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = b"#*$%&|<>"
MIN_WORDS, REPEAT_PERCENT, WINDOW = 20, 30, 8
#: Bytes of a chunk, and the share of odd ones that is tolerated; labelled good texts have none.
CHUNK, CHUNK_SHARE = 4096, 0.2
#: From so many bytes on: the least and the greatest ratio of text worth keeping.
BANDS = [(0, 0.35, 1.30), (256, 0.32, 0.90), (1024, 0.30, 0.75), (4096, 0.27, 0.68), (32768, 0.22, 0.65)]

OUTPUT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, ratio double, odd_chunks double, kept boolean"


@lru_cache(maxsize=1)
def _compressor():
    import zstandard

    return zstandard.ZstdCompressor(level=3)


def in_band(plain: int, packed: int) -> bool:
    _, low, high = BANDS[bisect_right(BANDS, plain, key=lambda band: band[0]) - 1]
    return low * plain <= packed <= high * plain


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words whose sequence occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    n = len(own) - WINDOW + 1
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        window = (window ^ own[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        window ^= window >> np.uint64(29)
    order = np.argsort(window, kind="stable")
    same = window[order[1:]] == window[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    at = np.flatnonzero(twice)
    covered = np.bincount(at, minlength=len(own) + 1) - np.bincount(at + WINDOW, minlength=len(own) + 1)
    return int((np.cumsum(covered) > 0).sum())


def judge(text: str | None) -> tuple:
    """The ``OUTPUT`` columns of one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    chars = len(b"".join(words).decode("utf-8"))
    seen: set[bytes] = set()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    duplicates = sum(1 for line in lines if line in seen or seen.add(line))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > REPEAT_PERCENT * len(words)
    pack = _compressor().compress
    packed = len(pack(raw)) if raw else 0
    starts = range(0, max(len(raw) - CHUNK, 0) + 1, CHUNK)
    chunks = [raw[a : a + CHUNK] for a in starts[:-1]] + [raw[starts[-1] :]]
    odd = sum(not in_band(len(c), len(pack(c))) for c in chunks) / len(chunks)
    kept = not failed and in_band(len(raw), packed) and odd <= CHUNK_SHARE
    return len(words), chars, symbols, duplicates, repeats, failed, packed / max(1, len(raw)), odd, kept


def assess(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its id and the ``OUTPUT`` columns; ``kept`` is the verdict."""
    names = ["doc_id", *(part.split()[0] for part in OUTPUT.split(", "))]
    rows = docs.selectExpr(f"`{doc_id}` AS doc_id", f"CAST(`{text}` AS string) AS text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*found, strict=True))], names)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {OUTPUT}")
