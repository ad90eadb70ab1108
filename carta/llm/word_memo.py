"""Token ids of texts by way of their words, each encoded once per worker.

Words repeat a lot, so a worker numbers the words it meets, has only the new ones
encoded, all of a batch together, and lays out the ids of a text by gathering the
ids of its words.  ``limit`` bounds the memory: beyond it the memo starts anew,
which costs time and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa

#: Encodes words: their ids end to end, and where each word's ids end.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordMemo:
    def __init__(self, encode: Encode, limit: int = 600_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._number: defaultdict[str, int] = defaultdict(count().__next__)
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Of texts given as lists of words: all ids end to end, and the offsets of the texts in them."""
        if len(self._number) > self._limit:
            self._forget()
        known, number = len(self._number), self._number.__getitem__
        words = [np.fromiter(map(number, text), np.int64, len(text)) for text in texts]
        if len(self._number) > known:
            ids, ends = self._encode(list(islice(self._number, known, None)))
            self._ends = np.concatenate([self._ends, ends + len(self._ids)])
            self._ids = np.concatenate([self._ids, ids])
        word = np.concatenate([np.zeros(0, np.int64), *words])
        sizes = self._ends[word + 1] - self._ends[word]
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._ends[word] - (ends - sizes), sizes) + np.arange(sizes.sum())]
        return ids, np.r_[0, ends][np.cumsum([0, *map(len, words)])]


def text_lists(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str]]:
    """The texts in turn, in lists of about ``chars`` characters, null as empty."""
    out, total = [], 0
    for text in texts:
        out.append(text.as_py() or "")
        total += len(out[-1])
        if total >= chars:
            yield out
            out, total = [], 0
    if out:
        yield out
