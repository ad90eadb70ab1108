"""Hashes of words and of runs of words, alike on every machine.

Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str) -> np.ndarray:
    words = text.encode("utf-8", "replace").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words by its first word; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out ^ words[k : k + n]) + np.uint64(k)
    return out
