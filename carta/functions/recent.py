"""Cached intermediate tables, of which only the latest stay in memory."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame

#: Tables kept at once.  Plans that read an earlier one compute it again.
MOST = 4
_KEPT: deque[DataFrame] = deque()


def keep_recent(df: DataFrame) -> DataFrame:
    """Cache ``df`` and release the oldest table cached so."""
    _KEPT.append(df.persist())
    while len(_KEPT) > MOST:
        _KEPT.popleft().unpersist()
    return df
