"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams (one to three letters, lower-cased, with
a blank at word borders) of a language in order of frequency.  A text is compared
with each profile by the out-of-place distance: the sum, over the text's own most
frequent n-grams, of how far each stands from its place in the profile, or of the
profile's length if it isn't there.  The nearest language wins; of equally near
ones, the first by name.

Learning counts n-grams over all labelled rows, in the tasks first, and keeps one
short profile per language.  Null texts and texts without a letter get ``und`` and
score 0.  Rows with a null label teach nothing.  Every input row gives one output
row, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNKNOWN = "und"
#: n-grams in a profile, and compared of a text.
PROFILE = 300
#: Letters handled at once; longer texts are counted in parts.
PART = 1_000_000

Profiles = dict[str, list[int]]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """The lower-case letter of each code point, 32 for everything else."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text as numbers of up to three 21-bit letters, ascending, and their counts."""
    letters = _letters()
    grams, counts = [], []
    for at in range(0, len(text), PART):
        part = letters[np.frombuffer(text[max(0, at - 2) : at + PART].encode("utf-32-le", "surrogatepass"), np.uint32)]
        blank = np.r_[part == 32, True]
        part = part[~(blank[:-1] & np.r_[True, blank[:-2]])]
        part = np.r_[32, part[: len(part) - (part[-1:] == 32).sum()], 32].astype(np.int64)
        two = part[:-1] << 21 | part[1:]
        three = two[:-1] << 21 | part[2:]
        found = np.sort(np.concatenate([part[part != 32], two, three[part[1:-1] != 32]]))
        first = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
        grams.append(found[first])
        counts.append(np.diff(np.r_[first, len(found)]))
    if len(grams) == 1:
        return grams[0], counts[0]
    both, at = np.unique(np.concatenate([*grams, np.zeros(0, np.int64)]), return_inverse=True)
    return both, np.bincount(at, np.concatenate([*counts, np.zeros(0)]), len(both)).astype(np.int64)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> Profiles:
    """The profile of each language among the labelled rows of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for value, name in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                texts.setdefault(name, []).append(value.as_py())
            for name, own in texts.items():
                grams, counts = gram_counts("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams)), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    labelled = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    total = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: Profiles = {}
    for row in total.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Ranker:
    """Compares texts with profiles."""

    def __init__(self, profiles: Profiles, size: int = PROFILE):
        self.size, self.names = size, sorted(profiles)
        self.grams = np.unique(np.array([g for own in profiles.values() for g in own] + [np.iinfo(np.int64).max]))
        self.places = np.full((len(self.names), len(self.grams)), -1, np.int32)
        for k, name in enumerate(self.names):
            self.places[k, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def judge(self, text: str | None) -> tuple[str, float]:
        grams, counts = gram_counts(text or "")
        if not self.names or not (grams != (32 << 21 | 32)).any():
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        places = np.where(self.grams[at] == top, self.places[:, at], -1)
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(top)))).sum(axis=1)
        best = int(distance.argmin())
        return self.names[best], 1 - float(distance[best]) / (self.size * len(top))


def identify(docs: DataFrame, profiles: Profiles, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its score (0 to 1, the nearer the higher); same-named columns are replaced."""
    kept = docs.drop(lang, score)
    schema = T.StructType([*kept.schema.fields, T.StructField(lang, T.StringType()), T.StructField(score, T.DoubleType())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = Ranker(profiles)
        for batch in batches:
            found = [ranker.judge(x.as_py()) for x in batch.column(batch.schema.get_field_index(text))]
            names, scores = ([x[k] for x in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, lang, score])

    return kept.mapInArrow(judge, schema)
