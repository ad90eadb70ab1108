"""Benchmark decontamination by winnowing, in column expressions only.

A document is contaminated where it holds a window of a benchmark item: ``WINDOW``
consecutive words, or all words of a shorter item.  Comparing every window would
join every word of the corpus.  Instead, of all ``GRAM``-word hashes in a window
only the least is kept as its fingerprint; equal windows have equal fingerprints, so
every shared window is found, while neighbouring windows mostly share theirs.
Fingerprints join with those of the benchmark, and each hit is extended: the windows
around it are compared whole, by 64-bit hashes of their words.

Items shorter than a window need fingerprints of their own length, so documents are
winnowed once for every such length that occurs (at most ``WINDOW`` in all).

Null and empty texts have no words: such documents are clean, such items match
nothing.  Rows with the same document id are one document; an item listed twice
counts once, and items without an id mark words but aren't counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.llm.native_text import let, upto, words
from carta.sinks.paths import run_dir

WINDOW, GRAM = 13, 5
#: Bits of a fingerprint for its place in the text, more than a text can have words; the others are its hash's.
PLACE = 28
#: A document is contaminated if at least one word in this many is hit.
SHARE = 20
#: Benchmark fingerprints up to this many rows (of 32 bytes) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _print(words_: Column) -> Column:
    """The upper part of a fingerprint: as many bits of the words' hash as ``PLACE`` leaves."""
    return F.shiftleft(F.xxhash64(words_), PLACE)


def _fingerprints(hashes: Column, count: Column, length: int) -> Column:
    """The least gram of every window, once, with the hashes of the words that its windows span."""
    size = min(GRAM, length)
    reach = length - size
    grams = F.transform(upto(F.lit(0), count - size), lambda i: _print(F.slice(hashes, i + 1, size)).bitwiseOR(i))

    def choose(all_: Column) -> Column:
        return F.array_distinct(F.transform(upto(F.lit(0), count - length), lambda i: F.array_min(F.slice(all_, i + 1, reach + 1))))

    def spread(least: Column) -> Column:
        at = least.bitwiseAND((1 << PLACE) - 1).cast("int")
        first = F.greatest(at - reach, F.lit(0))
        return F.struct(
            F.lit(length).alias("length"), F.shiftright(least, PLACE).alias("gram"), first.alias("first"), F.slice(hashes, first + 1, at + length - first).alias("around")
        )

    return F.transform(let(grams, choose), spread)


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Every window of every item: length, fingerprint gram, window hash and item_id."""
    hashed = items.select(F.col(item_id).alias("item_id"), _hashes(F.col(text)).alias("h")).withColumn("n", F.size("h")).filter("n > 0")

    def windows(length: int) -> Column:
        size = min(GRAM, length)

        def of(i: Column) -> Column:
            window = F.slice("h", i + 1, length)
            least = F.array_min(F.transform(F.sequence(F.lit(1), F.lit(length - size + 1)), lambda j: _print(F.slice(window, j, size))))
            return F.struct(F.lit(length).alias("length"), F.shiftright(least, PLACE).alias("gram"), F.xxhash64(window).alias("window"))

        return F.transform(upto(F.lit(0), F.col("n") - length), of)

    choice = windows(WINDOW)
    for length in range(1, WINDOW):
        choice = F.when(F.col("n") == length, windows(length)).otherwise(choice)
    return hashed.select("item_id", F.inline(choice)).distinct()


def find(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256 and contaminated.

    The digest is over the ids of the items found, sorted as strings and joined by commas.
    """
    folder = run_dir(docs.sparkSession, "benchmark-windows")
    benchmark_windows(items).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    shape = index.agg(F.count("*"), F.collect_set("length")).first()
    lengths = sorted({WINDOW, *shape[1]})
    side = F.broadcast(index) if shape[0] <= BROADCAST_ROWS else index

    marker = F.array(F.struct(F.lit(0).alias("length"), F.lit(0).cast("long").alias("gram"), F.lit(0).alias("first"), F.array().cast("array<bigint>").alias("around")))
    prints = let(F.col("h"), lambda h: let(F.size(h), lambda n: F.concat(marker, *(_fingerprints(h, n, length) for length in lengths))))
    hashed = docs.select(F.col(doc_id).alias("doc_id"), _hashes(F.col(text)).alias("h"))
    rows = hashed.select("doc_id", F.size("h").cast("long").alias("n_words"), F.inline(prints))
    hits = rows.join(side, ["length", "gram"], "left").filter("length = 0 OR window IS NOT NULL")

    starts = F.filter(
        upto(F.lit(0), F.size("around") - F.col("length")), lambda i: F.xxhash64(F.slice("around", i + 1, F.col("length"))) == F.col("window")
    )
    spans = F.transform(starts, lambda i: F.struct((F.col("first") + i).alias("start"), (F.col("first") + i + F.col("length")).alias("stop")))
    hits = hits.select("doc_id", "n_words", F.when(F.size(spans) > 0, F.col("item_id").cast("string")).alias("item"), F.explode_outer(spans).alias("span"))
    found = hits.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))

    def cover(sum_: Column, span: Column) -> Column:
        return F.struct((sum_["total"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], sum_["end"]))).alias("total"), F.greatest(sum_["end"], span["stop"]).alias("end"))

    n_hit = F.aggregate("spans", F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")), cover, lambda sum_: sum_["total"]).cast("long")
    found = found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words")))
