"""URL filter: host and path rules, and a character language model for the rest.

Rules such as ``example.org/es/`` fit a host and its subdomains where the path
starts with the rule's path; the longest fitting rule decides.  URLs that a rule
allows or blocks also teach two smoothed Markov models of variable order, one of
accepted and one of rejected URLs.  Every other URL is judged by the difference of
the two log-likelihoods over its length; the threshold is calibrated on a fifth of
the ruled URLs, which the models don't learn from.

The models count bytes after contexts of up to ``ORDER`` bytes.  Each order backs
off to the next shorter one by how often its context was seen.  Counts are exact: a
table holds every run of ``ORDER`` + 1 bytes that occurs, and those of shorter runs
are sums over it.  What a byte adds to a score depends on its run alone, so it is
worked out once per run, and URLs are scored by a join with the table.  Runs that
many URLs share are dealt over several keys of that join.

Null URLs and URLs without ``://`` have an empty host and path, and no rule fits
them.  Where the rules allow or block no URL at all, there is nothing to compare,
and every URL without a rule is allowed.  Every input row gives one output row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carta.llm.row_keys import keyed
from carta.sinks.paths import run_dir

ALLOW, BLOCK = "allow", "block"
ORDER = 5
#: How many observations of a context weigh as much as all shorter contexts.
BACKOFF = 2.0
#: A run with more than one in this many of all places is dealt over several keys.
KEYS = 20_000
#: Width of the score bins in which the threshold is searched, and the range they cover.
BIN, REACH = 0.02, 8.0

_FOLD = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), *_FOLD), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, else null; of equally long ones, that with the longer host."""
    choice = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r.index("/"))):
        own_host, own_path = rule.split("/", 1)
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)
        choice = F.when(fits, rule).otherwise(choice)
    return choice


def _runs(pages: DataFrame) -> DataFrame:
    """Per byte of every URL and its end: row, taught, and the byte with the ``ORDER`` before it as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [b"\0" * ORDER + (u or "").encode("utf-8", "replace") + b"\0" for u in batch.column(2).to_pylist()]
            flat = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            own = np.ones(len(flat), bool)
            own[((np.cumsum(sizes) - sizes)[:, None] + np.arange(ORDER)).ravel()] = False
            at = np.flatnonzero(own)
            found = np.zeros(len(at), np.int64)
            for k in range(ORDER + 1):
                found |= flat[at - k] << 8 * k
            of = pa.array(np.arange(len(raw)).repeat(sizes - ORDER))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), pa.array(found)], ["row", "taught", "run"])

    return pages.select("row", "taught", "url").mapInArrow(run, "row long, taught string, run long")


def _count(pages: DataFrame) -> DataFrame:
    """Per run: how often it occurs in all URLs (n), and in those that teach each model."""
    taught = [F.count_if(F.col("taught") == label).alias(label) for label in (ALLOW, BLOCK)]
    folder = run_dir(pages.sparkSession, "url-runs")
    _runs(pages).groupBy("run").agg(F.count("*").alias("n"), *taught).write.parquet(folder)
    return pages.sparkSession.read.parquet(folder)


def _weigh(counted: DataFrame) -> DataFrame:
    """Per run: n, and by how much its last byte is likelier in accepted than in rejected URLs, as a logarithm."""
    chances = None
    for k in range(ORDER + 1):
        last = F.col("run").bitwiseAND((1 << 8 * (k + 1)) - 1)
        grams = counted.groupBy(last.alias("gram")).agg(*(F.sum(c).alias(c) for c in ("n", ALLOW, BLOCK)))
        if chances is None:
            grams = grams.withColumns({f"{label}_shorter": F.lit(1 / 256) for label in (ALLOW, BLOCK)})
        else:
            grams = grams.withColumn("shorter", F.col("gram").bitwiseAND((1 << 8 * k) - 1)).join(chances, "shorter")
        context = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 rows each
        chance = {label: (F.col(label) + BACKOFF * F.col(f"{label}_shorter")) / (F.sum(label).over(context) + BACKOFF) for label in (ALLOW, BLOCK)}
        chances = grams.select(F.col("gram").alias("shorter"), "n", *(c.alias(f"{label}_shorter") for label, c in chance.items()))
        if k < ORDER:
            chances = chances.drop("n")
    return chances.select(F.col("shorter").alias("run"), "n", (F.log(f"{ALLOW}_shorter") - F.log(f"{BLOCK}_shorter")).alias("weight"))


def _score(pages: DataFrame, counted: DataFrame, places: int) -> DataFrame:
    """Per row: the mean weight of its bytes; above 0 where accepted URLs are the likelier model."""
    keys = F.ceil(F.col("n") * KEYS / places).cast("int")
    common = F.broadcast(counted.select("run", keys.alias("keys")).filter("keys > 1"))  # fewer than KEYS rows
    weights = _weigh(counted).select("run", "weight", F.explode(F.sequence(F.lit(1), keys)).alias("key"))
    key = F.pmod(F.xxhash64("row"), F.coalesce("keys", F.lit(1))).cast("int") + 1
    dealt = _runs(pages).join(common, "run", "left").select("row", "run", key.alias("key"))
    return dealt.join(weights, ["run", "key"]).groupBy("row").agg(F.avg("weight").alias("score"))


def threshold(scored: DataFrame, label: str, name: str = "score") -> float:
    """The score that best tells allowed from blocked rows, by the mean of both rates; the middle one of equals."""
    place = F.floor(F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.col(name))) / BIN)
    bins = {(r[label], r["place"]): r["n"] for r in scored.groupBy(label, place.alias("place")).agg(F.count("*").alias("n")).collect()}
    places = range(int(-REACH / BIN), int(REACH / BIN) + 2)
    good, bad = (np.array([bins.get((x, p), 0) for p in places], float) for x in (ALLOW, BLOCK))
    if not good.sum() or not bad.sum():
        return 0.0
    passed = good[::-1].cumsum()[::-1] / good.sum() + np.r_[0, bad.cumsum()[:-1]] / bad.sum()
    best = np.flatnonzero(passed >= passed.max() - 1e-12)
    return float(places[int(best[len(best) // 2])] * BIN)


def judge(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: page_id, host, path, rule, score and verdict (the rule's, else the models')."""
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path}).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), ALLOW))
    aside = F.crc32("url") % 5 == 0
    pages = keyed(pages.withColumn("ruled", verdict).withColumn("taught", F.when(~aside, F.col("ruled"))), "row")
    columns = ["page_id", "host", "path", "rule"]
    counted = _count(pages)
    places, accepted, rejected = counted.agg(F.sum("n"), F.sum(ALLOW), F.sum(BLOCK)).first()
    if not accepted or not rejected:
        return pages.select(*columns, F.lit(None).cast("double").alias("score"), F.coalesce("ruled", F.lit(ALLOW)).alias("verdict"))
    folder = run_dir(pages.sparkSession, "url-scores")
    pages.join(_score(pages, counted, places), "row").write.parquet(folder)
    scored = pages.sparkSession.read.parquet(folder)
    limit = threshold(scored.filter("ruled IS NOT NULL AND taught IS NULL"), "ruled")
    return scored.select(*columns, "score", F.coalesce("ruled", F.when(F.col("score") >= limit, ALLOW).otherwise(BLOCK)).alias("verdict"))
