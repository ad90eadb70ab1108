"""Personal data: identifiers of known forms, and others found by the words before them.

Emails, IP addresses, card and phone numbers are found by their form.  They seed a
search for identifiers of no known form: the two words before a seed are a pattern,
and any token with a digit, ``@`` or ``[`` after the same words is an instance of it.  Patterns and
instances form a graph that is scored in rounds: a pattern is as sure as the share
of its distinct instances that are known, an instance as sure as its patterns taken
together.  After ``ROUNDS`` rounds, tokens after sure patterns are reported too, as
the kind that most of the pattern's known instances have.  A pattern needs
``SUPPORT`` distinct known instances, so one odd sentence proves nothing.

Everything runs in column expressions.  Of the texts, only such tokens and the words
before them are written to a shared folder.  Places count code points, the
end is exclusive.  Null and empty texts hold nothing.  Every input row gives one
output row with what its own text holds, whether or not its id is missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.llm.native_text import let, running_totals
from carta.llm.row_keys import free_name, keyed
from carta.sinks.paths import run_dir

ROUNDS = 3
#: Distinct known instances a pattern needs, and the least share of its instances known, to report others.
SUPPORT, SURE = 3, 0.6

_LOCAL = "A-Za-z0-9._%+-"
#: Possessive repeats and look-behinds keep long runs of text linear and change no match.
FORMS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text may hold the form at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){11}", "phone": r"\+[0-9]"}
#: What sets a token apart from plain words: a digit, or a sign that stands in addresses.
_MARK = r"[0-9@\[]"
_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@\[]*+[0-9@\[][^\x20\x09-\x0D]*+"
_SPAN = "array<struct<start int, stop int, value string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first: start, stop, value and the text since the last match."""
    values, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda p: p["value"].isNotNull())
    sized = F.transform(pairs, lambda p: F.struct((F.length(p["gap"]) + F.length(p["value"])).alias("size"), p["value"].alias("value"), p["gap"].alias("gap")))

    def place(all_: Column) -> Column:
        def spans(ends: Column) -> Column:
            return F.transform(
                all_, lambda p, i: F.struct((F.get(ends, i + 1) - F.length(p["value"])).alias("start"), F.get(ends, i + 1).alias("stop"), p["value"].alias("value"), p["gap"].alias("gap"))
            )

        return let(running_totals(F.transform(all_, lambda p: p["size"])), spans)

    return let(sized, place)


def known_spans(text: Column) -> Column:
    """Identifiers of known form by start, then kind: start, order of the kind, stop, kind and value."""

    def of(number: int, kind: str) -> Column:
        found = F.filter(matches(text, FORMS[kind]), lambda m: _valid(kind, m["value"]))
        found = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("number"), m["stop"].alias("stop"), F.lit(kind).alias("kind"), m["value"].alias("value")))
        return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast("array<struct<start int, number int, stop int, kind string, value string>>"))

    return F.array_sort(F.concat(*(of(n, kind) for n, kind in enumerate(FORMS))))


def _mentions(text: Column, spans: Column) -> Column:
    """Tokens that aren't plain words: place, value, the two words before, and the kind of a known identifier in them."""

    def mention(m: Column) -> Column:
        inside = F.filter(spans, lambda s: (s["start"] < m["stop"]) & (s["stop"] > m["start"]))
        own = F.get(F.filter(inside, lambda s: s["start"] >= m["start"]), F.lit(0))
        core = F.regexp_replace(m["value"], r"^[^\p{L}0-9]+|[^\p{L}0-9]+$", "")
        first = m["start"] + F.position(F.substring(core, 1, 1), m["value"]) - 1
        left = F.regexp_extract(F.lower(F.substring(m["gap"], -80, 80)), r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]+[^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$", 1)
        return F.struct(
            first.alias("start"), (first + F.length(core)).alias("stop"), F.coalesce(own["value"], core).alias("value"), left.alias("left"),
            own["kind"].alias("kind"), (F.size(inside) > 0).alias("covered"),
        )

    return F.filter(F.transform(matches(text, _TOKEN), mention), lambda m: (m["left"] != "") & (m["covered"] & m["kind"].isNotNull() | ~m["covered"] & (F.length(m["value"]) >= 4)))


def _spread(mentions: DataFrame) -> DataFrame:
    """The sure patterns: left and kind, after scoring patterns and instances in rounds."""
    edges = mentions.groupBy("left", "value").agg(F.max("kind").alias("kind"))
    # Only patterns with enough seeds, or that share instances with such, can ever be sure.
    scores = edges.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("known")).distinct()
    for _ in range(ROUNDS):
        linked = edges.select("left", "value").join(scores, "value", "left")
        patterns = linked.groupBy("left").agg(
            (F.sum(F.coalesce("known", F.lit(0.0))) / F.count_distinct("value")).alias("sure"),
            F.count_distinct(F.when(F.col("known") >= SURE, F.col("value"))).alias("support"),
            F.mode("kind", True).alias("kind"),
        )
        patterns = patterns.filter((F.col("support") >= SUPPORT) & (F.col("sure") >= SURE))
        found = edges.filter("kind IS NULL").select("left", "value").join(patterns, "left")
        found = found.groupBy("value").agg(F.min("kind").alias("kind"), (1 - F.exp(F.sum(F.log(F.greatest(1 - F.col("sure"), F.lit(1e-9)))))).alias("known"))
        scores = edges.filter("kind IS NOT NULL").select("value", "kind", F.lit(1.0).alias("known")).distinct().unionByName(found)
    return patterns.select("left", F.col("kind").alias("new_kind"))


def _found(rows: DataFrame, text: str, row: str) -> DataFrame:
    """Per row with any: its number and ``found``, the spans from patterns.  Only mentions are written."""
    folder = run_dir(rows.sparkSession, "personal-data")
    texts = rows.select(F.col(row).alias("row"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).where(F.col("text").rlike(_MARK))
    scanned = texts.select("row", F.inline(let(F.col("text"), lambda t: let(known_spans(t), lambda spans: _mentions(t, spans)))))
    scanned.write.parquet(folder)
    mentions = rows.sparkSession.read.parquet(folder)
    fresh = mentions.filter("NOT covered").join(_spread(mentions), "left")
    span = F.struct("start", F.lit(len(FORMS)).alias("number"), "stop", F.col("new_kind").alias("kind"), "value")
    return fresh.groupBy(F.col("row").alias(row)).agg(F.sort_array(F.collect_set(span)).alias("found"))


def _search(rows: DataFrame, text: str, row: str, known: str, found: str) -> DataFrame:
    """``rows`` with two more columns: spans of known form, and spans from patterns.  ``row`` numbers the rows."""
    own = rows.withColumn(known, let(F.coalesce(F.col(text).cast("string"), F.lit("")), known_spans))
    return own.join(_found(rows, text, row).withColumnRenamed("found", found), row, "left").withColumn(found, F.coalesce(found, F.slice(known, 1, 0)))


def find(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, ``known`` (spans of known form) and ``found`` (spans from patterns), arrays of spans."""
    row = free_name(docs, "row")
    rows = keyed(docs, row).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(row).alias("row"))
    return _search(rows, "text", "row", "known", "found").select("doc_id", "known", "found")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, the number of each known form, a digest of their spans, and all spans as kind:start:end."""

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.array_sort(F.concat("known", "found"))
    return find(docs, doc_id, text).select("doc_id", *map(number, FORMS), F.sha2(_listed(F.col("known")).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of the text replaced by its kind in angle brackets; all rows and columns stay."""
    row, known, new, spans = (free_name(docs, name) for name in ("_row", "_known", "_found", "_spans"))
    found = _search(keyed(docs, row), text, row, known, new).withColumn(spans, F.array_sort(F.concat(known, new)))

    def cut(done: Column, s: Column) -> Column:
        """Append what stands between the last span and this one; of overlapping spans the first names the kind."""
        apart = s["start"] >= done["end"]
        gap = F.substring(F.col(text), done["end"] + 1, F.greatest(s["start"] - done["end"], F.lit(0)))
        parts = F.when(apart, F.concat(done["parts"], F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">"))))).otherwise(done["parts"])
        return F.struct(parts.alias("parts"), F.greatest(done["end"], s["stop"]).alias("end"))

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("end"))
    clean = F.aggregate(spans, start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(F.col(text), done["end"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size(spans) > 0, clean).otherwise(F.col(text))).select(docs.columns)
