"""License scan: an exact set-similarity join of license templates with text blocks.

Texts are read as blocks of words that overlap by half; a block is twice as long as
the longest template, so any passage of a template's length lies whole in one.  A
block meets a template if it holds at least the template's threshold share of its
words.  Template words are ordered by how many documents hold them, rarest first.
A block that meets the threshold must hold one of the first few words in that order
(the prefix), have enough template words at all (length), and enough of them from
the shared word on (position); only blocks that pass these filters are compared in
full.  All of it runs in column expressions and one join.

Phrases are templates whose words must all be there; an exact check then finds the
places where they stand in a row.  The score is the greatest share found, 0 to 1.

Null and empty texts have no words, labels or places, and score 0.  Rows with the
same document id are one document.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.llm.native_text import WORD, let, words


@dataclass(frozen=True)
class Template:
    """Words that show a license; a phrase must stand in the text as it is."""

    label: str
    text: str
    threshold: float = 0.8
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)

#: Opening sentences of common licenses and notices.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache org licenses"),
    Template("gpl", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Template("cc", "Licensed under CC BY", 1.0),
    Template("cc", "licensed under a Creative Commons Attribution International License", 0.85),
    Template("reserved", "All rights reserved", 1.0),
)


def _frequency_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of documents that hold each word, rarest first."""
    held = docs.select(F.explode(F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # at most one row a template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _phrase_starts(marks: Column, ranks: list[int]) -> Column:
    """Where all words of a phrase follow each other; marks are (at, rank) of every template word."""

    def whole(mark: Column, j: Column) -> Column:
        fits = mark["rank"] == ranks[0]
        for k, rank in enumerate(ranks[1:], 1):
            follower = F.get(marks, j + k)
            fits = fits & F.coalesce((follower["rank"] == rank) & (follower["at"] == mark["at"] + k), F.lit(False))
        return fits

    return F.transform(F.filter(marks, whole), lambda m: m["at"])


def scan(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the
    least and greatest of their starts (null without any), ``base_labels`` their labels;
    ``labels`` adds those of the other templates.  Labels are sorted and comma-joined.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), words(F.col(text)).alias("words"))
    order = _frequency_order(docs, sorted({w for t in templates for w in t.words}))
    rank = {w: k + 1 for k, w in enumerate(order)}
    stride = max(len(t.words) for t in templates)

    index = []
    for number, t in enumerate(templates):
        own = sorted({rank[w] for w in t.words})
        need = math.ceil(t.threshold * len(own) - 1e-9)
        for place, token in enumerate(own[: len(own) - need + 1]):
            index.append((token, number, own, place, need))
    spark = docs.sparkSession
    prefixes = spark.createDataFrame(index, "token int, template int, own array<int>, place int, need int")  # as many rows as the templates have words, at most
    rare = sorted({row[0] for row in index})

    # Every template word with its place, and the blocks that start with one in their first
    # half; others hold no more than the next block does.
    known = F.array(*map(F.lit, order))
    marks = F.filter(
        F.transform("words", lambda w, i: F.when(w.isin(order), F.struct(i.alias("at"), F.array_position(known, w).cast("int").alias("rank")))), lambda m: m.isNotNull()
    )
    marked = docs.select("doc_id", F.size("words").cast("long").alias("n_words"), marks.alias("marks"))

    def half(mark: Column) -> Column:
        return F.floor(mark["at"] / stride)

    def block(mark: Column, i: Column) -> Column:
        own = F.filter(F.slice("marks", i + 1, 2 * stride), lambda m: half(m) < half(mark) + 2)
        return F.when((i == 0) | (half(F.get("marks", i - 1)) != half(mark)), own)

    blocks = F.filter(F.transform("marks", block), lambda b: b.isNotNull())
    rows = marked.select("doc_id", "n_words", F.explode_outer(blocks).alias("within"))
    tokens = F.array_distinct(F.transform(F.filter("within", lambda m: m["rank"].isin(rare)), lambda m: m["rank"]))
    rows = rows.select("doc_id", "n_words", "within", F.explode(F.concat(F.array(F.lit(0)), F.coalesce(tokens, F.array().cast("array<int>")))).alias("token"))
    rows = rows.join(F.broadcast(prefixes), "token", "left").filter("token = 0 OR template IS NOT NULL")

    held = F.array_distinct(F.transform("within", lambda m: m["rank"]))
    after = F.size(F.filter(held, lambda r: r >= F.col("token")))
    passes = (F.size(held) >= F.col("need")) & (F.least(F.size("own") - F.col("place"), after) >= F.col("need"))
    share = let(held, lambda h: F.when((F.size(h) >= F.col("need")) & passes, F.size(F.array_intersect("own", h))).otherwise(0))
    rows = rows.withColumn("shared", F.when(F.col("token") > 0, share).otherwise(0))

    label, places = F.lit(None).cast("string"), F.array().cast("array<int>")
    for number, t in enumerate(templates):
        here = F.col("template") == number
        label = F.when(here, t.label).otherwise(label)
        if t.phrase:
            places = F.when(here, _phrase_starts(F.col("within"), [rank[w] for w in t.words])).otherwise(places)
    phrases = [k for k, t in enumerate(templates) if t.phrase]
    met = (F.col("token") > 0) & (F.col("shared") >= F.col("need"))
    rows = rows.select(
        "doc_id", "n_words", F.when(met, F.col("template")).alias("template"), F.when(met, label).alias("label"),
        F.when(met, F.col("shared") / F.size("own")).alias("share"), F.when(met, places).alias("places"),
    )
    real = (~F.col("template").isin(phrases)) | (F.size("places") > 0)
    rows = rows.select("doc_id", "n_words", "template", F.when(real, F.col("label")).alias("label"), F.when(real, F.col("share")).alias("share"), F.explode_outer("places").alias("at"))
    found = rows.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("at").isNotNull(), F.struct("template", "at"))).alias("places"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("at").isNotNull(), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.min("at").cast("long").alias("first_word"),
        F.max("at").cast("long").alias("last_word"),
    )
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"), "first_word", "last_word", "base_labels", "labels", "score")
