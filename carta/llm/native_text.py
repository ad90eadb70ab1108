"""Column expressions on texts as arrays of words; all of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII digits and lower-case letters and of any other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, null as empty; other letters stay, unlike with ``lower``."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    folded = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)  # faster where all is ASCII


def words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, though the body uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def upto(start: Column, stop: Column) -> Column:
    """The integers from ``start`` to ``stop``, both included; none if ``stop`` is less."""
    return F.when(stop >= start, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))


def running_totals(sizes: Column, block: int = 64) -> Column:
    """The sum of the numbers before each one, and last that of all; in blocks, as an array that grows is copied at each step."""

    def add(sums: Column, x: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + x))

    def within(all_: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / block).cast("int")), lambda b: F.slice(all_, b * block + 1, block))
        return F.transform(blocks, lambda own: F.aggregate(own, F.array(F.lit(0)), add))

    def joined(sums: Column) -> Column:
        before = F.aggregate(sums, F.array(F.lit(0)), lambda done, own: add(done, F.element_at(own, -1)))
        moved = let(before, lambda start: F.transform(sums, lambda own, b: F.transform(F.slice(own, 1, block), lambda x: x + F.get(start, b))))
        return F.flatten(moved)

    return let(let(sizes, within), joined)
