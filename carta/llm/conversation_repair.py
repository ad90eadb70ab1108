"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or one or more exchanges of user and assistant after at
most one system turn.  Rows are kept (K), given the other speaker's role (R, cost 1) or
deleted (D, 2), and empty turns are inserted anywhere (I, 5).  Blank and duplicate rows
must go; a truncated row that stays costs 5 more.

The edits are a shortest path over (row, whose turn is next), and one integer per path
decides it: its high digits carry the cost, the digits below spell the edits so far, one
place for each letter from the highest down, with zeros after the last.  The least
integer is thus the cheapest path and, of equally cheap ones, the first in alphabetical
order; the edits are read back from its digits.  What a path costs depends only on the
kinds of its rows, so kinds seen before are looked up.  The integers are as long as the
conversation, so the work on one grows with the square of its turns.

Rows are taken by turn, those without one first, ties by role and text.  Null roles and
texts are empty.  Rows without a conversation id are left out.  An empty conversation
needs no edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
LETTERS = "DIKR"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_BITS = 3
#: By the last turn so far (none, system, user, assistant): whose turn may follow, and what is then last.
NEXT = {"-": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}


@lru_cache(maxsize=100_000)
def cheapest_edits(kinds: tuple[str, ...]) -> tuple[int, str]:
    """The least cost and its edits, for rows given by their role's initial and their fault.

    A fault is ``x`` for a row that must go, ``t`` for a truncated one, else nothing.
    """
    places = 3 * len(kinds) + 2  # two turns may be inserted before each row and at the end

    def step(path: tuple[int, int], letter: str, cost: int) -> tuple[int, int]:
        number, used = path
        return number + (cost << _BITS * places) + (LETTERS.index(letter) + 1 << _BITS * (places - 1 - used)), used + 1

    def better(paths: dict, last: str, path: tuple[int, int]) -> None:
        paths[last] = min(path, paths.get(last, path))

    def with_inserts(paths: dict) -> dict:
        for _ in range(2):
            longer = dict(paths)
            for last, path in paths.items():
                for role in ROLES.keys() & NEXT[last].keys():
                    better(longer, NEXT[last][role], step(path, "I", INSERT))
            paths = longer
        return paths

    paths = with_inserts({"-": (0, 0)})
    for kind in kinds:
        role, fault = kind[:1], kind[1:]
        after: dict[str, tuple[int, int]] = {}
        for last, path in paths.items():
            better(after, last, step(path, "D", DELETE))
            if fault == "x":
                continue
            more = TRUNCATED if fault == "t" else 0
            if role in NEXT[last]:
                better(after, NEXT[last][role], step(path, "K", KEEP + more))
            for new in ROLES.keys() & NEXT[last].keys():
                better(after, NEXT[last][new], step(path, "R", REROLE + more))
        paths = with_inserts(after)
    number = min(paths[last][0] for last in "-a" if last in paths)
    digits = (number >> _BITS * (places - 1 - k) & 7 for k in range(places))
    return number >> _BITS * places, "".join(LETTERS[d - 1] for d in digits if d)


def repaired(roles: list[str], texts: list[str], edits: str) -> tuple[list[str], list[str]]:
    """The roles and texts that the edits leave."""
    rows, last, new_roles, new_texts = iter(zip(roles, texts, strict=True)), "-", [], []
    for letter in edits:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[next(r for r in NEXT[last] if r in ROLES)]
        last = role[0]
        new_roles.append(role)
        new_texts.append(text)
    return new_roles, new_texts


def faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each row: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for row in zip(roles, texts, strict=True):
        held = row[1].rstrip(SPACE)
        found.append("blank" if not held else "duplicate" if row in seen else "truncated" if held[-1] not in ".!?" else "")
        seen.add(row)
    return found


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = {"blank": "x", "duplicate": "x", "truncated": "t", "": ""}
    for batch in batches:
        out = []
        for conv_id, turns, roles, texts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = faults(roles, texts)
            cost, edits = cheapest_edits(tuple((r[:1] or "?") + kind_of[f] for r, f in zip(roles, found, strict=True)))
            known = {t for t in turns if t is not None}
            gaps = max(known) - min(known) + 1 - len(known) if known else 0
            illegal = sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:], strict=False))
            counts = (found.count(f) for f in ("blank", "duplicate", "truncated"))
            out.append((conv_id, gaps, *counts, illegal, cost, edits, *repaired(roles, texts, edits)))
        if out:
            types = [pa.int64()] * 7 + [pa.string()] + [pa.list_(pa.string())] * 2
            names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "roles", "texts"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may list more conversations, of which no turn is left.
    Columns: conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate and truncated (rows by their first fault), illegal (neighbours whose roles
    can't follow each other), cost, audit (the edits in order), and the repaired
    conversation as the arrays roles and texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn").cast("long").alias("turn"), role, text).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    grouped = rows.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))  # one conversation
    columns = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, roles array<string>, texts array<string>"
    return grouped.select("conv_id", "t.turn", "t.role", "t.text").mapInArrow(_repair, columns)
