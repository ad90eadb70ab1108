"""Boolean tag predicates as Spark ``Column`` expressions.

Every predicate is a plain JVM expression (``isNotNull``, ``ilike``, ``AND``/``OR``)
so it stays inside whole-stage code generation, and ``isNotNull`` on a single
column is pushed into the Parquet scan.

Two combination modes exist for a whole tag set:

* ``established`` (default): the four blocks are chained in the order presence
  includes, value includes, presence excludes, value excludes, as
  ``P OR V AND NOT XP AND NOT XV`` with AND binding tighter.  So when both include
  kinds are given the exclusions only reach value matches, and a value exclusion
  on an absent tag is unknown, which drops the row.
* ``documented``: ``(P OR V) AND NOT XP AND NOT XV`` where an absent tag never
  excludes.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carta.functions.tagsets import TagSet, ValueRule
from carta.schema import filterable_tags, tag_column

MODES = ("established", "documented")


def _or(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def _and(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, cols)


def like_pattern(value: str) -> str:
    """Substring ILIKE pattern for ``value``.

    ``%`` and ``_`` keep their wildcard meaning.  A backslash escapes the next
    character; before an ordinary character it just stands for that character, and
    a trailing backslash is literal.
    """
    out = []
    i = 0
    while i < len(value):
        ch = value[i]
        if ch == "\\":
            if i + 1 < len(value):
                nxt = value[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def _usable_tags(df: DataFrame, layer: str, tags) -> list[str]:
    allowed = set(filterable_tags(df, layer))
    kept = [tag_column(t) for t in tags if tag_column(t) in allowed]
    skipped = [t for t in tags if tag_column(t) not in allowed]
    if skipped:
        warnings.warn(f"tags not filterable in layer {layer}: {skipped}; their rules are skipped", stacklevel=3)
    return kept


def _usable_rules(df: DataFrame, layer: str, rules) -> list[ValueRule]:
    allowed = set(filterable_tags(df, layer))
    kept = [r for r in rules if tag_column(r.tag) in allowed]
    skipped = [r.tag for r in rules if tag_column(r.tag) not in allowed]
    if skipped:
        warnings.warn(f"tags not filterable in layer {layer}: {skipped}; their rules are skipped", stacklevel=3)
    return kept


def presence_block(df: DataFrame, layer: str, tags) -> Column | None:
    """OR of ``tag IS NOT NULL`` over the filterable tags, or None if none is."""
    cols = _usable_tags(df, layer, tags)
    return _or([F.col(c).isNotNull() for c in cols]) if cols else None


def value_block(df: DataFrame, layer: str, rules) -> Column | None:
    """Three-valued OR of substring ILIKE matches, or None if no rule is usable."""
    rules = _usable_rules(df, layer, rules)
    if not rules:
        return None
    terms = [F.col(tag_column(r.tag)).ilike(like_pattern(v)) for r in rules for v in r.values]
    return _or(terms)


def include_by_presence(df: DataFrame, layer: str, tags) -> Column:
    """True where any listed (filterable) tag is set; true everywhere if none is filterable."""
    block = presence_block(df, layer, tags)
    return F.lit(True) if block is None else block


def include_by_value(df: DataFrame, layer: str, rules) -> Column:
    """OR of value matches (NULL on absent tags); true everywhere if no rule is usable."""
    rules = [r if isinstance(r, ValueRule) else ValueRule(r[0], tuple(r[1])) for r in rules]
    block = value_block(df, layer, rules)
    return F.lit(True) if block is None else block


def exclude_by_presence(df: DataFrame, layer: str, tags) -> Column:
    """True where none of the listed tags is set; true everywhere if none is filterable."""
    block = presence_block(df, layer, tags)
    return F.lit(True) if block is None else ~block


def exclude_by_value(df: DataFrame, layer: str, rules, mode: str = "established") -> Column:
    """NOT of the value rule.  In established mode an absent tag gives NULL."""
    rules = [r if isinstance(r, ValueRule) else ValueRule(r[0], tuple(r[1])) for r in rules]
    block = value_block(df, layer, rules)
    if block is None:
        return F.lit(True)
    if mode == "documented":
        return ~F.coalesce(block, F.lit(False))
    return ~block


def tag_filter(df: DataFrame, layer: str, tagset: TagSet | None, mode: str = "established") -> Column:
    """One boolean Column applying a whole tag set to a layer."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    if tagset is None:
        return F.lit(True)
    p = presence_block(df, layer, tagset.include_presence) if tagset.include_presence else None
    v = value_block(df, layer, tagset.include_value) if tagset.include_value else None
    xp = presence_block(df, layer, tagset.exclude_presence) if tagset.exclude_presence else None
    xv = value_block(df, layer, tagset.exclude_value) if tagset.exclude_value else None

    if mode == "established":
        # Chain in block order: includes join with OR, exclusions with AND NOT;
        # AND binds tighter, so exclusions attach to the last include block.
        groups: list[list[Column]] = []
        for block in (p, v):
            if block is not None:
                groups.append([block])
        if not groups:
            groups.append([])
        for block in (xp, xv):
            if block is not None:
                groups[-1].append(~block)
        groups = [g for g in groups if g]
        if not groups:
            return F.lit(True)
        return F.coalesce(_or([_and(g) for g in groups]), F.lit(False))

    includes_given = bool(tagset.include_presence) or bool(tagset.include_value)
    includes = [b for b in (p, v) if b is not None]
    if includes_given and not includes:
        return F.lit(False)
    parts = [F.coalesce(_or(includes), F.lit(False))] if includes else []
    if xp is not None:
        parts.append(~xp)
    if xv is not None:
        parts.append(~F.coalesce(xv, F.lit(False)))
    return _and(parts) if parts else F.lit(True)


def filter_tags(df: DataFrame, layer: str, tagset: TagSet | None, mode: str = "established") -> DataFrame:
    """Rows of a layer kept by a tag set; repeats kept, columns unchanged."""
    if tagset is None:
        return df
    return df.where(tag_filter(df, layer, tagset, mode))


def has_tag_affirmative(tag: str) -> Column:
    """Presence that treats the exact value ``no`` as absent; never NULL."""
    c = F.col(tag_column(tag))
    return F.coalesce(c.isNotNull() & (c != F.lit("no")), F.lit(False))
