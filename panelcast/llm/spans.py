"""Find spans of text by regular expressions, with column functions alone.

A span is a struct of ``rank`` (the rule's position in its list), ``start`` and
``stop`` (code points, end exclusive), ``kind`` and ``hit`` (the matched text).
All work happens inside a row: nothing is shuffled, and repeated or null keys
don't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_ARRAY = "array<struct<rank:int,start:int,stop:int,kind:string,hit:string>>"


@dataclass(frozen=True)
class Rule:
    """One kind of span: what matches, and which matches count.

    Patterns are read by Java. They use possessive loops where a text could
    otherwise make the matcher recurse deeply or scan a run again and again.
    """

    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None
    holds: str = ""  # characters that every match has; texts without them aren't searched


def spans_of(text: Column, rule: Rule, rank: int, wanted: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of one rule, then those that the rule keeps.

    The text between matches gives their positions: a running sum over gap and
    match lengths.
    """
    pattern = F.lit(rule.pattern)

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        stop = start + F.char_length(pair["hit"])
        span = F.struct(
            F.lit(rank).alias("rank"), start.alias("start"), stop.alias("stop"),
            F.lit(rule.kind).alias("kind"), pair["hit"].alias("hit"),
        )
        return F.struct(stop.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    pairs = F.filter(
        F.zip_with(
            F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
            lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")),
        ),
        lambda pair: pair["hit"].isNotNull(),
    )
    empty = F.array().cast(SPAN_ARRAY)
    found = F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"]
    )
    if rule.keep is not None:
        found = F.filter(found, lambda span: rule.keep(span["hit"]))
    seen = text.rlike(rule.pattern)
    if rule.holds:
        seen = F.contains(text, F.lit(rule.holds)) & seen
    return F.when(seen if wanted is None else wanted & seen, found).otherwise(empty)


def find_spans(text: Column, rules: Sequence[Rule], wanted: Callable[[int], Column] | None = None) -> Column:
    """The spans of all rules in one array, rule by rule; ``wanted(rank)`` can switch a rule off for a row."""
    return F.flatten(
        F.array(*[spans_of(text, rule, rank, wanted and wanted(rank)) for rank, rule in enumerate(rules)])
    )


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans have a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def listed(spans: Column, by_start: bool = False) -> Column:
    """``kind:start:stop`` joined by commas, by kind then start, or by start then kind."""
    first, second = ("start", "rank") if by_start else ("rank", "start")
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s[first].alias("first"), s[second].alias("second"),
            F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string")).alias("said"),
        ),
    )
    return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda k: k["said"]))
