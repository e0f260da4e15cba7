"""Find benchmark items in documents, also when a few characters were changed.

An item may differ from its occurrence by ``ERRORS`` of its length. It is split
into one piece more than it may have errors, so at least one piece must occur
unchanged. One automaton finds all pieces in a text; around each hit, Myers'
bit-parallel algorithm computes the edit distance of the whole item. Case and
white space don't count. Items too short for a single error must stand as whole
words, since their letters also occur inside others.

Items reach the tasks in blocks of bounded size; each further block is one more
pass over the texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, whole_text

ERRORS = 0.05  # edits allowed, as a share of an item's characters
BLOCK_CHARS = 4_000_000  # characters of the items that one pass looks for, about

HITS = "array<struct<item_id:bigint,errors:int>>"

# A character of a word in a script that puts spaces between words: not Thai, Lao, Burmese, Khmer, kana or Han.
_SPACED = re.compile(r"[^\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def least_distance(item: str, text: str) -> int:
    """Fewest edits that turn the item into some part of the text (Myers 1999)."""
    at = defaultdict(int)
    for i, c in enumerate(item):
        at[c] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, score = full, 0, len(item)
    best = score
    for c in text:
        same = at.get(c, 0)
        down = same | less
        right = (((same & more) + more) ^ more) | same
        up, fell = less | ~(right | more) & full, more & right
        if up & top:
            score += 1
        elif fell & top:
            score -= 1
            best = min(best, score)
        up, fell = up << 1 & full, fell << 1 & full
        more, less = fell | ~(down | up) & full, up & down
    return best


def budget(item: str) -> int:
    """Edits that an item may have."""
    return int(len(item) * ERRORS)


def stands_alone(said: str, start: int, end: int) -> bool:
    """Whether neither end of a part of the text is inside a word."""
    inside = lambda at: 0 < at < len(said) and _SPACED.match(said, at - 1) and _SPACED.match(said, at)
    return not inside(start) and not inside(end)


class Finder:
    """Looks for a block of items, given as (id, text). Those under ``least`` characters count only as a whole text."""

    def __init__(self, items: tuple[tuple[int, str], ...], least: int = 1):
        ids = defaultdict(list)
        for number, text in items:
            if said := plain(text or ""):
                ids[said].append(number)
        self.items = list(ids.items())
        self.alone = {said: numbers for said, numbers in self.items if len(said) < least}
        pieces = defaultdict(list)
        for k, (said, _) in enumerate(self.items):
            if said not in self.alone:
                count = budget(said) + 1
                cuts = [i * len(said) // count for i in range(count + 1)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces[said[a:b]].append((k, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, errors) of the items that occur in a text."""
        said = plain(text)
        found = [(number, 0) for number in self.alone.get(said, ())]
        if self.empty:
            return found
        starts = defaultdict(list)
        for end, (length, places) in self.automaton.iter(said):
            for k, offset in places:
                starts[k].append(end + 1 - length - offset)
        for k, begins in starts.items():
            item, numbers = self.items[k]
            allowed = budget(item)
            if not allowed:
                if any(stands_alone(said, begin, begin + len(item)) for begin in begins):
                    found += [(number, 0) for number in numbers]
                continue
            errors = 0 if item in said else self._around(item, said, sorted(begins), allowed)
            if errors <= allowed:
                found += [(number, errors) for number in numbers]
        return sorted(found)

    @staticmethod
    def _around(item: str, said: str, begins: list[int], allowed: int) -> int:
        """Least distance near the given starts; starts close together are looked at once."""
        best, i = allowed + 1, 0
        while i < len(begins):
            first = last = begins[i]
            while i < len(begins) and begins[i] <= last + len(item):
                last = begins[i]
                i += 1
            best = min(best, least_distance(item, said[max(0, first - allowed) : last + len(item) + allowed]))
        return best


@lru_cache(4)
def _finder(items: tuple[tuple[int, str], ...], least: int) -> Finder:
    return Finder(items, least)


def _look_for(text: Column, items: tuple[tuple[int, str], ...], least: int) -> Column:
    @F.arrow_udf(HITS)
    def hits(texts: pa.Array) -> pa.Array:
        finder = _finder(items, least)
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32())]))
        found = (finder.find(t or "") for t in texts.to_pylist())
        return pa.array([[{"item_id": n, "errors": e} for n, e in row] for row in found], kind)

    return hits(text)


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", least: int = 1) -> DataFrame:
    """``docs`` with ``benchmark_items``: the items (``item_id``, ``errors``) in each text.

    Items without text are nowhere, and null or empty texts hold none. Items
    with equal texts are all listed. Items under ``least`` characters count only
    if they are a whole text; by default all are looked for inside texts, where a
    very short one may stand by chance. An input column of the new name is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), whole_text().alias("said"))
    size = items.agg(F.sum(F.char_length("said"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    found = F.array().cast(HITS)
    for block in range(blocks):  # one block at a time passes the driver
        part = items.where(F.pmod(F.xxhash64("item_id", "said"), F.lit(blocks)) == block).collect()
        found = F.concat(found, _look_for(whole_text(text), tuple((r["item_id"], r["said"]) for r in part), least))
    return docs.withColumn("benchmark_items", found)


def benchmark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of a document and a benchmark item in it, with the number of edits between them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("item")).select("doc_id", "item.*")
