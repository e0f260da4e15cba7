"""Group the words of a text collection with the common words they are misspellings of.

Words that differ in one letter meet in a tile: the edit leaves either the first or
the last half of the shorter word as it is. A tile's words are indexed by position and
letter, one bit per word. Reading a word letter by letter, a few bit operations on
these sets tell for all words at once which of them agree with it so far, without an
error or with exactly one: a letter replaced, or missing on either side.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import prepare, stored, whole_text

LETTERS = "A-Za-zÀ-ÿ"
TILE = 2048  # words that are indexed together
HELD = 200_000  # different words that a task counts before it passes them on


def lower_ascii(text: str) -> str:
    """The text with only A-Z in lower case."""
    return text.encode().lower().decode()


def count_words(texts: DataFrame, least: int = 7, text: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of ``least`` letters or more."""
    run = re.compile(f"[{LETTERS}]{{{least},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for value in batch[0]:
                seen.update(run.findall(lower_ascii(value.as_py())))
                if len(seen) > HELD:
                    yield flushed()
        yield flushed()

    rows = texts.select(whole_text(text).alias("whole")).mapInArrow(counted, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _tiles(word: str = "word") -> Column:
    """The tiles of a word: with words of its length or one more, and with those of one less."""
    both = []
    for size in (F.char_length(word), F.char_length(word) - 1):
        half = F.floor(size / 2).cast("int")
        both += [F.struct(size.alias("size"), F.lit(end).alias("end"), part.alias("part")) for end, part in (
            ("first", F.left(word, half)), ("last", F.right(word, half)))]
    return F.array(*both)


def one_apart(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words (``word``) and of the words (``near``) that differ from them in exactly one letter.

    ``words`` are different from each other and given as single-byte (Latin-1) strings.
    """
    count, length = len(words), np.char.str_len(words)
    longest = int(length.max(initial=0))
    codes = np.zeros((count, longest + 2), "uint8")
    codes[:, :longest] = words.astype(f"S{max(longest, 1)}").view("uint8").reshape(count, -1)[:, :longest]
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(count, -1)
    wide = -(-count // 64) * 64

    def bits(flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((*flags.shape[:-1], wide), bool)
        padded[..., :count] = flags
        return np.packbits(padded, axis=-1, bitorder="little").view("uint64")

    # One set of words for each letter at each position.
    having = [bits(codes[:, at] == np.arange(len(letters))[:, None]) for at in range(longest + 2)]
    found = []
    for size in np.unique(length):
        own = np.flatnonzero(length == size)
        exact = np.full((len(own), wide // 64), ~np.uint64(0))  # agree so far without an error
        replaced, lacking, extra = (np.zeros_like(exact) for _ in range(3))  # with one, as seen from the other word
        for at in range(size):
            letter = codes[own, at]
            here = having[at][letter]
            replaced = replaced & here | exact & ~here
            lacking = (lacking & having[at - 1][letter] if at else lacking) | exact
            extra = (extra | exact) & having[at + 1][letter]
            exact = exact & here
        near = replaced & bits(length == size) | lacking & bits(length == size - 1) | (extra | exact) & bits(length == size + 1)
        some = np.flatnonzero(near.any(1))
        row, other = np.nonzero(np.unpackbits(near[some].view("uint8"), axis=1, bitorder="little"))
        found.append((own[some[row]], other))
    if not found:
        return np.empty(0, "int64"), np.empty(0, "int64")
    return tuple(np.concatenate(side) for side in zip(*found))


def _near_in_tile(table: pa.Table) -> pa.Table:
    """All pairs of a group's words that are one letter apart, in both directions."""
    table = table.group_by("word").aggregate([("n", "max")])
    texts = table["word"].to_pylist()
    word, near = one_apart(np.array([t.encode("latin-1") for t in texts], "S"))
    words = table["word"].combine_chunks()
    return pa.table({"word": words.take(pa.array(word)), "near": words.take(pa.array(near)), "near_n": table["n_max"].combine_chunks().take(pa.array(near))})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (``word``, ``near``, ``near_n``) of words that differ in one inserted, deleted or replaced letter.

    Small tiles are indexed together. The words of a large one are dealt to parts, and
    every two parts are indexed together.
    """
    tiled = words.select("word", "n", F.explode(_tiles()).alias("tile"))
    sizes = stored(tiled.groupBy("tile").agg(F.count("*").alias("size")).where("size > 1"), "tiles")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("size") / TILE)
    part = F.pmod(F.xxhash64("word"), parts)
    dealt = tiled.join(sizes, "tile").select(
        "word", "n", "tile", parts.alias("parts"), part.alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other"),
    )
    shared = F.pmod(F.xxhash64("tile"), F.lit(total // TILE + 1))
    own = F.xxhash64("tile", F.least("part", "other"), F.greatest("part", "other"))
    grouped = dealt.select("word", "n", (F.col("parts") > 1).alias("large"), F.when(F.col("parts") > 1, own).otherwise(shared).alias("group"))
    pairs = grouped.groupBy("large", "group").applyInArrow(_near_in_tile, "word string, near string, near_n long")
    return pairs.distinct()


def group_spellings(texts: DataFrame, least: int = 7, often: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """Each word with the common word it probably stands for.

    Words are runs of ``least`` letters or more, with A-Z in lower case, that occur
    ``often`` times or more. ``form`` is the most frequent word one letter away (of
    several, the first in code-point order) if it occurs at least ``times`` times as
    often, ``form_n`` how often. ``root`` is where following the forms ends, the word
    itself if it has none. ``n_near`` counts the words one letter away. Null and empty
    texts have no words.
    """
    prepare(texts.sparkSession)
    words = stored(count_words(texts, least, text).where(F.col("n") >= often), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    commoner = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(commoner, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    # Counts grow by at least that factor with each form, which bounds the steps; each turn doubles those taken.
    for _ in range(int(math.log(most, times)).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
