"""Fingerprint documents by the terms that identify them (I-Match with several random lexicons).

The lexicon keeps terms within a band of document frequency: not the words that
every text has, nor those that occur almost nowhere. Several random sub-lexicons
are drawn from it, and the set of a text's distinct terms in each is hashed. The
sub-lexicons range from dense to sparse, so that long and short texts alike meet
some that hold just a few of their terms; the share of equal hashes among those
says how alike two texts are.

All work runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, whole_text

# Random lexicons: for each draw, one per level, which keeps 2 ** -level of the terms.
DRAWS = 4
LEVELS = range(1, 9)
# Document frequency of lexicon terms, as a share of all documents. The lower end
# also bounds the lexicon: it has at most (distinct terms of a mean document) /
# LEAST_SHARE terms, however many documents there are.
LEAST_SHARE = 0.0005
MOST_SHARE = 0.1


def terms(text: Column) -> Column:
    """Distinct lower-case runs of letters and digits."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]++", -1), lambda t: t != ""))


def build_lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """Hashes of the terms whose document frequency lies in the band, counted over all documents."""
    counts = docs.select(F.explode(terms(whole_text(text))).alias("t")).groupBy(F.xxhash64("t").alias("term")).count()
    n = docs.count()
    return counts.where(F.col("count").between(least * n, max(most * n, 1))).select("term")


def _hash_lexicons() -> list[Column]:
    """For each random lexicon, the hash of the set of its terms that a text holds; null if it holds none.

    Equal sets have equal hashes in whatever order their terms come, so nothing has to be sorted.
    """
    return [
        F.bit_xor(F.when(F.col(f"draw_{draw}").bitwiseAND((1 << level) - 1) == 0, F.xxhash64(f"draw_{draw}"))).alias(f"lexicon_{draw}_{level}")
        for draw in range(DRAWS)
        for level in LEVELS
    ]


def fingerprint(texts: DataFrame, lexicon: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint``, one row per combination of keys, which must tell the rows apart.

    Equal texts have equal fingerprints. A text without terms in any of the
    random lexicons, also a null or empty one, is fingerprinted by a hash of its
    whole text.
    """
    whole = texts.select(*keys, whole_text(text).alias("whole"))
    # What is computed from whole texts comes before the rows multiply.
    rows = whole.select(*keys, F.md5("whole").alias("digest"), terms(F.col("whole")).alias("words"))
    rows = rows.select(*keys, "digest", F.explode_outer("words").alias("t")).select(*keys, "digest", F.xxhash64("t").alias("term"))
    drawn = lexicon.select("term", *[F.xxhash64(F.lit(d), "term").alias(f"draw_{d}") for d in range(DRAWS)])
    held = rows.join(F.broadcast(drawn), "term", "left")  # bounded, see LEAST_SHARE
    found = held.groupBy(*keys, "digest").agg(*_hash_lexicons())
    hashes = [F.col(f"lexicon_{d}_{v}") for d in range(DRAWS) for v in LEVELS]
    parts = [F.coalesce(F.lpad(F.lower(F.hex(h.bitwiseAND(0xFFFFFFFF))), 8, "0"), F.lit("-" * 8)) for h in hashes]
    met = F.coalesce(*hashes).isNotNull()
    return found.select(*keys, F.when(met, F.concat(*parts)).otherwise(F.col("digest")).alias("fingerprint"))


def likeness(left: Column, right: Column) -> Column:
    """How far two fingerprints agree, from 0 to 1.

    Each lexicon that holds terms of either text counts by how sparse it is: a
    dense one changes with any edit, a sparse one stays in proportion to what
    the texts share.
    """
    weights = F.array(*[F.lit(1 << level) for _ in range(DRAWS) for level in LEVELS])
    parts = lambda side: F.regexp_extract_all(side, F.lit(".{8}"), F.lit(0))
    pairs = F.arrays_zip(parts(left).alias("a"), parts(right).alias("b"), weights.alias("weight"))
    held = F.filter(pairs, lambda p: (p["a"] != "-" * 8) | (p["b"] != "-" * 8))
    total = lambda chosen: F.aggregate(chosen, F.lit(0), lambda sum_, p: sum_ + p["weight"])
    both = (F.length(left) > 32) & (F.length(right) > 32)  # neither is the hash of a whole text
    share = total(F.filter(held, lambda p: p["a"] == p["b"])) / F.greatest(total(held), F.lit(1))
    return F.when(left == right, 1.0).when(both, share).otherwise(0.0)


def with_next(docs: DataFrame, key: str = "doc_id", text: str = "text", buckets: int | None = None) -> DataFrame:
    """Each document with the next one by descending key (after the last: the first).

    Returns ``bucket``, ``key``, ``whole``, ``next_key`` and ``next_whole``. Keys are
    dealt out to ranges of equal size, in which a window finds the neighbour;
    the first document of each range follows the last of the range above it. No
    task sees more than a few ranges.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = docs.select(F.col(key).alias("key"))
    cuts = sorted(set(keys.approxQuantile("key", [i / buckets for i in range(1, buckets)], 0.1 / buckets)))
    cut = F.lit([int(c) for c in cuts]) if cuts else F.array().cast("array<bigint>")
    number = lambda column: F.size(F.filter(cut, lambda c: c < column))
    rows = docs.select(number(F.col(key)).alias("bucket"), F.col(key).alias("key"), whole_text(text).alias("whole"))
    # One document per range: as many rows as there are ranges.
    tops = [r["top"] for r in keys.groupBy(number(F.col("key"))).agg(F.max("key").alias("top")).orderBy(F.desc("top")).collect()]
    follows = spark.createDataFrame(
        [(tops[i - 1], top) for i, top in enumerate(tops)], "above long, top long"
    )
    first = (
        rows.join(F.broadcast(follows), F.col("key") == F.col("top"))
        .select("above", F.col("top").alias("top_key"), F.col("whole").alias("top_whole"))
        .join(F.broadcast(follows.select(F.col("top").alias("above"))), "above")
    )
    above = rows.select("bucket", "key").join(F.broadcast(follows.select(F.col("top").alias("key"))), "key")
    first = first.join(above, F.col("above") == F.col("key")).select("bucket", "top_key", "top_whole")
    window = Window.partitionBy("bucket").orderBy(F.desc("key"))
    led = rows.select("*", F.lead("key").over(window).alias("next_key"), F.lead("whole").over(window).alias("next_whole"))
    return led.join(F.broadcast(first), "bucket", "left").select(
        "bucket", "key", "whole",
        F.coalesce("next_key", "top_key").alias("next_key"),
        F.when(F.col("next_key").isNull(), F.col("top_whole")).otherwise(F.col("next_whole")).alias("next_whole"),
    )


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a text half edited, and how alike they are.

    The edited text has the document's first half and, in place of the rest, the
    beginning of the next document. A fingerprint should know the edited text
    better than the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    lexicon = stored(build_lexicon(docs), "lexicon")
    size = F.char_length("whole")
    half = F.floor(size / 2).cast("int")
    rows = with_next(docs).select(
        "bucket", "key", "next_key", size.cast("long").alias("n_chars"), "whole",
        F.concat(F.substring("whole", F.lit(1), size - half), F.substring("next_whole", F.lit(1), half)).alias("edited"),
    )
    versions = F.array(*[F.struct(F.lit(i).alias("version"), F.col(c).alias("text")) for i, c in enumerate(("whole", "edited"))])
    kept = ["bucket", "key", "next_key", "n_chars", "edited_sha256"]
    both = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*kept, versions.alias("versions"))
    both = both.select(*kept, F.explode("versions").alias("v")).select(*kept, "v.*")
    marks = fingerprint(both, lexicon, [*kept, "version"]).groupBy(*kept).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"),
    )
    marks = stored(marks, "fingerprints")
    after = marks.select(F.col("key").alias("next_key"), F.col("fingerprint").alias("next_fingerprint"))
    return marks.join(after, "next_key").select(
        F.col("key").alias("doc_id"), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
