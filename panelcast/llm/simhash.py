"""Group texts whose SimHash fingerprints differ in few bits.

A text's fingerprint has a bit set where more than half of its shingle hashes
have it. Two fingerprints that differ in at most three places are found without
comparing all pairs: cut into two halves, one half differs in at most one place,
so the two agree on that half with one bit left out. Every fingerprint is
therefore filed under each half, whole and with each single bit blanked, and only
fingerprints filed together are compared.

A file that holds very many fingerprints is filed again by the halves of the part
that is still free, and once more if need be. After the third time only eleven bits
are free, so no file can hold more than 2,048 different fingerprints.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, whole_text
from panelcast.llm.components import connected_components

APART = 3  # bits in which linked fingerprints differ at most; the files are laid out for this number
FILE_LIMIT = 2048  # different fingerprints that are compared in one row
SEED = 42
SLICE = 1 << 16  # shingle hashes whose bits are counted at a time


def fingerprint(text: str, size: int = 3) -> int:
    """The 64 majority bits of all runs of ``size`` lower-case (A-Z) words, as a signed number.

    A text with fewer words is one run; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1][: len(words) - size + 1]
    runs = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1 :].tolist()))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), "<u8", len(starts))
    counts = np.zeros(64, "int64")
    for at in range(0, len(hashes), SLICE):
        part = hashes[at : at + SLICE].view("uint8").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _parts(low: int, width: int) -> list[tuple[int, int]]:
    """Masks of ``width`` bits from ``low``: whole, and without each single bit, which stands beside its mask."""
    whole = ((1 << width) - 1) << low
    return [(whole, 0)] + [(whole ^ 1 << bit, 1 << bit) for bit in range(low, low + width)]


def _masks(width: int, free: int) -> list[tuple[int, int, int]]:
    """For both halves of the free bits from ``free``: the mask, the bit left out, and where the other half begins."""
    halves = ((free, free + width), (free + width, free))
    return [(mask, wild, other) for low, other in halves for mask, wild in _parts(low, width)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _filed(prints: DataFrame, width: int) -> DataFrame:
    """Fingerprints under every mask of the next level, with the lowest bit that is ``free`` afterwards."""
    levels = {free: _masks(width, free) for free in range(0, 64, 2 * width)}
    kind = "array<struct<mask:bigint,wild:bigint,free:int>>"

    def listed(free: int):
        rows = [F.struct(F.lit(_signed(m)).alias("mask"), F.lit(_signed(w)).alias("wild"), F.lit(o).alias("free")) for m, w, o in levels[free]]
        return F.array(*rows).cast(kind)

    choice = listed(0)
    for free in list(levels)[1:]:
        choice = F.when(F.col("free") == free, listed(free)).otherwise(choice)
    rows = prints.select("print", "doc", F.col("mask").alias("before"), F.explode(choice).alias("next"))
    mask = F.col("before").bitwiseOR(F.col("next.mask"))
    return rows.select(
        "print", "doc", mask.alias("mask"), F.col("next.wild").alias("wild"), F.col("next.free").alias("free"),
        F.col("print").bitwiseAND(mask).alias("kept"),
    )


def _trees(files: str) -> Column:
    """Links that join what is close within each file: one fewer than members of a group, not all its pairs."""

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def trees(files: pa.Array) -> pa.Array:
        out = []
        for row in files:
            bits, docs = row.values.field("print").to_numpy().view("uint64"), row.values.field("doc").to_numpy()
            left, links = np.arange(len(bits)), []
            while len(left):
                queue, left = [left[0]], left[1:]
                for at in queue:
                    near = np.bitwise_count(bits[left] ^ bits[at]) <= APART
                    links += [{"a": int(docs[at]), "b": b} for b in docs[left[near]].tolist()]
                    queue += left[near].tolist()
                    left = left[~near]
            out.append(links)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return trees(files)


def close_links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all docs whose fingerprints are close.

    ``prints`` has one row for each different ``print``, with the number of a ``doc`` that has it.
    """
    found, key = [], ["mask", "kept"]
    crowded = prints.select("print", "doc", F.lit(0).cast("long").alias("mask"), F.lit(0).alias("free"))
    for width in (32, 16, 8):
        filed = _filed(crowded, width)
        blanked = F.col("print").bitwiseAND(F.col("wild")) != 0
        # Fingerprints that agree on the blanked bit as well already meet under the whole part.
        files = filed.groupBy(*key).agg(
            F.count("*").alias("size"), F.max("wild").alias("wild"),
            F.bool_or(blanked).alias("some"), F.bool_and(blanked).alias("every"),
            *[f(c).alias(f"{n}_{c}") for n, f in (("low", F.min), ("high", F.max)) for c in ("print", "doc")],
        )
        files = stored(files.where("size > 1 and (wild = 0 or some != every)"), "files")
        near = F.bit_count(F.col("low_print").bitwiseXOR(F.col("high_print"))) <= APART
        found.append(files.where("size = 2").where(near).select(F.col("low_doc").alias("a"), F.col("high_doc").alias("b")))
        several = filed.join(files.where(f"size between 3 and {FILE_LIMIT}").select(*key), key)
        members = several.groupBy(*key).agg(F.collect_list(F.struct("print", "doc")).alias("members"))
        found.append(members.select(F.explode(_trees("members")).alias("link")).select("link.*"))
        large = files.where(f"size > {FILE_LIMIT}").select(*key)
        if large.isEmpty():
            break
        crowded = stored(filed.join(large, key).select("print", "doc", "mask", "free"), "crowded-files")
    return reduce(DataFrame.unionAll, found).distinct()


def with_fingerprints(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``print``, the fingerprint of each row's text; null counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), size) for t in texts], pa.int64())

    return docs.select(F.col(key).cast("long").alias(key), prints(whole_text(text)).alias("print"))


def group_by_fingerprint(docs: DataFrame, size: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id``, the least key reachable by links.

    Texts are linked if their fingerprints differ in at most three bits. All texts
    without words have fingerprint 0, null ones too, and are linked like any other.
    Rows that repeat a key keep their own fingerprint and share a component. Rows
    without a key have a fingerprint but neither links nor a component.
    """
    rows = stored(with_fingerprints(docs, size, key, text), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min(key).alias("doc")).where("doc is not null"), "different-fingerprints")
    # A key that stands on several rows ties their fingerprints together.
    first = rows.where(F.col(key).isNotNull()).join(prints, "print").select(F.col("doc").alias("a"), F.col(key).alias("b"))
    repeated = rows.groupBy(key).agg(F.count("*").alias("times")).where("times > 1").select(F.col(key).alias("b"))
    groups = connected_components(close_links(prints).unionAll(first.join(repeated, "b").select("a", "b")))
    of_print = prints.join(groups, "doc", "left").select("print", F.coalesce("component", "doc").alias("component_id"))
    return rows.join(of_print, "print", "left").select(
        key, F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id"),
    )


def fingerprint_groups_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word runs nearly agree."""
    return group_by_fingerprint(read_table(spark, folder, "documents").select("doc_id", "text"))
