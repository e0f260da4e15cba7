"""Link texts whose sets of word n-grams are alike, and group what is linked.

Of equal sets, only the first takes part. Sets are compared only inside tiles: bands
of similar size, cut into slices of the n-gram hashes. Two sets that are alike enough differ in fewer places than there
are slices, so they agree on a whole slice; sets that merely share a passage rarely
do. Within a tile, counts of bits in hashed bitmaps bound the overlap of two sets
from above, and the pairs that are left are settled by intersecting the sorted
sets, made anew from the texts. No link between different sets is lost.

A tile is not compared pair by pair at once: first every text with the tile's
first one. Only tiles that still hold several groups are compared further.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, stored, whole_text
from panelcast.llm.components import connected_components
from panelcast.llm.repeated_passages import hash_windows
from panelcast.llm.shared_hashes import PACKED, among, answer, in_chunks, pack, unpack

BLOCK = 512  # texts of a tile that are compared at a time
OUTLINE = 4  # how much smaller the bitmaps are that go to every tile of a text
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHORT = np.uint64((1 << 48) - 1)  # enough for tiles of slices: texts that meet by chance are compared, not linked


def shingles(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` lower-case (A-Z) words; a shorter text is one run."""
    words = text.encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))
    return np.unique(hash_windows(hashed, min(size, len(words)))) if words else hashed


def whole_set(found: np.ndarray) -> int:
    """The tile where equal sets meet."""
    return xxhash.xxh3_64_intdigest(found.tobytes())


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return values ^ values >> np.uint64(32)


@lru_cache(None)
def _bands(percent: int) -> list[int]:
    """The smallest size of each band. Sets that are alike are in the same band or in neighbouring ones."""
    lows = [1]
    while lows[-1] < 1 << 40 and percent < 100:
        lows.append(lows[-1] * 100 // percent + 1)
    return lows


@lru_cache(None)
def _band(number: int, percent: int) -> tuple[int, int, int]:
    """Smallest size of a band, its slices, and how many of them may be empty without further tiles."""
    low = _bands(percent)[number]
    apart = 2 * (low * 100 // percent) * (100 - percent) // (100 + percent)  # most places in which two alike sets differ
    spare = math.ceil(2 * (apart + 1) * math.exp(-low * percent / 100 / (apart + 1))) if apart else 0
    return low, apart + 1 + spare, spare


def tiles(found: np.ndarray, percent: int) -> np.ndarray:
    """The tiles of a set. Any two different sets that are at least ``percent`` alike share one."""
    size, out = len(found), []
    own = bisect_right(_bands(percent), size) - 1
    for number in (own, own + 1) if size and percent < 100 else ():
        low, slices, spare = _band(number, percent)
        if slices == 1 or size * 100 < percent * low:
            continue
        of = (found >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        name = np.uint64(number << 40)
        out.append(_mix(np.add.reduceat(_mix(found), starts) ^ _mix(of[starts] + name)))
        if slices - len(starts) > spare:  # two such sets might agree on empty slices alone, but share a first n-gram
            first = found[: size - -(-size * percent // 100) + 1]
            out.append(_mix(first ^ _mix(np.array([name + np.uint64(1 << 39)]))))
    out = [tile & _SHORT for tile in out]
    out.append(np.array([whole_set(found)] if size else [], "uint64"))
    return np.unique(np.concatenate(out))


def bitmap(found: np.ndarray) -> bytes:
    """Hashed bits of a set, about four per member."""
    bits = 1 << max(8, (4 * len(found) - 1).bit_length())
    out = np.zeros(bits, bool)
    out[found & np.uint64(bits - 1)] = True
    return np.packbits(out, bitorder="little").tobytes()


def _folded(bits: np.ndarray, size: int) -> np.ndarray:
    while len(bits) > size:
        bits = bits[: len(bits) // 2] | bits[len(bits) // 2 :]
    return bits


def alike(common, left: int, right: int, percent: int):
    """Whether sets of these sizes with so much in common are at least ``percent`` alike."""
    return 100 * common >= percent * (left + right - common)


def _signatures(table: pa.Table, known: pa.Table, size: int, percent: int) -> pa.Table:
    """For every text of a chunk: its set's size, the first text with an equal set, and what comparisons need.

    That is the tiles it shares, their first texts, its bits and an outline of
    them. Only the first of equal texts that share a tile has these.
    """
    hashes, keys = unpack(known)
    order = np.argsort(hashes)
    hashes, least = hashes[order], keys[order, 0]
    rows = []
    for key, text in zip(table["key"].to_pylist(), table["whole"]):
        found = shingles(text.as_py(), size)
        own = tiles(found, percent)
        own = own[among(own, hashes)]
        equal = least[np.searchsorted(hashes, own[own == np.uint64(whole_set(found))])]
        same = int(equal[0]) if len(equal) else key
        own = own[: len(own) if same == key else 0]
        heads = np.unique(least[np.searchsorted(hashes, own)])
        bits = bitmap(found) if len(own) else None
        outline = bits and _folded(np.frombuffer(bits, "uint64"), len(bits) // 8 // OUTLINE).tobytes()
        rows.append((key, len(found), same, own.view("int64").tolist(), heads.tolist(), bits, outline))
    columns = list(zip(*rows)) or [()] * 7
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary())
    return pa.table({n: pa.array(c, k) for n, c, k in zip(("doc", "n", "same", "tiles", "heads", "bits", "outline"), columns, kinds)})


def _set_size(text: Column, size: int) -> Column:
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([len(shingles(t, size)) for t in texts.to_pylist()], pa.int64())

    return count(text)


def _may_link(percent: int) -> Column:
    """Whether the bitmaps of ``a`` and ``b`` leave room for enough overlap."""

    @F.arrow_udf("boolean")
    def room(a_n: pa.Array, a_bits: pa.Array, b_n: pa.Array, b_bits: pa.Array) -> pa.Array:
        out = []
        for n, x, m, y in zip(a_n.to_pylist(), a_bits, b_n.to_pylist(), b_bits):
            x, y = np.frombuffer(x.as_buffer(), "uint64"), np.frombuffer(y.as_buffer(), "uint64")
            x, y = _folded(x, len(y)), _folded(y, len(x))
            common = min(n - int(np.bitwise_count(x & ~y).sum()), m - int(np.bitwise_count(y & ~x).sum()))
            out.append(alike(common, n, m, percent))
        return pa.array(out)

    return room("a_n", "a_bits", "b_n", "b_bits")


def _linked(size: int, percent: int) -> Column:
    """Whether the sets of ``a`` and ``b`` are alike."""

    @F.arrow_udf("boolean")
    def exact(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = shingles(x.as_py(), size), shingles(y.as_py(), size)
            out.append(alike(int(among(x, y).sum()), len(x), len(y), percent))
        return pa.array(out)

    return exact("a_whole", "b_whole")


def _tested(pairs: DataFrame, found: DataFrame, fields: tuple[str, ...], test: Column) -> DataFrame:
    """The pairs (``a``, ``b``) that pass a test of these fields of both texts."""
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("doc").alias(side), *[F.col(f).alias(f"{side}_{f}") for f in fields]), side)
    return pairs.where(test).select("a", "b")


def _verified(pairs: DataFrame, found: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are alike: first by their bits, then by their members.

    Sets are far larger than texts' bits, and few texts need theirs. So sets aren't
    kept: the pairs that pass the first test are written, so that Spark knows how
    few they are, and only texts (``doc``, ``whole``) that stand in one are read again.
    """
    near = stored(_tested(pairs, found, ("n", "bits"), _may_link(percent)), "pairs")
    named = near.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    return _tested(near, texts.join(named, "doc", "left_semi"), ("whole",), _linked(size, percent))


def _open_pairs(found: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that share a tile and whose bits leave room for a link.

    A tile's texts are dealt to blocks, and every two blocks of a tile are
    compared in a row of their own.
    """
    held = found.join(groups, "doc", "left").select(
        "doc", F.coalesce("component", "doc").alias("component"), F.explode("tiles").alias("tile")
    )
    several = held.groupBy("tile").agg(
        F.count("*").alias("size"), F.min("component").alias("first"), F.max("component").alias("last"),
        F.bit_xor(F.xxhash64("doc")).alias("texts"),
    ).where("size > 2 and first < last")
    # A shared passage fills many tiles with the same texts: one of them will do.
    several = several.groupBy("size", "first", "last", "texts").agg(F.min("tile").alias("tile")).select("tile", "size")
    blocks = F.ceil(F.col("size") / BLOCK)
    block = F.pmod(F.xxhash64("doc"), blocks)
    cells = held.join(several, "tile").select(
        "doc", "component", "tile", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    )
    cells = cells.join(found.select("doc", "n", F.col("outline").alias("bits")), "doc").groupBy(
        "tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).agg(F.collect_set(F.struct("doc", "component", "n", "bits")).alias("texts"))

    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def compare(lists: pa.Array) -> pa.Array:
        out = []
        for row in lists:
            texts = row.values
            doc, group, n = (texts.field(f).to_numpy() for f in ("doc", "component", "n"))
            bits = [np.frombuffer(b.as_buffer(), "uint64") for b in texts.field("bits")]
            width = min(map(len, bits))
            bits, pairs = np.array([_folded(b, width) for b in bits]), []
            for i in range(len(doc) - 1):
                rest = np.flatnonzero(group[i + 1 :] != group[i]) + i + 1
                common = np.minimum(
                    n[i] - np.bitwise_count(bits[i] & ~bits[rest]).sum(1, "int64"),
                    n[rest] - np.bitwise_count(bits[rest] & ~bits[i]).sum(1, "int64"),
                )
                pairs += [{"a": min(doc[i], b), "b": max(doc[i], b)} for b in doc[rest[alike(common, n[i], n[rest], percent)]].tolist()]
            out.append(pairs)
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return cells.select(F.explode(compare("texts")).alias("pair")).select("pair.*").distinct()


def link_alike(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the least key reachable by links.

    Two texts are linked if their sets of ``size``-word runs overlap by at least
    ``percent`` of their union. Null and empty texts have no runs and no links.
    Keys are integers; rows that repeat a key are one document and share its
    component. Rows without a key have no links and no component.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), whole_text(text).alias("whole"))
    rows, chunks = in_chunks(rows)

    def ask(table: pa.Table) -> pa.Table:
        hashes, keys = [np.empty(0, "uint64")], [np.empty(0, "int64")]
        for number, said in zip(table["key"].to_pylist(), table["whole"]):
            hashes.append(tiles(shingles(said.as_py(), size), percent))
            keys.append(np.full(len(hashes[-1]), number))
        return pack(table["chunk"][0].as_py(), np.concatenate(hashes), np.concatenate(keys), chunks)

    def sign(table: pa.Table, known: pa.Table) -> pa.Table:
        return _signatures(table, known, size, percent)

    texts = rows.groupBy("chunk")
    answers = texts.applyInArrow(ask, PACKED).groupBy("bucket").applyInArrow(answer, PACKED)
    schema = "doc long, n long, same long, tiles array<long>, heads array<long>, bits binary, outline binary"
    signed = stored(texts.cogroup(answers.groupBy("chunk")).applyInArrow(sign, schema), "signatures")
    found, wholes = signed.where("bits is not null"), rows.select(F.col("key").alias("doc"), "whole")
    first = found.select(F.explode("heads").alias("a"), F.col("doc").alias("b")).where("a != b")
    copies = signed.where("doc != same").select(F.col("same").alias("a"), F.col("doc").alias("b"))
    links = stored(_verified(first, found, wholes, size, percent).unionAll(copies), "links")
    more = _verified(_open_pairs(found, connected_components(links), percent), found, wholes, size, percent)
    groups = connected_components(links.unionAll(more))
    keyed = signed.select("doc", "n").join(groups, "doc", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )
    none = F.lit(None).cast("long")
    return keyed.unionAll(docs.where(F.col(key).isNull()).select(none, _set_size(whole_text(text), size), none))


def alike_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs."""
    return link_alike(read_table(spark, folder, "documents").select("doc_id", "text"), size=3, percent=90)
