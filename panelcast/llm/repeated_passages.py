"""Remove passages that an earlier document already has.

Every window of ``words`` words that also starts in a document with a smaller key
goes. Windows are found level by level: of windows half as long, only those that
repeat are extended to the full length, and only windows that repeat at that
length are removed. At the lower level, one short window stands for all longer
ones around it: the one with the least hash, which equal passages agree on.

Texts are dealt to chunks, which ask each other about their windows (see
``shared_hashes.py``), so neither a passage that is everywhere nor a large group
of copies gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, whole_text
from panelcast.llm.shared_hashes import PACKED, among, answer, in_chunks, pack, unpack

WORDS = 13
_MIX = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str) -> list[bytes]:
    """Runs of bytes other than ASCII white space."""
    return text.encode().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), "uint64", len(words))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    if len(words) < size:
        return np.empty(0, "uint64")
    total = np.zeros(len(words) - size + 1, "uint64")
    for i in range(size):
        total = (total ^ words[i : i + len(total)]) * _MIX
        total ^= total >> np.uint64(29)
    return total


def anchors(short: np.ndarray, span: int) -> np.ndarray:
    """For each run of ``span`` short windows, where its least hash is (the first, if several)."""
    if len(short) < span:
        return np.empty(0, "int64")
    views = np.lib.stride_tricks.sliding_window_view(short, span)
    return views.argmin(1) + np.arange(len(views))


def _rows(table: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    for key, text in zip(table["key"].to_pylist(), table["whole"]):
        yield key, split_words(text.as_py())


def _gather(table: pa.Table, windows: Callable[[np.ndarray], np.ndarray], buckets: int) -> pa.Table:
    """Ask for the windows of a chunk's texts."""
    hashes, keys = [np.empty(0, "uint64")], [np.empty(0, "int64")]
    for key, words in _rows(table):
        found = np.unique(windows(hash_words(words)))
        hashes.append(found)
        keys.append(np.full(len(found), key))
    chunk = table["chunk"][0].as_py() if len(table) else 0
    return pack(chunk, np.concatenate(hashes), np.concatenate(keys), buckets)


def remove_repeats(docs: DataFrame, words: int = WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by single spaces.

    Windows are judged on the input, not on what is left of it. Null and empty
    texts have no words; texts of fewer words than a window stay whole. Keys are
    integers; rows that repeat a key count as one document's and stay apart.
    Rows without a key have no place in the order: they stay whole, and no other
    text loses passages because of them.
    """
    half = words // 2 + 1
    span = words - half + 1  # short windows in a long one
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), whole_text(text).alias("whole"))
    rows, chunks = in_chunks(rows)

    def ask_short(table: pa.Table) -> pa.Table:
        def short(hashed: np.ndarray) -> np.ndarray:
            found = hash_windows(hashed, half)
            return found[np.unique(anchors(found, span))]

        return _gather(table, short, chunks)

    def ask_long(table: pa.Table, known: pa.Table) -> pa.Table:
        repeated = np.sort(unpack(known)[0])

        def long(hashed: np.ndarray) -> np.ndarray:
            found = hash_windows(hashed, half)
            return hash_windows(hashed, words)[among(found[anchors(found, span)], repeated)]

        return _gather(table, long, chunks)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        hashes, keys = unpack(known)
        order = np.argsort(hashes)
        hashes, least = hashes[order], keys[order, 0]
        out = []
        for number, said in _rows(table):
            found = hash_windows(hash_words(said), words)
            covered = np.zeros(len(said) + 1, "int64")
            if len(found) and len(hashes):
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                starts = np.flatnonzero((hashes[at] == found) & (least[at] < number))
                covered[starts] += 1
                np.subtract.at(covered, starts + words, 1)
            gone = np.cumsum(covered)[:-1] > 0
            kept = b" ".join(w for w, g in zip(said, gone.tolist()) if not g)
            out.append((number, len(said), int(gone.sum()), kept.decode()))
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table({n: pa.array(c, k) for n, c, k in zip(("key", "n_words", "n_removed", "kept"), columns, kinds)})

    texts = rows.groupBy("chunk")
    answered = texts.applyInArrow(ask_short, PACKED).groupBy("bucket").applyInArrow(answer, PACKED)
    answered = texts.cogroup(answered.groupBy("chunk")).applyInArrow(ask_long, PACKED).groupBy("bucket").applyInArrow(answer, PACKED)
    result = texts.cogroup(answered.groupBy("chunk")).applyInArrow(cut, "key long, n_words long, n_removed long, kept string")
    said = F.filter(F.split(whole_text(text), r"\s+", -1), lambda w: w != "")
    keyless = docs.where(F.col(key).isNull()).select(said.alias("said")).select(
        F.lit(None).cast("long"), F.size("said").cast("long"), F.lit(0).cast("long"), F.array_join("said", " ")
    )
    return result.unionAll(keyless).withColumnRenamed("key", key)


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat an earlier document's passages, and a digest of the rest."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
