"""Find out which hashes occur in more than one text, and in which text first.

Texts are dealt to chunks of bounded size. A chunk asks about each hash once,
however many of its texts have it. The questions go to buckets by hash; a bucket
answers every chunk with the least and the greatest key that any chunk has for a
hash, if these differ. A hash that all texts have costs one entry per chunk, so
no task gathers more than others do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000  # of text in a chunk, about
# Questions and answers: packed 64-bit hashes, the least key of each, and the greatest where it is another.
# All are laid out by ``_planes``.
PACKED = "bucket long, chunk long, hashes binary, keys binary, others binary"


def in_chunks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Texts (``key``, ``whole``) with the ``chunk`` each belongs to, and the number of chunks."""
    size = texts.agg(F.sum(F.octet_length("whole"))).first()[0] or 0
    chunks = size // CHUNK_BYTES + 1
    return texts.withColumn("chunk", F.pmod(F.xxhash64("key"), F.lit(chunks))), chunks


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers, first the lowest byte of all, then the next.

    Sorted hashes have nearly equal highest bytes and keys have mostly zeros there;
    side by side, Spark's codecs shrink these to almost nothing.
    """
    return np.ascontiguousarray(values).view("uint8").reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes, kind: str = "int64") -> np.ndarray:
    """The numbers that ``_planes`` took apart."""
    return np.ascontiguousarray(np.frombuffer(planes, "uint8").reshape(8, -1).T).reshape(-1).view(kind)


def _others(pairs: np.ndarray) -> bytes:
    """Greatest keys that aren't the least, after their places."""
    places = np.flatnonzero(pairs[:, 0] != pairs[:, 1])
    return _planes(np.concatenate([places, pairs[places, 1]]).astype("int64"))


def pack(chunk: int, hashes: np.ndarray, keys: np.ndarray, buckets: int) -> pa.Table:
    """Hashes with their least key, one row per bucket that has any."""
    order = np.lexsort((keys, hashes))
    hashes, keys = hashes[order], keys[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, "int64")
    # A window that repeats inside the chunk is marked by its greatest key as well.
    last = np.r_[first[1:], len(hashes)] - 1 if len(first) else first
    hashes, pairs = hashes[first], np.column_stack([keys[first], keys[last]])
    bucket = (hashes % np.uint64(buckets)).astype("int64")
    order = np.argsort(bucket, kind="stable")
    hashes, pairs, bucket = hashes[order], pairs[order], bucket[order]
    cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.empty(0, "int64")
    ends = np.r_[cuts[1:], len(bucket)] if len(cuts) else cuts
    return pa.table(
        {
            "bucket": pa.array(bucket[cuts]), "chunk": pa.array(np.full(len(cuts), chunk)),
            "hashes": pa.array([_planes(hashes[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
            "keys": pa.array([_planes(pairs[a:b, 0]) for a, b in zip(cuts, ends)], pa.binary()),
            "others": pa.array([_others(pairs[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
        }
    )


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes = [_numbers(b, "uint64") for b in table["hashes"].to_pylist()]
    keys = []
    for least, others in zip(table["keys"].to_pylist(), table["others"].to_pylist()):
        pairs = np.repeat(_numbers(least)[:, None], 2, axis=1)
        places, most = _numbers(others).reshape(2, -1)
        pairs[places, 1] = most
        keys.append(pairs)
    return (np.concatenate(hashes), np.concatenate(keys)) if hashes else (np.empty(0, "uint64"), np.empty((0, 2), "int64"))


def answer(table: pa.Table) -> pa.Table:
    """Answer every chunk: which of its windows have more than one key anywhere, and the least of them."""
    hashes, keys = unpack(table)
    values, group = np.unique(hashes, return_inverse=True)
    least, most = np.full(len(values), np.iinfo("int64").max), np.full(len(values), np.iinfo("int64").min)
    np.minimum.at(least, group, keys[:, 0])
    np.maximum.at(most, group, keys[:, 1])
    rows, at = [], 0
    for chunk, own in zip(table["chunk"].to_pylist(), table["hashes"].to_pylist()):
        part = group[at : at + len(own) // 8]
        at += len(part)
        part = part[least[part] < most[part]]
        if len(part):
            rows.append((chunk, _planes(values[part]), _planes(least[part]), _others(np.column_stack([least[part], most[part]]))))
    chunks, own, first, others = zip(*rows) if rows else ((), (), (), ())
    return pa.table(
        {
            "bucket": pa.array([0] * len(rows), pa.int64()), "chunk": pa.array(chunks, pa.int64()),
            "hashes": pa.array(own, pa.binary()), "keys": pa.array(first, pa.binary()),
            "others": pa.array(others, pa.binary()),
        }
    )


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
