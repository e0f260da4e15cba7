"""Write token ids compactly to files, and read them back.

Ids are coded with a canonical Huffman code built from their counts over the
whole input. Code lengths are limited, so that one table lookup decodes an id.
Each row of the files is a block that can be decoded alone: whole documents in
ascending ``doc_id``, with the bit offset of every ``EVERY``-th id. All stretches
between these checkpoints are decoded side by side.

A folder holds ``blocks`` and ``codes`` (the length of each id's code), both Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.byte_bpe import LONG_RUN, REMEMBERED, list_array, packed, tokenizer_path
from panelcast.llm.common import prepare, read_table, stored, whole_text
from panelcast.session import fresh_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
LONGEST = 18  # bits of the longest code
EVERY = 512  # ids from one checkpoint to the next
BLOCK_IDS = 1 << 18  # a block is closed once it has so many ids

BLOCKS = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<int>, checkpoints array<long>, payload binary"
)


class _Words:
    """A tokenizer that remembers words: the ids of a text are those of its words in a row.

    The tokenizer never joins a space to what stands before it, so a text can be
    cut before each single space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text here
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text and the end id, as little-endian 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        end, out = END_ID.to_bytes(4, "little"), []
        for text in texts:
            if LONG_RUN.search(text):
                out.append(self._encode([text])[0] + end)
                continue
            head, *rest = text.split(" ")
            words = [head, *map(" ".__add__, rest)]
            new = list(set(words).difference(self.known))
            self.known.update(zip(new, self._encode(new)))
            out.append(b"".join(map(self.known.__getitem__, words)) + end)
        return out


@lru_cache(2)
def _words(path: str) -> _Words:
    return _Words(path)


def token_ids(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``planes``: the ids of each text and the end id, first the lowest byte of all, then the next.

    In this order the bytes that are mostly 0 stand together, and Spark's codecs shrink them to nothing.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(tokenizer_file)
        for batch in batches:
            ids = words.ids(batch.column(1).to_pylist())
            planes = [np.frombuffer(i, "uint8").reshape(-1, 4).T.tobytes() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(planes, pa.binary())], ["key", "planes"])

    return docs.select(F.col(key).cast("long").alias("key"), whole_text(text)).mapInArrow(encode, "key long, planes binary")


def _joined(planes: pa.BinaryScalar) -> np.ndarray:
    """The ids that ``token_ids`` took apart."""
    return np.ascontiguousarray(np.frombuffer(planes.as_buffer(), "uint8").reshape(4, -1).T).view("<u4")[:, 0]


def count_ids(encoded: DataFrame) -> DataFrame:
    """How often each id occurs in the result of ``token_ids`` (``id``, ``n``); tasks count before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _words.cache_clear()  # this process may have encoded texts before; its words would stay in memory to the end
        total = np.zeros(0, "int64")
        for batch in batches:
            for planes in batch.column(0):
                part = np.bincount(_joined(planes), minlength=len(total))
                part[: len(total)] += total
                total = part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return encoded.select("planes").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of the best prefix code of at most ``longest`` bits, by package-merge; 0 for ids without a count."""
    lengths = np.zeros(len(counts), "uint8")
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids don't fit in codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype("float64")
    weights, levels = single, []
    for _ in range(longest - 1):
        pairs = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([single, pairs])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        levels.append(order < len(single))
    take = 2 * len(used) - 2
    for alone in reversed(levels):
        rare = int(alone[:take].sum())
        lengths[used[:rare]] += 1
        take = 2 * (take - rare)
    lengths[used[:take]] += 1
    return lengths


class Code:
    """The canonical code that a list of code lengths defines."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, "int64")
        ids = np.flatnonzero(self.lengths)
        ids = ids[np.lexsort((ids, self.lengths[ids]))]
        width = 1 << (LONGEST - self.lengths[ids])  # entries of the decoding table that begin with the code
        begins = np.cumsum(width) - width
        self.codes = np.zeros(len(self.lengths), "uint64")
        self.codes[ids] = begins >> (LONGEST - self.lengths[ids])
        self.ids = np.zeros(1 << LONGEST, "uint32")
        self.steps = np.ones(1 << LONGEST, "int64")
        self.ids[: width.sum()] = np.repeat(ids, width)
        self.steps[: width.sum()] = np.repeat(self.lengths[ids], width)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids as bits, and the bit offset of every ``EVERY``-th."""
        length, code = self.lengths[ids], self.codes[ids]
        start = np.cumsum(length) - length
        word = start >> 6
        room = 64 - (start & 63) - length  # bits left in the 64-bit word behind the code; below 0 it runs over
        over = room < 0
        bits = np.where(over, code >> np.maximum(-room, 0).astype("uint64"), code << np.maximum(room, 0).astype("uint64"))
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(word[-1]) + 2, "uint64")
        out[word[heads]] = np.bitwise_or.reduceat(bits, heads)
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype("uint64")
        return out.astype(">u8").tobytes(), start[::EVERY]

    def unpack(self, payload: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block; the last stretch may run on behind the end and is cut."""
        raw = np.frombuffer(payload + bytes(EVERY * LONGEST // 8 + 8), "uint8").astype("uint32")
        windows = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = checkpoints.copy()
        ids = np.empty((len(at), EVERY), "uint32")
        for step in range(EVERY):
            seen = windows[at >> 3] >> (32 - LONGEST - (at & 7)).astype("uint32") & ((1 << LONGEST) - 1)
            ids[:, step] = self.ids[seen]
            at += self.steps[seen]
        return ids.reshape(-1)[:n]


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add the end id, and write all ids to ``folder`` in ascending order of the key.

    A null or empty text has the end id alone. Rows that repeat a key stay, in an
    order that their ids decide. An empty table gives files without blocks.
    """
    spark = prepare(docs.sparkSession)
    encoded = stored(token_ids(docs, tokenizer_file, key, text), "token-ids")  # texts are tokenized once
    counted = count_ids(encoded).toPandas()  # as long as the vocabulary at most
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, "int64")
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame(
        [(i, int(n)) for i, n in enumerate(lengths)], "id int, length int"
    ).coalesce(1).write.parquet(f"{folder}/codes")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard = Code(lengths), TaskContext.get().partitionId()
        keys, parts, start, size = [], [], 0, 0

        def block() -> pa.RecordBatch:
            payload, checkpoints = code.pack(np.concatenate(parts))
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([start]), pa.array([size]), pa.array([keys], pa.list_(pa.int64())),
                    list_array([np.array([len(p) for p in parts])], pa.int32()), list_array([checkpoints], pa.int64()),
                    pa.array([payload], pa.binary()),
                ],
                ["shard", "start", "n_tokens", "doc_ids", "lengths", "checkpoints", "payload"],
            )

        for batch in batches:
            for number, planes in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(number)
                parts.append(_joined(planes))
                size += len(parts[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    keys, parts, start, size = [], [], start + size, 0
        if keys:
            yield block()

    ordered = encoded.repartitionByRange("key").sortWithinPartitions("key", "planes")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian 32-bit integers."""
    lengths = np.array([r["length"] for r in spark.read.parquet(f"{folder}/codes").orderBy("id").collect()], "uint8")
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.unpack(row["payload"], np.array(row["checkpoints"]), row["n_tokens"])
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                        pa.array(begins + row["start"]), pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary()),
                    ],
                    ["shard", "doc_id", "start", "ids"],
                )

    found = blocks.mapInArrow(documents, "shard int, doc_id long, start long, ids binary")
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()  # one row per file
    offsets, total = [], 0
    for row in sizes:
        offsets.append((row["shard"], total))
        total += row["n"]
    before = spark.createDataFrame(offsets, "shard int, before long")
    return found.join(F.broadcast(before), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def token_file_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents, read the files back, and tell where each document's ids are."""
    path = fresh_path(prepare(spark), "tokens")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file or tokenizer_path(TOKENIZER_FILE))

    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
