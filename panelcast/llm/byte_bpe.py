"""Byte-level byte-pair encoding and decoding by a table of ranks.

A text is split by a pattern and every piece is merged for itself. For a word, the
ranks of its pairs are a short list that is searched anew after each merge. For a long
piece, a segment tree over the byte positions holds the rank of the pair that starts at
each position; its root leads to the leftmost pair of lowest rank, and a merge updates
only the pairs next to it. A piece of n bytes thus takes O(n log n) steps, also
when it is a very long run of letters.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pieces up to so many bytes are merged faster without a tree.
SHORT = 100
# Encoded words that a Python worker remembers, at about 300 bytes each.
REMEMBERED = 1 << 20

# A space between two spaces, or at the end behind one, belongs to a longer run.
LONG_RUN = re.compile(r"\s (?:\s|$)")


def encode_words(text: str, first, later) -> bytes:
    """Encode a text word by word: ``first`` takes a piece as it is, ``later`` one that a space precedes.

    The split pattern never joins a space to what stands before it, so a text
    can be cut before each single space. A text with longer runs of white space
    is encoded as one piece.
    """
    if LONG_RUN.search(text):
        return first.__wrapped__(text)
    head, *words = text.split(" ")
    return first(head) + b"".join(map(later, words))


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class BytePairs:
    """Encoder and decoder for one table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks = ranks
        self.tokens = {number: token for token, number in ranks.items()}
        self.none = max(ranks.values()) + 1  # the rank of a pair that can't merge
        self.pattern = regex.compile(pattern)
        self._piece = lru_cache(REMEMBERED // 4)(self._encode_piece)
        self._first = lru_cache(REMEMBERED // 8)(self._encode_part)
        self._later = lru_cache(REMEMBERED)(lambda word: self._encode_part(" " + word))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the leftmost pair of lowest rank is merged until none is left."""
        ranks, n = self.ranks, len(piece)
        if piece in ranks:
            return [ranks[piece]]
        return self._merge_short(piece) if n <= SHORT else self._merge_long(piece)

    def _merge_short(self, piece: bytes) -> list[int]:
        ranks, none = self.ranks, self.none
        cuts = list(range(len(piece) + 1))  # where tokens start and end
        pairs = [ranks.get(piece[i : i + 2], none) for i in cuts[:-2]]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            del cuts[at + 1], pairs[at]
            if at < len(pairs):
                pairs[at] = ranks.get(piece[cuts[at] : cuts[at + 2]], none)
            if at:
                pairs[at - 1] = ranks.get(piece[cuts[at - 1] : cuts[at + 1]], none)
        return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, piece: bytes) -> list[int]:
        ranks, none, n = self.ranks, self.none, len(piece)
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        level = [ranks.get(piece[i : i + 2], none) for i in range(n - 1)] + [none] * (width - n + 1)
        tree = level
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            tree = level + tree
        tree = [none, *tree]  # the root is at 1, the children of a node at twice its place
        after = list(range(1, n + 1))  # where the token that starts here ends
        before = list(range(-1, n - 1))  # where the token before it starts

        def put(at: int, rank: int) -> None:
            node = width + at
            tree[node] = rank
            while node > 1:
                other = tree[node ^ 1]
                if other < rank:
                    rank = other
                node >>= 1
                if tree[node] == rank:
                    break
                tree[node] = rank

        while (least := tree[1]) < none:
            node = 1
            while node < width:
                node *= 2
                if tree[node] != least:
                    node += 1
            at = node - width
            gone = after[at]
            after[at] = end = after[gone]
            if gone < n - 1:
                put(gone, none)
            if end < n:
                before[end] = at
                put(at, ranks.get(piece[at : after[end]], none))
            else:
                put(at, none)
            if at:
                left = before[at]
                put(left, ranks.get(piece[left:end], none))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return ids

    def _encode_part(self, part: str) -> bytes:
        return b"".join(map(self._piece, self.pattern.findall(part)))

    def _encode_piece(self, piece: str) -> bytes:
        return packed(self.merge(piece.encode()))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return np.frombuffer(encode_words(text, self._first, self._later), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def load(path: str) -> BytePairs:
    """The encoder of a rank file (a base64 token and its rank per line), kept by each worker."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow array of lists, one per part."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype("int32")
    values = np.concatenate(parts) if parts else np.empty(0, "int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))


def encode(text: Column | str, ranks_file: str) -> Column:
    """Ids of a text column; a null text has none. Every executor must be able to open the rank file."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        pairs = load(ranks_file)
        return list_array([pairs.encode(t or "").view("int32") for t in texts.to_pylist()], pa.int32())

    return ids(text)


def decode(ids: Column | str, ranks_file: str) -> Column:
    """The bytes that a column of ids stands for; null ids stand for none."""

    @F.arrow_udf("binary")
    def raw(lists: pa.Array) -> pa.Array:
        pairs = load(ranks_file)
        values = (row.values.to_numpy() if row.is_valid else np.empty(0, "int32") for row in lists)
        return pa.array([pairs.decode(v) for v in values], pa.binary())

    return raw(ids)


def tokenized(docs: DataFrame, ranks_file: str, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``doc_id``, the ids of its whole text, the bytes that they decode to, and columns to keep, row by row.

    Null and empty texts have no ids. Repeated rows and null keys stay as they are.
    """
    ids = docs.select("doc_id", *(keep or []), encode(F.col(text).cast("string"), ranks_file).alias("ids"))
    return ids.withColumn("decoded", decode("ids", ranks_file))


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_report(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    rows = tokenized(read_table(spark, folder, "documents"), ranks_file or tokenizer_path(RANKS_FILE))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
