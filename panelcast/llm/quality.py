"""Score the quality of texts by how well they compress with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts. A text that shrinks
more with the good one resembles good text. The difference of the compressed
sizes, divided by the text's size, is turned into a probability by a logistic
curve that also knows how compressible the text is at all, as repetition shrinks
equally with either dictionary.

Every whole text is scored, in blocks of ``BLOCK`` bytes so that long texts don't
teach the compressor their own words.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, whole_text

SAMPLE = 2000  # different labelled texts of each label that the dictionaries are built from, and as many for the curve
SLICE, SLICES = 2048, 8  # bytes and number of the pieces that one text gives to a dictionary at most
DICTIONARY = 1 << 16
LEVEL = 3
BLOCK = 4096
THRESHOLD = 0.3  # least score of a text that is predicted to be good


def _slices(text: str, seed: int) -> list[bytes]:
    raw, draw = text.encode(), random.Random(seed)
    starts = [draw.randrange(max(1, len(raw) - SLICE + 1)) for _ in range(min(SLICES, len(raw) // SLICE + 1))]
    return [raw[a : a + SLICE] for a in starts]


def _different(texts: DataFrame, count: int) -> DataFrame:
    """The first ``count`` different texts by ``draw``, the hash of the text. Only hashes of the others are shuffled."""
    drawn = texts.select("draw").distinct().orderBy("draw").limit(count)
    return texts.join(F.broadcast(drawn), "draw", "left_semi").dropDuplicates(["draw"]).orderBy("draw").limit(count)


def build_dictionary(texts: DataFrame) -> bytes:
    """A dictionary of ``DICTIONARY`` bytes at most from pieces of up to ``SAMPLE`` texts (column ``whole``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = [p for i, t in enumerate(batch.column(0).to_pylist()) for p in _slices(t, i)]
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.binary())], ["piece"])

    pieces = [bytes(r["piece"]) for r in texts.select("whole").mapInArrow(cut, "piece binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from: its raw bytes serve as the dictionary
        return b"".join(pieces)[-DICTIONARY:]


def compressed_sizes(text: Column, good: bytes, bad: bytes) -> Column:
    """``difference`` and ``ratio`` of a text column's compressed sizes."""

    @F.arrow_udf("difference double, ratio double")
    def sizes(texts: pa.Array) -> pa.Array:
        packers = []
        for raw in (good, bad):
            words = zstandard.ZstdCompressionDict(raw)
            words.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=words, level=LEVEL))
        difference, ratio = [], []
        for value in texts:
            raw = value.as_buffer().to_pybytes()
            blocks = [raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK)] or [b""]
            with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
            difference.append((with_bad - with_good) / max(len(raw), 1))
            ratio.append(np.log((with_good + with_bad) / 2 / max(len(raw), 1)))
        return pa.StructArray.from_arrays([pa.array(difference), pa.array(ratio)], ["difference", "ratio"])

    return sizes(text)


def _terms(difference, ratio) -> list:
    d, r = 10 * difference, ratio
    return [d, r, d * d, r * r, d * r]


def fit_curve(difference: np.ndarray, ratio: np.ndarray, label: np.ndarray, steps: int = 40) -> list[float]:
    """Logistic regression of the label on both sizes by damped Newton steps; the constant comes first."""
    x = np.column_stack([np.ones(len(label)), *_terms(difference, ratio)])
    scale = np.maximum(np.abs(x).max(0), 1e-9)
    x, w, ridge = x / scale, np.zeros(x.shape[1]), 0.01 * np.eye(x.shape[1])
    cost = lambda v: np.logaddexp(0, -(2 * label - 1) * (x @ v)).sum() + v @ ridge @ v / 2
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - label) + ridge @ w)
        size = 1.0
        while cost(w - size * step) > cost(w) and size > 1e-6:
            size /= 2
        w = w - size * step
    return [float(v) for v in w / scale]


def quality_score(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is good.

    ``labelled`` has ``text`` and ``quality`` (0 or 1); rows without a label are
    left out. If one of the labels has no text, every score is the share of good
    ones, or 0.5 without any. Null texts are scored as empty ones. A column
    ``score`` of the input is replaced.
    """
    known = labelled.where("quality in (0, 1)").select(whole_text().alias("whole"), F.col("quality").cast("int").alias("quality"))
    shuffled = known.withColumn("draw", F.xxhash64("whole"))
    half = F.pmod("draw", F.lit(2))
    dictionaries, curve = [], []
    for label in (1, 0):
        own = shuffled.where(F.col("quality") == label)
        dictionaries.append(build_dictionary(_different(own.where(half == 0), SAMPLE)))
        curve.append(_different(own.where(half == 1), SAMPLE))
    sizes = (curve[0].unionAll(curve[1])).select("quality", compressed_sizes(F.col("whole"), *dictionaries).alias("size"))
    seen = sizes.select("quality", "size.*").toPandas()
    if seen["quality"].nunique() < 2:
        return docs.withColumn("score", F.lit(float(seen["quality"].mean()) if len(seen) else 0.5))
    constant, *weights = fit_curve(*(seen[c].to_numpy("float64") for c in ("difference", "ratio", "quality")))
    rows = docs.withColumn("score", compressed_sizes(whole_text(text), *dictionaries))
    terms = _terms(F.col("score.difference"), F.col("score.ratio"))
    total = sum((F.lit(w) * t for w, t in zip(weights, terms)), F.lit(constant))
    return rows.withColumn("score", 1 / (1 + F.exp(-total)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. A fifth of the labels, by a checksum of ``doc_id``, is held out of the training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Labels of different texts are drawn by hashes before texts are joined: 6 * SAMPLE rows at most.
    hashed = docs.select("doc_id", F.xxhash64(whole_text()).alias("draw"))
    known = labels.where(~held_out).join(hashed, "doc_id").groupBy("quality", "draw").agg(F.min("doc_id").alias("doc_id"))
    good, bad = (known.where(F.col("quality") == q).orderBy("draw").limit(3 * SAMPLE).drop("draw") for q in (1, 0))
    scored = quality_score(docs, docs.join(F.broadcast(good.unionAll(bad)), "doc_id"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
