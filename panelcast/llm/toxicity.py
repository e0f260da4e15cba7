"""Grade how toxic texts are by ordinal regression on their words.

A cumulative-link model gives the probability that a text's severity exceeds each
of the ordered thresholds; all thresholds share one weight per word. The expected
severity is the sum of these probabilities.

Labels say only whether a text is toxic. Grades above 0 follow from how many
different words a toxic text has that occur in toxic texts alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_table, whole_text

GRADES = 4  # 0 (harmless) to 3
SAMPLE = 3000  # toxic texts that the model learns from at most, and twice as many others
BUCKETS = 1 << 20  # words are told apart by a hash of this range
LEAST_TEXTS = 5  # texts of the sample that must have a word for it to count
LEAST_SPREADS = 4  # standard errors by which a word's shares in toxic and other texts must differ
STEMS = (4, 5)  # letters that inflected words are also known by
_WORD = re.compile(r"[^\W\d_]+")


def features(text: str) -> np.ndarray:
    """The distinct words of a text and their stems as sorted hash buckets."""
    words = set(_WORD.findall(text.lower()))
    words |= {word[:size] + "-" for size in STEMS for word in words if len(word) > size}
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(w) % BUCKETS for w in words), "int64", len(words)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class OrdinalModel:
    """Weights by bucket, and the thresholds between grades in ascending order."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def exceeds(self, found: np.ndarray) -> np.ndarray:
        """For each threshold, the probability that the severity of a text with these features exceeds it."""
        return _sigmoid(self.weights[found].sum() - self.thresholds)


def grades(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """0 for harmless texts; 1 to ``GRADES - 1`` for toxic ones by their number of telling words."""
    count = lambda chosen: np.bincount(np.concatenate([rows[i] for i in chosen] or [np.empty(0, "int64")]), minlength=BUCKETS)
    bad, good = count(np.flatnonzero(toxic)), count(np.flatnonzero(~toxic))
    telling = (bad >= LEAST_TEXTS) & (bad / max(toxic.sum(), 1) > 20 * good / max((~toxic).sum(), 1))
    number = np.array([telling[r].sum() for r in rows])
    cuts = np.quantile(number[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    return np.where(toxic, 1 + np.searchsorted(cuts, number, "left"), 0)


def telling_features(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Buckets that toxic texts hold clearly more, or less, often than others do."""
    count = lambda side: np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == side]), minlength=BUCKETS)
    with_bad, with_good = count(True), count(False)
    n_bad, n_good = toxic.sum(), (~toxic).sum()
    share = (with_bad + with_good) / len(rows)
    spread = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
    apart = np.abs(with_bad / n_bad - with_good / n_good) > LEAST_SPREADS * spread
    return np.flatnonzero(apart & (with_bad + with_good >= LEAST_TEXTS))


def fit(rows: list[np.ndarray], grade: np.ndarray, steps: int = 300, rate: float = 0.1, ridge: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood over the telling features, with a small square penalty (Adam steps)."""
    kept = telling_features(rows, grade > 0)
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    rows = [place[r][place[r] >= 0] for r in rows]
    of = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    words, every = np.concatenate(rows), np.arange(len(rows))
    values = np.concatenate([np.zeros(len(kept)), np.arange(GRADES - 1, dtype="float64")])  # weights, then thresholds
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, cuts = values[: len(kept)], values[len(kept) :]
        score = np.bincount(of, weights[words], len(rows))
        below = np.column_stack([np.zeros(len(rows)), _sigmoid(cuts - score[:, None]), np.ones(len(rows))])
        low, high = below[every, grade], below[every, grade + 1]
        # Slopes of the log-likelihood by a text's score and by the thresholds around its grade.
        by_score = high + low - 1
        share = np.maximum(high - low, 1e-9)
        by_cut = np.bincount(grade + 1, high * (1 - high) / share, GRADES + 1) - np.bincount(grade, low * (1 - low) / share, GRADES + 1)
        slope = np.concatenate([np.bincount(words, by_score[of], len(kept)), by_cut[1:-1]]) / len(rows)
        slope[: len(kept)] -= ridge * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values = values + rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        values[len(kept) :] = np.maximum.accumulate(values[len(kept) :] + 1e-6 * np.arange(GRADES - 1))
    full = np.zeros(BUCKETS, "float32")
    full[kept] = values[: len(kept)]
    return OrdinalModel(full, values[len(kept) :])


def train(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> OrdinalModel | None:
    """A model from a bounded sample of ``labels`` (key and ``toxic``, 0 or 1) and their texts; None if either label has none.

    Labels are drawn before texts are looked up, so that no text is shuffled.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).astype("int32").tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["toxic", "words"])

    known = labels.where("toxic in (0, 1)").select(F.col(key), F.col("toxic").cast("int").alias("toxic"))
    drawn = [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key).limit(size)
        for label, size in ((1, SAMPLE), (0, 2 * SAMPLE))
    ]
    drawn = F.broadcast(drawn[0].unionAll(drawn[1]))  # 3 * SAMPLE rows at most
    labelled = texts.select(key, whole_text(text).alias("whole")).join(drawn, key).select("toxic", "whole")
    sample = labelled.mapInArrow(found, "toxic int, words binary").collect()
    toxic = np.array([r["toxic"] == 1 for r in sample], bool)
    if toxic.all() or not toxic.any():
        return None
    rows = [np.frombuffer(r["words"], "int32").astype("int64") for r in sample]
    model = fit(rows, grades(rows, toxic))
    # The sample has more toxic texts than the labels at large: put the odds right.
    n = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    model.thresholds += np.log(toxic.sum() / (~toxic).sum() * n[0] / n[1])
    return model


def severity(text: Column, model: OrdinalModel) -> Column:
    """``severity`` (expected grade) and ``toxic`` (probability of any grade above 0) of a text column."""
    # The weights that aren't 0: as many as the sample has words at most.
    used = np.flatnonzero(model.weights)
    values, thresholds = model.weights[used], model.thresholds

    @F.arrow_udf("severity double, toxic double")
    def graded(texts: pa.Array) -> pa.Array:
        weights = np.zeros(BUCKETS, "float32")
        weights[used] = values
        own = OrdinalModel(weights, thresholds)
        exceeds = np.array([own.exceeds(features(t or "")) for t in texts.to_pylist()]).reshape(-1, len(thresholds))
        return pa.StructArray.from_arrays([pa.array(exceeds.sum(1)), pa.array(exceeds[:, 0])], ["severity", "toxic"])

    return graded(text)


def grade_toxicity(docs: DataFrame, labels: DataFrame, examples: DataFrame | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity``: a struct of the expected ``severity`` and the probability ``toxic``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for texts of ``examples``, or
    of ``docs`` itself. Null and empty texts have no words and get the grade of
    such texts. Without labels of both kinds nothing can be learned, and both
    values are 0. An input column ``toxicity`` is replaced.
    """
    model = train(docs if examples is None else examples, labels, text=text)
    if model is None:
        return docs.withColumn("toxicity", F.struct(F.lit(0.0).alias("severity"), F.lit(0.0).alias("toxic")))
    return docs.withColumn("toxicity", severity(whole_text(text), model))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity (0 to 3), probability of being toxic and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    graded = grade_toxicity(docs, read_table(spark, folder, "labels"))
    return graded.select(
        "doc_id", "toxicity.severity", F.col("toxicity.toxic").alias("probability"),
        (F.col("toxicity.toxic") >= 0.5).alias("is_toxic"),
    )
