"""Find, for each anchor vector, the rows of other labels that score almost as high as its own label's best.

Rows are dealt to blocks and anchors to parts, and every part meets every block in a
task of its own. There, anchors that point in similar directions form a cluster. The
angle between a row and the cluster's centre, less the widest angle between a member
and the centre, bounds how high the row can score with any member. The block's rows are
sorted by that bound once for the whole cluster; its members walk the list together,
and each stops where the bound proves that nothing further can enter its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import stored

ROWS, ANCHORS = 16_384, 2_048  # in a block and in a part, about
CENTRES = 64  # directions, drawn from the anchors, that clusters gather around
STEP = 1_024  # rows of a list that are scored at a time
VECTOR = "array<double>"
FOUND = "anchor_id long, place int, ceiling double, vec_id long, score double"


def _usable(rows: DataFrame, vector: str, label: str) -> DataFrame:
    """One row per ``vec_id`` that has a label and only finite components."""
    x = F.col(vector).cast(VECTOR)
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    known = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(label).alias("label"), x.alias("vector"))
    return known.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("vec_id").agg(
        F.min(F.struct("label", "vector")).alias("row")
    ).select("vec_id", F.col("row.label").cast("string").alias("label"), "row.vector")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    values = column.combine_chunks()
    lengths = values.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def _angle(vectors: np.ndarray, norms: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ centre / np.where(norms > 0, norms, 1), -1, 1))


class _Best:
    """The highest scores of each wish so far, ties to the smaller id."""

    def __init__(self, wishes: int, count: int):
        self.count = count
        self.floor = np.full(wishes, -np.inf)  # a lower score can't enter any more
        self.wish, self.id, self.score = np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0)

    def add(self, wish: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        wish, ids, scores = np.r_[self.wish, wish], np.r_[self.id, ids], np.r_[self.score, scores]
        order = np.lexsort((ids, -scores, wish))
        wish, ids, scores = wish[order], ids[order], scores[order]
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish)
        last = rank == self.count - 1
        self.floor[wish[last]] = scores[last]
        kept = rank < self.count
        self.wish, self.id, self.score = wish[kept], ids[kept], scores[kept]


def _search(same_label: bool, share: float, count: int, centres: np.ndarray):
    """What a part of the anchors finds in a block of rows.

    Each anchor has ``ceilings``; for each of them, the ``count`` best rows that
    score at most as high and at least ``share`` of it.
    """

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            width = max(centres.shape[1], *(max(t["vector"].combine_chunks().value_lengths().to_numpy()) for t in (anchors, rows)))
            middle = np.zeros((len(centres), width))
            middle[:, : centres.shape[1]] = centres
            members, others = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            norms, lengths = np.linalg.norm(members, axis=1), np.linalg.norm(others, axis=1)
            labels, code = np.unique(np.r_[anchors["label"].to_numpy(), rows["label"].to_numpy()].astype(str), return_inverse=True)
            member_label, row_label = code[: len(anchors)], code[len(anchors) :]
            member_id, row_id = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            ceilings = anchors["ceilings"].to_pylist()
            cluster = (members @ middle.T).argmax(1)
            for number in np.unique(cluster):
                own = np.flatnonzero(cluster == number)
                spread = _angle(members[own], norms[own], middle[number]).max()
                # Rounding must not lower a bound.
                bound = lengths * np.cos(np.maximum(0, _angle(others, lengths, middle[number]) - spread - 1e-6)) * (1 + 1e-9)
                order = np.argsort(-bound, kind="stable")
                # A wish is one ceiling of one anchor.
                who = np.repeat(own, [len(ceilings[i]) for i in own])
                place = np.concatenate([np.arange(len(ceilings[i])) for i in own])
                high = np.concatenate([np.array(ceilings[i], float) for i in own])
                low = np.where(np.isfinite(high), share * high, -np.inf)
                best, going = _Best(len(who), count), np.ones(len(who), bool)
                for at in range(0, len(order), STEP):
                    going &= norms[who] * bound[order[at]] >= np.maximum(best.floor, low) - 1e-6
                    walking = np.unique(who[going])
                    if not len(walking):
                        break
                    part = order[at : at + STEP]
                    scores = members[walking] @ others[part].T
                    fits = (member_label[walking][:, None] == row_label[part]) == same_label
                    scores[~(fits & (member_id[walking][:, None] != row_id[part]))] = np.nan
                    for turn in range(int(place.max()) + 1):
                        now = np.flatnonzero(going & (place == turn))
                        seen = scores[np.searchsorted(walking, who[now])]
                        # In integers, as a share of a score need not be one.
                        enters = (seen <= high[now, None]) & (seen >= best.floor[now, None])
                        enters &= np.isinf(high[now, None]) | (100 * seen >= round(100 * share) * high[now, None])
                        wish, row = np.nonzero(enters)
                        best.add(now[wish], row_id[part[row]], seen[wish, row])
                out.append((member_id[who[best.wish]], place[best.wish], high[best.wish], best.id, best.score))
        found = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0)] * 5
        kinds = (pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.float64())
        return pa.table({n.split()[0]: pa.array(c.astype(k.to_pandas_dtype()), k) for n, c, k in zip(FOUND.split(", "), found, kinds)})

    return search


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, share: float, count: int, centres: np.ndarray) -> DataFrame:
    """The best ``count`` rows of all blocks for each anchor and ceiling, with their ``rank`` from 1."""
    parts = anchors.count() // ANCHORS + 1
    blocks = rows.count() // ROWS + 1
    # Anchors are few beside the rows; both sides are copied once for each part or block of the other.
    def each(number: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))

    def dealt(number: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(number).cast("long"))

    # Renamed to themselves, as anchors are rows of the same table.
    asked = anchors.toDF(*anchors.columns).withColumn("part", dealt(parts)).withColumn("block", each(blocks))
    held = rows.withColumn("block", dealt(blocks)).withColumn("part", each(parts))
    search = _search(same_label, share, count, centres)
    found = asked.groupBy("part", "block").cogroup(held.groupBy("part", "block")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, share: float = 0.8, vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels.

    ``rows`` has ``vec_id``, a vector and a label; ``is_anchor`` is the SQL condition that
    makes a row an anchor. Scores are inner products; higher ones come first, ties by
    smaller ``vec_id``. An anchor's positives are its first other rows of the same label.
    A negative scores at most as high as the positive and at least ``share`` of it (a
    whole number of hundredths). Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.

    Rows without an id or a label, without a vector or with a component that is null or
    not finite take no part. Of rows that repeat an id, the one with the least label
    and vector counts. A vector that is shorter than others counts as filled up with zeros.
    """
    rows = stored(_usable(rows, vector, label), "vectors")
    anchors = rows.where(is_anchor)
    # The clusters' centres are only a guide: a bounded draw of anchors will do.
    drawn = [r["vector"] for r in anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CENTRES).collect()]
    centres = np.zeros((max(1, len(drawn)), max(map(len, drawn), default=1)))
    for i, vector_ in enumerate(drawn):
        centres[i, : len(vector_)] = np.array(vector_) / (np.linalg.norm(vector_) or 1)
    first = anchors.withColumn("ceilings", F.array(F.lit(float("inf"))))
    own = stored(_best_rows(first, rows, True, share, positives, centres), "positives")
    scores = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("ceilings")
    )
    other = _best_rows(anchors.join(scores, "vec_id"), rows, False, share, negatives, centres)
    positive = own.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return positive.join(other, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
