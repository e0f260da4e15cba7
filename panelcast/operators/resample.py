"""Monthly reducers: dated observations to one value per series and calendar month.

Reducers follow R's defaults: no ``na.rm``, so one null value in a month makes
its median null, and a null earliest value makes "first" null. ``skip_nulls``
turns that off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_start
from panelcast.operators.common import all_present, keyed_window, null_safe_join, strict
from panelcast.session import written

Reducer = Callable[[Column], Column]

# Different values of a group up to which one sorted window finds its middle,
# and the pieces that the range of a larger group is cut into.
LARGE_GROUP = 100_000
PIECES = 1_000

# Rank error of the approximate median is at most n / accuracy.
MEDIAN_SKETCH_ACCURACY = 10_000


def count_values(df: DataFrame, keys: Sequence[str], value: str, ts: str | None = None) -> DataFrame:
    """Each group's different values with ``times``, how often they occur, and ``first_ts``, when first.

    Reducers read this written table instead of the rows, so the rows are read
    once. A hot group spreads over its values before they meet.
    """
    first = [F.min(ts).alias("first_ts")] if ts else []
    return written(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("times"), *first), "counted-values")


def _middle(rows: DataFrame, keys: Sequence[str], value: str, n: Column, below: Column) -> DataFrame:
    """Mean of the values at the two middle ranks of ``n`` values, of which ``below`` come before these rows."""
    running = keyed_window(keys, value).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("__n", n).withColumn("__seen", below + F.sum("times").over(running))
    before = F.col("__seen") - F.col("times")
    at = [F.max(F.when((before < rank) & (rank <= F.col("__seen")), F.col(value))) for rank in _middle_ranks(F.col("__n"))]
    return placed.groupBy(*keys).agg(((at[0] + at[1]) / 2.0).alias("median"))


def _middle_ranks(n: Column) -> tuple[Column, Column]:
    return F.floor((n + 1) / 2), F.floor(n / 2) + 1


def _large_medians(counts: DataFrame, groups: DataFrame, keys: Sequence[str], value: str, limit: int) -> DataFrame:
    """Medians of groups with very many different values.

    A group's range is cut into pieces. Their cumulative counts tell which piece
    holds the middle; only that piece's values are looked at further, and cut
    again while they are many.
    """
    keys, v = list(keys), F.col(value)
    wide = groups.select(*keys, F.col("n_values").alias("n"), F.lit(0).cast("long").alias("below"), "low", "high")
    found = []
    while True:
        rows = null_safe_join(counts, wide, keys).where((v >= F.col("low")) & (v <= F.col("high")))
        # Pieces are equally wide, or grow with the values where these span several orders of magnitude.
        steep = (F.col("low") > 0) & (F.col("high") / PIECES > F.col("low"))
        at, low, high = (F.when(steep, F.ln(c)).otherwise(c / 2) for c in (v, F.col("low"), F.col("high")))
        piece = F.when(high > low, F.floor((at - low) / (high - low) * PIECES)).otherwise(F.lit(0))
        pieces = rows.groupBy(*keys, "n", "below", piece.alias("piece")).agg(
            F.sum("times").alias("times"), F.count(F.lit(1)).alias("different"), F.min(v).alias("low"), F.max(v).alias("high")
        )
        running = keyed_window(keys, "piece").rowsBetween(Window.unboundedPreceding, 0)
        placed = pieces.withColumn("seen", F.col("below") + F.sum("times").over(running))
        placed = placed.withColumn("below", F.col("seen") - F.col("times"))
        lower, upper = _middle_ranks(F.col("n"))
        has_lower = (F.col("below") < lower) & (lower <= F.col("seen"))
        has_upper = (F.col("below") < upper) & (upper <= F.col("seen"))
        held = written(placed.withColumn("both", has_lower & has_upper).where(has_lower | has_upper).select(
            *keys, "n", "below", "different", "low", "high", "both", has_lower.alias("lower")), "middle-pieces")
        # The middle ranks may fall on the end of one piece and the start of the next.
        apart = held.where(~F.col("both")).groupBy(*keys).agg(
            (F.max(F.when(F.col("lower"), F.col("high"))) / 2 + F.max(F.when(~F.col("lower"), F.col("low"))) / 2).alias("median")
        )
        narrow = held.where("both").where(F.col("different") <= limit).select(*keys, "n", "below", "low", "high")
        inside = null_safe_join(counts, narrow, keys).where((v >= F.col("low")) & (v <= F.col("high")))
        found += [apart, _middle(inside, keys, value, F.col("n"), F.col("below"))]
        wide = held.where("both").where(F.col("different") > limit).select(*keys, "n", "below", "low", "high")
        if wide.isEmpty():
            return reduce(DataFrame.unionByName, found)


def median_of_counts(
    counts: DataFrame, keys: Sequence[str], value: str, skip_nulls: bool = False, limit: int = LARGE_GROUP
) -> DataFrame:
    """Exact median per group of a table made by :func:`count_values`.

    Returns ``keys, median, n_rows, n_values``. Unless ``skip_nulls``, a group
    with a null value gets a null median. The middle is found by cumulative
    counts over the sorted values; no group is gathered in an array, and groups
    with more than ``limit`` different values are narrowed down first.
    """
    keys, v = list(keys), F.col(value)
    groups = counts.groupBy(*keys).agg(
        F.sum("times").alias("n_rows"),
        F.coalesce(F.sum(F.when(v.isNotNull(), F.col("times"))), F.lit(0)).alias("n_values"),
        F.count(v).alias("different"), F.min(v).alias("low"), F.max(v).alias("high"),
    )
    groups = written(groups, "value-groups")
    valued = counts.where(v.isNotNull())
    large = groups.where(F.col("different") > limit)
    if large.isEmpty():
        medians = _middle(valued, keys, value, F.sum("times").over(Window.partitionBy(*keys)), F.lit(0))
    else:
        small = null_safe_join(valued, groups.where(F.col("different") <= limit).select(*keys, "n_values"), keys)
        medians = _middle(small, keys, value, F.col("n_values"), F.lit(0)).unionByName(
            _large_medians(valued, large, keys, value, limit)
        )
    kept = F.lit(True) if skip_nulls else F.col("n_values") == F.col("n_rows")
    joined = null_safe_join(groups.select(*keys, "n_rows", "n_values"), medians, keys, "left")
    return joined.select(*keys, F.when(kept, F.col("median")).alias("median"), "n_rows", "n_values")


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, skip_nulls: bool = False, limit: int = LARGE_GROUP
) -> DataFrame:
    """Exact median per group (mean of the two middle values for even counts); see :func:`median_of_counts`."""
    return median_of_counts(count_values(df, keys, value), keys, value, skip_nulls, limit)


def reduce_values(rows: DataFrame, keys: Sequence[str], skip_nulls: bool = False) -> DataFrame:
    """Each group's value by its own ``reducer``, 'first' (earliest ``obs_ts``) or 'median', with its row count.

    ``rows`` has ``keys``, ``reducer`` (the same within a group), ``obs_ts`` and
    ``value``. Returns ``keys, value, n_obs``.
    """
    counts = count_values(rows, [*keys, "reducer"], "value", "obs_ts")
    firsts = counts.where(F.col("reducer") == "first").groupBy(*keys).agg(
        first_value("value", "first_ts", skip_nulls).alias("value"), F.sum("times").alias("n_obs")
    )
    medians = median_of_counts(counts.where(F.col("reducer") == "median"), keys, "value", skip_nulls)
    return firsts.unionByName(medians.select(*keys, F.col("median").alias("value"), F.col("n_rows").alias("n_obs")))


def with_period(df: DataFrame, ts: str = "obs_ts") -> DataFrame:
    """Attach the calendar month of each observation."""
    return df.withColumn("period", month_start(ts))


MONTH_KEYS = ["area_id", "series_code", "period"]


def resample_median(current: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Exact median per (area, series, month) with the month's row count."""
    med = exact_median(with_period(current), MONTH_KEYS, "value", skip_nulls=skip_nulls)
    return med.select(*MONTH_KEYS, F.col("median").alias("value"), F.col("n_rows").alias("n_obs"))


def first_value(value: Column | str, ts: Column | str, skip_nulls: bool = False) -> Column:
    """Value at the earliest timestamp of a group, independent of storage order.

    ``min_by`` keeps a null value, which is what "first" means without na.rm.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(ts) if isinstance(ts, str) else ts
    if skip_nulls:
        return F.min_by(v, F.when(v.isNotNull(), t))
    return F.min_by(v, t)


def resample_first(current: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Earliest observation per (area, series, month)."""
    return (
        with_period(current)
        .groupBy(*MONTH_KEYS)
        .agg(F.min("obs_ts").alias("first_ts"), first_value("value", "obs_ts", skip_nulls).alias("value"))
        .select(*MONTH_KEYS, "first_ts", "value")
    )


def resample_custom(
    current: DataFrame,
    reducers: dict[str, Reducer],
    skip_nulls: bool = False,
) -> DataFrame:
    """Monthly reduction with caller-supplied aggregate builders.

    Each reducer maps the value Column to an aggregate Column (``F.avg``,
    ``F.max``, a grouped-aggregate ``pandas_udf``...). Unless ``skip_nulls``,
    each result is null for a month holding a null value.
    """
    aggs = [
        (red(F.col("value")) if skip_nulls else strict(red, "value")).alias(name) for name, red in reducers.items()
    ]
    return (
        with_period(current)
        .groupBy(*MONTH_KEYS)
        .agg(*aggs, F.count(F.lit(1)).alias("n_obs"))
        .select(*MONTH_KEYS, *reducers.keys(), "n_obs")
    )


def approx_monthly_median(current: DataFrame, accuracy: int = MEDIAN_SKETCH_ACCURACY) -> DataFrame:
    """Approximate median of non-null values per month, in one bounded-memory pass.

    ``percentile_approx`` is a mergeable sketch: map-side partial aggregation
    keeps each task's memory bounded however large a month is. The rank error
    is at most n / accuracy, and months smaller than the sketch buffer are
    exact.
    """
    return (
        with_period(current)
        .where(F.col("value").isNotNull())
        .groupBy(*MONTH_KEYS)
        .agg(
            F.percentile_approx("value", 0.5, accuracy).alias("value"),
            F.count("value").alias("n_values"),
        )
        .select(*MONTH_KEYS, "value", "n_values")
    )


def null_propagating(agg: Reducer) -> Reducer:
    """Wrap an aggregate builder so a null input makes the result null."""
    return lambda c: F.when(all_present(c), agg(c))


def monthly_by_reducer(current: DataFrame, meta: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Each series' months reduced with its catalog reducer ('first' or 'median').

    Output ``area_id, series_code, period, value, n_obs``.
    """
    from panelcast.operators.panel import series_catalog_rows

    cat = series_catalog_rows(meta).select("series_code", "reducer")
    return reduce_values(with_period(current).join(cat, "series_code"), MONTH_KEYS, skip_nulls)
