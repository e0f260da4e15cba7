"""Scoring: baseline and model errors, rolling errors, selection and report text.

Error measures keep R's null rules: a plain MAE is null as soon as one error
is null; rolling errors need a full window of non-null errors; the mean of
rolling errors skips incomplete windows.

Caveat carried over on purpose: the headline comparison divides a mean rolling
MAE (the selection metric) by a plain MAE (the baseline), and models that use
the lagged target see actual test-period values while a univariate model
forecasts the whole test span from one origin.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.common import keyed_window, strict
from panelcast.operators.panel import KEYS

MODEL_KEYS = ["area_id", "model_id"]


def naive_mae(split: DataFrame, target: str, lagged: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Baseline error on test rows, predicting the target with its own lag."""
    err = F.abs(F.col(target) - F.col(lagged))
    return (
        split.where(F.col("split") == "test")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("int").alias("n_test"), strict(F.avg, err).alias("naive_mae"))
    )


def stand_in_predictions(split: DataFrame, target: str, lagged: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Two reference predictors for test rows, with the actual beside each.

    ``lag_target`` predicts the lagged target; ``train_mean`` the mean of the
    key's non-null training targets. Both are computed in one pass over the
    key's window.
    """
    train_mean = F.avg(F.when(F.col("split") == "train", F.col(target))).over(Window.partitionBy(*keys))
    test = split.withColumn("__train_mean", train_mean).where(F.col("split") == "test")
    preds = F.explode(
        F.array(
            F.struct(F.lit("lag_target").alias("model_id"), F.col(lagged).alias("prediction")),
            F.struct(F.lit("train_mean").alias("model_id"), F.col("__train_mean").alias("prediction")),
        )
    ).alias("__p")
    return test.select(*keys, "period", F.col(target).alias("actual"), preds).select(
        *keys, "__p.model_id", "period", "__p.prediction", "actual"
    )


def model_mae(preds: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Plain MAE per model; null when any error is null."""
    err = F.abs(F.col("actual") - F.col("prediction"))
    return preds.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n"), strict(F.avg, err).alias("mae"))


def rolling_apply2(
    df: DataFrame,
    x: str,
    y: str,
    fn: Callable[[Column, Column], Column],
    h: int,
    step: int = 1,
    complete: bool = True,
    keys: Sequence[str] = MODEL_KEYS,
    order: str = "period",
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Apply a two-column aggregate over each row's trailing h-row frame.

    ``fn(x, y)`` builds an aggregate Column (for example a mean of squared
    differences) and ``finish`` maps the windowed result (a square root). With
    ``complete`` a value needs h rows with non-null x and y; ``step`` keeps
    every step-th window counted from the first complete one. Returns the
    windowed Column to attach to ``df``.
    """
    w = keyed_window(keys, order)
    frame = w.rowsBetween(-(h - 1), 0)
    value = fn(F.col(x), F.col(y)).over(frame)
    if finish is not None:
        value = finish(value)
    cond = F.lit(True)
    if complete:
        cond = (F.count(F.lit(1)).over(frame) == h) & (F.count(F.col(x)).over(frame) == h) & (
            F.count(F.col(y)).over(frame) == h
        )
    if step > 1:
        cond = cond & (((F.row_number().over(w) - h) % step) == 0)
    return F.when(cond, value)


def rolling_mae(preds: DataFrame, h: int, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Trailing h-row MAE per model, null until the window is full of errors."""
    with_err = preds.withColumn("abs_error", F.abs(F.col("actual") - F.col("prediction")))
    roll = rolling_apply2(with_err, "abs_error", "abs_error", lambda a, _b: F.avg(a), h, keys=keys)
    return with_err.select(*keys, "period", "abs_error", roll.alias("rolling_mae"))


def rolling_rmse(preds: DataFrame, h: int, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Trailing h-row root mean squared error over complete windows."""
    roll = rolling_apply2(
        preds, "actual", "prediction", lambda a, b: F.avg((a - b) * (a - b)), h, keys=keys, finish=F.sqrt
    )
    return preds.select(*keys, "period", roll.alias("rolling_rmse"))


def mean_rolling_mae(rolling: DataFrame, keys: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Selection metric: mean of the complete rolling errors (not a backtest)."""
    return rolling.groupBy(*keys).agg(
        F.count("rolling_mae").cast("int").alias("n_windows"), F.avg("rolling_mae").alias("score")
    )


def best_model(scores: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Lowest score per key; the lower model_rank wins a tie; null scores never win.

    Every key of ``scores`` gets a row; a key without any score gets status
    ``no_scored_model`` and null model columns.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("score").asc_nulls_last(), F.col("model_rank").asc())
    first = scores.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1)
    scored = F.col("score").isNotNull()
    return first.select(
        *keys,
        F.when(scored, F.col("model_id")).alias("model_id"),
        F.when(scored, F.col("model_rank")).cast("int").alias("model_rank"),
        F.col("score"),
        F.when(scored, F.lit("ok")).otherwise(F.lit("no_scored_model")).alias("status"),
    )


def leaderboard(scores: DataFrame, naive: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Model scores with the naive baseline appended as model 'NAIVE'."""
    models = scores.select(*keys, "model_id", F.lit("mean_rolling_mae").alias("metric"), "score")
    base = naive.select(*keys, F.lit("NAIVE").alias("model_id"), F.lit("mae").alias("metric"), F.col("naive_mae").alias("score"))
    return models.unionByName(base)


def error_reduction(best: DataFrame, naive: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Share of the baseline error removed by the best model, and whether it improved."""
    j = best.select(*keys, F.col("score").alias("model_score")).join(naive.select(*keys, "naive_mae"), list(keys))
    red = F.when(F.col("naive_mae") != 0, F.lit(1.0) - F.col("model_score") / F.col("naive_mae"))
    return j.select(*keys, "model_score", "naive_mae", red.alias("reduction")).withColumn(
        "improved", F.when(F.col("reduction").isNotNull(), F.col("reduction") > 0)
    )


def _trim_zeros(text: Column) -> Column:
    """'12.50' -> '12.5', '13.00' -> '13'."""
    return F.regexp_replace(text, r"\.?0+$", "")


def _fixed(x: Column, digits: int) -> Column:
    """Round half away from zero and print with exactly ``digits`` decimals."""
    return F.format_number(F.round(x, digits), digits)


def kpi_labels(reduction: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Report text per key: percent reduction, dollar errors, comparison sentence."""
    pct = F.round(F.col("reduction") * 100, 1)

    def plain2(c: str) -> Column:
        return _trim_zeros(F.regexp_replace(_fixed(F.col(c), 2), ",", ""))

    return reduction.select(
        *keys,
        F.concat(F.regexp_replace(F.format_number(pct, 1), ",", ""), F.lit("%")).alias("reduction_text"),
        F.concat(F.lit("$"), _fixed(F.col("model_score"), 2)).alias("model_text"),
        F.concat(F.lit("$"), _fixed(F.col("naive_mae"), 2)).alias("naive_text"),
        F.concat(plain2("model_score"), F.lit(" Model Error vs "), plain2("naive_mae"), F.lit(" Baseline")).alias(
            "compare_text"
        ),
    )
