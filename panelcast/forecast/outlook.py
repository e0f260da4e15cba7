"""Forecasts of every collected series, whatever its key and frequency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.forecast.pinned import RW, RW_DRIFT, random_walks
from panelcast.functions.calendar import add_months
from panelcast.operators.backtest import Z_80
from panelcast.operators.common import keyed_window, null_safe_join

LEAST = 4  # values that a series needs for a choice between models


def series_outlook(
    values: DataFrame, yearly: DataFrame, keys: Sequence[str] = ("area_id", "value_name"), steps: int = 6, prop: float = 0.8
) -> DataFrame:
    """``steps`` forecasts of each series by the random walk that did better on its last values.

    ``values`` has ``keys``, ``period`` and ``value``; null keys are keys like any
    other, and null values are left out. ``yearly`` lists the ``value_name`` of
    series whose steps are years instead of months. A series with fewer than four
    values gets status ``too_short`` and no forecast.
    """
    keys = list(keys)
    known = values.where(F.col("value").isNotNull()).select(*keys, "period", "value")
    whole, order = Window.partitionBy(*keys), keyed_window(keys)
    placed = known.withColumn("at", F.row_number().over(order)).withColumn("n", F.count(F.lit(1)).over(whole))
    placed = placed.withColumn("cut", F.floor(F.lit(prop) * F.col("n")))
    first, last = (F.max(F.when(F.col("at") == at, F.col("value"))).over(whole) for at in (F.lit(1), F.col("cut")))
    ahead, drift = F.col("at") - F.col("cut"), F.try_divide(last - first, F.col("cut") - 1)
    tested = placed.withColumn("walk", F.abs(F.col("value") - last)).withColumn("drifting", F.abs(F.col("value") - last - ahead * drift))
    held_out = F.col("at") > F.col("cut")
    scores = tested.groupBy(*keys).agg(
        F.max("n").alias("n"), F.max("period").alias("last"),
        *[F.avg(F.when(held_out, F.col(c))).alias(c) for c in ("walk", "drifting")],
    )
    enough, better = F.col("n") >= LEAST, F.col("drifting") < F.col("walk")
    chosen = scores.select(
        *keys, "last", F.when(enough, F.lit("ok")).otherwise(F.lit("too_short")).alias("outcome"),
        F.when(enough, F.when(better, F.lit(RW_DRIFT)).otherwise(F.lit(RW))).alias("model_id"),
        F.when(enough, F.least("walk", "drifting")).alias("test_mae"),
    )
    fits = random_walks(known, "value", keys).select(*keys, "model_id", "beta", "sigma2", "last_value")
    best = null_safe_join(chosen, fits, [*keys, "model_id"], "left").join(yearly.select("value_name", F.lit(12).alias("months")), "value_name", "left")
    step = F.col("step")
    stepped = best.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
    stepped = stepped.withColumn("prediction", F.col("last_value") + step * F.coalesce(F.get("beta", F.lit(0)), F.lit(0.0)))
    reach = Z_80 * F.sqrt(step * F.col("sigma2"))
    return stepped.select(
        *keys, "step", add_months("last", step * F.coalesce("months", F.lit(1))).alias("period"), F.col("outcome").alias("status"), "model_id",
        "test_mae", "prediction", (F.col("prediction") - reach).alias("lower"), (F.col("prediction") + reach).alias("upper"),
    )
