"""Rolling-origin backtests of the closed-form models.

Refitting before every held-out month needs no fit per origin: all three models
depend on their history through a few sums, and running sums give these for every
month of a series in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.forecast.pinned import REG_INDEX, RW, RW_DRIFT, observed_series
from panelcast.functions.calendar import add_months
from panelcast.operators.common import keyed_window
from panelcast.operators.panel import KEYS

Z_80 = 1.2815515655446008  # standard normal quantile of a central 80 % interval


def _by_month(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each fit at every month ``origin`` from its own period until the next one."""
    upto = F.coalesce(add_months(F.lead("period").over(keyed_window(keys)), -1), F.col("period"))
    months = fits.withColumn("upto", upto)
    return months.withColumn("origin", F.explode(F.sequence("period", "upto", F.expr("interval 1 month")))).drop("period", "upto")


def running_walks(panel: DataFrame, target: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Both random walks as fitted to the values up to each month: ``last, drift, walk_s2, drift_s2``.

    The numbers are null where a series has fewer than two differences.
    """
    so_far = keyed_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    enough = F.count("dy").over(so_far) >= 2
    return _by_month(
        observed_series(panel, target, keys).select(
            *keys, "period", F.col("y").alias("last"),
            F.when(enough, F.avg("dy").over(so_far)).alias("drift"),
            F.when(enough, F.avg(F.col("dy") * F.col("dy")).over(so_far)).alias("walk_s2"),
            F.when(enough, F.var_samp("dy").over(so_far)).alias("drift_s2"),
        ), keys)


def running_regression(features: DataFrame, target: str, regressor: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Least squares on one regressor as fitted to the rows up to each month: ``intercept, slope, reg_s2``.

    The numbers are null with fewer than three rows or a constant regressor.
    """
    rows = features.where(F.col(target).isNotNull() & F.col(regressor).isNotNull())
    so_far = keyed_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    y, x = F.col(target), F.col(regressor)
    sums = rows.select(
        *keys, "period", F.count(F.lit(1)).over(so_far).alias("n"), F.avg(y).over(so_far).alias("my"), F.avg(x).over(so_far).alias("mx"),
        *[f(y, x).over(so_far).alias(n) for n, f in (("sxx", F.regr_sxx), ("sxy", F.regr_sxy), ("syy", F.regr_syy))],
    )
    fitted = (F.col("n") >= 3) & (F.col("sxx") > 0)
    slope = F.when(fitted, F.col("sxy") / F.col("sxx"))
    rss = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return _by_month(sums.select(
        *keys, "period", (F.col("my") - slope * F.col("mx")).alias("intercept"), slope.alias("slope"),
        F.when(fitted, rss / (F.col("n") - 2)).alias("reg_s2"),
    ), keys)


def rolling_origin_backtest(
    panel: DataFrame, split: DataFrame, target: str, regressor: str, steps: int = 6, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Error and 80 % interval coverage of each model by how many months ahead it forecasts.

    Every held-out month is forecast from each of the ``steps`` months before it,
    by models that know nothing later. Returns ``keys, model_id, step,
    n_forecasts, mae, coverage``; a model that couldn't be fitted gives no forecast.
    """
    step = F.col("step")
    asked = split.where((F.col("split") == "test") & F.col(target).isNotNull()).select(
        *keys, "period", F.col(target).alias("actual"), F.col(regressor).alias("x"), F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    ).withColumn("origin", add_months("period", -step))
    fitted = asked.join(running_walks(panel, target, keys), [*keys, "origin"], "left").join(
        running_regression(split, target, regressor, keys), [*keys, "origin"], "left"
    )
    forecasts = {
        RW: (F.col("last"), step * F.col("walk_s2")),
        RW_DRIFT: (F.col("last") + step * F.col("drift"), step * F.col("drift_s2")),
        REG_INDEX: (F.col("intercept") + F.col("slope") * F.col("x"), F.col("reg_s2")),
    }
    each = F.explode(F.array(*[
        F.struct(F.lit(m).alias("model_id"), p.alias("prediction"), F.sqrt(v).alias("error")) for m, (p, v) in forecasts.items()
    ])).alias("f")
    off = F.abs(F.col("actual") - F.col("f.prediction"))
    made = fitted.select(*keys, "step", "actual", each).where(F.col("f.error").isNotNull())
    inside = F.col("actual").between(F.col("f.prediction") - Z_80 * F.col("f.error"), F.col("f.prediction") + Z_80 * F.col("f.error"))
    return made.groupBy(*keys, "f.model_id", "step").agg(
        F.count(F.lit(1)).alias("n_forecasts"), F.avg(off).alias("mae"), F.avg(inside.cast("int")).alias("coverage")
    )
