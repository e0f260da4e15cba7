"""Forecasting jobs: pinned models, candidate evaluation, selection, refit, forecast.

The flagship ``auto_forecast`` composes the whole flow for every area at once:

  small panel -> per-area lag settings -> horizon features -> 80/20 split
  -> fit every candidate on the training rows -> forecast the test span
  -> mean rolling MAE -> best model (ties to the earlier candidate)
  -> refit the winner's formula on all rows -> forecast the future rows
  -> 80% and 95% intervals, or a status row for an area without a forecast.

Model tables are checkpointed into the shared folder once fitted, so scoring,
selection and reporting reuse them instead of refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.forecast import jobs as J
from panelcast.forecast import pinned as PN
from panelcast.operators import evaluate as E
from panelcast.operators import features as FE
from panelcast.operators.intervals import forecast_intervals as _intervals
from panelcast.operators.intervals import timeline, z_value
from panelcast.plans.collect import SMALL_PANEL_CTE
from panelcast.plans.evaluate import split_cte
from panelcast.plans.explore import FUTURE_FEATURES_SQL, tail_counts_cte
from panelcast.plans.prepare import Prepared, prepare, small_panel_roles
from panelcast.session import cut_lineage
from panelcast.sources.tables import Tables

# Model specifications are a short, fixed catalog.
UNIVARIATE_ID = "univariate"


def specs_of(t: Tables, spec_set: str) -> DataFrame:
    """The candidate specs of one set."""
    return t.model_specs.where(F.col("spec_set") == spec_set)


def feature_columns(prep: Prepared) -> list[str]:
    """Columns a spec may name as regressors."""
    return [FE.TREND, *[FE.lag_name(c) for c in prep.columns]]


def model_grid_of(features: DataFrame, specs: DataFrame, spec_set: str) -> DataFrame:
    """One row per (area with features, candidate spec): an equi-join on spec_set."""
    areas = features.select("area_id").distinct().withColumn("spec_set", F.lit(spec_set))
    return areas.join(specs, "spec_set").select(
        "area_id", "model_id", "model_rank", "label", "regressors", "arima_order", "has_constant"
    )


def fit_partitions(spark: SparkSession) -> int:
    """Partitions of the CPU-bound fit stage.

    Series with regressors or a season take longer to fit, so there are a few
    partitions per core and the scheduler balances them as cores free up.
    """
    return max(spark.sparkContext.defaultParallelism * 3, 2)


def _forecast_rows(rows: DataFrame, grid: DataFrame, cols: list[str]) -> DataFrame:
    return rows.join(grid.select("area_id", "model_id", "regressors"), "area_id").select(
        "area_id", "model_id", "period", J.regressor_values(F.col("regressors"), cols).alias("x")
    )


@dataclass
class Evaluation:
    """Everything the candidate evaluation produces, per area and model."""

    prep: Prepared
    split: DataFrame
    grid: DataFrame
    models: DataFrame
    predictions: DataFrame
    scores: DataFrame
    naive: DataFrame


def evaluate(
    spark: SparkSession,
    root: str,
    h: int = 6,
    n: int = 12,
    spec_set: str = "dashboard",
    with_univariate: bool = False,
) -> Evaluation:
    """Fit every candidate on each area's training rows and score the test span."""
    t = Tables(spark, root)
    prep = prepare(spark, root, h, n)
    # The panel feeds the settings, the split and the future rows across
    # several actions: materialize it once.
    prep.panel = cut_lineage(prep.panel)
    prep.model = FE.HorizonFeatures(prep.target, prep.predictors, h, n).fit(prep.panel)
    split = cut_lineage(prep.split())
    specs = specs_of(t, spec_set)
    grid = model_grid_of(split, specs, spec_set)
    if with_univariate:
        uni = grid.where(F.col("model_rank") == 1).select(
            "area_id",
            F.lit(UNIVARIATE_ID).alias("model_id"),
            F.lit(0).alias("model_rank"),
            F.concat(F.lit(prep.target), F.lit(" ~ ARIMA")).alias("label"),
            F.array().cast("array<string>").alias("regressors"),
            F.lit(None).cast(specs.schema["arima_order"].dataType).alias("arima_order"),
            F.lit(None).cast("boolean").alias("has_constant"),
        )
        grid = grid.unionByName(uni)
    cols = feature_columns(prep)
    train = split.where(F.col("split") == "train")
    models = cut_lineage(J.fit_models(J.model_rows(train, grid, prep.target, cols), fit_partitions(spark)))
    test = split.where(F.col("split") == "test")
    fc = J.forecast_models(models, _forecast_rows(test, grid, cols))
    preds = fc.join(test.select("area_id", "period", F.col(prep.target).alias("actual")), ["area_id", "period"], "left")
    preds = cut_lineage(preds.select("area_id", "model_id", "period", "step", "prediction", "std_error", "actual"))
    rolled = E.mean_rolling_mae(E.rolling_mae(preds.select("area_id", "model_id", "period", "prediction", "actual"), h))
    plain = E.model_mae(preds)
    scores = (
        grid.select("area_id", "model_id", "model_rank", "label")
        .join(models.select("area_id", "model_id", "status", "arima_order"), ["area_id", "model_id"], "left")
        .join(plain, ["area_id", "model_id"], "left")
        .join(rolled, ["area_id", "model_id"], "left")
    )
    naive = E.naive_mae(split, prep.target, FE.lag_name(prep.target))
    return Evaluation(prep, split, grid, models, preds, scores, naive)


MODEL_TABLE_OUT = [
    "area_id", "model_id", "status", "arima_order", "has_constant", "regressors", "beta", "ar", "ma",
    "sigma2", "log_lik", "aicc", "n_obs", "n_gaps", "last_period",
]


def _train_models(spark: SparkSession, root: str, spec_set: str, h: int, n: int, keep) -> DataFrame:
    t = Tables(spark, root)
    prep = prepare(spark, root, h, n)
    split = prep.split()
    grid = keep(model_grid_of(split, specs_of(t, spec_set), spec_set))
    train = split.where(F.col("split") == "train")
    rows = J.model_rows(train, grid, prep.target, feature_columns(prep))
    return J.fit_models(rows, fit_partitions(spark)).select(*MODEL_TABLE_OUT)


def arima_fit(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> DataFrame:
    """Univariate seasonal ARIMA per area, order searched, on the training rows."""
    return _train_models(spark, root, "dashboard", h, n, lambda g: g.where(F.size("regressors") == 0))


def arimax_fit(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> DataFrame:
    """Regression with ARIMA errors per area and candidate with regressors."""
    return _train_models(spark, root, "dashboard", h, n, lambda g: g.where(F.size("regressors") > 0))


def candidates_fit(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard") -> DataFrame:
    """All candidates of a spec set fitted on the same training rows of every area."""
    return _train_models(spark, root, spec_set, h, n, lambda g: g)


def model_grid(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard") -> DataFrame:
    """Candidate list expanded to every area with forecasting features."""
    t = Tables(spark, root)
    feats = prepare(spark, root, h, n).features()
    return model_grid_of(feats, specs_of(t, spec_set), spec_set).select(
        "area_id", "model_id", "model_rank", "label", "regressors"
    )


def evaluate_candidates(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "script") -> DataFrame:
    """Leaderboard per area: univariate and regression candidates scored on the test span."""
    ev = evaluate(spark, root, h, n, spec_set, with_univariate=True)
    return _ranked(ev)


def _ranked(ev: Evaluation) -> DataFrame:
    w = Window.partitionBy("area_id").orderBy(F.col("score").asc_nulls_last(), F.col("model_rank"))
    return (
        ev.scores.join(ev.naive.select("area_id", "naive_mae"), "area_id", "left")
        .withColumn("rank", F.when(F.col("score").isNotNull(), F.row_number().over(w)).cast("int"))
        .select(
            "area_id", "model_id", "model_rank", "label", "status", "arima_order", F.col("n").alias("n_test"),
            "mae", "n_windows", F.col("score").alias("mean_rolling_mae"), "naive_mae", "rank",
        )
    )


def _winners(ev: Evaluation) -> DataFrame:
    return E.best_model(ev.scores.select("area_id", "model_id", "model_rank", "score"))


def refit(ev: Evaluation, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Refit each area's winning formula on all feature rows, searching the order again."""
    winners = _winners(ev)
    grid = ev.grid.join(winners.where(F.col("status") == "ok").select("area_id", "model_id"), ["area_id", "model_id"])
    grid = grid.withColumn("arima_order", F.lit(None).cast(grid.schema["arima_order"].dataType))
    rows = J.model_rows(ev.split, grid, ev.prep.target, feature_columns(ev.prep))
    return cut_lineage(J.fit_models(rows, fit_partitions(spark))), grid


def refit_best(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard") -> DataFrame:
    """The winning candidate of every area refitted on all prepared rows."""
    ev = evaluate(spark, root, h, n, spec_set)
    models, _ = refit(ev, spark)
    return models.select(*MODEL_TABLE_OUT)


def auto_forecast(
    spark: SparkSession,
    root: str,
    h: int = 6,
    n: int = 12,
    spec_set: str = "dashboard",
    levels: tuple[float, ...] = (80.0, 95.0),
) -> DataFrame:
    """Flagship: the best candidate's forecast for each area's next h months, with intervals.

    Every area of the panel gets rows: h forecast rows with status 'ok', or
    rows whose status says why there is no forecast ('no_scored_model',
    'missing_regressor', 'fit_failed').
    """
    ev = evaluate(spark, root, h, n, spec_set)
    models, grid = refit(ev, spark)
    future = FE.future_features(ev.prep.panel, ev.prep.model, h)
    cols = feature_columns(ev.prep)
    fc = J.forecast_models(models, _forecast_rows(future, grid, cols))
    bands = _intervals(fc, levels)
    wide = bands.groupBy("area_id", "model_id", "period", "step", "prediction", "std_error").pivot(
        "level", [float(L) for L in levels]
    ).agg(F.first("lower").alias("lower"), F.first("upper").alias("upper"))
    renamed = wide
    for L in levels:
        tag = str(int(L)) if float(L).is_integer() else str(L).replace(".", "_")
        renamed = renamed.withColumnRenamed(f"{float(L)}_lower", f"lower_{tag}").withColumnRenamed(
            f"{float(L)}_upper", f"upper_{tag}"
        )
    # Areas without feature rows have no scores, but still get a row that says so.
    winners = ev.prep.panel.select("area_id").distinct().join(_winners(ev), "area_id", "left").select(
        "area_id", F.col("model_id").alias("best_model"), F.coalesce("status", F.lit("no_scored_model")).alias("win_status")
    )
    fut = future.select("area_id", "step", "period", F.col("status").alias("regressor_status"))
    fitted = models.select("area_id", F.col("status").alias("fit_status"))
    out = (
        winners.join(fut, "area_id", "left")
        .join(fitted, "area_id", "left")
        .join(renamed.drop("model_id", "step"), ["area_id", "period"], "left")
        .join(ev.grid.select("area_id", F.col("model_id").alias("best_model"), "label"), ["area_id", "best_model"], "left")
    )
    status = (
        F.when(F.col("win_status") != "ok", F.col("win_status"))
        .when(F.col("fit_status") != "ok", F.col("fit_status"))
        .when(F.col("regressor_status") != "ok", F.col("regressor_status"))
        .when(F.col("prediction").isNull(), F.lit("missing_regressor"))
        .otherwise(F.lit("ok"))
    )
    bound_cols = [c for c in renamed.columns if c.startswith("lower_") or c.startswith("upper_")]
    return out.select(
        "area_id",
        F.col("best_model").alias("model_id"),
        "label",
        F.col("step").cast("int").alias("step"),
        "period",
        "prediction",
        "std_error",
        *bound_cols,
        status.alias("status"),
    )


def _outcomes(ev: Evaluation, models: DataFrame, future: DataFrame) -> DataFrame:
    """For every area: the selected model, the months that lack a regressor, and where its forecast failed, if it did."""
    missing = future.groupBy("area_id").agg(F.count_if(F.col("status") == "missing_regressor").cast("int").alias("missing_steps"))
    winners, fitted = _winners(ev).select("area_id", "model_id"), models.select("area_id", F.col("status").alias("fit"))
    status = (
        F.when(F.col("model_id").isNull(), "no_scored_model").when(F.coalesce("fit", F.lit("")) != "ok", "refit_failed")
        .when(F.col("missing_steps") > 0, "missing_regressor").otherwise("ok")
    )
    return missing.join(winners, "area_id", "left").join(fitted, "area_id", "left").select("area_id", status.alias("status"), "model_id", "missing_steps")


def auto_forecast_statuses(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard") -> DataFrame:
    """Whether each area's automatic forecast succeeded, and if not, where it failed."""
    ev = evaluate(spark, root, h, n, spec_set)
    outcomes = _outcomes(ev, refit(ev, spark)[0], FE.future_features(ev.prep.panel, ev.prep.model, h))
    none = F.col("status").isin("no_scored_model", "refit_failed")
    return outcomes.withColumn("forecast_steps", F.when(none, 0).otherwise(h - F.col("missing_steps")).cast("int"))


def candidate_timeline(
    spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard", level: float = 80.0
) -> DataFrame:
    """Price history, every candidate's held-out predictions and the selected model's forecast, with bounds."""
    ev = evaluate(spark, root, h, n, spec_set)
    models, grid = refit(ev, spark)
    future = FE.future_features(ev.prep.panel, ev.prep.model, h).where(F.col("status") == "ok")
    ahead = J.forecast_models(models, _forecast_rows(future, grid, feature_columns(ev.prep)))
    none = F.lit(None).cast("double")
    history = ev.prep.panel.select(
        "area_id", F.lit("history").alias("span"), F.lit("Actual").alias("model_id"), "period", F.lit(False).alias("selected"),
        F.col(ev.prep.target).cast("double").alias("actual"), none.alias("prediction"), none.alias("lower"), none.alias("upper"),
    )
    reach = z_value(level) * F.col("std_error")
    bands = [F.col("prediction"), (F.col("prediction") - reach).alias("lower"), (F.col("prediction") + reach).alias("upper")]
    chosen = _winners(ev).select("area_id", F.col("model_id").alias("best"))
    tested = ev.predictions.join(chosen, "area_id", "left").select(
        "area_id", F.lit("test").alias("span"), "model_id", "period", F.col("model_id").eqNullSafe(F.col("best")).alias("selected"), "actual", *bands
    )
    coming = ahead.select("area_id", F.lit("future").alias("span"), "model_id", "period", F.lit(True).alias("selected"), none.alias("actual"), *bands)
    return history.unionByName(tested).unionByName(coming)


def model_report(spark: SparkSession, root: str, h: int = 6, n: int = 12, spec_set: str = "dashboard") -> DataFrame:
    """One row per area and candidate: scores, baseline, lags, formula, fitted and refitted order."""
    ev = evaluate(spark, root, h, n, spec_set)
    models, _ = refit(ev, spark)
    lags = ev.prep.model.settings.groupBy("area_id").pivot("variable", ev.prep.columns).agg(F.first("lag"))
    lags = lags.select("area_id", *[F.col(c).cast("int").alias(FE.lag_name(c)) for c in ev.prep.columns])
    winners = _winners(ev).select("area_id", F.col("model_id").alias("best_model"))
    refits = models.select("area_id", "model_id", F.col("arima_order").alias("refit_order"), F.col("status").alias("refit_status"))
    return (
        ev.scores.join(ev.naive.select("area_id", "naive_mae"), "area_id", "left")
        .join(lags, "area_id", "left")
        .join(winners, "area_id", "left")
        .join(refits, ["area_id", "model_id"], "left")
        .select(
            "area_id", "model_id", "model_rank", "label", "status", F.col("arima_order").alias("fitted_order"),
            "mae", F.col("score").alias("mean_rolling_mae"), "n_windows", "naive_mae",
            (F.col("model_id") == F.col("best_model")).alias("is_best"),
            "refit_order", "refit_status", *[FE.lag_name(c) for c in ev.prep.columns],
        )
    )


# ------------------------------------------------------------------ pinned models


def _pinned_parts(spark: SparkSession, root: str, h: int, n: int, regressor: str):
    prep = prepare(spark, root, h, n)
    walks = PN.random_walks(prep.panel, prep.target)
    train = prep.split().where(F.col("split") == "train")
    reg = PN.simple_regression(train, prep.target, regressor)
    return prep, walks, reg


def pinned_fit(spark: SparkSession, root: str, h: int = 6, n: int = 12, regressor: str = "lag_index_energy") -> DataFrame:
    """Closed-form pinned models per area: random walk, with drift, and regression on the index lag."""
    prep, walks, reg = _pinned_parts(spark, root, h, n, regressor)
    found = walks.select(*PN.MODEL_TABLE_COLUMNS).unionByName(reg.select(*PN.MODEL_TABLE_COLUMNS))
    models = F.explode(F.array(*[F.lit(m) for m in (PN.RW, PN.RW_DRIFT, PN.REG_INDEX)])).alias("model_id")
    every = prep.panel.select("area_id").distinct().select("area_id", models)
    filled = {"status": F.coalesce("status", F.lit("too_short")), "n_obs": F.coalesce("n_obs", F.lit(0).cast("long"))}
    return every.join(found, ["area_id", "model_id"], "left").withColumns(filled).select(*PN.MODEL_TABLE_COLUMNS)


def forecast_steps(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> DataFrame:
    """h monthly forecasts with standard errors from the pinned random walks."""
    prep = prepare(spark, root, h, n)
    return PN.walk_forecasts(PN.random_walks(prep.panel, prep.target), h)


def forecast_new_data(
    spark: SparkSession, root: str, h: int = 6, n: int = 12, regressor: str = "lag_index_energy"
) -> DataFrame:
    """Pinned regression forecasts for each area's test rows and future rows."""
    prep, _, reg = _pinned_parts(spark, root, h, n, regressor)
    test = prep.split().where(F.col("split") == "test").select("area_id", "period", regressor, F.lit(False).alias("is_future"))
    fut = FE.future_features(prep.panel, prep.model, h).select(
        "area_id", "period", regressor, F.lit(True).alias("is_future")
    )
    out = PN.regression_predictions(reg, test.unionByName(fut), regressor)
    return out.select("area_id", "model_id", "period", "is_future", "prediction", "std_error")


def holdout_bands(spark: SparkSession, root: str, h: int = 6, n: int = 12, level: float = 80.0) -> DataFrame:
    """Test-period regression predictions with bounds and the actual target."""
    prep = prepare(spark, root, h, n)
    fc = forecast_new_data(spark, root, h, n).where(~F.col("is_future"))
    bands = _intervals(fc, (level,))
    actual = prep.split().where(F.col("split") == "test").select("area_id", "period", F.col(prep.target).alias("actual"))
    return bands.join(actual, ["area_id", "period"], "left").select(
        "area_id", "period", "prediction", "lower", "upper", "actual"
    )


def forecast_intervals(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> DataFrame:
    """80% and 95% intervals beside each pinned random-walk forecast."""
    fc = forecast_steps(spark, root, h, n)
    return _intervals(fc, (80.0, 95.0)).select(
        "area_id", "model_id", "step", "period", "level", "prediction", "lower", "upper"
    )


def forecast_timeline(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> DataFrame:
    """History labelled Actual plus the 80% forecast bands in one table."""
    prep = prepare(spark, root, h, n)
    bands = forecast_intervals(spark, root, h, n).where(F.col("level") == 80.0)
    return timeline(prep.panel, prep.target, bands)


def _target_series(spark: SparkSession, root: str) -> DataFrame:
    panel, target, _ = small_panel_roles(Tables(spark, root))
    return panel.select("area_id", "period", F.col(target).alias("y"))


def _with_spec(fitted: DataFrame, spark: SparkSession, root: str, model_id: str, **values: Column) -> DataFrame:
    spec = Tables(spark, root).model_specs.where(F.col("model_id") == model_id).select("model_id", "arima_order")
    named = [F.when(F.col("values").isNotNull(), v).alias(n) for n, v in values.items()]
    return fitted.withColumn("model_id", F.lit(model_id)).join(spec, "model_id").select(
        "area_id", "model_id", "status", "arima_order", *named, "sigma2", "log_lik", "aicc", "n_obs"
    )


def arima_ar1_fit(spark: SparkSession, root: str) -> DataFrame:
    """Pinned AR(1) with constant per area by exact maximum likelihood."""
    mean, phi = F.slice("values", 1, 1), F.slice("values", 2, 1)
    return _with_spec(J.fit_ar1(_target_series(spark, root)), spark, root, "pin_ar1", beta=mean, ar=phi)


def arima_airline_fit(spark: SparkSession, root: str) -> DataFrame:
    """Pinned (0,1,1)(0,1,1)_12 per area by exact maximum likelihood."""
    return _with_spec(J.fit_airline(_target_series(spark, root)), spark, root, "pin_airline", ma=F.col("values"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the closed-form pinned models and their forecasts.

# Standard normal quantiles of the central 80% and 95% intervals.
Z_VALUES_SQL = "(VALUES (80.0, 1.2815515655446008), (95.0, 1.9599639845400536)) AS zt(level, z)"


def walks_cte() -> str:
    return f"""{SMALL_PANEL_CTE},
obs AS (
  SELECT area_id, period, price_spot AS y,
         price_spot - lag(price_spot) OVER (PARTITION BY area_id ORDER BY period) AS d
  FROM small_panel WHERE price_spot IS NOT NULL
),
walk_stats AS (
  SELECT area_id, count(*) AS n_obs, count(d) AS m, sum(d * d) AS ss, avg(d) AS drift, var_samp(d) AS var_d,
         arg_max(y, period) AS last_value, max(period) AS last_period
  FROM obs GROUP BY area_id
),
walks AS (
  SELECT area_id, 'pin_rw' AS model_id, CASE WHEN m >= 2 THEN 'ok' ELSE 'too_short' END AS status,
         CASE WHEN m >= 2 THEN CAST([] AS DOUBLE[]) END AS beta, CASE WHEN m >= 2 THEN ss / m END AS sigma2,
         CAST(n_obs AS BIGINT) AS n_obs, last_value, last_period, 0.0 AS drift
  FROM walk_stats
  UNION ALL
  SELECT area_id, 'pin_rw_drift', CASE WHEN m >= 2 THEN 'ok' ELSE 'too_short' END,
         CASE WHEN m >= 2 THEN [drift] END, CASE WHEN m >= 2 THEN var_d END, CAST(n_obs AS BIGINT),
         last_value, last_period, drift
  FROM walk_stats
),
walk_steps AS (
  SELECT w.area_id, w.model_id, CAST(k AS INTEGER) AS step, CAST(w.last_period + to_months(CAST(k AS INTEGER)) AS DATE) AS period,
         w.last_value + k * w.drift AS prediction, sqrt(k * w.sigma2) AS std_error
  FROM walks w, range(1, 7) t(k) WHERE w.status = 'ok'
)"""


def horizon_features_future_cte() -> str:
    """Future feature rows (as in future_features) as a CTE named future_rows."""
    body = FUTURE_FEATURES_SQL.split(SMALL_PANEL_CTE + ",", 1)[1]
    head, select = body.rsplit("\nSELECT area_id, CAST(row_number()", 1)
    tail_counts_free = head.replace(tail_counts_cte(12) + ",", "", 1)
    return tail_counts_free.strip().rstrip(",") + ",\nfuture_rows AS (SELECT area_id, period, lag_index_energy FROM fut)"


def regression_cte() -> str:
    return f"""{split_cte(6, 12).replace(SMALL_PANEL_CTE + ",", "", 1)},
reg_rows AS (SELECT * FROM labelled WHERE split = 'train' AND price_spot IS NOT NULL AND lag_index_energy IS NOT NULL),
reg AS (
  SELECT area_id, 'pin_reg_index' AS model_id,
         CASE WHEN count(*) < 3 THEN 'too_short' WHEN regr_sxx(price_spot, lag_index_energy) <= 0 THEN 'singular'
              ELSE 'ok' END AS status,
         regr_intercept(price_spot, lag_index_energy) AS b0, regr_slope(price_spot, lag_index_energy) AS b1,
         greatest(regr_syy(price_spot, lag_index_energy)
                  - regr_sxy(price_spot, lag_index_energy) ^ 2 / regr_sxx(price_spot, lag_index_energy), 0)
           / (count(*) - 2) AS s2,
         CAST(count(*) AS BIGINT) AS n_obs
  FROM reg_rows GROUP BY area_id
)"""


PINNED_FIT_SQL = f"""WITH {walks_cte()},
{regression_cte()}
SELECT area_id, model_id, status, beta, sigma2, n_obs FROM walks
UNION ALL
SELECT area_id, model_id, status, CASE WHEN status = 'ok' THEN [b0, b1] END,
       CASE WHEN status = 'ok' THEN s2 END, n_obs FROM reg"""

FORECAST_STEPS_SQL = f"WITH {walks_cte()}\nSELECT * FROM walk_steps"

FORECAST_INTERVALS_SQL = f"""WITH {walks_cte()}
SELECT area_id, model_id, step, period, zt.level, prediction,
       prediction - zt.z * std_error AS lower, prediction + zt.z * std_error AS upper
FROM walk_steps, {Z_VALUES_SQL}"""

FORECAST_TIMELINE_SQL = f"""WITH {walks_cte()}
SELECT area_id, 'Actual' AS model_id, period, price_spot AS value, CAST(NULL AS DOUBLE) AS lower,
       CAST(NULL AS DOUBLE) AS upper FROM small_panel
UNION ALL
SELECT area_id, model_id, period, prediction, prediction - 1.2815515655446008 * std_error,
       prediction + 1.2815515655446008 * std_error FROM walk_steps"""

MODEL_GRID_SQL = f"""WITH {split_cte(6, 12)}
SELECT a.area_id, s.model_id, s.model_rank, s.label, s.regressors
FROM (SELECT DISTINCT area_id FROM features) a, model_specs s WHERE s.spec_set = 'dashboard'"""

FORECAST_NEW_DATA_SQL = f"""WITH {SMALL_PANEL_CTE},
{regression_cte()},
{horizon_features_future_cte()}
SELECT r.area_id, r.model_id, n.period, n.is_future, r.b0 + r.b1 * n.lag_index_energy AS prediction,
       sqrt(r.s2) AS std_error
FROM reg r JOIN (
  SELECT area_id, period, lag_index_energy, false AS is_future FROM labelled WHERE split = 'test'
  UNION ALL SELECT area_id, period, lag_index_energy, true FROM future_rows
) n USING (area_id)
WHERE r.status = 'ok'"""

HOLDOUT_BANDS_SQL = f"""WITH {SMALL_PANEL_CTE},
{regression_cte()}
SELECT l.area_id, l.period, r.b0 + r.b1 * l.lag_index_energy AS prediction,
       r.b0 + r.b1 * l.lag_index_energy - 1.2815515655446008 * sqrt(r.s2) AS lower,
       r.b0 + r.b1 * l.lag_index_energy + 1.2815515655446008 * sqrt(r.s2) AS upper,
       l.price_spot AS actual
FROM reg r JOIN labelled l USING (area_id) WHERE r.status = 'ok' AND l.split = 'test'"""
