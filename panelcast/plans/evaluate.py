"""Evaluation jobs: split, naive baseline, stand-in predictions, scores and KPIs.

Stand-in predictors (the lagged target and the training mean) exercise the
scoring chain without a model fit; the same operators score the ARIMA
candidates in :mod:`panelcast.plans.forecast`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import evaluate as E
from panelcast.operators import features as FE
from panelcast.plans.collect import SMALL_PANEL_CTE
from panelcast.plans.explore import horizon_features_cte
from panelcast.plans.prepare import Prepared, prepare

STAND_IN_RANKS = {"lag_target": 1, "train_mean": 2}


def time_split(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Chronological 80/20 split of each area's forecasting features."""
    return prepare(spark, root, h, n).split().select("area_id", "period", "row_index", "split")


def _naive(prep: Prepared) -> DataFrame:
    return E.naive_mae(prep.split(), prep.target, FE.lag_name(prep.target))


def naive_mae(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Baseline error per area: the target predicted by its own horizon lag."""
    return _naive(prepare(spark, root, h, n))


def naive_holdout_error(spark: SparkSession, root: str, n: int = 12, h: int = 3) -> DataFrame:
    """The whole minimum job from raw tables: lags, feature counts, split and naive error."""
    prep = prepare(spark, root, h, n)
    split = prep.split()
    cols = prep.columns
    lag = prep.model.settings.groupBy("area_id").pivot("variable", cols).agg(F.first("lag"))
    err = F.abs(F.col(prep.target) - F.col(FE.lag_name(prep.target)))
    is_test = F.col("split") == "test"
    counts = split.groupBy("area_id").agg(
        F.count(F.lit(1)).cast("int").alias("feature_rows"),
        F.count_if(~is_test).cast("int").alias("train_rows"),
        F.count_if(is_test).cast("int").alias("test_rows"),
        F.min(F.when(is_test, F.col("period"))).alias("first_test_period"),
        F.when(
            F.count(F.when(is_test, err)) == F.count_if(is_test), F.avg(F.when(is_test, err))
        ).alias("naive_mae"),
    )
    return counts.join(lag, "area_id", "left").select(
        "area_id",
        *[F.col(c).cast("int").alias(FE.lag_name(c)) for c in cols],
        "feature_rows",
        "train_rows",
        "test_rows",
        "first_test_period",
        "naive_mae",
    )


def _predictions(prep: Prepared) -> DataFrame:
    return E.stand_in_predictions(prep.split(), prep.target, FE.lag_name(prep.target))


def join_actuals(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Stand-in predictions for test rows with the observed target beside each."""
    return _predictions(prepare(spark, root, h, n))


def model_mae(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Plain MAE per area and stand-in model."""
    return E.model_mae(join_actuals(spark, root, n, h))


def rolling_mae(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Trailing h-row MAE per area and stand-in model."""
    return E.rolling_mae(join_actuals(spark, root, n, h), h)


def mean_rolling_mae(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Mean of complete rolling errors per area and stand-in model."""
    return E.mean_rolling_mae(rolling_mae(spark, root, n, h, ))


def rolling_apply2(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Trailing h-row RMSE over complete windows, through the two-column slot."""
    return E.rolling_rmse(join_actuals(spark, root, n, h), h)


def _ranked_scores(spark: SparkSession, root: str, n: int, h: int) -> DataFrame:
    ranks = F.create_map(*[x for k, v in STAND_IN_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return mean_rolling_mae(spark, root, n, h).withColumn("model_rank", ranks[F.col("model_id")])


def best_model(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Winning stand-in model per area; ties go to the earlier-declared model."""
    return E.best_model(_ranked_scores(spark, root, n, h))


def leaderboard(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Stand-in scores with the naive baseline row per area."""
    prep = prepare(spark, root, h, n)
    scores = E.mean_rolling_mae(E.rolling_mae(_predictions(prep), h))
    return E.leaderboard(scores, _naive(prep))


def error_reduction(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Share of the baseline error removed by the best stand-in model."""
    prep = prepare(spark, root, h, n)
    return E.error_reduction(best_model(spark, root, n, h), _naive(prep))


def kpi_labels(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Report text per area."""
    return E.kpi_labels(error_reduction(spark, root, n, h))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the evaluation queries, on the horizon-feature CTEs.


def split_cte(h: int, n: int) -> str:
    return f"""{SMALL_PANEL_CTE},
{horizon_features_cte(h, n)},
split AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY area_id ORDER BY period) AS INTEGER) AS row_index,
         count(*) OVER (PARTITION BY area_id) AS n_rows
  FROM features
),
labelled AS (
  SELECT *, CASE WHEN row_index <= floor(CAST(0.8 AS DOUBLE) * n_rows) THEN 'train' ELSE 'test' END AS split
  FROM split
),
preds AS (
  SELECT area_id, 'lag_target' AS model_id, period, lag_price_spot AS prediction, price_spot AS actual
  FROM labelled WHERE split = 'test'
  UNION ALL
  SELECT l.area_id, 'train_mean', l.period, m.train_mean, l.price_spot
  FROM labelled l JOIN (SELECT area_id, avg(price_spot) FILTER (WHERE split = 'train') AS train_mean
                        FROM labelled GROUP BY area_id) m USING (area_id)
  WHERE l.split = 'test'
),
rolling AS (
  SELECT area_id, model_id, period, abs(actual - prediction) AS abs_error,
         CASE WHEN count(*) OVER w = {h} AND count(abs(actual - prediction)) OVER w = {h}
              THEN avg(abs(actual - prediction)) OVER w END AS rolling_mae
  FROM preds WINDOW w AS (PARTITION BY area_id, model_id ORDER BY period ROWS BETWEEN {h - 1} PRECEDING AND CURRENT ROW)
),
scores AS (
  SELECT area_id, model_id, CAST(count(rolling_mae) AS INTEGER) AS n_windows, avg(rolling_mae) AS score,
         CASE model_id WHEN 'lag_target' THEN 1 ELSE 2 END AS model_rank
  FROM rolling GROUP BY area_id, model_id
),
naive AS (
  SELECT area_id, CAST(count(*) AS INTEGER) AS n_test,
         CASE WHEN count(abs(price_spot - lag_price_spot)) = count(*) THEN avg(abs(price_spot - lag_price_spot)) END
           AS naive_mae
  FROM labelled WHERE split = 'test' GROUP BY area_id
),
best AS (
  SELECT area_id, CASE WHEN score IS NOT NULL THEN model_id END AS model_id,
         CAST(CASE WHEN score IS NOT NULL THEN model_rank END AS INTEGER) AS model_rank, score,
         CASE WHEN score IS NOT NULL THEN 'ok' ELSE 'no_scored_model' END AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY score ASC NULLS LAST, model_rank) AS rn FROM scores)
  WHERE rn = 1
),
reduction AS (
  SELECT b.area_id, b.score AS model_score, n.naive_mae,
         CASE WHEN n.naive_mae <> 0 THEN 1 - b.score / n.naive_mae END AS reduction
  FROM best b JOIN naive n USING (area_id)
)"""


TIME_SPLIT_SQL = f"WITH {split_cte(6, 12)}\nSELECT area_id, period, row_index, split FROM labelled"
NAIVE_MAE_SQL = f"WITH {split_cte(6, 12)}\nSELECT * FROM naive"
JOIN_ACTUALS_SQL = f"WITH {split_cte(6, 12)}\nSELECT area_id, model_id, period, prediction, actual FROM preds"
MODEL_MAE_SQL = f"""WITH {split_cte(6, 12)}
SELECT area_id, model_id, CAST(count(*) AS INTEGER) AS n,
       CASE WHEN count(abs(actual - prediction)) = count(*) THEN avg(abs(actual - prediction)) END AS mae
FROM preds GROUP BY area_id, model_id"""
ROLLING_MAE_SQL = f"WITH {split_cte(6, 12)}\nSELECT * FROM rolling"
MEAN_ROLLING_MAE_SQL = f"WITH {split_cte(6, 12)}\nSELECT area_id, model_id, n_windows, score FROM scores"
ROLLING_APPLY2_SQL = f"""WITH {split_cte(6, 12)}
SELECT area_id, model_id, period,
       CASE WHEN count(*) OVER w = 6 AND count(actual) OVER w = 6 AND count(prediction) OVER w = 6
            THEN sqrt(avg((actual - prediction) * (actual - prediction)) OVER w) END AS rolling_rmse
FROM preds WINDOW w AS (PARTITION BY area_id, model_id ORDER BY period ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)"""
BEST_MODEL_SQL = f"WITH {split_cte(6, 12)}\nSELECT * FROM best"
LEADERBOARD_SQL = f"""WITH {split_cte(6, 12)}
SELECT area_id, model_id, 'mean_rolling_mae' AS metric, score FROM scores
UNION ALL SELECT area_id, 'NAIVE', 'mae', naive_mae FROM naive"""
ERROR_REDUCTION_SQL = f"""WITH {split_cte(6, 12)}
SELECT *, CASE WHEN reduction IS NOT NULL THEN reduction > 0 END AS improved FROM reduction"""
NAIVE_HOLDOUT_ERROR_SQL = f"""WITH {split_cte(3, 12)},
lags AS (SELECT area_id, {", ".join(f"max(lag) FILTER (WHERE variable = '{c}') AS lag_{c}"
                                   for c in ("price_spot", "stock_refineries", "index_energy"))}
         FROM lag_settings GROUP BY area_id)
SELECT l.area_id, l.lag_price_spot, l.lag_stock_refineries, l.lag_index_energy,
       CAST(count(*) AS INTEGER) AS feature_rows,
       CAST(count(*) FILTER (WHERE s.split = 'train') AS INTEGER) AS train_rows,
       CAST(count(*) FILTER (WHERE s.split = 'test') AS INTEGER) AS test_rows,
       min(s.period) FILTER (WHERE s.split = 'test') AS first_test_period,
       any_value(n.naive_mae) AS naive_mae
FROM labelled s JOIN lags l USING (area_id) LEFT JOIN naive n USING (area_id)
GROUP BY l.area_id, l.lag_price_spot, l.lag_stock_refineries, l.lag_index_energy"""

KPI_LABELS_SQL = f"""WITH {split_cte(6, 12)}
SELECT area_id,
       printf('%.1f', round(reduction * 100, 1)) || '%' AS reduction_text,
       '$' || format('{{:,.2f}}', round(model_score, 2)) AS model_text,
       '$' || format('{{:,.2f}}', round(naive_mae, 2)) AS naive_text,
       regexp_replace(printf('%.2f', round(model_score, 2)), '\\.?0+$', '') || ' Model Error vs '
         || regexp_replace(printf('%.2f', round(naive_mae, 2)), '\\.?0+$', '') || ' Baseline' AS compare_text
FROM reduction"""
