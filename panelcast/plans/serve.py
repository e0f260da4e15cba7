"""Request serving jobs: validation, label lookup, pinned answers and their store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import requests as RQ
from panelcast.plans.collect import SMALL_PANEL_CTE
from panelcast.plans.forecast import Z_VALUES_SQL
from panelcast.plans.prepare import small_panel_roles
from panelcast.session import fresh_path
from panelcast.sources import stores as S
from panelcast.sources.tables import Tables

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("level", T.DoubleType()),
        T.StructField("period", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)
ANSWER_KEY = ["request_id", "step", "level"]


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests with defaults and a validation status."""
    t = Tables(spark, root)
    return RQ.validate_requests(t.forecast_requests, t.areas, t.model_specs)


def join_model_labels(spark: SparkSession, root: str) -> DataFrame:
    """Candidate models of each request through its spec set."""
    t = Tables(spark, root)
    return RQ.join_model_labels(t.forecast_requests, t.model_specs)


def drift_state(spark: SparkSession, root: str) -> DataFrame:
    """Per-area monthly drift statistics of the small panel's target."""
    panel, target, _ = small_panel_roles(Tables(spark, root))
    return RQ.drift_state(panel, target)


def serve_requests_pinned(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk-with-drift answers with intervals for every valid request."""
    valid = validate_requests(spark, root).where(F.col("status") == "ok")
    return RQ.drift_forecasts(valid, drift_state(spark, root))


def store_answers(spark: SparkSession, answers: DataFrame, requests: DataFrame, path: str) -> None:
    """Upsert answers by (request, step, level) into a table partitioned by request month."""
    months = requests.select("request_id", F.trunc(F.to_date("requested_at"), "month").alias("request_month"))
    rows = answers.join(RQ.distinct_requests(months), "request_id")
    S.upsert(spark, path, rows.select(*ANSWER_SCHEMA.fieldNames(), "request_month"), ANSWER_KEY, ["request_month"])


def forecast_store(spark: SparkSession, root: str) -> DataFrame:
    """Write pinned answers to a keyed table twice (a rerun) and read the table back."""
    t = Tables(spark, root)
    answers = serve_requests_pinned(spark, root)
    path = fresh_path(spark, "forecast-store")
    store_answers(spark, answers, t.forecast_requests, path)
    store_answers(spark, answers, t.forecast_requests, path)
    return S.read_back(spark, path, ANSWER_SCHEMA)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for request validation, label lookup and the pinned answers.

VALID_REQUESTS_CTE = """
reqs AS (
  SELECT request_id, area_id, requested_at, coalesce(horizon, 6) AS horizon, coalesce(lookback, 12) AS lookback,
         coalesce(levels, [80.0]) AS levels, as_of_month, coalesce(spec_set, 'dashboard') AS spec_set
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM forecast_requests) WHERE rn = 1
),
checked AS (
  SELECT r.*,
    CASE WHEN r.area_id NOT IN (SELECT area_id FROM areas) THEN 'unknown_area'
         WHEN r.horizon NOT BETWEEN 1 AND 12 THEN 'bad_horizon'
         WHEN r.lookback < 1 THEN 'bad_lookback'
         WHEN len(r.levels) = 0 OR len(list_filter(r.levels, lambda x: x IS NULL OR x <= 0 OR x >= 100)) > 0
           THEN 'bad_levels'
         WHEN r.spec_set NOT IN (SELECT spec_set FROM model_specs) THEN 'unknown_spec_set'
         ELSE 'ok' END AS status
  FROM reqs r
)"""

VALIDATE_REQUESTS_SQL = f"WITH {VALID_REQUESTS_CTE}\nSELECT * FROM checked"

JOIN_MODEL_LABELS_SQL = """
SELECT r.request_id, r.spec_set, s.model_id, s.model_rank, s.label
FROM (SELECT DISTINCT request_id, coalesce(spec_set, 'dashboard') AS spec_set FROM forecast_requests) r
LEFT JOIN model_specs s USING (spec_set)
"""

SERVE_REQUESTS_PINNED_SQL = f"""WITH {SMALL_PANEL_CTE},
{VALID_REQUESTS_CTE},
obs AS (SELECT area_id, period, price_spot AS y FROM small_panel WHERE price_spot IS NOT NULL),
cut AS (
  SELECT c.request_id, c.area_id, c.horizon, c.levels, o.period, o.y,
         o.y - lag(o.y) OVER (PARTITION BY c.request_id ORDER BY o.period) AS d
  FROM checked c JOIN obs o ON o.area_id = c.area_id AND (c.as_of_month IS NULL OR o.period <= c.as_of_month)
  WHERE c.status = 'ok'
),
fit AS (
  SELECT request_id, any_value(area_id) AS area_id, any_value(horizon) AS horizon, any_value(levels) AS levels,
         count(d) AS m, avg(d) AS drift, var_samp(d) AS s2, arg_max(y, period) AS last_value, max(period) AS last_used
  FROM cut GROUP BY request_id
),
lv AS (SELECT f.*, unnest(list_distinct(f.levels)) AS level FROM fit f WHERE f.m >= 2)
SELECT lv.request_id, lv.area_id, CAST(k AS INTEGER) AS step, CAST(lv.level AS DOUBLE) AS level,
       CAST(lv.last_used + to_months(CAST(k AS INTEGER)) AS DATE) AS period,
       lv.last_value + k * lv.drift AS prediction, sqrt(k * lv.s2) AS std_error,
       lv.last_value + k * lv.drift - zt.z * sqrt(k * lv.s2) AS lower,
       lv.last_value + k * lv.drift + zt.z * sqrt(k * lv.s2) AS upper
FROM lv JOIN {Z_VALUES_SQL} ON zt.level = lv.level, range(1, 13) t(k)
WHERE k <= lv.horizon
"""
