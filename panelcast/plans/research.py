"""Jobs that examine the series behind the forecasts: what was known when, which lags help, how past forecasts did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.forecast import outlook
from panelcast.operators import backtest, diagnostics, replay
from panelcast.operators import panel as P
from panelcast.operators.features import lag_name
from panelcast.plans.collect import FULL_PANEL_CTE, MONTHLY_VALUES_CTE, SMALL_PANEL_CTE, full_columns, full_panel
from panelcast.plans.evaluate import split_cte
from panelcast.plans.explore import FULL_COLS, SMALL_COLS
from panelcast.plans.prepare import prepare
from panelcast.session import cut_lineage
from panelcast.sources.tables import Tables


def features_as_known(spark: SparkSession, root: str, months: int = 6) -> DataFrame:
    """Small-panel months with the newest values that had been published six months earlier."""
    t = Tables(spark, root)
    columns = P.panel_columns(t.series_meta, small_only=True)
    meta = P.only_series(t.series_meta, columns)
    return replay.features_as_known(t.observations, t.market_history, meta, P.target_column(meta), columns, months)


def rolling_origin_backtest(spark: SparkSession, root: str, steps: int = 6, regressor: str = "index_energy") -> DataFrame:
    """Errors and coverage of the closed-form models, refitted before every held-out month."""
    prep = prepare(spark, root)
    return backtest.rolling_origin_backtest(prep.panel, prep.split(), prep.target, lag_name(regressor), steps)


def lag_screen(spark: SparkSession, root: str, max_lag: int = 12) -> DataFrame:
    """Correlation of the price with each lag of every panel series, ranked per family."""
    columns = full_columns(spark, root)
    panel = cut_lineage(full_panel(spark, root))
    return diagnostics.lag_screen(panel, columns, P.target_column(Tables(spark, root).series_meta), max_lag)


def series_outlook(spark: SparkSession, root: str, steps: int = 6) -> DataFrame:
    """Six steps ahead for every area, national and market series."""
    t = Tables(spark, root)
    values = cut_lineage(P.monthly_values(t.observations, t.market_history, t.series_meta))
    yearly = t.series_meta.where(F.col("frequency") == "A")
    return outlook.series_outlook(values, yearly, steps=steps)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL that restates the results above the long way: every date and every
# origin starts again from the raw rows.

_KNOWN = ", ".join(
    f"max(value) FILTER (WHERE value_name = '{c}') AS known_{c}, max(CAST(date_diff('month', month, period) AS INTEGER)) FILTER (WHERE value_name = '{c}') AS age_{c}"
    for c in SMALL_COLS
)
FEATURES_AS_KNOWN_SQL = f"""
WITH {SMALL_PANEL_CTE},
dates AS (SELECT DISTINCT CAST(period - INTERVAL 5 MONTH AS DATE) AS known_by FROM small_panel),
landed AS (
  SELECT d.known_by, o.*, row_number() OVER (
    PARTITION BY d.known_by, o.area_id, o.series_code, o.obs_ts ORDER BY o.landed_at DESC, o.obs_id DESC) AS rn
  FROM dates d JOIN valid_obs o ON o.landed_at < d.known_by
),
then_current AS (
  SELECT l.known_by, l.area_id, m.value_name, m.reducer, l.obs_ts, CASE WHEN isnan(l.value) OR l.value <= 0 THEN NULL ELSE l.value END AS value
  FROM landed l JOIN meta m ON l.series_code = m.code WHERE l.rn = 1 AND m.small_panel
  UNION ALL
  SELECT d.known_by, NULL, m.value_name, m.reducer, CAST(h.trade_date AS TIMESTAMP), h.adjusted
  FROM dates d JOIN (SELECT DISTINCT symbol, trade_date, adjusted FROM market_history) h ON h.trade_date < d.known_by
  JOIN meta m ON h.symbol = m.code WHERE m.small_panel
),
then_monthly AS (
  SELECT known_by, area_id, value_name, CAST(date_trunc('month', obs_ts) AS DATE) AS month,
         CASE WHEN any_value(reducer) = 'first' THEN arg_min_null(value, obs_ts)
              WHEN count(value) = count(*) THEN median(value) END AS value
  FROM then_current GROUP BY ALL
),
newest AS (
  SELECT known_by, area_id, value_name, max(month) AS month, arg_max(value, month) AS value
  FROM then_monthly WHERE value IS NOT NULL AND month < known_by GROUP BY ALL
),
rows AS (
  SELECT p.area_id, p.period, CAST(p.period - INTERVAL 5 MONTH AS DATE) AS known_by, p.price_spot FROM small_panel p
)
SELECT r.*, {_KNOWN}
FROM rows r LEFT JOIN (SELECT * FROM newest) n ON n.known_by = r.known_by AND (n.area_id = r.area_id OR n.area_id IS NULL)
GROUP BY ALL
"""

ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH {split_cte(6, 12)},
asked AS (
  SELECT area_id, period, price_spot AS actual, lag_index_energy AS x, CAST(j AS INTEGER) AS step,
         CAST(period - to_months(CAST(j AS INTEGER)) AS DATE) AS origin
  FROM labelled, range(1, 7) steps(j) WHERE split = 'test' AND price_spot IS NOT NULL
),
prices AS (
  SELECT area_id, period, price_spot AS y, price_spot - lag(price_spot) OVER (PARTITION BY area_id ORDER BY period) AS d
  FROM small_panel WHERE price_spot IS NOT NULL
),
walk_fits AS (
  SELECT a.area_id, a.period, a.step, a.actual, arg_max(p.y, p.period) AS last, avg(p.d) AS drift,
         avg(p.d * p.d) AS rw, var_samp(p.d) AS dr
  FROM asked a JOIN prices p ON p.area_id = a.area_id AND p.period <= a.origin
  GROUP BY ALL HAVING count(p.d) >= 2
),
reg_fits AS (
  SELECT a.area_id, a.period, a.step, a.actual, a.x, regr_intercept(f.price_spot, f.lag_index_energy) AS b0,
         regr_slope(f.price_spot, f.lag_index_energy) AS b1,
         (regr_syy(f.price_spot, f.lag_index_energy)
          - regr_sxy(f.price_spot, f.lag_index_energy) ^ 2 / regr_sxx(f.price_spot, f.lag_index_energy)) / (count(*) - 2) AS s2
  FROM asked a JOIN features f ON f.area_id = a.area_id AND f.period <= a.origin AND f.price_spot IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 3 AND regr_sxx(f.price_spot, f.lag_index_energy) > 0
),
made AS (
  SELECT area_id, 'pin_rw' AS model_id, step, actual, last AS prediction, sqrt(step * rw) AS e FROM walk_fits
  UNION ALL SELECT area_id, 'pin_rw_drift', step, actual, last + step * drift, sqrt(step * dr) FROM walk_fits
  UNION ALL SELECT area_id, 'pin_reg_index', step, actual, b0 + b1 * x, sqrt(greatest(s2, 0)) FROM reg_fits
)
SELECT area_id, model_id, step, CAST(count(*) AS BIGINT) AS n_forecasts, avg(abs(actual - prediction)) AS mae,
       avg(CAST(abs(actual - prediction) <= {backtest.Z_80} * e AS INTEGER)) AS coverage
FROM made GROUP BY area_id, model_id, step
"""

LAG_SCREEN_SQL = f"""
WITH {FULL_PANEL_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY period) AS rn,
                    row_number() OVER (PARTITION BY area_id ORDER BY period DESC) AS from_end FROM full_panel),
long AS (
  SELECT area_id, rn, from_end, variable, value FROM numbered
  UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(FULL_COLS)}))
),
tails AS (SELECT area_id, variable, count(*) FILTER (WHERE value IS NULL AND from_end <= 12) AS nulls FROM long GROUP BY ALL),
pairs AS (
  SELECT l.area_id, l.variable, k.lag, l.value AS x, t.price_spot AS y
  FROM long l CROSS JOIN range(1, 13) k(lag) LEFT JOIN numbered t ON t.area_id = l.area_id AND t.rn = l.rn + k.lag
),
found AS (
  SELECT area_id, variable, CAST(lag AS INTEGER) AS lag, split_part(variable, '_', 1) AS family,
         CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n_pairs,
         CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 3
                   AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 THEN corr(y, x) END AS corr
  FROM pairs GROUP BY ALL
)
SELECT f.area_id, f.variable, f.lag, f.family, f.n_pairs, f.corr, f.lag > t.nulls AS usable,
       CASE WHEN f.lag > t.nulls AND f.corr IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY f.area_id, f.family, f.lag > t.nulls AND f.corr IS NOT NULL
         ORDER BY abs(f.corr) DESC, m.panel_position, f.lag) AS INTEGER) END AS family_rank
FROM found f JOIN tails t USING (area_id, variable) JOIN meta m ON m.value_name = f.variable
"""

SERIES_OUTLOOK_SQL = f"""
WITH {MONTHLY_VALUES_CTE},
placed AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY area_id, value_name) AS n, value - lag(value) OVER w AS d
  FROM monthly WHERE value IS NOT NULL WINDOW w AS (PARTITION BY area_id, value_name ORDER BY period)
),
train AS (
  SELECT area_id, value_name, arg_max(value, i) AS last, avg(d) AS drift, max(i) AS cut
  FROM placed WHERE i <= floor(0.8 * n) GROUP BY ALL
),
errors AS (
  SELECT p.area_id, p.value_name, avg(abs(p.value - t.last)) AS rw, avg(abs(p.value - t.last - (p.i - t.cut) * t.drift)) AS dr
  FROM placed p JOIN train t ON p.value_name = t.value_name AND p.area_id IS NOT DISTINCT FROM t.area_id AND p.i > t.cut
  GROUP BY ALL
),
fits AS (
  SELECT area_id, value_name, count(*) AS n, arg_max(value, i) AS last, max(period) AS last_period, avg(d) AS drift,
         avg(d * d) AS rw2, var_samp(d) AS dr2
  FROM placed GROUP BY ALL
),
chosen AS (
  SELECT f.*, f.n >= 4 AS fitted, e.rw, e.dr, e.dr < e.rw AS drifting, CASE WHEN m.frequency = 'A' THEN 12 ELSE 1 END AS months
  FROM fits f JOIN meta m USING (value_name)
  LEFT JOIN errors e ON e.value_name = f.value_name AND e.area_id IS NOT DISTINCT FROM f.area_id
),
stepped AS (
  SELECT *, CAST(k AS INTEGER) AS step, CASE WHEN fitted THEN last + CASE WHEN drifting THEN k * drift ELSE 0 END END AS prediction,
         {backtest.Z_80} * sqrt(k * CASE WHEN drifting THEN dr2 ELSE rw2 END) AS reach
  FROM chosen, range(1, 7) steps(k)
)
SELECT area_id, value_name, step, CAST(last_period + to_months(CAST(step * months AS INTEGER)) AS DATE) AS period,
       CASE WHEN fitted THEN 'ok' ELSE 'too_short' END AS status,
       CASE WHEN fitted THEN CASE WHEN drifting THEN 'pin_rw_drift' ELSE 'pin_rw' END END AS model_id,
       CASE WHEN fitted THEN least(rw, dr) END AS test_mae, prediction, prediction - reach AS lower, prediction + reach AS upper
FROM stepped
"""
