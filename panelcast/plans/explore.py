"""Exploration and feature jobs over the monthly panels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import diagnostics as D
from panelcast.operators import features as FE
from panelcast.operators import panel as P
from panelcast.plans.collect import (
    CURRENT_OBSERVATIONS_CTE,
    FULL_PANEL_COLUMNS,
    FULL_PANEL_CTE,
    SMALL_PANEL_CTE,
    full_columns,
    full_panel,
)
from panelcast.plans.prepare import prepare, small_panel_roles
from panelcast.session import fresh_path
from panelcast.sources.observations import current_observations as _current
from panelcast.sources.tables import Tables


def _small(spark: SparkSession, root: str) -> tuple[DataFrame, str, list[str]]:
    return small_panel_roles(Tables(spark, root))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and share per area and full-panel column."""
    return D.missing_profile(full_panel(spark, root), full_columns(spark, root))


def summarize_columns(spark: SparkSession, root: str) -> DataFrame:
    """Mean of non-null values of every full-panel column per area."""
    return D.summarize_columns(full_panel(spark, root), full_columns(spark, root), F.avg)


def tail_null_counts(spark: SparkSession, root: str, n: int = 12) -> DataFrame:
    """Nulls per small-panel column in each area's last n rows."""
    panel, target, preds = _small(spark, root)
    return FE.tail_null_counts(panel, [target, *preds], n)


def lag_settings(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Usable lag per area and small-panel column."""
    panel, target, preds = _small(spark, root)
    return FE.lag_settings(panel, [target, *preds], h, n)


def panel_wide(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Lag settings pivoted to one column per variable."""
    panel, target, preds = _small(spark, root)
    cols = [target, *preds]
    settings = FE.lag_settings(panel, cols, h, n)
    return P.panel_wide(settings, ["area_id"], cols, "variable", "lag").select(
        "area_id", *[F.col(c).cast("int").alias(c) for c in cols]
    )


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations of small-panel columns per area."""
    panel, target, preds = _small(spark, root)
    return D.correlation_matrix(panel, [target, *preds])


def normalize(spark: SparkSession, root: str) -> DataFrame:
    """Per-area z-scores of the small panel, target included."""
    panel, target, preds = _small(spark, root)
    return FE.normalize(panel, [target, *preds])


def features_fit_apply(spark: SparkSession, root: str, cut: str = "2015-01-01") -> DataFrame:
    """Scaling learned on months before ``cut``, replayed on the months from ``cut``."""
    panel, target, preds = _small(spark, root)
    model = FE.Normalizer([target, *preds]).fit(panel.where(F.col("period") < F.to_date(F.lit(cut))))
    return model.transform(panel.where(F.col("period") >= F.to_date(F.lit(cut))))


def lag_pairs(spark: SparkSession, root: str, column: str = "stock_refineries", max_lag: int = 12) -> DataFrame:
    """Lag-plot rows: (lag, lagged value, target)."""
    panel, target, _ = _small(spark, root)
    return D.lag_pairs(panel, column, target, range(1, max_lag + 1))


def lag_smooth(spark: SparkSession, root: str, column: str = "stock_refineries", max_lag: int = 12) -> DataFrame:
    """LOESS curve of the target against each lag of a column."""
    return D.lag_smooth(lag_pairs(spark, root, column, max_lag))


def filter_period(spark: SparkSession, root: str, start: str = "2010-01-01", end: str = "2015-12-01") -> DataFrame:
    """Small-panel months in an inclusive range."""
    panel, _, _ = _small(spark, root)
    return P.filter_period(panel, start, end)


def decimal_date(spark: SparkSession, root: str) -> DataFrame:
    """Fractional-year trend of each small-panel month."""
    panel, _, _ = _small(spark, root)
    return FE.with_trend(panel.select("area_id", "period"))


def append_future_rows(spark: SparkSession, root: str, h: int = 6) -> DataFrame:
    """Small panel extended by h null months per area."""
    panel, target, preds = _small(spark, root)
    return P.append_future_rows(panel, h, [target, *preds])


def future_features(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Regressor values for each area's next h months."""
    prep = prepare(spark, root, h, n)
    return FE.future_features(prep.panel, prep.model, h)


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Net imports beside imports and exports."""
    return FE.derive_net_imports(full_panel(spark, root)).select(
        "area_id", "period", "demand_imports", "supply_exports", "net_imports"
    )


def lag_features(spark: SparkSession, root: str, max_lag: int = 3) -> DataFrame:
    """Fixed lags 1..max_lag of every small-panel column (raw columns dropped)."""
    panel, target, preds = _small(spark, root)
    cols = [target, *preds]
    out = FE.lag_features(panel, {c: range(1, max_lag + 1) for c in cols})
    return out.drop(*cols)


def horizon_lags(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Per-area horizon-aware lags of the small panel, no row dropped."""
    prep = prepare(spark, root, h, n)
    lagged = FE.horizon_lags(prep.panel, prep.model.settings, prep.columns, prep.model.max_lag)
    return lagged.select("area_id", "period", *[FE.lag_name(c) for c in prep.columns])


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Small-panel rows with every predictor present."""
    panel, _, preds = _small(spark, root)
    return P.drop_incomplete(panel, preds)


def features_horizon(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Forecasting features: trend and horizon-aware lags, incomplete rows dropped."""
    return prepare(spark, root, h, n).features()


def feature_state_store(spark: SparkSession, root: str, n: int = 12, h: int = 6) -> DataFrame:
    """Train the forecasting feature step, save it, reload it and apply it."""
    prep = prepare(spark, root, h, n)
    path = fresh_path(spark, "horizon-features")
    prep.model.save(path)
    prep.model.write().overwrite().save(path)
    reloaded = FE.HorizonFeaturesModel.load(path)
    return reloaded.transform(prep.panel)


def tail_rows(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """Each area's last n small-panel rows."""
    panel, target, preds = _small(spark, root)
    return P.tail_rows(panel, n).select("area_id", "period", "rank_from_end", target, *preds)


# Lags of the refined feature table: (column, lag).
REFINED_LAGS = [
    ("price_spot", 1),
    ("demand_population", 2),
    ("stock_total", 4),
    ("stock_refineries", 4),
    ("index_energy", 1),
    ("financial_cpi", 4),
]


def features_refined(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored series, trend and six chosen lags; incomplete rows dropped."""
    return _refined(full_panel(spark, root))


def _refined(panel: DataFrame) -> DataFrame:
    scaled = FE.normalize(panel.select("area_id", "period", *WIDE_LAGS), list(WIDE_LAGS))
    lagged = FE.lag_features(
        FE.with_trend(scaled), {c: [n] for c, n in REFINED_LAGS}, order_by_lag=False
    )
    lag_cols = [FE.lag_name(c, n) for c, n in REFINED_LAGS]
    return lagged.select("area_id", "period", "price_spot", FE.TREND, *lag_cols).dropna(
        how="any", subset=[FE.TREND, *lag_cols]
    )


# Lags of the wide feature table: series and the first of its lags 1-12. The
# prices and market indices start at lag 1, population at 2, the monthly
# reports at 4 (their usual publication delay).
WIDE_LAGS = {
    "price_spot": 1,
    "demand_imports": 4,
    "demand_population": 2,
    "demand_product_supplied": 4,
    "supply_exports": 4,
    "supply_field_production": 4,
    "supply_operating_capacity": 4,
    "stock_total": 4,
    "stock_refineries": 4,
    "stock_tank_farms": 4,
    "index_energy": 1,
    "index_broad": 1,
    "financial_cpi": 4,
}
WIDE_MAX_LAG = 12


def features_wide(spark: SparkSession, root: str) -> DataFrame:
    """Z-scored series with net imports, trend and their lags up to 12; raw
    predictors and incomplete rows dropped (131 columns)."""
    return _wide(full_panel(spark, root))


def _wide(panel: DataFrame) -> DataFrame:
    scaled = FE.normalize(panel.select("area_id", "period", *WIDE_LAGS), list(WIDE_LAGS))
    plan = {c: range(start, WIDE_MAX_LAG + 1) for c, start in WIDE_LAGS.items()}
    derived = FE.derive_net_imports(FE.with_trend(scaled))
    lagged = FE.lag_features(derived, plan, order_by_lag=False)
    lag_cols = [FE.lag_name(c, n) for c, ns in plan.items() for n in ns]
    return lagged.select("area_id", "period", "price_spot", FE.TREND, *lag_cols).dropna(
        how="any", subset=[FE.TREND, *lag_cols]
    )


REFINED_NUMERIC = ["price_spot", FE.TREND, *[FE.lag_name(c, n) for c, n in REFINED_LAGS]]


def explore_features(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the wide and refined feature tables, store and return
    the refined features' correlation matrix per area.

    An area's rows lie side by side in a file, which holds many areas: a folder
    for each would make the number of files grow with the areas.
    """
    base = fresh_path(spark, "explore")
    panel = full_panel(spark, root)
    _wide(panel).write.mode("overwrite").parquet(os.path.join(base, "features_wide"))
    _refined(panel).write.mode("overwrite").parquet(os.path.join(base, "features_refined"))
    refined = spark.read.parquet(os.path.join(base, "features_refined"))
    corr = D.correlation_matrix(refined, REFINED_NUMERIC)
    corr.write.mode("overwrite").parquet(os.path.join(base, "correlations"))
    return spark.read.parquet(os.path.join(base, "correlations")).select(
        F.col("area_id").cast("bigint"), "var_a", "var_b", "corr"
    )


def time_index_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate, null and missing-month report per area and series."""
    t = Tables(spark, root)
    return D.time_index_audit(t.observations, t.series_meta)


def publication_delay_profile(spark: SparkSession, root: str, span_end: str = "2020-02-01") -> DataFrame:
    """How far behind each area's series are and how late their rows land."""
    t = Tables(spark, root)
    return D.publication_delay_profile(_current(t.observations, t.series_meta), span_end)



# ---------------------------------------------------------------- reference SQL
# DuckDB SQL for the queries above, built on the panel CTEs of the collection
# jobs. Lags count rows within an area in period order.



SMALL_COLS = ["price_spot", "stock_refineries", "index_energy"]
FULL_COLS = [c for c, _ in FULL_PANEL_COLUMNS]
DECIMAL_DATE_SQL_EXPR = (
    "(year(period) + (dayofyear(period) - 1) / dayofyear(make_date(year(period), 12, 31)))"
)


def tail_counts_cte(n: int) -> str:
    counts = ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS INTEGER) AS {c}" for c in SMALL_COLS)
    return f"""tail_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY period DESC) AS rank_from_end FROM small_panel
),
tail_counts AS (
  SELECT area_id, variable, tail_nulls FROM (
    SELECT area_id, {counts} FROM tail_ranked WHERE rank_from_end <= {n} GROUP BY area_id
  ) UNPIVOT (tail_nulls FOR variable IN ({", ".join(SMALL_COLS)}))
)"""


def horizon_features_cte(h: int, n: int) -> str:
    """Lag settings, horizon lags and the forecasting features as CTEs."""
    wide = ", ".join(f"max(lag) FILTER (WHERE variable = '{c}') AS L_{c}" for c in SMALL_COLS)
    joins = "\n".join(
        f"LEFT JOIN hz_rows j_{c} ON j_{c}.area_id = r.area_id AND j_{c}.rn = r.rn - w.L_{c}" for c in SMALL_COLS
    )
    lags = ", ".join(f"j_{c}.{c} AS lag_{c}" for c in SMALL_COLS)
    return f"""{tail_counts_cte(n)},
lag_settings AS (SELECT area_id, variable, CAST(tail_nulls + {h} AS INTEGER) AS lag FROM tail_counts),
hz_wide AS (SELECT area_id, {wide} FROM lag_settings GROUP BY area_id),
hz_rows AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY period) AS rn FROM small_panel),
hz_lagged AS (
  SELECT r.area_id, r.period, r.price_spot, r.stock_refineries, r.index_energy,
         {DECIMAL_DATE_SQL_EXPR.replace("period", "r.period")} AS period_decimal, {lags}
  FROM hz_rows r JOIN hz_wide w ON w.area_id = r.area_id
  {joins}
),
features AS (
  SELECT area_id, period, price_spot, period_decimal, lag_price_spot, lag_stock_refineries, lag_index_energy
  FROM hz_lagged
  WHERE period_decimal IS NOT NULL AND lag_price_spot IS NOT NULL
    AND lag_stock_refineries IS NOT NULL AND lag_index_energy IS NOT NULL
)"""


TAIL_NULL_COUNTS_SQL = f"WITH {SMALL_PANEL_CTE},\n{tail_counts_cte(12)}\nSELECT * FROM tail_counts"
LAG_SETTINGS_SQL = f"""WITH {SMALL_PANEL_CTE},\n{tail_counts_cte(12)}
SELECT area_id, variable, CAST(tail_nulls + 6 AS INTEGER) AS lag FROM tail_counts"""
PANEL_WIDE_SQL = f"""WITH {SMALL_PANEL_CTE},\n{tail_counts_cte(12)}
SELECT area_id, {", ".join(f"CAST(max(tail_nulls + 6) FILTER (WHERE variable = '{c}') AS INTEGER) AS {c}"
                          for c in SMALL_COLS)}
FROM tail_counts GROUP BY area_id"""

TAIL_ROWS_SQL = f"""WITH {SMALL_PANEL_CTE},\n{tail_counts_cte(12)}
SELECT area_id, period, CAST(rank_from_end AS INTEGER) AS rank_from_end, price_spot, stock_refineries, index_energy
FROM tail_ranked WHERE rank_from_end <= 6"""

FILTER_PERIOD_SQL = f"""WITH {SMALL_PANEL_CTE}
SELECT * FROM small_panel WHERE period BETWEEN DATE '2010-01-01' AND DATE '2015-12-01'"""

DECIMAL_DATE_SQL = f"""WITH {SMALL_PANEL_CTE}
SELECT area_id, period, {DECIMAL_DATE_SQL_EXPR} AS period_decimal FROM small_panel"""

DROP_INCOMPLETE_SQL = f"""WITH {SMALL_PANEL_CTE}
SELECT * FROM small_panel WHERE stock_refineries IS NOT NULL AND index_energy IS NOT NULL"""

LAG_FEATURES_SQL = f"""WITH {SMALL_PANEL_CTE}
SELECT area_id, period, {", ".join(
    f"lag({c}, {k}) OVER (PARTITION BY area_id ORDER BY period) AS lag_{k}_{c}"
    for k in (1, 2, 3) for c in SMALL_COLS)}
FROM small_panel"""

NORMALIZE_SQL = f"""WITH {SMALL_PANEL_CTE},
stats AS (SELECT area_id, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SMALL_COLS)}
          FROM small_panel GROUP BY area_id)
SELECT p.area_id, p.period, {", ".join(
    f"CASE WHEN s.s_{c} > 0 THEN (p.{c} - s.m_{c}) / s.s_{c} END AS {c}" for c in SMALL_COLS)}
FROM small_panel p JOIN stats s USING (area_id)"""

FEATURES_FIT_APPLY_SQL = f"""WITH {SMALL_PANEL_CTE},
stats AS (SELECT area_id, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SMALL_COLS)}
          FROM small_panel WHERE period < DATE '2015-01-01' GROUP BY area_id)
SELECT p.area_id, p.period, {", ".join(
    f"CASE WHEN s.s_{c} > 0 THEN (p.{c} - s.m_{c}) / s.s_{c} END AS {c}" for c in SMALL_COLS)}
FROM small_panel p LEFT JOIN stats s USING (area_id) WHERE p.period >= DATE '2015-01-01'"""


def correlation_sql(cte: str, table: str, cols: list[str]) -> str:
    """Pearson correlation of all ordered column pairs per area, with the null rules."""
    def ok(c: str) -> str:
        return f"(count({c}) = count(*) AND count(*) >= 2 AND stddev_samp({c}) > 0)"

    cells = []
    for a in cols:
        for b in cols:
            val = (f"CASE WHEN {ok(a)} THEN 1.0 END" if a == b else
                   f"CASE WHEN {ok(a)} AND {ok(b)} THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
            cells.append(f"SELECT area_id, '{a}' AS var_a, '{b}' AS var_b, CAST({val} AS DOUBLE) AS corr "
                         f"FROM {table} GROUP BY area_id")
    return f"WITH {cte}\n" + "\nUNION ALL\n".join(cells)


CORRELATION_MATRIX_SQL = correlation_sql(SMALL_PANEL_CTE, "small_panel", SMALL_COLS)

MISSING_PROFILE_SQL = f"""WITH {FULL_PANEL_CTE}
SELECT area_id, variable, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
FROM full_panel UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(FULL_COLS)}))
GROUP BY area_id, variable"""

SUMMARIZE_COLUMNS_SQL = f"""WITH {FULL_PANEL_CTE}
SELECT area_id, {", ".join(f"avg({c}) AS {c}" for c in FULL_COLS)} FROM full_panel GROUP BY area_id"""

DERIVE_COLUMNS_SQL = f"""WITH {FULL_PANEL_CTE}
SELECT area_id, period, demand_imports, supply_exports, demand_imports - supply_exports AS net_imports
FROM full_panel"""

APPEND_FUTURE_ROWS_SQL = f"""WITH {SMALL_PANEL_CTE}
SELECT area_id, period, price_spot, stock_refineries, index_energy, false AS is_future FROM small_panel
UNION ALL
SELECT area_id, CAST(last + to_months(CAST(k AS INTEGER)) AS DATE), NULL, NULL, NULL, true
FROM (SELECT area_id, max(period) AS last FROM small_panel GROUP BY area_id), range(1, 7) t(k)"""

HORIZON_LAGS_SQL = f"""WITH {SMALL_PANEL_CTE},\n{horizon_features_cte(6, 12)}
SELECT area_id, period, lag_price_spot, lag_stock_refineries, lag_index_energy FROM hz_lagged"""

FEATURES_HORIZON_SQL = f"WITH {SMALL_PANEL_CTE},\n{horizon_features_cte(6, 12)}\nSELECT * FROM features"

LAG_PAIRS_SQL = f"""WITH {SMALL_PANEL_CTE},
lagged AS (
  SELECT area_id, period, price_spot AS target, k AS lag,
         lag(stock_refineries, k) OVER (PARTITION BY area_id, k ORDER BY period) AS lag_value
  FROM small_panel, range(1, 13) t(k)
)
SELECT area_id, period, CAST(lag AS INTEGER) AS lag, 'lag_' || lag || '_stock_refineries' AS lag_name,
       lag_value, target
FROM lagged"""

FEATURES_REFINED_SQL = f"""WITH {FULL_PANEL_CTE},
stats AS (SELECT area_id, {", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in FULL_COLS)}
          FROM full_panel GROUP BY area_id),
z AS (SELECT p.area_id, p.period, {", ".join(
    f"CASE WHEN s.s_{c} > 0 THEN (p.{c} - s.m_{c}) / s.s_{c} END AS {c}" for c in FULL_COLS)}
      FROM full_panel p JOIN stats s USING (area_id)),
l AS (
  SELECT area_id, period, price_spot, {DECIMAL_DATE_SQL_EXPR} AS period_decimal,
    lag(price_spot, 1) OVER w AS lag_1_price_spot, lag(demand_population, 2) OVER w AS lag_2_demand_population,
    lag(stock_total, 4) OVER w AS lag_4_stock_total, lag(stock_refineries, 4) OVER w AS lag_4_stock_refineries,
    lag(index_energy, 1) OVER w AS lag_1_index_energy, lag(financial_cpi, 4) OVER w AS lag_4_financial_cpi
  FROM z WINDOW w AS (PARTITION BY area_id ORDER BY period)
)
SELECT * FROM l WHERE period_decimal IS NOT NULL AND lag_1_price_spot IS NOT NULL
  AND lag_2_demand_population IS NOT NULL AND lag_4_stock_total IS NOT NULL
  AND lag_4_stock_refineries IS NOT NULL AND lag_1_index_energy IS NOT NULL AND lag_4_financial_cpi IS NOT NULL"""

FUTURE_FEATURES_SQL = f"""WITH {SMALL_PANEL_CTE},
{tail_counts_cte(12)},
ext AS (
  SELECT area_id, period, price_spot, stock_refineries, index_energy, false AS is_future FROM small_panel
  UNION ALL
  SELECT area_id, CAST(last + to_months(CAST(k AS INTEGER)) AS DATE), NULL, NULL, NULL, true
  FROM (SELECT area_id, max(period) AS last FROM small_panel GROUP BY area_id), range(1, 7) t(k)
),
wide AS (SELECT area_id, {", ".join(f"max(tail_nulls + 6) FILTER (WHERE variable = '{c}') AS L_{c}"
                                   for c in SMALL_COLS)} FROM tail_counts GROUP BY area_id),
rows AS (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY period) AS rn FROM ext),
fut AS (
  SELECT r.area_id, r.period, r.rn, {DECIMAL_DATE_SQL_EXPR.replace("period", "r.period")} AS period_decimal,
         {", ".join(f"j_{c}.{c} AS lag_{c}" for c in SMALL_COLS)}
  FROM rows r JOIN wide w ON w.area_id = r.area_id
  {" ".join(f"LEFT JOIN rows j_{c} ON j_{c}.area_id = r.area_id AND j_{c}.rn = r.rn - w.L_{c}" for c in SMALL_COLS)}
  WHERE r.is_future
)
SELECT area_id, CAST(row_number() OVER (PARTITION BY area_id ORDER BY period) AS INTEGER) AS step, period,
       period_decimal, lag_price_spot, lag_stock_refineries, lag_index_energy,
       CASE WHEN lag_price_spot IS NOT NULL AND lag_stock_refineries IS NOT NULL AND lag_index_energy IS NOT NULL
            THEN 'ok' ELSE 'missing_regressor' END AS status
FROM fut"""

EXPLORE_FEATURES_SQL = correlation_sql(
    FEATURES_REFINED_SQL.replace("WITH ", "", 1).replace("\nSELECT * FROM l WHERE", ",\nrefined AS (SELECT * FROM l WHERE", 1)
    + ")",
    "refined",
    ["price_spot", "period_decimal", "lag_1_price_spot", "lag_2_demand_population", "lag_4_stock_total",
     "lag_4_stock_refineries", "lag_1_index_energy", "lag_4_financial_cpi"],
)

TIME_INDEX_AUDIT_SQL = """
WITH meta AS (SELECT upper(trim(series_code)) AS code, frequency FROM series_meta),
rows AS (
  SELECT o.area_id, upper(trim(o.series_code)) AS series_code, o.obs_ts, m.frequency
  FROM (SELECT *, row_number() OVER (PARTITION BY obs_id) AS rn FROM observations) o
  JOIN meta m ON upper(trim(o.series_code)) = m.code WHERE o.rn = 1
),
per_ts AS (SELECT area_id, series_code, frequency, obs_ts, count(*) AS k FROM rows GROUP BY ALL)
SELECT area_id, series_code, CAST(sum(k) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(k) FILTER (WHERE obs_ts IS NULL), 0) AS BIGINT) AS null_index,
       CAST(count(*) FILTER (WHERE obs_ts IS NOT NULL AND k > 1) AS BIGINT) AS duplicate_index,
       CAST(CASE WHEN any_value(frequency) = 'M' THEN coalesce(
         date_diff('month', CAST(date_trunc('month', min(obs_ts)) AS DATE), CAST(date_trunc('month', max(obs_ts)) AS DATE)) + 1
         - count(DISTINCT date_trunc('month', obs_ts)), 0) END AS BIGINT) AS missing_months
FROM per_ts GROUP BY area_id, series_code
"""

PUBLICATION_DELAY_PROFILE_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE},
rows AS (
  SELECT area_id, series_code, obs_ts,
         CAST(date_diff('day', CAST(obs_ts AS DATE), CAST(landed_at AS DATE)) AS DOUBLE) AS landing_days,
         date_diff('day', last_day(CAST(obs_ts AS DATE)), CAST(landed_at AS DATE)) > 60 AS late
  FROM current_obs WHERE value IS NOT NULL
)
SELECT area_id, series_code, CAST(date_trunc('month', max(obs_ts)) AS DATE) AS last_period,
       CAST(date_diff('month', CAST(date_trunc('month', max(obs_ts)) AS DATE), DATE '2020-02-01') AS INTEGER)
         AS months_behind,
       median(landing_days) AS median_landing_days, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM rows GROUP BY area_id, series_code
"""
