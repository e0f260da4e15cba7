"""Collection jobs: landed tables to current observations, monthly series and panels.

Each job takes a session and the folder holding the landed tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import panel as P
from panelcast.operators import resample as R
from panelcast.sources import observations as O
from panelcast.sources.market import price_scan as _price_scan
from panelcast.sources.tables import Tables


def current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current value per (area, series, time): normalized, deduplicated, latest revision."""
    t = Tables(spark, root)
    return O.current_observations(t.observations, t.series_meta).select(*O.OBSERVATION_COLUMNS)


def series_scan(
    spark: SparkSession,
    root: str,
    codes: Sequence[str] = ("ENR/PET_SPOT_D", "ENR/PET_STOCKREF_M"),
    start: str = "2005-01-01",
    end: str = "2014-12-31",
) -> DataFrame:
    """Current observations of chosen codes between two days, inclusive."""
    t = Tables(spark, root)
    return O.series_scan(t.observations, t.series_meta, codes, start, end)


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Provider, frequency, date range and counts per normalized code."""
    t = Tables(spark, root)
    return O.series_catalog(t.observations, t.series_meta)


def price_scan(
    spark: SparkSession,
    root: str,
    symbols: Sequence[str] | None = None,
    start: str | None = "2000-01-01",
    end: str | None = None,
) -> DataFrame:
    """Adjusted closes of market symbols from a start date."""
    return _price_scan(Tables(spark, root).market_history, symbols, start, end)


def first_seen_rank(spark: SparkSession, root: str) -> DataFrame:
    """Normalized codes in order of first landing."""
    return O.first_seen_rank(Tables(spark, root).observations)


def _current(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return O.current_observations(t.observations, t.series_meta)


def resample_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact monthly median per area and series."""
    return R.resample_median(_current(spark, root))


def resample_first(spark: SparkSession, root: str) -> DataFrame:
    """Earliest observation per area, series and month."""
    return R.resample_first(_current(spark, root))


def resample_custom(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean and maximum through the pluggable reducer slot."""
    return R.resample_custom(_current(spark, root), {"mean_value": F.avg, "max_value": F.max})


def approx_monthly_median(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based monthly median of non-null values."""
    return R.approx_monthly_median(_current(spark, root))


def series_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog series reduced to months with its reducer, named by its panel column."""
    t = Tables(spark, root)
    return P.monthly_values(t.observations, t.market_history, t.series_meta).select(
        "area_id", "value_name", "period", "value"
    )


def align_series(
    spark: SparkSession,
    root: str,
    attach: Sequence[str] = ("stock_refineries", "index_energy", "financial_cpi"),
) -> DataFrame:
    """Target months with chosen series attached."""
    t = Tables(spark, root)
    return P.align_series(t.observations, t.market_history, t.series_meta, attach)


def full_panel(spark: SparkSession, root: str) -> DataFrame:
    """All catalog series aligned to each area's target months."""
    t = Tables(spark, root)
    return P.collect_panel(t.observations, t.market_history, t.series_meta)


def small_panel(spark: SparkSession, root: str) -> DataFrame:
    """Target plus the small-panel series, per area and month."""
    t = Tables(spark, root)
    return P.collect_panel(t.observations, t.market_history, t.series_meta, small_only=True)


def collect_small_panel(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's start-up panel, rows in period order within each area."""
    return small_panel(spark, root).orderBy("area_id", "period")


def small_columns(spark: SparkSession, root: str) -> list[str]:
    """Value columns of the small panel in panel order."""
    return P.panel_columns(Tables(spark, root).series_meta, small_only=True)


def full_columns(spark: SparkSession, root: str) -> list[str]:
    """Value columns of the full panel in panel order."""
    return P.panel_columns(Tables(spark, root).series_meta)


def panel_long(spark: SparkSession, root: str) -> DataFrame:
    """Small panel in long form, nulls kept."""
    return P.panel_long(small_panel(spark, root), small_columns(spark, root))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the queries above return, over the landed tables
# registered as views under their own names. Tests compare the Spark jobs with
# them; they share these building blocks.

# Current observations: normalized codes, valid rows, latest revision per key.
CURRENT_OBSERVATIONS_CTE = """
meta AS (
  SELECT upper(trim(series_code)) AS code, value_name, reducer, scope, frequency, small_panel, panel_position
  FROM series_meta
),
valid_obs AS (
  SELECT o.obs_id, o.area_id, upper(trim(o.series_code)) AS series_code, o.obs_ts, o.value, o.landed_at
  FROM observations o JOIN meta m ON upper(trim(o.series_code)) = m.code
  WHERE o.obs_ts IS NOT NULL
    AND NOT (m.scope = 'area' AND o.area_id IS NULL)
    AND NOT (m.scope = 'national' AND o.area_id IS NOT NULL)
),
current_obs AS (
  SELECT area_id, series_code, obs_ts,
         CASE WHEN value IS NULL OR isnan(value) OR value <= 0 THEN NULL ELSE value END AS value,
         obs_id, landed_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY area_id, series_code, obs_ts ORDER BY landed_at DESC, obs_id DESC) AS rn
    FROM valid_obs
  ) WHERE rn = 1
)"""

CURRENT_OBSERVATIONS_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, series_code, obs_ts, value, obs_id, landed_at FROM current_obs
"""

SERIES_SCAN_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, series_code, obs_ts, value FROM current_obs
WHERE series_code IN ('ENR/PET_SPOT_D', 'ENR/PET_STOCKREF_M')
  AND CAST(obs_ts AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2014-12-31'
"""

SERIES_CATALOG_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE},
raw AS (
  SELECT upper(trim(series_code)) AS series_code, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts,
         CAST(count(*) AS BIGINT) AS n_rows
  FROM observations GROUP BY 1
),
cur AS (SELECT series_code, CAST(count(*) AS BIGINT) AS n_current FROM current_obs GROUP BY 1),
parts AS (
  SELECT r.*, split_part(r.series_code, '/', 1) AS provider,
         CASE WHEN strpos(r.series_code, '/') > 0
              THEN substr(r.series_code, strpos(r.series_code, '/') + 1) END AS after
  FROM raw r
)
SELECT p.series_code, p.provider,
       CASE WHEN strpos(p.after, '_') > 0 AND split_part(p.after, '_', -1) IN ('D', 'M', 'A', 'W', 'Q')
            THEN split_part(p.after, '_', -1) END AS frequency,
       p.first_ts, p.last_ts, p.n_rows, coalesce(c.n_current, 0) AS n_current,
       p.series_code IN (SELECT code FROM meta) AS known
FROM parts p LEFT JOIN cur c USING (series_code)
"""

PRICE_SCAN_SQL = """
SELECT DISTINCT symbol AS series_code, CAST(trade_date AS TIMESTAMP) AS obs_ts, adjusted AS value
FROM market_history WHERE trade_date >= DATE '2000-01-01'
"""

FIRST_SEEN_RANK_SQL = """
SELECT series_code, first_obs_id, CAST(dense_rank() OVER (ORDER BY first_obs_id) AS INTEGER) AS first_seen_rank
FROM (SELECT upper(trim(series_code)) AS series_code, min(obs_id) AS first_obs_id FROM observations GROUP BY 1)
"""

RESAMPLE_MEDIAN_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, series_code, CAST(date_trunc('month', obs_ts) AS DATE) AS period,
       CASE WHEN count(value) = count(*) THEN median(value) END AS value, CAST(count(*) AS BIGINT) AS n_obs
FROM current_obs GROUP BY ALL
"""

RESAMPLE_FIRST_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, series_code, CAST(date_trunc('month', obs_ts) AS DATE) AS period,
       min(obs_ts) AS first_ts, first(value ORDER BY obs_ts) AS value
FROM current_obs GROUP BY ALL
"""

RESAMPLE_CUSTOM_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT area_id, series_code, CAST(date_trunc('month', obs_ts) AS DATE) AS period,
       CASE WHEN count(value) = count(*) THEN avg(value) END AS mean_value,
       CASE WHEN count(value) = count(*) THEN max(value) END AS max_value,
       CAST(count(*) AS BIGINT) AS n_obs
FROM current_obs GROUP BY ALL
"""

# Monthly values of every catalog series with its reducer (nulls propagate).
MONTHLY_VALUES_CTE = f"""{CURRENT_OBSERVATIONS_CTE},
monthly_src AS (
  SELECT c.area_id, m.value_name, m.reducer, c.obs_ts, c.value
  FROM current_obs c JOIN meta m ON c.series_code = m.code WHERE m.scope <> 'market'
  UNION ALL
  SELECT CAST(NULL AS BIGINT), m.value_name, m.reducer, CAST(h.trade_date AS TIMESTAMP), h.adjusted
  FROM (SELECT DISTINCT symbol, trade_date, adjusted FROM market_history) h
  JOIN meta m ON h.symbol = m.code WHERE m.scope = 'market'
),
monthly AS (
  SELECT area_id, value_name, CAST(date_trunc('month', obs_ts) AS DATE) AS period,
         CASE WHEN any_value(reducer) = 'first' THEN first(value ORDER BY obs_ts)
              WHEN count(value) = count(*) THEN median(value) END AS value
  FROM monthly_src GROUP BY area_id, value_name, period
)"""

SERIES_INGEST_SQL = f"""
WITH {MONTHLY_VALUES_CTE}
SELECT area_id, value_name, period, value FROM monthly
"""

# Panel columns with their scope, in panel order (the catalog's value names).
SMALL_PANEL_COLUMNS = [("price_spot", "area"), ("stock_refineries", "area"), ("index_energy", "market")]
FULL_PANEL_COLUMNS = [
    ("price_spot", "area"), ("price_rack", "area"), ("demand_imports", "area"),
    ("demand_product_supplied", "area"), ("supply_exports", "area"), ("supply_field_production", "area"),
    ("supply_operating_capacity", "area"), ("stock_total", "area"), ("stock_refineries", "area"),
    ("stock_tank_farms", "area"), ("supply_reserves", "area"), ("demand_population", "national"),
    ("financial_cpi", "national"), ("index_energy", "market"), ("index_broad", "market"),
    ("equity_oilco", "market"),
]
ALIGN_COLUMNS = [("price_spot", "area"), ("stock_refineries", "area"), ("index_energy", "market"),
                 ("financial_cpi", "national")]


def panel_cte(name: str, columns: list[tuple[str, str]]) -> str:
    """SQL for a panel CTE: the target's months per area, series attached by scope."""
    area = [c for c, s in columns if s == "area"]
    shared = [c for c, s in columns if s != "area"]
    area_sel = ", ".join(f"max(value) FILTER (WHERE value_name = '{c}') AS {c}" for c in area)
    shared_sel = ", ".join(f"max(value) FILTER (WHERE value_name = '{c}') AS {c}" for c in shared)
    cols = ", ".join(f"a.{c}" if s == "area" else f"s.{c}" for c, s in columns)
    shared_cte = (
        f"{name}_shared AS (SELECT period, {shared_sel} FROM monthly WHERE area_id IS NULL GROUP BY period),"
        if shared else ""
    )
    join = f"LEFT JOIN {name}_shared s USING (period)" if shared else ""
    return f"""{name}_area AS (
  SELECT area_id, period, count(*) FILTER (WHERE value_name = 'price_spot') AS has_target, {area_sel}
  FROM monthly WHERE area_id IS NOT NULL GROUP BY area_id, period
),
{shared_cte}
{name} AS (
  SELECT a.area_id, a.period, {cols} FROM {name}_area a {join} WHERE a.has_target > 0
)"""


SMALL_PANEL_CTE = f"{MONTHLY_VALUES_CTE},\n{panel_cte('small_panel', SMALL_PANEL_COLUMNS)}"
FULL_PANEL_CTE = f"{MONTHLY_VALUES_CTE},\n{panel_cte('full_panel', FULL_PANEL_COLUMNS)}"

COLLECT_SMALL_PANEL_SQL = f"WITH {SMALL_PANEL_CTE}\nSELECT * FROM small_panel"
COLLECT_PANEL_SQL = f"WITH {FULL_PANEL_CTE}\nSELECT * FROM full_panel"
ALIGN_SERIES_SQL = f"WITH {MONTHLY_VALUES_CTE},\n{panel_cte('aligned', ALIGN_COLUMNS)}\nSELECT * FROM aligned"

PANEL_LONG_SQL = f"""
WITH {SMALL_PANEL_CTE}
SELECT area_id, period, variable, value FROM small_panel
UNPIVOT INCLUDE NULLS (value FOR variable IN (price_spot, stock_refineries, index_energy))
"""

# Monthly values per area and catalog code with the catalog's reducer.
MONTHLY_BY_REDUCER_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT c.area_id, c.series_code, CAST(date_trunc('month', c.obs_ts) AS DATE) AS period,
       CASE WHEN any_value(m.reducer) = 'first' THEN first(c.value ORDER BY c.obs_ts)
            WHEN count(c.value) = count(*) THEN median(c.value) END AS value,
       CAST(count(*) AS BIGINT) AS n_obs
FROM current_obs c JOIN meta m ON c.series_code = m.code
GROUP BY c.area_id, c.series_code, period
"""
