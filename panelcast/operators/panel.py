"""Monthly panels: ingest each series with its reducer, align them to the target's months.

The panel is keyed by ``(area_id, period)``. Area-scoped series join on both,
national and market series on ``period`` alone. Each source is reduced to
months *before* it is aligned, so the joins only ever see one row per
series-month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import add_months, month_start
from panelcast.operators.common import keyed_window
from panelcast.operators.resample import reduce_values
from panelcast.session import cut_lineage
from panelcast.sources.market import distinct_market_days
from panelcast.sources.observations import current_observations, normalize_code

KEYS = ["area_id"]

PANEL_KEY = ["area_id", "period"]


def series_catalog_rows(meta: DataFrame) -> DataFrame:
    """Catalog rows with normalized codes."""
    return meta.select(
            normalize_code("series_code").alias("series_code"),
            "value_name",
            "reducer",
            "scope",
            "panel_position",
            "small_panel",
            "role",
        )


def panel_columns(meta: DataFrame, small_only: bool = False) -> list[str]:
    """Panel value columns in panel_position order.

    The catalog has one row per series; its column names decide the
    panel's schema, so they are read on the driver.
    """
    rows = meta.select("value_name", "panel_position", "small_panel", "role", "scope").collect()
    if small_only:
        rows = [r for r in rows if r["small_panel"]]
    return [r["value_name"] for r in sorted(rows, key=lambda r: (r["panel_position"], r["value_name"]))]


def only_series(meta: DataFrame, names: Sequence[str]) -> DataFrame:
    """The catalog rows of some series. Rows of other series then drop out before anything is shuffled."""
    return meta.where(F.col("value_name").isin(list(names)))


def target_column(meta: DataFrame) -> str:
    """The catalog's target series (role 'target')."""
    rows = [r for r in meta.select("value_name", "panel_position", "small_panel", "role", "scope").collect() if r["role"] == "target"]
    if len(rows) != 1:
        raise ValueError("series_meta must name exactly one target series")
    return rows[0]["value_name"]


def source_rows(obs: DataFrame, market: DataFrame, meta: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """All dated rows of catalog series with their panel name and reducer.

    Observations contribute their current rows; market series read the
    adjusted close of market_history (each day once). Output:
    ``area_id, value_name, reducer, scope, obs_ts, value``.
    """
    cat = series_catalog_rows(meta)
    cur = current if current is not None else current_observations(obs, meta)
    from_obs = cur.join(cat.where(F.col("scope") != "market"), "series_code").select(
        "area_id", "value_name", "reducer", "scope", "obs_ts", "value"
    )
    days = distinct_market_days(market.select("symbol", "trade_date", "adjusted"))
    from_market = days.join(cat.where(F.col("scope") == "market"), days["symbol"] == cat["series_code"]).select(
        F.lit(None).cast("bigint").alias("area_id"),
        "value_name",
        "reducer",
        "scope",
        F.to_timestamp("trade_date").alias("obs_ts"),
        F.col("adjusted").alias("value"),
    )
    return from_obs.unionByName(from_market)


MONTHLY_KEY = ["area_id", "value_name", "period"]


def monthly_values(
    obs: DataFrame,
    market: DataFrame,
    meta: DataFrame,
    current: DataFrame | None = None,
    skip_nulls: bool = False,
) -> DataFrame:
    """Every catalog series reduced to calendar months with its own reducer.

    One row per ``(area_id, value_name, period)`` that has at least one row;
    area_id is null for national and market series.
    """
    rows = source_rows(obs, market, meta, current).withColumn("period", month_start("obs_ts"))
    return reduce_values(rows, MONTHLY_KEY, skip_nulls).select(*MONTHLY_KEY, "value")


def _pivot(values: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One column per series; each cell a struct so "present with null" differs from "absent"."""
    return values.groupBy(*keys).pivot("value_name", list(names)).agg(F.max(F.struct(F.col("value").alias("v"))))


def align_panel(monthly: DataFrame, meta: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Attach series to each area's target months; months the target lacks are lost.

    Area-scoped series are pivoted in a single aggregate keyed by
    ``(area_id, period)``: one shuffle instead of a chain of joins. Shared
    series (national, market) are pivoted by ``period`` alone; that table has
    one row per calendar month; Spark chooses how to join it.
    """
    scopes = {
        r["value_name"]: r["scope"]
        for r in meta.select("value_name", "panel_position", "small_panel", "role", "scope").collect()
    }
    area_cols = [c for c in columns if scopes.get(c) == "area" or c == target]
    shared_cols = [c for c in columns if c not in area_cols]
    area_vals = monthly.where(F.col("area_id").isNotNull() & F.col("value_name").isin(area_cols))
    wide = _pivot(area_vals, PANEL_KEY, area_cols).where(F.col(target).isNotNull())
    out = wide.select(*PANEL_KEY, *[F.col(f"{c}.v").alias(c) for c in area_cols])
    if shared_cols:
        shared_vals = monthly.where(F.col("area_id").isNull() & F.col("value_name").isin(shared_cols))
        shared = _pivot(shared_vals, ["period"], shared_cols).select(
            "period", *[F.col(f"{c}.v").alias(c) for c in shared_cols]
        )
        out = out.join(shared, "period", "left")
    return out.select(*PANEL_KEY, *[F.col(c).cast("double").alias(c) for c in columns])


def collect_panel(
    obs: DataFrame, market: DataFrame, meta: DataFrame, small_only: bool = False, materialize: bool = True
) -> DataFrame:
    """The aligned panel: one row per area and target month, one column per series.

    The monthly values (one row per series and month, far smaller than the
    observations) are materialized once, so the area and shared pivots read
    them instead of each re-reducing the observations.
    """
    cols = panel_columns(meta, small_only)
    monthly = monthly_values(obs, market, only_series(meta, [*cols, target_column(meta)]))
    if materialize:
        monthly = cut_lineage(monthly)
    return align_panel(monthly, meta, cols, target_column(meta))


def align_series(
    obs: DataFrame,
    market: DataFrame,
    meta: DataFrame,
    attach: Sequence[str],
) -> DataFrame:
    """The target's months with the chosen series attached, in the given order."""
    target = target_column(meta)
    cols = [target, *[c for c in attach if c != target]]
    return align_panel(monthly_values(obs, market, only_series(meta, cols)), meta, cols, target)


def panel_long(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wide to long, one row per (area, month, variable), nulls kept."""
    return panel.unpivot(PANEL_KEY, list(columns), "variable", "value")


def panel_wide(long: DataFrame, keys: Sequence[str], names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    """Long to wide with a known column list (no extra pass to discover names)."""
    return long.groupBy(*keys).pivot(name_col, list(names)).agg(F.first(value_col))


def filter_period(panel: DataFrame, start: str, end: str) -> DataFrame:
    """Inclusive range of months."""
    return panel.where(F.col("period").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def tail_rows(panel: DataFrame, n: int = 6, keys: Sequence[str] = KEYS) -> DataFrame:
    """Last n rows per key, ranked 1 for the latest period.

    Comparing a row number with a literal lets Spark plan a per-partition
    group limit before the window sort.
    """
    w = keyed_window(keys, F.col("period").desc())
    ranked = panel.withColumn("rank_from_end", F.row_number().over(w))
    return ranked.where(F.col("rank_from_end") <= n)


def drop_incomplete(panel: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Drop rows with a null predictor; the target is exempt."""
    return panel.dropna(how="any", subset=list(predictors))


def append_future_rows(
    panel: DataFrame, h: int, measures: Sequence[str], keys: Sequence[str] = KEYS
) -> DataFrame:
    """Extend each key by h months after its last period, with null measures."""
    if h < 1:
        raise ValueError("h must be at least 1")
    last = panel.groupBy(*keys).agg(F.max("period").alias("__last"))
    future = last.select(
        *keys, F.explode(F.sequence(F.lit(1), F.lit(h))).alias("__step"), "__last"
    ).select(
        *keys,
        add_months("__last", F.col("__step")).alias("period"),
        *[F.lit(None).cast("double").alias(m) for m in measures],
        F.lit(True).alias("is_future"),
    )
    history = panel.select(*keys, "period", *measures, F.lit(False).alias("is_future"))
    return history.unionByName(future)
