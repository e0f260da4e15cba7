"""Spark jobs against DuckDB SQL that states the same results, on the odd tables."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelcast.plans import collect, evaluate, explore, forecast, research, serve

CASES = [
    (collect.current_observations, collect.CURRENT_OBSERVATIONS_SQL),
    (collect.series_catalog, collect.SERIES_CATALOG_SQL),
    (collect.price_scan, collect.PRICE_SCAN_SQL),
    (collect.resample_median, collect.RESAMPLE_MEDIAN_SQL),
    (collect.resample_first, collect.RESAMPLE_FIRST_SQL),
    (collect.series_ingest, collect.SERIES_INGEST_SQL),
    (collect.full_panel, collect.COLLECT_PANEL_SQL),
    (explore.features_horizon, explore.FEATURES_HORIZON_SQL),
    (explore.future_features, explore.FUTURE_FEATURES_SQL),
    (explore.correlation_matrix, explore.CORRELATION_MATRIX_SQL),
    (explore.missing_profile, explore.MISSING_PROFILE_SQL),
    (explore.time_index_audit, explore.TIME_INDEX_AUDIT_SQL),
    (evaluate.naive_holdout_error, evaluate.NAIVE_HOLDOUT_ERROR_SQL),
    (evaluate.best_model, evaluate.BEST_MODEL_SQL),
    (evaluate.kpi_labels, evaluate.KPI_LABELS_SQL),
    (forecast.pinned_fit, forecast.PINNED_FIT_SQL),
    (forecast.forecast_intervals, forecast.FORECAST_INTERVALS_SQL),
    (research.features_as_known, research.FEATURES_AS_KNOWN_SQL),
    (research.rolling_origin_backtest, research.ROLLING_ORIGIN_BACKTEST_SQL),
    (research.lag_screen, research.LAG_SCREEN_SQL),
    (research.series_outlook, research.SERIES_OUTLOOK_SQL),
    (serve.validate_requests, serve.VALIDATE_REQUESTS_SQL),
    (serve.serve_requests_pinned, serve.SERVE_REQUESTS_PINNED_SQL),
]

TABLES = ["observations", "areas", "forecast_requests", "market_history", "series_meta", "model_specs"]


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(float(x) if isinstance(x, (float, np.floating)) else x for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) or isinstance(v, dt.date):
        return v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (float, np.floating)):
        return None if np.isnan(v) else float(v)
    return v


def _rows(df):
    out = []
    for rec in df.to_dict("records"):
        out.append(tuple(_cell(v) for v in rec.values()))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return float(a) == pytest.approx(float(b), rel=1e-7, abs=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _key(row):
    def part(x):
        if x is None:
            return (0, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (1, f"{float(x):+.9e}")
        return (2, str(x))

    return tuple(part(x) for x in row)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, job, sql):
    root = f"{data_dir}/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    got = job(spark, root).toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    a = sorted(_rows(got), key=_key)
    b = sorted(_rows(want), key=_key)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert all(_same(x, y) for x, y in zip(ra, rb)), (ra, rb)
