"""LOESS smooth against a direct NumPy evaluation on made-up points."""

import numpy as np
import pytest

from panelcast.operators.diagnostics import lag_smooth


def brute_loess(x, y, x0, span=0.75):
    n = len(x)
    q = int(np.floor(span * n))
    dist = np.abs(x - x0)
    d = np.sort(dist)[q - 1]
    w = np.where(dist < d, (1 - (dist / d) ** 3) ** 3, 0.0)
    u = x - x0
    X = np.column_stack([np.ones(n), u, u * u])
    W = np.diag(w)
    return np.linalg.solve(X.T @ W @ X, X.T @ W @ y)[0]


def test_lag_smooth_matches_direct_fit(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 10, 40)
    y = np.sin(x) + rng.normal(scale=0.1, size=40)
    rows = [(1, 3, float(a), float(b)) for a, b in zip(x, y)] + [(1, 3, None, 1.0)]
    pairs = spark.createDataFrame(rows, "area_id long, lag int, lag_value double, target double")
    out = lag_smooth(pairs, grid_size=11).orderBy("grid_index").collect()
    assert len(out) == 11
    grid = np.linspace(x.min(), x.max(), 11)
    for r, g in zip(out, grid):
        assert r["x"] == pytest.approx(g)
        assert r["fitted"] == pytest.approx(brute_loess(x, y, g), rel=1e-6, abs=1e-9)


def test_lag_smooth_nulls_for_small_or_flat_groups(spark):
    rows = [(1, 1, float(i), float(i)) for i in range(4)] + [(2, 1, 5.0, float(i)) for i in range(8)]
    pairs = spark.createDataFrame(rows, "area_id long, lag int, lag_value double, target double")
    assert all(r["fitted"] is None for r in lag_smooth(pairs, grid_size=5).collect())
