"""Hand-computed cases for the panel, feature, scoring and pinned-model rules."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from panelcast.operators import diagnostics as D
from panelcast.operators import evaluate as E
from panelcast.operators import features as FE
from panelcast.operators.resample import exact_median, resample_first

Y = [10, 12, 11, 15, 14, 18, 17, 21, 19, 24, 22, 27, 26, 30]
SLOW = [100, 101, 102, 103, 104, 105, 106, 107, 108, 109, 110, 111, None, None]
FAST = [5, 6, 8, 7, 9, 12, 11, 13, 15, 14, 17, 18, 20, 19]


def months(n, start=(2020, 1)):
    y, m = start
    out = []
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


@pytest.fixture(scope="module")
def panel(spark):
    rows = [(1, p, float(a), None if b is None else float(b), float(c)) for p, a, b, c in zip(months(14), Y, SLOW, FAST)]
    return spark.createDataFrame(rows, "area_id long, period date, y double, slow double, fast double")


@pytest.fixture(scope="module")
def fitted(panel):
    return FE.HorizonFeatures("y", ["slow", "fast"], h=2, n=12).fit(panel)


def test_lag_settings(panel):
    got = {r["variable"]: r["lag"] for r in FE.lag_settings(panel, ["y", "slow", "fast"], h=2, n=12).collect()}
    assert got == {"y": 2, "slow": 4, "fast": 2}


def test_features_horizon_first_row(panel, fitted):
    feats = fitted.transform(panel).orderBy("period").collect()
    assert len(feats) == 10
    first = feats[0]
    assert first["period"] == dt.date(2020, 5, 1)
    assert first["y"] == 14 and first["lag_y"] == 11 and first["lag_slow"] == 100 and first["lag_fast"] == 8
    assert first["period_decimal"] == pytest.approx(2020.330601, abs=1e-6)


def test_split_and_naive(panel, fitted):
    split = FE.time_split(fitted.transform(panel))
    test = [r["period"] for r in split.where("split = 'test'").orderBy("period").collect()]
    assert test == [dt.date(2021, 1, 1), dt.date(2021, 2, 1)]
    naive = E.naive_mae(split, "y", "lag_y").first()
    assert naive["naive_mae"] == pytest.approx(3.5) and naive["n_test"] == 2


def test_future_features(panel, fitted):
    fut = FE.future_features(panel, fitted, 2).orderBy("step").collect()
    assert [(r["lag_y"], r["lag_slow"], r["lag_fast"]) for r in fut] == [(26, 110, 20), (30, 111, 19)]
    assert fut[0]["period_decimal"] == pytest.approx(2021.161644, abs=1e-6)
    assert fut[1]["period_decimal"] == pytest.approx(2021.246575, abs=1e-6)
    assert all(r["status"] == "ok" for r in fut)


def test_future_row_reading_a_null_gets_status(spark):
    slow = list(SLOW)
    slow[10] = None  # 2020-11 unpublished as well
    rows = [(1, p, float(a), None if b is None else float(b), float(c)) for p, a, b, c in zip(months(14), Y, slow, FAST)]
    df = spark.createDataFrame(rows, "area_id long, period date, y double, slow double, fast double")
    model = FE.HorizonFeatures("y", ["slow", "fast"], h=2, n=12).fit(df)
    lags = {r["variable"]: r["lag"] for r in model.settings.collect()}
    assert lags["slow"] == 5
    fut = FE.future_features(df, model, 2).orderBy("step").collect()
    assert fut[1]["status"] == "missing_regressor" and fut[1]["lag_slow"] is None


def test_normalize_and_constant_column(spark, panel):
    z = FE.normalize(panel.withColumn("const", F.lit(3.0)), ["y", "const"])
    stats = z.agg(F.avg("y"), F.stddev_samp("y"), F.count("const")).first()
    assert stats[0] == pytest.approx(0, abs=1e-12) and stats[1] == pytest.approx(1)
    assert stats[2] == 0
    raw = panel.agg(F.avg("y"), F.stddev_samp("y")).first()
    assert raw[0] == 19 and raw[1] == pytest.approx(6.275716, abs=1e-6)


def test_correlation_rules(panel):
    corr = {(r["var_a"], r["var_b"]): r["corr"] for r in D.correlation_matrix(panel, ["y", "slow", "fast"]).collect()}
    assert corr[("y", "fast")] == pytest.approx(0.941643, abs=1e-6)
    assert corr[("fast", "y")] == corr[("y", "fast")]
    assert corr[("y", "slow")] is None and corr[("slow", "slow")] is None
    assert corr[("y", "y")] == 1.0


def test_exact_median_rules(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 4.0), ("a", 10.0), ("b", None), ("b", 5.0), ("c", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": None, "c": 7.0}
    skipped = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", skip_nulls=True).collect()}
    assert skipped["b"] == 5.0


@pytest.mark.parametrize("limit", [1, 100_000])
def test_exact_median_matches_numpy_on_large_groups(spark, limit):
    import numpy as np

    rng = np.random.default_rng(3)
    quotes = rng.normal(size=5_001).round(2)  # made-up quotes with many ties
    groups = {
        "hot": quotes, "even": quotes[:2_000], "ties": [3.0] * 4_000 + [1.0], "steep": 10.0 ** rng.integers(-300, 300, 501),
        "two ends": [-1e308] * 7 + [1e308] * 7, None: quotes[:999],
    }
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("gap", None), ("gap", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: r["median"] for r in exact_median(df, ["k"], "v", limit=limit).collect()}
    assert got == {**{k: pytest.approx(float(np.median(v))) for k, v in groups.items()}, "gap": None}


def test_first_keeps_a_null_first_value(spark):
    rows = [(1, "S", dt.datetime(2020, 1, 2), None), (1, "S", dt.datetime(2020, 1, 5), 5.0)]
    df = spark.createDataFrame(rows, "area_id long, series_code string, obs_ts timestamp, value double")
    assert resample_first(df).first()["value"] is None
    assert resample_first(df, skip_nulls=True).first()["value"] == 5.0


def _errors(spark, errs):
    rows = [(1, "m", p, 0.0, None if e is None else float(e)) for p, e in zip(months(len(errs)), errs)]
    return spark.createDataFrame(rows, "area_id long, model_id string, period date, prediction double, actual double")


def test_rolling_errors(spark):
    preds = _errors(spark, [1, 2, 3, 10])
    roll = [r["rolling_mae"] for r in E.rolling_mae(preds, 2).orderBy("period").collect()]
    assert roll == [None, 1.5, 2.5, 6.5]
    assert E.mean_rolling_mae(E.rolling_mae(preds, 2)).first()["score"] == pytest.approx(3.5)
    assert E.model_mae(preds).first()["mae"] == pytest.approx(4.0)
    gappy = _errors(spark, [1, None, 3, 5])
    roll = [r["rolling_mae"] for r in E.rolling_mae(gappy, 2).orderBy("period").collect()]
    assert roll == [None, None, None, 4.0]
    assert E.model_mae(gappy).first()["mae"] is None


def test_rolling_with_h1_equals_plain_mae(spark):
    preds = _errors(spark, [1, 2, 3, 10, 4])
    score = E.mean_rolling_mae(E.rolling_mae(preds, 1)).first()["score"]
    assert score == pytest.approx(E.model_mae(preds).first()["mae"])


def test_best_model_ties_and_nulls(spark):
    scores = spark.createDataFrame(
        [(1, "m1", 1, None), (1, "m2", 2, 2.0), (1, "m3", 3, 2.0), (2, "m1", 1, None)],
        "area_id long, model_id string, model_rank int, score double",
    )
    got = {r["area_id"]: (r["model_id"], r["status"]) for r in E.best_model(scores).collect()}
    assert got == {1: ("m2", "ok"), 2: (None, "no_scored_model")}


def test_kpi_text(spark):
    df = spark.createDataFrame([(1, 12.5, 13.0, 1 - 12.5 / 13.0), (2, 1234.5, 1000.0, -0.2345), (3, None, 5.0, None)],
                               "area_id long, model_score double, naive_mae double, reduction double")
    got = {r["area_id"]: r for r in E.kpi_labels(df).collect()}
    assert got[1]["compare_text"] == "12.5 Model Error vs 13 Baseline"
    assert got[1]["reduction_text"] == "3.8%"
    assert got[2]["model_text"] == "$1,234.50" and got[2]["reduction_text"] == "-23.5%"
    assert got[3]["model_text"] is None and got[3]["compare_text"] is None


def test_decimal_date(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2020, 3, 1),), (dt.date(2021, 3, 1),)], "period date")
    got = [r["period_decimal"] for r in FE.with_trend(df).orderBy("period").collect()]
    assert got == [2020.0, pytest.approx(2020 + 60 / 366), pytest.approx(2021 + 59 / 365)]
    assert math.isclose(got[1], 2020.163934, abs_tol=1e-6)
