"""Replay of landings, lag screening, backtests and outlooks on small made-up series, worked out by hand."""

import datetime as dt

import pytest

from panelcast.forecast.outlook import series_outlook
from panelcast.operators.backtest import rolling_origin_backtest
from panelcast.operators.diagnostics import lag_screen
from panelcast.operators.replay import features_as_known
from panelcast.sources.tables import SCHEMAS


def day(text, hour=0):
    return dt.datetime.fromisoformat(text) + dt.timedelta(hours=hour)


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [
        ("A/PRICE_D", "price", "median", "area", "target", 1),
        ("A/STOCK_M", "stock", "first", "area", "regressor", 2),
        ("^IX", "index", "median", "market", "regressor", 3),
    ]
    full = [(c, v, "t", "p", "M", "u", r, s, role, True, n) for c, v, r, s, role, n in rows]
    return spark.createDataFrame(full, SCHEMAS["series_meta"])


def known(spark, catalog, landed, closes=()):
    obs = spark.createDataFrame(
        [(i, 1, code, day(ts), value, at) for i, (code, ts, value, at) in enumerate(landed)], SCHEMAS["observations"]
    )
    market = spark.createDataFrame([("^IX", dt.date.fromisoformat(d), *[c] * 4, 1, c) for d, c in closes], SCHEMAS["market_history"])
    rows = features_as_known(obs, market, catalog, "price", ["price", "stock", "index"], months=2).collect()
    return {str(r["period"])[:7]: tuple(r)[2:] for r in rows}


def test_values_are_those_that_were_out(spark, catalog):
    landed = [
        ("A/PRICE_D", "2020-01-05", 10.0, day("2020-01-06")),
        ("A/PRICE_D", "2020-01-07", 14.0, day("2020-02-01")),  # lands at the very start of February: known from March
        ("a/price_d ", "2020-02-03", 20.0, day("2020-02-04")),
        ("A/PRICE_D", "2020-03-03", 30.0, day("2020-03-04")),
        ("A/PRICE_D", "2020-04-03", 40.0, day("2020-04-04")),
        ("A/PRICE_D", "2020-05-03", 50.0, day("2020-05-04")),
        ("A/STOCK_M", "2020-01-01", 7.0, day("2020-02-10")),
        ("A/STOCK_M", "2020-02-01", 8.0, day("2020-03-10")),
        ("A/STOCK_M", "2020-02-01", None, day("2020-04-10")),  # February is taken back
    ]
    closes = [("2020-01-10", 1.0), ("2020-02-10", 2.0), ("2020-03-10", 3.0), ("2020-03-11", 5.0)]
    got = known(spark, catalog, landed, closes)
    assert got["2020-01"] == (dt.date(2019, 12, 1), 12.0, None, None, None, None, None, None)
    assert got["2020-03"] == (dt.date(2020, 2, 1), 30.0, 10.0, 2, None, None, 1.0, 2)
    assert got["2020-04"] == (dt.date(2020, 3, 1), 40.0, 20.0, 2, 7.0, 3, 2.0, 2)
    assert got["2020-05"] == (dt.date(2020, 4, 1), 50.0, 30.0, 2, 8.0, 3, 4.0, 2)
    later = known(spark, catalog, [*landed, ("A/PRICE_D", "2020-02-03", 99.0, day("2020-03-15"))], closes)
    assert later["2020-02"][1] == 99.0 and {k: v for k, v in later.items() if k != "2020-02"} == {k: v for k, v in got.items() if k != "2020-02"}


def test_a_value_that_was_taken_back_gives_way_to_an_older_one(spark, catalog):
    months = [("A/PRICE_D", f"2020-{m:02}-03", float(m), day(f"2020-{m:02}-04")) for m in range(1, 9)]
    stock = [("A/STOCK_M", "2020-01-01", 7.0, day("2020-01-10")), ("A/STOCK_M", "2020-02-01", 8.0, day("2020-02-10")),
             ("A/STOCK_M", "2020-02-01", -1.0, day("2020-04-10")), ("A/STOCK_M", "2020-02-01", 9.0, day("2020-06-10"))]
    got = known(spark, catalog, months + stock)
    assert {m: got[f"2020-{m:02}"][4:6] for m in range(4, 9)} == {4: (8.0, 2), 5: (8.0, 3), 6: (7.0, 5), 7: (7.0, 6), 8: (9.0, 6)}


def month(i):
    return dt.date(2000 + i // 12, i % 12 + 1, 1)


def test_any_column_is_screened_and_constants_have_no_rank(spark):
    rows = [(1, month(i), float(i % 5), float((i + 2) % 5), 3.0, None if i > 17 else float(i)) for i in range(20)]
    panel = spark.createDataFrame(rows, "area_id long, period date, price double, new_column double, new_flat double, other double")
    got = {(r["variable"], r["lag"]): r for r in lag_screen(panel, ["price", "new_column", "new_flat", "other"], "price", 5).collect()}
    assert len(got) == 20
    first = got["new_column", 2]  # its value two rows ago is the price now, four rows later
    assert got["new_column", 2]["n_pairs"] == 18 and got["price", 5]["corr"] == pytest.approx(1)
    exact = [lag for lag in range(1, 6) if got["new_column", lag]["corr"] == pytest.approx(1)]
    assert exact == [2] and first["family"] == "new" and first["family_rank"] == 1
    assert got["new_flat", 1]["corr"] is None and got["new_flat", 1]["family_rank"] is None
    assert [got["other", lag]["usable"] for lag in (1, 2, 3)] == [False, False, True]


def test_backtest_equals_a_refit_before_each_month(spark):
    y = [10.0, 12.0, 11.0, 15.0, 14.0, 18.0, 17.0, 21.0, 19.0, 24.0]
    panel = spark.createDataFrame([(1, month(i), v, v / 2 + i % 2) for i, v in enumerate(y)], "area_id long, period date, y double, x double")
    split = panel.selectExpr("*", "if(period < '2000-08-01', 'train', 'test') AS split")
    got = {(r["model_id"], r["step"]): r for r in rolling_origin_backtest(panel, split, "y", "x", 8).collect()}
    want = sum(abs(y[t] - (y[t - 2] + 2 * (y[t - 2] - y[0]) / (t - 2))) for t in (7, 8, 9)) / 3
    assert got["pin_rw_drift", 2]["mae"] == pytest.approx(want) and got["pin_rw_drift", 2]["n_forecasts"] == 3
    assert got["pin_rw", 1]["mae"] == pytest.approx((4 + 2 + 5) / 3)
    # From eight months before, only the last month has three values to fit.
    assert got["pin_rw", 7]["n_forecasts"] == 1 and ("pin_rw", 8) not in got


def test_outlook_of_series_without_an_area_and_with_yearly_steps(spark):
    rows = [(None, "trend", month(12 * i), 5.0 * i + 1) for i in range(10)] + [(None, "short", month(i), 1.0) for i in range(3)] + [(9, "two", month(i), 1.0) for i in range(2)]
    rows += [(3, "flat", month(i), 4.0) for i in range(6)] + [(3, "flat", month(6), None)]
    values = spark.createDataFrame(rows, "area_id long, value_name string, period date, value double")
    yearly = spark.createDataFrame([("trend",)], "value_name string")
    got = {(r["value_name"], r["step"]): r for r in series_outlook(values, yearly, steps=2).collect()}
    assert len(got) == 8
    trend, flat, short = got["trend", 2], got["flat", 1], got["short", 1]
    assert (trend["area_id"], trend["model_id"], trend["period"], trend["prediction"]) == (None, "pin_rw_drift", dt.date(2011, 1, 1), pytest.approx(56))
    assert (flat["area_id"], flat["model_id"], flat["period"], flat["prediction"], flat["test_mae"]) == (3, "pin_rw", dt.date(2000, 7, 1), 4.0, 0.0)
    assert (short["status"], short["model_id"], short["prediction"], short["period"]) == ("too_short", None, None, dt.date(2000, 4, 1))
