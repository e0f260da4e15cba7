"""Stored tables: keyed upserts are idempotent and keep the latest revision."""

import datetime as dt
import glob
import os

from panelcast.session import fresh_path

SCHEMA = "k long, part string, v double, landed long"


def _staged(spark):
    return glob.glob(f"{os.path.dirname(fresh_path(spark, 'x')).removeprefix('file:')}/staging-*")


def test_horizon_state_reload(spark, data_dir):
    from panelcast.plans import explore

    root = f"{data_dir}/sf0.001"
    a = explore.feature_state_store(spark, root)
    b = explore.features_horizon(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stored_feature_tables_have_no_folder_per_area(spark, tmp_path, monkeypatch):
    from panelcast.plans import explore

    names = list(explore.WIDE_LAGS)
    rows = [(area, dt.date(2015 + m // 12, m % 12 + 1, 1), *[float((m * (i + 2) + area) % 17 + 1) for i in range(len(names))])
            for area in range(5) for m in range(30)]
    panel = spark.createDataFrame(rows, "area_id long, period date, " + ", ".join(f"{n} double" for n in names))
    monkeypatch.setattr(explore, "full_panel", lambda *_: panel)
    monkeypatch.setattr(explore, "fresh_path", lambda *_: str(tmp_path))
    assert explore.explore_features(spark, "").count() == 5 * 64
    for name, rows_left in (("features_wide", 5 * 18), ("features_refined", 5 * 26)):
        assert not [p for p in (tmp_path / name).iterdir() if p.is_dir()]
        assert spark.read.parquet(str(tmp_path / name)).count() == rows_left
