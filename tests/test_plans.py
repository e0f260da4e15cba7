"""Plan shape: filters reach the scan, keyed work stays partitioned by key."""

from panelcast.plans import collect, explore
from panelcast.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_the_scan(spark, data_dir):
    plan = plan_text(collect.series_scan(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(obs_ts), GreaterThanOrEqual(obs_ts" in plan


def test_only_needed_columns_are_read(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.001")
    plan = plan_text(collect.price_scan(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<symbol:string,trade_date:date,adjusted:double>" in plan
    assert t.market_history.columns[2] == "open"


def test_keyed_windows_partition_by_area(spark, data_dir):
    plan = plan_text(explore.features_horizon(spark, f"{data_dir}/sf0.001"))
    assert "Window" in plan
    assert "SinglePartition" not in plan
