"""Declared schemas of the landed tables and their readers.

Every table is read with its schema declared up front: no inference pass over
the files, and a renamed or retyped column fails loudly instead of silently
changing the plan. Readers return lazy DataFrames, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDER_STRUCT = T.StructType(
    [T.StructField(name, T.IntegerType()) for name in ("p", "d", "q", "sp", "sd", "sq", "m")]
)

SCHEMAS: dict[str, T.StructType] = {
    "observations": T.StructType(
        [
            T.StructField("obs_id", T.LongType()),
            T.StructField("area_id", T.LongType()),
            T.StructField("series_code", T.StringType()),
            T.StructField("obs_ts", T.TimestampType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    ),
    "areas": T.StructType(
        [
            T.StructField("area_id", T.LongType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("area_name", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("opened_on", T.DateType()),
        ]
    ),
    "forecast_requests": T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("area_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("horizon", T.IntegerType()),
            T.StructField("lookback", T.IntegerType()),
            T.StructField("levels", T.ArrayType(T.DoubleType())),
            T.StructField("as_of_month", T.DateType()),
            T.StructField("spec_set", T.StringType()),
        ]
    ),
    "market_history": T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("trade_date", T.DateType()),
            T.StructField("open", T.DoubleType()),
            T.StructField("high", T.DoubleType()),
            T.StructField("low", T.DoubleType()),
            T.StructField("close", T.DoubleType()),
            T.StructField("volume", T.LongType()),
            T.StructField("adjusted", T.DoubleType()),
        ]
    ),
    "series_meta": T.StructType(
        [
            T.StructField("series_code", T.StringType()),
            T.StructField("value_name", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("provider", T.StringType()),
            T.StructField("frequency", T.StringType()),
            T.StructField("unit", T.StringType()),
            T.StructField("reducer", T.StringType()),
            T.StructField("scope", T.StringType()),
            T.StructField("role", T.StringType()),
            T.StructField("small_panel", T.BooleanType()),
            T.StructField("panel_position", T.IntegerType()),
        ]
    ),
    "model_specs": T.StructType(
        [
            T.StructField("model_id", T.StringType()),
            T.StructField("spec_set", T.StringType()),
            T.StructField("model_rank", T.IntegerType()),
            T.StructField("label", T.StringType()),
            T.StructField("regressors", T.ArrayType(T.StringType())),
            T.StructField("arima_order", ORDER_STRUCT),
            T.StructField("has_constant", T.BooleanType()),
        ]
    ),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table ``{root}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the landed tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        from panelcast.session import configure

        self.spark = configure(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
