"""Market history: daily closes of market symbols."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.calendar import to_midnight


def distinct_market_days(market: DataFrame) -> DataFrame:
    """One row per (symbol, trade_date): landed copies of a day are identical."""
    return market.dropDuplicates(["symbol", "trade_date"])


def price_scan(
    market: DataFrame,
    symbols: Sequence[str] | None = None,
    start: str | None = "2000-01-01",
    end: str | None = None,
) -> DataFrame:
    """Adjusted closes as a series ``(series_code, obs_ts, value)``.

    The date bounds filter ``trade_date`` before de-duplication so they reach
    the Parquet scan; a null adjusted close stays null.
    """
    rows = market.select("symbol", "trade_date", "adjusted")
    if symbols is not None:
        rows = rows.where(F.col("symbol").isin(list(symbols)))
    if start is not None:
        rows = rows.where(F.col("trade_date") >= F.to_date(F.lit(start)))
    if end is not None:
        rows = rows.where(F.col("trade_date") <= F.to_date(F.lit(end)))
    return distinct_market_days(rows).select(
        F.col("symbol").alias("series_code"),
        to_midnight("trade_date").alias("obs_ts"),
        F.col("adjusted").alias("value"),
    )
