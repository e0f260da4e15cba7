"""Small DataFrame building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other.

    National series carry a null area_id and must still meet their own rows.
    ``<=>`` keeps this an equi-join, so Spark can still hash-partition or
    broadcast it.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    if how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], renamed[f"__r_{k}"]))
    return joined.drop(*[f"__r_{k}" for k in keys])


def all_present(c: Column | str) -> Column:
    """True when a group holds no null of ``c`` (an aggregate expression)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count(col) == F.count(F.lit(1))


def strict(agg, c: Column | str) -> Column:
    """Aggregate that is null as soon as one input is null, like R without na.rm."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(all_present(col), agg(col))


def keyed_window(keys: Sequence[str], order: str | Column = "period") -> Window:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def clean_measure(c: Column | str) -> Column:
    """Null for null, NaN or non-positive values; Spark counts NaN as present."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull() | F.isnan(col) | (col <= 0), F.lit(None).cast("double")).otherwise(col)


def unpivot_columns(df: DataFrame, ids: Sequence[str], cols: Sequence[str], var: str, val: str) -> DataFrame:
    """Wide to long with nulls kept (SQL UNPIVOT drops them by default)."""
    return df.unpivot(list(ids), list(cols), var, val)
