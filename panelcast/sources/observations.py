"""Landed observations: validation, current values, scans and the series catalog.

Landed rows are raw: codes arrive lower-cased or padded, rows repeat, values
get revised by later rows, and some rows are invalid. Every downstream job
reads ``current_observations``, the one place where these rules live.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.common import clean_measure


# series_meta is a catalog: one row per known series code.

OBSERVATION_COLUMNS = ["area_id", "series_code", "obs_ts", "value", "obs_id", "landed_at"]
OBSERVATION_KEY = ["area_id", "series_code", "obs_ts"]


def normalize_code(c: Column | str) -> Column:
    """Series codes compare trimmed and upper-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def catalog_scopes(meta: DataFrame) -> DataFrame:
    """(code, scope) of every known series."""
    return meta.select(normalize_code("series_code").alias("__code"), F.col("scope").alias("__scope"))


def classify_observations(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Normalize codes and attach the reason a row is rejected (null when valid).

    Reasons, first failing check wins: ``null_obs_ts``, ``unknown_code``,
    ``missing_area`` (area-scoped code without an area) and
    ``unexpected_area`` (national code with an area).
    """
    scoped = obs.withColumn("series_code", normalize_code("series_code")).join(
        catalog_scopes(meta), F.col("series_code") == F.col("__code"), "left"
    )
    reason = (
        F.when(F.col("obs_ts").isNull(), F.lit("null_obs_ts"))
        .when(F.col("__code").isNull(), F.lit("unknown_code"))
        .when((F.col("__scope") == "area") & F.col("area_id").isNull(), F.lit("missing_area"))
        .when((F.col("__scope") == "national") & F.col("area_id").isNotNull(), F.lit("unexpected_area"))
    )
    return scoped.withColumn("reject_reason", reason).drop("__code", "__scope")


def latest_revision(valid: DataFrame) -> DataFrame:
    """One row per (area_id, series_code, obs_ts): the latest landed revision.

    Ties on landed_at go to the larger obs_id; exact repeats collapse. This is
    a hash aggregate with map-side partial aggregation (no sort of the whole
    table), and its key includes the timestamp, so a hot area spreads over
    many groups. Values are cleaned after the winner is chosen: a null, NaN
    or non-positive winner stays current with a null value.
    """
    win = F.max(F.struct("landed_at", "obs_id", "value")).alias("__w")
    return valid.groupBy(*OBSERVATION_KEY).agg(win).select(
        "area_id",
        "series_code",
        "obs_ts",
        clean_measure(F.col("__w.value")).alias("value"),
        F.col("__w.obs_id").alias("obs_id"),
        F.col("__w.landed_at").alias("landed_at"),
    )


def current_observations(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Current value of every valid observation key."""
    valid = classify_observations(obs, meta).where(F.col("reject_reason").isNull()).drop("reject_reason")
    return latest_revision(valid)


def day_range_filter(ts: str, start: str | None, end: str | None) -> Column:
    """Inclusive day range on a timestamp, written so Parquet can prune row groups.

    The end bound is exclusive at the next midnight, so any time on the end day
    is kept; comparing the raw column (not ``to_date(ts)``) keeps it pushable.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts) >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (F.col(ts) < F.to_timestamp(F.date_add(F.to_date(F.lit(end)), 1)))
    return cond


def series_scan(
    obs: DataFrame,
    meta: DataFrame,
    codes: Sequence[str],
    start: str | None,
    end: str | None,
) -> DataFrame:
    """Current observations of chosen codes on days from ``start`` to ``end``.

    The date filter is applied to the raw rows, before revisions are resolved:
    all revisions of a key share its timestamp, so the result is the same and
    the filter reaches the Parquet scan.
    """
    wanted = [c.strip().upper() for c in codes]
    raw = obs.where(day_range_filter("obs_ts", start, end)).where(normalize_code("series_code").isin(wanted))
    return current_observations(raw, meta).select("area_id", "series_code", "obs_ts", "value")


def frequency_suffix(code: Column) -> Column:
    """D, M, A, W or Q after the last underscore of the part after '/'; else null."""
    after = F.regexp_extract(code, r"^[^/]*/(.*)$", 1)
    last = F.substring_index(after, "_", -1)
    return F.when((F.instr(after, "_") > 0) & last.isin("D", "M", "A", "W", "Q"), last)


def series_catalog(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Provider, frequency, date range and counts per normalized code."""
    raw = (
        obs.select(normalize_code("series_code").alias("series_code"), "obs_ts")
        .groupBy("series_code")
        .agg(
            F.min("obs_ts").alias("first_ts"),
            F.max("obs_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    current = current_observations(obs, meta).groupBy("series_code").agg(F.count(F.lit(1)).alias("n_current"))
    known = catalog_scopes(meta).select(F.col("__code").alias("series_code"), F.lit(True).alias("known"))
    return (
        raw.join(current, "series_code", "left")
        .join(known, "series_code", "left")
        .select(
            "series_code",
            F.substring_index("series_code", "/", 1).alias("provider"),
            frequency_suffix(F.col("series_code")).alias("frequency"),
            "first_ts",
            "last_ts",
            "n_rows",
            F.coalesce("n_current", F.lit(0)).cast("bigint").alias("n_current"),
            F.coalesce("known", F.lit(False)).alias("known"),
        )
    )


def first_seen_rank(obs: DataFrame) -> DataFrame:
    """Codes in order of first appearance (smallest obs_id).

    The ranking window has no partition key, but it runs after the aggregate,
    over one row per distinct code.
    """
    firsts = obs.groupBy(normalize_code("series_code").alias("series_code")).agg(
        F.min("obs_id").alias("first_obs_id")
    )
    return firsts.select(
        "series_code",
        "first_obs_id",
        F.dense_rank().over(Window.orderBy("first_obs_id")).cast("int").alias("first_seen_rank"),
    )
