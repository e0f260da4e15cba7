"""Replay of landings: monthly values as they stood at the start of each month.

An observation is current from its landing until a later revision of it lands.
Only the start of a month is ever asked for, so these intervals are kept in
months. A series' month gets a new version whenever one of its observations
changes, and a version is looked up for just those dates at which no newer month
was known for good.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import add_months, month_start, months_between_starts
from panelcast.operators.common import clean_measure, null_safe_join
from panelcast.operators.panel import PANEL_KEY, series_catalog_rows
from panelcast.operators.resample import reduce_values
from panelcast.session import written
from panelcast.sources.market import distinct_market_days
from panelcast.sources.observations import OBSERVATION_KEY, classify_observations

SERIES_MONTH = ["area_id", "value_name", "period"]


def landed_rows(obs: DataFrame, market: DataFrame, meta: DataFrame) -> DataFrame:
    """Every revision of the catalog's observations with the months in which it was current.

    ``since`` is the first month start after the row landed, ``until`` the one at
    which a revision had replaced it, null for the last. Revisions that didn't
    last until a month start are left out. Market closes are known on their day.
    """
    catalog = series_catalog_rows(meta).select("series_code", "value_name", "reducer", "scope")
    valid = classify_observations(obs, meta).where(F.col("reject_reason").isNull())
    since = add_months(month_start("landed_at"), 1)
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("landed_at", "obs_id")
    dated = valid.withColumn("since", since).withColumn("until", F.lead("since").over(order))
    lasting = dated.where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    columns = ["area_id", "value_name", "reducer", month_start("obs_ts").alias("period"), "obs_ts", "value", "since", "until"]
    observed = lasting.join(catalog.where("scope != 'market'"), "series_code").withColumn("value", clean_measure("value"))
    closes = distinct_market_days(market.select("symbol", "trade_date", "adjusted")).join(
        catalog.where("scope = 'market'"), F.col("symbol") == F.col("series_code")
    ).select(
        F.lit(None).cast("long").alias("area_id"), "value_name", "reducer", F.to_timestamp("trade_date").alias("obs_ts"),
        F.col("adjusted").alias("value"), add_months(month_start("trade_date"), 1).alias("since"), F.lit(None).cast("date").alias("until"),
    )
    return observed.select(*columns).unionByName(closes.select(*columns))


def monthly_versions(landed: DataFrame) -> DataFrame:
    """All values that a series' month has had: ``value`` from month start ``since`` up to ``until`` (null: to this day)."""
    starts = landed.select(*SERIES_MONTH, F.col("since").alias("version")).distinct()
    rows = null_safe_join(landed, starts, SERIES_MONTH).where(
        (F.col("since") <= F.col("version")) & (F.col("until").isNull() | (F.col("version") < F.col("until")))
    )
    values = reduce_values(rows.select(*SERIES_MONTH, "version", "reducer", "obs_ts", "value"), [*SERIES_MONTH, "version"])
    until = F.lead("version").over(Window.partitionBy(*SERIES_MONTH).orderBy("version"))
    return values.select(*SERIES_MONTH, "value", F.col("version").alias("since"), until.alias("until"))


def newest_known(versions: DataFrame, end: str) -> DataFrame:
    """The newest non-null month of each series at every month start before ``end``: ``known_by, month, value``.

    A month counts from its own end on, even if rows for it land earlier.
    """
    usable = versions.where(F.col("value").isNotNull()).withColumn("since", F.greatest("since", add_months("period", 1)))
    number = F.year("period") * 12 + F.month("period")
    newer = Window.partitionBy("area_id", "value_name").orderBy(-number).rangeBetween(Window.unboundedPreceding, -1)
    # From then on a newer month has a value that is never taken back.
    outdated = F.min(F.when(F.col("until").isNull(), F.col("since"))).over(newer)
    last = add_months(F.least("until", outdated, F.to_date(F.lit(end))), -1)
    dates = usable.withColumn("last", last).where(F.col("since") <= F.col("last")).select(
        "area_id", "value_name", F.col("period").alias("month"), "value",
        F.explode(F.sequence("since", "last", F.expr("interval 1 month"))).alias("known_by"),
    )
    return dates.groupBy("area_id", "value_name", "known_by").agg(
        F.max("month").alias("month"), F.max_by("value", "month").alias("value")
    )


def features_as_known(
    obs: DataFrame, market: DataFrame, meta: DataFrame, target: str, columns: Sequence[str], months: int = 6
) -> DataFrame:
    """For each month of an area's target, the newest values that were out ``months`` months earlier.

    ``known_{column}`` is the value, ``age_{column}`` how many months before the
    row's period it is for; both are null when nothing was known.
    """
    versions = written(monthly_versions(landed_rows(obs, market, meta)), "versions")
    panel = versions.where((F.col("value_name") == target) & F.col("until").isNull() & F.col("area_id").isNotNull()).select(
        *PANEL_KEY, add_months("period", 1 - months).alias("known_by"), F.col("value").alias(target)
    )
    end = panel.agg(add_months(F.max("known_by"), 1).cast("string")).first()[0] or "1970-01-01"
    known = newest_known(versions, end)
    found = F.max(F.struct("month", "value"))
    scopes = {r["value_name"]: r["scope"] for r in meta.select("value_name", "scope").collect()}
    for shared, keys in ((False, ["area_id", "known_by"]), (True, ["known_by"])):
        names = [c for c in columns if (scopes[c] != "area") == shared]
        if names:
            rows = known.where(F.col("area_id").isNull() if shared else F.col("area_id").isNotNull())
            panel = panel.join(rows.groupBy(*keys).pivot("value_name", names).agg(found).select(*keys, *[F.col(c).alias(f"__{c}") for c in names]), keys, "left")
    picked = [
        part for c in columns
        for part in (F.col(f"__{c}.value").alias(f"known_{c}"), months_between_starts("period", F.col(f"__{c}.month")).alias(f"age_{c}"))
    ]
    return panel.select(*PANEL_KEY, "known_by", target, *picked)
