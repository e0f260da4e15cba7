"""Diagnostics: missing-value profiles, correlations, lag plots, index audits, delays.

These are the tables behind the exploration charts, computed as grouped
aggregates so they scale with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_start, months_between_starts
from panelcast.operators.common import keyed_window
from panelcast.operators.features import lag_name, tail_null_counts
from panelcast.operators.panel import KEYS
from panelcast.operators.resample import exact_median

from panelcast.sources.observations import normalize_code


def missing_profile(panel: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Null count and share per key and column, in one aggregate."""
    counts = panel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot([*keys, "n_rows"], list(columns), "variable", "n_null")
    return long.select(
        *keys, "variable", "n_rows", F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )


def summarize_columns(
    panel: DataFrame,
    columns: Sequence[str],
    reducer: Callable[[Column], Column] = F.avg,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """One reducer applied to every column, one row per key; names are kept."""
    return panel.groupBy(*keys).agg(*[reducer(F.col(c)).alias(c) for c in columns])


def correlation_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Pearson correlation of every ordered column pair per key, as a long table.

    Null (never an error) when either column holds a null in the key's rows,
    is constant, or the key has fewer than two rows. Each unordered pair is
    aggregated once and mirrored; the diagonal is exactly 1 when defined.
    """
    cols = list(columns)
    n = F.count(F.lit(1))
    aggs = [n.alias("__n")]
    for c in cols:
        aggs += [F.count(c).alias(f"__c_{c}"), F.stddev_samp(c).alias(f"__s_{c}")]
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    for i, j in pairs:
        aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"__v_{i}_{j}"))
    stats = df.groupBy(*keys).agg(*aggs)

    def ok(c: str) -> Column:
        return (F.col(f"__c_{c}") == F.col("__n")) & (F.col("__n") >= 2) & (F.col(f"__s_{c}") > 0)

    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = F.when(ok(a), F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.when(ok(a) & ok(b), F.col(f"__v_{lo}_{hi}") / (F.col(f"__s_{a}") * F.col(f"__s_{b}")))
            cells.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), value.cast("double").alias("corr")))
    return stats.select(*keys, F.explode(F.array(*cells)).alias("__cell")).select(*keys, "__cell.*")


def lag_pairs(
    panel: DataFrame, column: str, target: str, lags: Sequence[int], keys: Sequence[str] = KEYS
) -> DataFrame:
    """(lag, lagged value, target) rows for a family of lags of one column."""
    w = keyed_window(keys)
    lagged = panel.select(
        *keys, "period", F.col(target).alias("target"), *[F.lag(column, n).over(w).alias(f"__l{n}") for n in lags]
    )
    cells = [
        F.struct(
            F.lit(n).cast("int").alias("lag"),
            F.lit(lag_name(column, n)).alias("lag_name"),
            F.col(f"__l{n}").alias("lag_value"),
        )
        for n in lags
    ]
    return lagged.select(*keys, "period", "target", F.explode(F.array(*cells)).alias("__l")).select(
        *keys, "period", "__l.lag", "__l.lag_name", "__l.lag_value", "target"
    )


def lag_screen(
    panel: DataFrame, columns: Sequence[str], target: str, max_lag: int = 12, n: int = 12, keys: Sequence[str] = KEYS
) -> DataFrame:
    """How closely the target follows each lag of each column, ranked within families of columns.

    ``columns`` are in panel order. The panel is made long first, so that any
    number of columns takes one window and one aggregate over ``max_lag`` pairs. A
    family is what a column's name has before its first underscore. A lag is
    ``usable`` if it reaches behind the nulls in the column's last ``n`` rows; only
    usable lags are ranked, by the size of their correlation.
    """
    lags = range(1, max_lag + 1)
    window = keyed_window([*keys, "variable"])
    rows = panel.select(*keys, "period", F.col(target).alias("__target"), *columns)
    long = rows.unpivot([*keys, "period", "__target"], list(columns), "variable", "value")
    ahead = long.select(*keys, "variable", "value", *[F.lead("__target", lag).over(window).alias(f"t{lag}") for lag in lags])
    both = {lag: F.col(f"t{lag}").isNotNull() & F.col("value").isNotNull() for lag in lags}

    def co_moments(lag: int) -> Column:
        x, y = (F.when(both[lag], F.col(c)) for c in ("value", f"t{lag}"))
        spread = F.stddev_pop(x) * F.stddev_pop(y)
        return F.struct(
            F.lit(lag).alias("lag"), F.count(x).alias("n_pairs"), F.when(spread > 0, F.covar_pop(x, y) / spread).alias("corr")
        ).alias(f"l{lag}")

    stats = ahead.groupBy(*keys, "variable").agg(*[co_moments(lag) for lag in lags])
    cells = stats.select(*keys, "variable", F.explode(F.array(*[f"l{lag}" for lag in lags])).alias("cell")).select(*keys, "variable", "cell.*")
    position = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("variable"))
    found = cells.join(tail_null_counts(panel, columns, n, keys), [*keys, "variable"]).select(
        *keys, "variable", "lag", F.substring_index("variable", "_", 1).alias("family"), "n_pairs",
        F.when(F.col("n_pairs") >= 3, F.col("corr")).alias("corr"), (F.col("lag") > F.col("tail_nulls")).alias("usable"),
    )
    ranked = F.col("usable") & F.col("corr").isNotNull()
    order = Window.partitionBy(*keys, "family", ranked).orderBy(F.abs("corr").desc(), position, "lag")
    return found.withColumn("family_rank", F.when(ranked, F.row_number().over(order)))


def smooth_curve(x: np.ndarray, y: np.ndarray, grid: np.ndarray, span: float) -> np.ndarray:
    """Local quadratic fits (tricube weights) of ``y`` on sorted ``x`` at each grid point; NaN where singular.

    The nearest points of a grid point stand side by side in the sorted array, so
    its bandwidth is the reach of the closest run of that many points.
    """
    count = int(span * len(x))
    reach = np.maximum(grid[:, None] - x[: len(x) - count + 1], x[count - 1 :] - grid[:, None]).min(1)[:, None]
    u = x - grid[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        far = np.minimum(np.abs(u) / reach, 1)
        near = 1 - far * far * far
        powers = [np.where(reach > 0, near * near * near, 0.0)]
        for _ in range(4):
            powers.append(powers[-1] * u)
        s = [p.sum(1) for p in powers]
        t = [p @ y for p in powers[:3]]
        # Normal equations with rows [s0 s1 s2], [s1 s2 s3], [s2 s3 s4]; the intercept by Cramer's rule.
        minors = s[2] * s[4] - s[3] ** 2, s[1] * s[4] - s[2] * s[3], s[1] * s[3] - s[2] ** 2
        whole = s[0] * minors[0] - s[1] * minors[1] + s[2] * minors[2]
        own = t[0] * minors[0] - t[1] * minors[1] + t[2] * minors[2]
        return np.where(np.abs(whole) > 1e-12 * np.abs(s[0] * s[2] * s[4]), own / whole, np.nan)


def lag_smooth(
    pairs: DataFrame,
    grid_size: int = 80,
    span: float = 0.75,
    min_points: int = 5,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Local quadratic (LOESS, degree 2, tricube) smooth of target on lag value.

    Per (key, lag) the curve is evaluated on ``grid_size`` evenly spaced points.
    A group is one monthly series, which fits in one sorted array. Null when a
    group has fewer than ``min_points`` points, no spread, or a singular fit.
    """
    group = [*keys, "lag"]
    points = pairs.where(F.col("lag_value").isNotNull() & F.col("target").isNotNull())
    series = points.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("lag_value", "target"))).alias("points"))

    @F.arrow_udf("array<struct<x:double,fitted:double>>")
    def curves(lists: pa.Array) -> pa.Array:
        out = []
        for row in lists:
            x, y = (row.values.field(i).to_numpy() for i in range(2))
            grid = x[0] + np.arange(grid_size) * (x[-1] - x[0]) / (grid_size - 1)
            fits = len(x) >= min_points and x[-1] > x[0]
            fitted = smooth_curve(x, y, grid, span) if fits else np.full(grid_size, np.nan)
            out.append([{"x": a, "fitted": None if np.isnan(b) else b} for a, b in zip(grid.tolist(), fitted.tolist())])
        return pa.array(out, pa.list_(pa.struct([("x", pa.float64()), ("fitted", pa.float64())])))

    return series.select(*group, F.posexplode(curves("points")).alias("at", "point")).select(
        *group, (F.col("at") + 1).alias("grid_index"), "point.x", "point.fitted"
    )


def time_index_audit(obs: DataFrame, meta: DataFrame) -> DataFrame:
    """Per (area, series): rows, null and duplicated timestamps, and missing months.

    Exact repeats (same obs_id) count once. A duplicated timestamp is a
    revision; a missing month is a calendar month between a monthly series'
    first and last period with no row.
    """
    cat = meta.select(normalize_code("series_code").alias("series_code"), "frequency")
    rows = (
        obs.dropDuplicates(["obs_id"])
        .select("area_id", normalize_code("series_code").alias("series_code"), "obs_ts")
        .join(cat, "series_code")
    )
    per_ts = rows.groupBy("area_id", "series_code", "frequency", "obs_ts").agg(F.count(F.lit(1)).alias("k"))
    per_series = per_ts.groupBy("area_id", "series_code", "frequency").agg(
        F.sum("k").alias("n_rows"),
        F.sum(F.when(F.col("obs_ts").isNull(), F.col("k")).otherwise(0)).alias("null_index"),
        F.count_if(F.col("obs_ts").isNotNull() & (F.col("k") > 1)).alias("duplicate_index"),
        F.min("obs_ts").alias("__first"),
        F.max("obs_ts").alias("__last"),
        F.countDistinct(month_start("obs_ts")).alias("__months"),
    )
    span = months_between_starts(month_start("__last"), month_start("__first")) + 1
    missing = F.when(F.col("frequency") == "M", F.coalesce(span - F.col("__months"), F.lit(0)))
    return per_series.select(
        "area_id",
        "series_code",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("null_index").cast("bigint").alias("null_index"),
        F.col("duplicate_index").cast("bigint").alias("duplicate_index"),
        missing.cast("bigint").alias("missing_months"),
    )


def publication_delay_profile(current: DataFrame, span_end: str = "2020-02-01", late_days: int = 60) -> DataFrame:
    """How far behind each series is, and how late its rows land.

    ``months_behind`` counts months from the series' last period to
    ``span_end``; landing delay is in calendar days; a row is late when it
    lands more than ``late_days`` after the last day of its month.
    """
    rows = current.where(F.col("value").isNotNull()).select(
        "area_id",
        "series_code",
        "obs_ts",
        F.datediff(F.to_date("landed_at"), F.to_date("obs_ts")).cast("double").alias("landing_days"),
        (F.datediff(F.to_date("landed_at"), F.last_day("obs_ts")) > late_days).alias("late"),
    )
    keys = ["area_id", "series_code"]
    base = rows.groupBy(*keys).agg(
        F.max("obs_ts").alias("__last_ts"), F.count_if("late").cast("bigint").alias("late_rows")
    )
    med = exact_median(rows, keys, "landing_days").select(*keys, F.col("median").alias("median_landing_days"))
    from panelcast.operators.common import null_safe_join

    out = null_safe_join(base, med, keys)
    last_period = month_start("__last_ts")
    return out.select(
        *keys,
        last_period.alias("last_period"),
        months_between_starts(F.to_date(F.lit(span_end)), last_period).alias("months_behind"),
        "median_landing_days",
        "late_rows",
    )
