"""Feature steps: lags, horizon-aware lags, trend, per-key scaling and the time split.

Every step is a set of Column expressions over one shared window spec
(``partitionBy(keys).orderBy(period)``), so Catalyst fuses all lags of a step
into one Window operator and one sort. Per-key learned state (scaling
statistics, lag settings) stays in DataFrames and is joined back; nothing per
key is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import decimal_date
from panelcast.operators.common import keyed_window
from panelcast.operators.panel import KEYS, append_future_rows, tail_rows

TREND = "period_decimal"


def lag_name(col: str, n: int | None = None) -> str:
    """Fixed lags are ``lag_{n}_{col}``; per-key (computed) lags ``lag_{col}``."""
    return f"lag_{col}" if n is None else f"lag_{n}_{col}"


def with_trend(df: DataFrame, period: str = "period") -> DataFrame:
    """Add the fractional-year trend regressor."""
    return df.withColumn(TREND, decimal_date(period))


def lag_features(
    panel: DataFrame,
    lags: dict[str, Sequence[int]],
    keys: Sequence[str] = KEYS,
    order_by_lag: bool = True,
) -> DataFrame:
    """Add fixed lags by row position; all lags share one window.

    ``lags`` maps a column to the lag offsets wanted. Columns are emitted lag
    by lag (all columns' lag 1, then lag 2...) when ``order_by_lag``.
    """
    w = keyed_window(keys)
    pairs = [(c, n) for c, ns in lags.items() for n in ns]
    if order_by_lag:
        pairs.sort(key=lambda cn: cn[1])
    return panel.select("*", *[F.lag(c, n).over(w).alias(lag_name(c, n)) for c, n in pairs])


def tail_null_counts(panel: DataFrame, columns: Sequence[str], n: int = 12, keys: Sequence[str] = KEYS) -> DataFrame:
    """Nulls per column among each key's last n rows (every null, not only a trailing run)."""
    counts = tail_rows(panel, n, keys).groupBy(*keys).agg(
        *[F.count_if(F.col(c).isNull()).cast("int").alias(c) for c in columns]
    )
    return counts.unpivot(list(keys), list(columns), "variable", "tail_nulls")


def lag_settings(
    panel: DataFrame, columns: Sequence[str], h: int, n: int = 12, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Usable lag per key and column: recent nulls + horizon.

    If a column's last k values are unpublished, row T + h reads row T - k:
    the newest published value, so no regressor has to be forecast.
    """
    return tail_null_counts(panel, columns, n, keys).select(
        *keys, "variable", (F.col("tail_nulls") + F.lit(h)).cast("int").alias("lag")
    )


def settings_wide(settings: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key with a ``lag_{col}`` integer column per variable."""
    return (
        settings.groupBy(*keys)
        .pivot("variable", list(columns))
        .agg(F.first("lag"))
        .select(*keys, *[F.col(c).cast("int").alias(f"__L_{c}") for c in columns])
    )


def horizon_lags(
    panel: DataFrame,
    settings: DataFrame,
    columns: Sequence[str],
    max_lag: int,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Lag each column by its per-key setting, counting rows.

    ``F.lag`` needs a literal offset, but here the offset is data. Each row
    instead gathers its trailing ``max_lag + 1`` values (a bounded frame) as
    structs, which keeps nulls in place, and picks the one L rows back.
    ``max_lag`` bounds every setting (look-back + horizon). The settings table
    has one row per key and joins on the key columns.
    """
    wide = settings_wide(settings, columns, keys)
    joined = panel.join(wide, list(keys), "left")
    frame = keyed_window(keys).rowsBetween(-max_lag, 0)
    picked = []
    for c in columns:
        hist = F.collect_list(F.struct(F.col(c).alias("v"))).over(frame)
        idx = -(F.col(f"__L_{c}") + 1)
        picked.append(
            F.when(
                F.col(f"__L_{c}").isNotNull() & (F.col(f"__L_{c}") <= max_lag) & (F.size(hist) + idx >= 0),
                F.try_element_at(hist, idx.cast("int")).getField("v"),
            ).alias(lag_name(c))
        )
    out = joined.select(*panel.columns, *picked)
    return out


def features_horizon(
    panel: DataFrame,
    settings: DataFrame,
    target: str,
    predictors: Sequence[str],
    max_lag: int,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Forecasting features: trend + horizon-aware lags of target and predictors.

    Raw predictors are dropped, then rows with a null trend or lag; a null
    target keeps its row, which lets future rows through.
    """
    cols = [target, *predictors]
    lagged = horizon_lags(panel.select(*keys, "period", *cols), settings, cols, max_lag, keys)
    feats = with_trend(lagged).select(
        *keys, "period", target, TREND, *[lag_name(c) for c in cols]
    )
    return feats.dropna(how="any", subset=[TREND, *[lag_name(c) for c in cols]])


class _TableWriter(MLWriter):
    """Writes a model's parameters and its learned table."""

    def __init__(self, model: KeyedModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.learned.write.parquet(f"{path}/learned")


class _TableReader(MLReader):
    def __init__(self, kind: type[KeyedModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> KeyedModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(self.sparkSession.read.parquet(f"{path}/learned"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class KeyedModel(Model, MLReadable, MLWritable):
    """A fitted step that keeps what it learned in a table with rows for each key.

    It is a Spark ML model: it works in a ``Pipeline``, and can be saved by one
    session and loaded by another.
    """

    def __init__(self, learned: DataFrame | None = None):
        super().__init__()
        self.learned = learned

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)


class _HorizonParams(Params):
    targetCol = Param(Params._dummy(), "targetCol", "column to forecast", TypeConverters.toString)
    predictorCols = Param(Params._dummy(), "predictorCols", "columns to lag beside the target", TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns that tell series apart", TypeConverters.toListString)
    horizon = Param(Params._dummy(), "horizon", "months to forecast", TypeConverters.toInt)
    lookback = Param(Params._dummy(), "lookback", "last rows whose nulls tell the publication delay", TypeConverters.toInt)

    @property
    def target(self) -> str:
        return self.getOrDefault(self.targetCol)

    @property
    def predictors(self) -> list[str]:
        return self.getOrDefault(self.predictorCols)

    @property
    def keys(self) -> list[str]:
        return self.getOrDefault(self.keyCols)

    @property
    def columns(self) -> list[str]:
        return [self.target, *self.predictors]

    @property
    def max_lag(self) -> int:
        return self.getOrDefault(self.lookback) + self.getOrDefault(self.horizon)


class HorizonFeatures(Estimator, _HorizonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Trainable forecasting-feature step: learns per-key lag settings.

    ``fit`` learns settings on a panel; the returned :class:`HorizonFeaturesModel`
    replays them on any panel, for example one extended with future rows.
    """

    def __init__(self, target: str = "", predictors: Sequence[str] = (), h: int = 6, n: int = 12, keys: Sequence[str] = KEYS):
        super().__init__()
        self._set(targetCol=target, predictorCols=list(predictors), horizon=h, lookback=n, keyCols=list(keys))

    def _fit(self, dataset: DataFrame) -> HorizonFeaturesModel:
        h, n = self.getOrDefault(self.horizon), self.getOrDefault(self.lookback)
        return self._copyValues(HorizonFeaturesModel(lag_settings(dataset, self.columns, h, n, self.keys)))


class HorizonFeaturesModel(KeyedModel, _HorizonParams):
    """Fitted horizon-feature step; its table holds the lag of each key and variable."""

    @property
    def settings(self) -> DataFrame:
        return self.learned

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features_horizon(dataset, self.learned, self.target, self.predictors, self.max_lag, self.keys)

    def lagged(self, panel: DataFrame) -> DataFrame:
        """Horizon lags and trend without dropping any row."""
        return with_trend(horizon_lags(panel, self.learned, self.columns, self.max_lag, self.keys))


def time_split(features: DataFrame, prop: float = 0.8, keys: Sequence[str] = KEYS) -> DataFrame:
    """First floor(prop * n) rows of each key are 'train', the rest 'test'.

    Adds ``row_index`` (1-based, period order), ``n_rows`` and ``split``.
    Both windows share the key partitioning, so this is one shuffle.
    """
    w = keyed_window(keys)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = features.withColumn("row_index", F.row_number().over(w).cast("int")).withColumn("n_rows", n)
    cut = F.floor(F.lit(float(prop)) * F.col("n_rows"))
    return out.withColumn("split", F.when(F.col("row_index") <= cut, F.lit("train")).otherwise(F.lit("test")))


def future_features(
    panel: DataFrame,
    model: HorizonFeaturesModel,
    h: int,
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Regressor values of each key's next h months, from known data only.

    The panel is extended with null future rows and the already fitted lag
    settings are replayed over it; lags reach back into published history.
    Future rows are selected by flag, never by "last rows", so a null lag
    gives status ``missing_regressor`` instead of pulling in a history row.
    """
    cols = [model.target, *model.predictors]
    extended = append_future_rows(panel.select(*keys, "period", *cols), h, cols, keys)
    lagged = model.lagged(extended).where(F.col("is_future"))
    step = F.row_number().over(keyed_window(keys)).cast("int")
    lag_cols = [lag_name(c) for c in cols]
    ok = F.lit(True)
    for c in lag_cols:
        ok = ok & F.col(c).isNotNull()
    return lagged.select(
        *keys,
        step.alias("step"),
        "period",
        TREND,
        *lag_cols,
        F.when(ok, F.lit("ok")).otherwise(F.lit("missing_regressor")).alias("status"),
    )


class _ScaleParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    keyCols = Param(Params._dummy(), "keyCols", "columns that tell series apart", TypeConverters.toListString)


class Normalizer(Estimator, _ScaleParams, DefaultParamsReadable, DefaultParamsWritable):
    """Per-key z-scoring: mean and sample standard deviation of non-null values."""

    def __init__(self, columns: Sequence[str] = (), keys: Sequence[str] = KEYS):
        super().__init__()
        self._set(inputCols=list(columns), keyCols=list(keys))

    def _fit(self, dataset: DataFrame) -> NormalizerModel:
        columns = self.getOrDefault(self.inputCols)
        stats = dataset.groupBy(*self.getOrDefault(self.keyCols)).agg(
            *[F.avg(c).alias(f"__mean_{c}") for c in columns],
            *[F.stddev_samp(c).alias(f"__sd_{c}") for c in columns],
        )
        return self._copyValues(NormalizerModel(stats))


class NormalizerModel(KeyedModel, _ScaleParams):
    """Learned per-key statistics; zero or undefined spread, or an unseen key, gives null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        joined = dataset.join(self.learned, self.getOrDefault(self.keyCols), "left")
        scaled = {
            c: F.when(F.col(f"__sd_{c}") > 0, (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}"))
            for c in self.getOrDefault(self.inputCols)
        }
        return joined.select(*[scaled[c].alias(c) if c in scaled else F.col(c) for c in dataset.columns])


def normalize(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS) -> DataFrame:
    """Z-score columns per key, learned and applied on the same table."""
    return Normalizer(columns, keys).fit(df).transform(df)


def derive_net_imports(panel: DataFrame, imports: str = "demand_imports", exports: str = "supply_exports") -> DataFrame:
    """Net imports = imports - exports; null when either is null."""
    return panel.withColumn("net_imports", F.col(imports) - F.col(exports))
