"""Shared preparation: the small panel, its roles and the forecasting features.

Every forecasting job starts the same way: build the small panel, learn
per-area lag settings on the whole panel (before any split), lag, drop
incomplete rows, split chronologically.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features as FE
from panelcast.operators import panel as P
from panelcast.sources.tables import Tables


@dataclass
class Prepared:
    """The small panel with its roles and fitted horizon-feature step."""

    panel: DataFrame
    target: str
    predictors: list[str]
    model: FE.HorizonFeaturesModel
    h: int
    n: int

    @property
    def columns(self) -> list[str]:
        return [self.target, *self.predictors]

    def features(self) -> DataFrame:
        return self.model.transform(self.panel)

    def split(self, prop: float = 0.8) -> DataFrame:
        return FE.time_split(self.features(), prop)


def small_panel_roles(t: Tables) -> tuple[DataFrame, str, list[str]]:
    """Small panel, its target column and predictor columns (panel order)."""
    meta = t.series_meta
    cols = P.panel_columns(meta, small_only=True)
    target = P.target_column(meta)
    panel = P.collect_panel(t.observations, t.market_history, meta, small_only=True)
    return panel, target, [c for c in cols if c != target]


def prepare(spark: SparkSession, root: str, h: int = 6, n: int = 12) -> Prepared:
    """Small panel plus horizon-feature settings learned on all of it."""
    t = Tables(spark, root)
    panel, target, predictors = small_panel_roles(t)
    model = FE.HorizonFeatures(target, predictors, h, n).fit(panel)
    return Prepared(panel, target, predictors, model, h, n)


def prepare_from_panel(panel: DataFrame, target: str, predictors: list[str], h: int, n: int) -> Prepared:
    """The same preparation over an already built panel."""
    model = FE.HorizonFeatures(target, predictors, h, n).fit(panel)
    return Prepared(panel, target, list(predictors), model, h, n)
