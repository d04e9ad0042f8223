"""Base classes: stages whose settings and fitted state are JSON params (saveable, loadable)."""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame


class _JsonParams(Params):
    config = Param(Params._dummy(), "config", "stage settings as JSON", typeConverter=TypeConverters.toString)

    def cfg(self) -> dict:
        return json.loads(self.getOrDefault(self.config))


class FittedModel(Model, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage: ``config`` holds the settings, ``state`` the fitted statistics."""

    state = Param(Params._dummy(), "state", "fitted statistics as JSON", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(config="{}", state="{}")

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.state))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.apply(df, self.cfg(), self.fitted())

    def apply(self, df: DataFrame, cfg: dict, state: dict) -> DataFrame:
        raise NotImplementedError

    def output_columns(self) -> list[str]:
        return list(self.fitted().get("outputs", []))


class FittedEstimator(Estimator, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Subclasses set ``model_class`` and implement ``fit_state(df, cfg) -> dict``."""

    model_class: type[FittedModel] = FittedModel

    def __init__(self, **settings) -> None:
        super().__init__()
        self._setDefault(config="{}")
        self._set(config=json.dumps(settings))

    def fit_state(self, df: DataFrame, cfg: dict) -> dict:
        raise NotImplementedError

    def _fit(self, df: DataFrame) -> FittedModel:
        cfg = self.cfg()
        state = self.fit_state(df, cfg)
        model = self.model_class()
        model._set(config=json.dumps(cfg), state=json.dumps(state))
        return model
