"""The project's feature chains as ``pyspark.ml`` pipelines.

``main_chain`` is the nine-stage passenger chain: type conversion, name initials, numeric and
categorical imputation, scaling, cabin features, categorical encoding, spending features and
member features.  As in the original workflow, amounts and age are z-scored *before* totals,
ratios, logs and age bins are derived from them (``scale_first=True``); ``scale_first=False``
derives those from raw values instead.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.features.assemble import FeatureAssembler
from tabforge.features.base import FittedEstimator, FittedModel
from tabforge.features.passenger import AmountFeatures, LocationFeatures, MemberFeatures
from tabforge.features.stages import CategoricalImputer, LabelEncoder, NumericImputer, OneHotEncoder, Standardizer
from tabforge.features.types import NameInitials, TypeConverter
from tabforge.sources.manifest import AMOUNTS, NUMERIC


class RenameModel(FittedModel):
    def apply(self, df, cfg, state):
        mapping = cfg["mapping"]
        return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns if c not in cfg["drop"]])


class Rename(FittedEstimator):
    """Rename and drop columns (no fitted state)."""

    model_class = RenameModel

    def __init__(self, mapping=None, drop=()):
        super().__init__(mapping=dict(mapping or {}), drop=list(drop))

    def fit_state(self, df, cfg):
        return {}


def main_chain(scale_first: bool = True, handle_unknown: str = "ignore", group_size: bool = True) -> Pipeline:
    """The nine-stage passenger chain (without the vector assembler).

    ``group_size=False`` leaves out the per-table group size, the one statistic that depends on
    the batch being transformed, so the fitted chain is a pure projection (stream-safe)."""
    scaler = Standardizer(NUMERIC, missing="nonfinite", scale=True)
    stages = [
        TypeConverter(0.05, narrow=True, cabin="Cabin"),
        NameInitials("Name"),
        NumericImputer(NUMERIC, "median", missing="nonfinite"),
        CategoricalImputer(["HomePlanet", "Destination", "CryoSleep", "VIP", "FirstNameInitial", "LastNameInitial"]),
    ]
    if scale_first:
        stages.append(scaler)
    stages += [
        LocationFeatures("Cabin", drop_source=True),
        Rename({"number_group": "Cabin_Number_Group", "side_p": "Cabin_Side_P", "front": "Cabin_Front",
                "back": "Cabin_Back"}, drop=["Cabin_num"]),
        OneHotEncoder({"deck": "Deck", "HomePlanet": "HP", "Destination": "Dest"}, drop_sources=True),
        LabelEncoder(["CryoSleep", "VIP", "FirstNameInitial", "LastNameInitial"], handle_unknown),
        AmountFeatures(AMOUNTS),
        MemberFeatures("PassengerId", "Age", "VIP", group_size=group_size),
    ]
    if not scale_first:
        stages.append(scaler)
    return Pipeline(stages=stages)


def model_pipeline(chain: Pipeline | None = None) -> Pipeline:
    """The chain followed by the assembler that produces the ``features`` vector."""
    chain = chain or main_chain()
    return Pipeline(stages=[*chain.getStages(), FeatureAssembler()])


def fit_features(train: DataFrame, chain: Pipeline | None = None) -> PipelineModel:
    return model_pipeline(chain).fit(train)


def feature_names(model: PipelineModel) -> list[str]:
    last: Transformer = model.stages[-1]
    return last.feature_names()
