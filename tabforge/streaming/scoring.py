"""Score a stream of record versions with features and a model fitted once on labelled rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.models import classifiers as C
from tabforge.plans.chain import fit_features, main_chain
from tabforge.sources.manifest import KEY, VERSION_ORDER
from tabforge.streaming.upsert import current_state, store_stream

PREDICTION_COLUMNS = [KEY, "record_id", "Transported", "updated_at", "received_at"]


def fit_frozen_scorer(train: DataFrame):
    """Fit the stream-safe feature chain and a logistic regression once, on labelled rows."""
    feats: PipelineModel = fit_features(train, main_chain(group_size=False))
    x = feats.transform(train).select("features", F.col("Transported").cast("double").alias("label")).cache()
    model = C.logistic_regression(x.count()).fit(x)
    x.unpersist()
    return feats, model


def score_stream(stream: DataFrame, feats: PipelineModel, model) -> DataFrame:
    """Per arriving version: its key, version order and predicted label (no batch statistics)."""
    out = model.transform(feats.transform(stream))
    p = C.positive_score(out, "probability")
    return out.select(KEY, "record_id", (p > 0.5).alias("Transported"), "updated_at", "received_at")


def stream_predictions(stream: DataFrame, feats: PipelineModel, model, root: str, checkpoint: str, trigger_once: bool = True):
    """Store each passenger's prediction for its newest version under ``root``."""
    state = current_state(score_stream(stream, feats, model), KEY, VERSION_ORDER, PREDICTION_COLUMNS)
    return store_stream(state, root, checkpoint, trigger_once)
