"""Maintenance jobs: keep the current passenger table up to date, in batches or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.session import scratch_path
from tabforge.sources.manifest import KEY, MANIFEST_COLUMNS, current_manifest, read_table
from tabforge.streaming.batches import apply_days, read_current
from tabforge.streaming.scoring import fit_frozen_scorer, stream_predictions
from tabforge.streaming.upsert import current_state, manifest_stream, store_stream


def upsert_manifest(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Add the receipt days of the manifest feed that are new to the stored table, and return its current rows."""
    root = store_root or scratch_path(spark, "manifest-store")
    apply_days(read_table(spark, base, "manifest").select(*MANIFEST_COLUMNS), root)
    return read_current(spark, root).select(*MANIFEST_COLUMNS)


def stream_upsert_manifest(spark: SparkSession, base: str, store_root: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Read the manifest as a stream and maintain the current table; return it after the stream
    has caught up."""
    root = store_root or scratch_path(spark, "manifest-stream-store")
    state = current_state(manifest_stream(spark, base, file_glob="manifest.parquet"), columns=MANIFEST_COLUMNS)
    store_stream(state, root, checkpoint or f"{root}/checkpoint").awaitTermination()
    return read_current(spark, root).select(*MANIFEST_COLUMNS)


SCORE_SCHEMA = ("record_id bigint, PassengerId string, HomePlanet string, CryoSleep boolean, Cabin string, "
                "Destination string, Age double, VIP boolean, RoomService double, FoodCourt double, "
                "ShoppingMall double, Spa double, VRDeck double, Name string, "
                "updated_at timestamp, received_at timestamp")


def stream_score_arrivals(spark: SparkSession, base: str, store_root: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Fit features and a classifier once on the current manifest, then score manifest_score
    versions as they stream in, keeping each passenger's prediction for its newest version."""
    feats, model = fit_frozen_scorer(current_manifest(spark, base).cache())
    root = store_root or scratch_path(spark, "score-stream-store")
    stream = manifest_stream(spark, base, SCORE_SCHEMA, file_glob="manifest_score.parquet")
    stream_predictions(stream, feats, model, root, checkpoint or f"{root}/checkpoint").awaitTermination()
    return read_current(spark, root).select(KEY, "record_id", "Transported")
