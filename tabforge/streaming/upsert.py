"""Keep the current passenger table up to date from the version feed read as a stream.

A streaming ``max(struct(version order, payload))`` per key keeps one state row per passenger in the
checkpointed state store. The keys that a micro-batch changed are stored under its id, so a micro-batch
that is replayed after a restart replaces itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabforge.sources.manifest import KEY, VERSION_ORDER, latest_versions
from tabforge.streaming.batches import write_batch


def current_state(stream: DataFrame, key: str = KEY, order: Sequence[str] = VERSION_ORDER,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Streaming latest-version reduction: one state row per key in the state store."""
    return latest_versions(stream, key, order, columns)


def store_stream(state: DataFrame, root: str, checkpoint: str, trigger_once: bool = True):
    """Start writing the changed rows of each micro-batch under ``root``; returns the StreamingQuery."""
    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_batch(batch, root, f"stream-{batch_id:012d}"))
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def manifest_stream(spark: SparkSession, folder: str, schema: str | None = None, files_per_batch: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """Read the Parquet files in ``folder`` (optionally only the files, and the folders of files,
    matching ``file_glob``) as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema or MANIFEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # In braces even a plain name is a pattern; a stream refuses the plain path of a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


MANIFEST_SCHEMA = ("record_id bigint, PassengerId string, HomePlanet string, CryoSleep boolean, Cabin string, "
                   "Destination string, Age double, VIP boolean, RoomService double, FoodCourt double, "
                   "ShoppingMall double, Spa double, VRDeck double, Name string, Transported boolean, "
                   "updated_at timestamp, received_at timestamp")
