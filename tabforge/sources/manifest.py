"""The passenger-manifest layout and the readers that turn its feeds into current tables.

The labelled feed (``manifest``) and the scoring feed (``manifest_score``) deliver record
*versions*: a record can be redelivered (same ``record_id``) or superseded by a later version of
the same passenger.  Almost every job works on the *current* table: per passenger the version
with the greatest ``(updated_at, received_at, record_id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column layout of the passenger tables.
KEY = "PassengerId"
LABEL = "Transported"
NOMINAL = ["HomePlanet", "Destination"]
FLAGS = ["CryoSleep", "VIP"]
AMOUNTS = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]
NUMERIC = ["Age"] + AMOUNTS
FEATURES = [
    "HomePlanet", "CryoSleep", "Cabin", "Destination", "Age", "VIP",
    "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck", "Name",
]
VERSION_ORDER = ["updated_at", "received_at", "record_id"]
MANIFEST_COLUMNS = ["record_id", KEY] + FEATURES + [LABEL, "updated_at", "received_at"]
SCORE_COLUMNS = ["record_id", KEY] + FEATURES + ["updated_at", "received_at"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def latest_versions(
    df: DataFrame,
    key: str | Sequence[str] = KEY,
    order: Sequence[str] = VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order..., payload...))`` grouped by key, so Spark combines
    versions map-side before the shuffle: a key holding a third of all rows is reduced inside each
    map task instead of being pulled whole into one reducer, as a window would do.  Redelivered
    copies share the whole order tuple and are identical, so they collapse to one row.

    ``columns`` limits the payload (and with it the Parquet read schema) to what the caller
    needs; the result keeps the input column order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    wanted = list(df.columns) if columns is None else [c for c in df.columns if c in set(columns) | set(keys)]
    payload = [c for c in wanted if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]).alias("_v")
    reduced = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return reduced.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in wanted])


def current_manifest(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current labelled table: one row per passenger, latest version."""
    cols = MANIFEST_COLUMNS if columns is None else list(dict.fromkeys([KEY, *columns]))
    src = read_table(spark, base, "manifest").select(*dict.fromkeys(cols + VERSION_ORDER))
    out = latest_versions(src, KEY, VERSION_ORDER, cols)
    return out


def current_scoring(spark: SparkSession, base: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The current scoring table: one row per passenger of ``manifest_score``, latest version."""
    cols = SCORE_COLUMNS if columns is None else list(dict.fromkeys([KEY, *[c for c in columns if c != LABEL]]))
    src = read_table(spark, base, "manifest_score").select(*dict.fromkeys(cols + VERSION_ORDER))
    return latest_versions(src, KEY, VERSION_ORDER, cols)


def training_and_scoring(spark: SparkSession, base: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Current labelled and scoring tables restricted to ``columns``."""
    return current_manifest(spark, base, columns), current_scoring(spark, base, columns)


def both_tables(train: DataFrame, score: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stack labelled and scoring rows with an ``is_training`` flag (label-free columns only)."""
    cols = [c for c in columns if c != LABEL]
    return train.select(*cols, F.lit(True).alias("is_training")).unionByName(
        score.select(*cols, F.lit(False).alias("is_training"))
    )

