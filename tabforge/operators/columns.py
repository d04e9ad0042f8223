"""Column selection and re-attaching columns by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, names: Sequence[str] | None = None, dtype: str | None = None,
                   contains: str | None = None, drop: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """Choose columns by list, by type-name substring or by name substring; drop the listed ones
    that are present; fail clearly when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    cols = list(names) if names is not None else list(df.columns)
    if dtype:
        cols = [c for c in cols if dtype in df.schema[c].dataType.simpleString()]
    if contains:
        cols = [c for c in cols if contains in c]
    return df.select(*[c for c in cols if c not in set(drop)])


def attach_columns(df: DataFrame, other: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """Put separately built columns (ids, dummies, predictions) back beside their rows by key."""
    return df.join(other, on=key, how=how)
