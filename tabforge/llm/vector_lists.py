"""Reading vectors from Arrow list columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(column: str) -> Column:
    """Whether a vector is present, finite and not zero."""
    v = F.col(column)
    return F.coalesce(F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a list column, all of one length, as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def of_common_length(rows: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector has the most frequent length, and that length; 0 for an empty table."""
    top = rows.groupBy(F.size(column).alias("d")).count().orderBy(F.desc("count"), "d").first()
    return (rows.where(F.size(column) == top["d"]), top["d"]) if top else (rows, 0)
