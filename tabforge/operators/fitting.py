"""Fitted statistics: one aggregate job whose single result row is collected as plain values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def collect_stats(df: DataFrame, exprs: dict[str, Column]) -> dict:
    """Evaluate several aggregates in one pass and return them as a dict.

    Only the aggregated row reaches the driver; the values are then inlined as literals, so later
    projections constant-fold them and need no join with a statistics table.
    """
    if not exprs:
        return {}
    row = df.agg(*[e.alias(k) for k, e in exprs.items()]).first()
    return row.asDict()
