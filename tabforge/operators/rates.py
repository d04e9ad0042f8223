"""Outcome rates by category, bin or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def label_int(label: str) -> Column:
    return F.col(label).cast("int")


def rate_by(df: DataFrame, by: Sequence[str | Column], label: str,
            n_col: str = "n", rate_col: str = "rate") -> DataFrame:
    """Rows and share of positive labels per value of ``by``."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(n_col),
        F.avg(label_int(label)).alias(rate_col),
    )


def rate_by_columns(df: DataFrame, columns: dict[str, Column], label: str) -> DataFrame:
    """Long-format rates for several grouping expressions in one scan.

    Each row is exploded into one (column_name, value) pair per grouping expression, so a single
    partial aggregate covers all of them; NULL values are dropped, booleans become 'true'/'false'.
    """
    pairs = F.array(*[
        F.struct(F.lit(name).alias("column_name"), expr.cast("string").alias("value"))
        for name, expr in columns.items()
    ])
    long = df.select(F.explode(pairs).alias("p"), label_int(label).alias("_y")).select("p.*", "_y")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("rate")))


def crosstab(df: DataFrame, row: str, col: str, max_columns: int = 10000) -> DataFrame:
    """Zero-filled contingency table in long form, with row percentages to 2 places.

    Every pair of an observed row value and an observed column value is listed, even with count
    0.  The column vocabulary is bounded (``max_columns``), so it is inlined as a literal array and
    exploded per row value; observed pair counts are then joined on.  Values compare exactly, so
    case variants stay separate cells.
    """
    from pyspark.sql import Window
    both = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    vocab = [r[0] for r in both.select(col).distinct().limit(max_columns + 1).collect()]
    if len(vocab) > max_columns:
        raise ValueError(f"{col} has more than {max_columns} values; a crosstab would be too wide")
    pairs = both.groupBy(row, col).agg(F.count(F.lit(1)).alias("count"))
    grid = both.select(row).distinct().select(row, F.explode(F.array(*[F.lit(v) for v in sorted(vocab)])).alias(col))
    cells = grid.join(pairs, [row, col], "left").select(row, col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    total = F.sum("count").over(Window.partitionBy(row))
    return cells.select(row, col, "count", F.round(F.col("count") * 100.0 / total, 2).alias("row_percent"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k (each task keeps only its own best k)."""
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
