"""Distribution tables behind histograms, box plots and violin plots, per label.

They work on wide rows: per-column statistics are computed in one aggregate grouped by the
label, the resulting small table (columns x label values rows) is broadcast back, and the
second pass aggregates again.  No sample is ever collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import finite


def _finite_long(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(F.col(c)).alias("x")) for c in columns])
    return (df.select(F.col(label), F.explode(items).alias("_r"))
            .select("_r.column_name", label, "_r.x").where(F.col("x").isNotNull()))


def histogram(df: DataFrame, columns: Sequence[str], label: str, bins: int = 50) -> DataFrame:
    """Counts per label in ``bins`` equal-width bins over each column's range across labels.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the maximum; a constant column
    puts every value in bin 1.  Empty bins are omitted.
    """
    long = _finite_long(df, columns, label)
    rng = long.groupBy("column_name").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    rng = rng.select("column_name", "lo", w.alias("w"))
    j = long.join(F.broadcast(rng), "column_name")
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1, F.lit(bins)))
    counted = j.select("column_name", label, b.alias("bin"), "lo", "w").groupBy(
        "column_name", label, "bin", "lo", "w").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "column_name", label, F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"), "count")


def box_stats(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values within 1.5 IQR, and outlier counts."""
    long = _finite_long(df, columns, label)
    q = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("column_name", label, "n", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                 F.get("q", 2).alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    j = long.join(F.broadcast(q), ["column_name", label])
    w = j.groupBy("column_name", label).agg(
        F.min(F.when(F.col("x") >= lo_fence, F.col("x"))).alias("whisker_low"),
        F.max(F.when(F.col("x") <= hi_fence, F.col("x"))).alias("whisker_high"),
        F.count_if((F.col("x") < lo_fence) | (F.col("x") > hi_fence)).alias("outliers"))
    return q.join(w, ["column_name", label]).select(
        "column_name", label, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def density(df: DataFrame, columns: Sequence[str], label: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, per column and label.

    Bandwidth h = s * n^(-1/5) (s the sample standard deviation); the grid runs from
    min - 2h to max + 2h.  Values are first counted per distinct value, so the n x grid work
    becomes (distinct values) x grid; the grid itself (points per column and label) is a small
    broadcast table.
    """
    long = _finite_long(df, columns, label)
    stats = long.groupBy("column_name", label).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"), F.min("x").alias("mn"), F.max("x").alias("mx"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = stats.select(
        "column_name", label, "n", "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        (F.col("mn") - 2 * F.col("h")).alias("g0"),
        ((F.col("mx") - F.col("mn") + 4 * F.col("h")) / F.lit(float(points - 1))).alias("step"))
    grid = grid.select("column_name", label, "n", "h", "point",
                       (F.col("g0") + F.col("point") * F.col("step")).alias("gx"))
    values = long.groupBy("column_name", label, "x").agg(F.count(F.lit(1)).alias("c"))
    j = values.join(F.broadcast(grid), ["column_name", label])
    z = (F.col("gx") - F.col("x")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z)
    agg = j.groupBy("column_name", label, "point", "gx", "n", "h").agg(F.sum(contrib).alias("k"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return agg.select("column_name", label, F.col("point").cast("int").alias("point"),
                      F.col("gx").alias("x"), (F.col("k") / norm).alias("density"))
