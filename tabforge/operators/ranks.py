"""Running aggregates over a sorted key at scale: average ranks, dense codes, prefix maxima.

A window ordered by the key and partitioned only by a group would put every row of a large
group into one task.  Instead the rows are range-partitioned on (group, key) into buckets, so a
large group is spread over many buckets.  Each bucket's aggregate per group is computed, the
running aggregate of earlier buckets is formed per group (that table holds at most one row per
group and bucket, so no group has more rows than there are buckets), joined back, and the
running aggregate is finished inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(values: DataFrame, groups: Sequence[str], order: str, buckets: int | None) -> DataFrame:
    from tabforge.session import checkpoint_root
    spark = values.sparkSession
    checkpoint_root(spark)
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Checkpointed so that both passes below see the same bucket for every row, even when a task
    # is re-run after an executor loss.
    return values.repartitionByRange(n, *[F.col(g) for g in groups], F.col(order)) \
        .withColumn("_bucket", F.spark_partition_id()).checkpoint(eager=True)


def running_before(values: DataFrame, groups: Sequence[str], order: str, value: str, how: str = "sum",
                   out: str = "before", frame: str = "rows", buckets: int | None = None) -> DataFrame:
    """Add ``out`` = aggregate (``sum`` or ``max``) of ``value`` over the rows of the same group
    that come strictly before this row in ``order``.

    ``frame='range'`` treats rows with an equal (numeric) ``order`` as not before each other;
    ``'rows'`` expects ``order`` to be unique within a group.  Sums start at 0, maxima at NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    ranged = _bucketed(values, groups, order, buckets)
    per_bucket = ranged.groupBy(*groups, "_bucket").agg(agg(value).alias("_b"))
    by_group = Window.partitionBy(*groups) if groups else Window
    prior = by_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*groups, "_bucket", agg("_b").over(prior).alias("_carry"))
    joined = ranged.join(carry, [*groups, "_bucket"])
    inner = Window.partitionBy(*groups, "_bucket").orderBy(order)
    inner = inner.rangeBetween(Window.unboundedPreceding, -1) if frame == "range" else \
        inner.rowsBetween(Window.unboundedPreceding, -1)
    within = agg(value).over(inner)
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(within, F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), within)
    return joined.withColumn(out, combined).drop("_bucket", "_carry")


def weight_before(values: DataFrame, groups: Sequence[str], order: str, weight: str,
                  buckets: int | None = None, before_col: str = "before") -> DataFrame:
    """Total ``weight`` of earlier rows of the same group (``order`` unique within a group)."""
    return running_before(values, groups, order, weight, "sum", before_col, "rows", buckets)


def seeded_hash(key: Column, seed: int) -> Column:
    """A portable 60-bit hash: the first 15 hex digits of md5('<seed>:<key>') as a bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def hash_rank(df: DataFrame, key: str, seed: int, groups: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """0-based rank of each row by (seeded hash of key, key) within its group, computed at scale."""
    keyed = df.withColumn("_h", F.struct(seeded_hash(F.col(key), seed).alias("h"), F.col(key).alias("k"))) \
        .withColumn("_one", F.lit(1))
    ranked = weight_before(keyed, list(groups), "_h", "_one", before_col=out)
    return ranked.drop("_h", "_one").withColumn(out, F.col(out).cast("bigint"))
