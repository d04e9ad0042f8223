"""Group sizes and group-level summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


HOT_GROUP_ROWS = 1_000_000
MAX_HOT_GROUPS = 10_000


def with_group_size(df: DataFrame, group: str | Column, size_col: str = "group_size",
                    group_col: str = "_group", hot_rows: int = HOT_GROUP_ROWS,
                    max_hot: int = MAX_HOT_GROUPS) -> DataFrame:
    """Attach the number of rows sharing each group value.

    Counts are a partial (map-side) aggregate, so even a group holding a large share of the rows
    is summed inside every map task and never gathered into one.  Joining the counts back is where
    a hot group would hurt, so hot groups take a separate path: the largest groups with at least
    ``hot_rows`` rows (at most ``max_hot`` of them, so the broadcast has a fixed bound) are joined
    map-side by broadcast.  For the regular shuffle join of the other groups' counts, a hot row's
    join key is replaced by a deterministic salt that matches nothing, which spreads hot rows
    evenly over the shuffle instead of sending a whole group to one task.  A window partitioned by
    the group would put a hot group into a single task.
    """
    g = F.col(group) if isinstance(group, str) else group
    keyed = df.withColumn(group_col, g)
    # NULL groups match neither join; dropping them up front gives both branches the same counts
    # subtree, so its shuffle runs once and is reused.
    sizes = keyed.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.count(F.lit(1)).alias(size_col))
    hot = sizes.where(F.col(size_col) >= hot_rows).orderBy(F.desc(size_col)).limit(max_hot) \
        .select(F.col(group_col).alias("_hot_key"), F.col(size_col).alias("_hot_size"))
    tagged = keyed.join(F.broadcast(hot), keyed[group_col] == F.col("_hot_key"), "left")
    is_hot = F.col("_hot_size").isNotNull()
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(1 << 20))
    tagged = tagged.withColumn("_jk", F.when(is_hot, F.lit(None)).otherwise(F.col(group_col))) \
        .withColumn("_js", F.when(is_hot, salt).otherwise(F.lit(0)).cast("bigint"))
    # Every group's count is on the regular path too: hot rows carry a NULL key there and match
    # nothing, while heavy groups beyond the broadcast bound still find their count.
    cold = sizes.select(
        F.col(group_col).alias("_ck"), F.lit(0).cast("bigint").alias("_cs"), F.col(size_col).alias("_cold_size"))
    joined = tagged.join(cold, (F.col("_jk") == F.col("_ck")) & (F.col("_js") == F.col("_cs")), "left")
    return joined.withColumn(size_col, F.coalesce(F.col("_hot_size"), F.col("_cold_size"))) \
        .drop("_hot_key", "_hot_size", "_jk", "_js", "_ck", "_cs", "_cold_size")


def group_sizes(df: DataFrame, group: str | Column, size_col: str = "size") -> DataFrame:
    g = F.col(group) if isinstance(group, str) else group
    return df.groupBy(g.alias("group_id")).agg(F.count(F.lit(1)).alias(size_col))
