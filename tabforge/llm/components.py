"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tabforge.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from each node of ``edges`` (a, b): columns node, component.

    Every round first hangs the larger neighbours of a node on its smallest one, then does the same
    with the smaller neighbours, until each component is a star around its smallest id. Rounds grow
    with the logarithm of the longest chain. Minima are combined before the shuffle, and each round
    is checkpointed, so a lost executor costs one round. Nodes without another node are not listed.
    """
    checkpoint_root(edges.sparkSession)

    def star(pairs: DataFrame, keep) -> DataFrame:
        low = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        return pairs.join(low, "u").where(keep)

    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both, F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = star(large, F.lit(True)).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = hung.select("e.*").where("u != v").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
