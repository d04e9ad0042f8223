"""A manifest of a table as a Merkle graph: one root digest that vouches for every row.

Rows are the leaves of one tree per partition value, of ``FAN`` children a node; the roots of those
trees are the leaves of a tree above them. The nodes are stored by content: digest to children. A
leaf has an address, the digits of its rank in base ``FAN``, those of its tree first. A proof is read
by walking from the root along these digits, collecting at each node the children not taken; leaves
that share the first digits share that part of the walk. Read backwards, the collected segments are
what it takes to fold a row's digest up to the root again, and so to see whether the row is intact.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tabforge.operators.ranks import weight_before
from tabforge.session import scratch_path

FAN = 8
_SEGMENTS = "array<struct<left:string,right:string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the rows given, with ``address`` and ``subroot``. ``nodes``: digest and children."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; a null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digits(position: Column, size: Column) -> Column:
    """A leaf's path below its root: as many digits as the tree has levels, none if it is the root."""
    height = F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, FAN))).otherwise(0)
    return F.when(size > 1, F.lpad(F.conv(position.cast("string"), 10, FAN), height, "0")).otherwise("")


def _grow(leaves: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the nodes above ``leaves`` (tree, position, size, digest) and return the root of each tree.

    ``size`` is the number of nodes on the row's level of its tree, so a row of size 1 is a root.
    """
    spark = leaves.sparkSession
    level, roots, depth = leaves, [leaves.where("size = 1")], 0
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = (level.where("size > 1").groupBy("tree", F.floor(F.col("position") / FAN).alias("position"), F.ceil(F.col("size") / FAN).alias("size"))
                .agg(F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"].alias("children")))
        path = f"{folder}/{name}/level={depth}"
        runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(path)
        level = spark.read.parquet(path)
        roots.append(level.where("size = 1").select(*leaves.columns))
        largest, depth = -(-largest // FAN), depth + 1
    out = roots[0]
    for more in roots[1:]:
        out = out.unionByName(more)
    return out.select("tree", F.col("digest").alias("subroot"))


def build(rows: DataFrame, tree: str, digest: str, order: list[str]) -> Manifest:
    """Store the graph over ``rows``: one tree per value of ``tree``, its leaves sorted by ``order``.

    Trees are sorted by their value, null first, then bytewise. In ``order`` nulls come first too;
    rows that are equal in it stand by their digest, and fully equal rows are leaves of their own. An
    empty table has no nodes and no root. No task holds more than a range of the leaves.
    """
    spark = rows.sparkSession
    folder = scratch_path(spark, "merkle")
    keyed = rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"), F.col(digest).alias("digest"),
                        F.struct(*order, digest, F.monotonically_increasing_id().alias("tie")).alias("at"), F.lit(1).alias("one"))
    weight_before(keyed, ["tree"], "at", "one", before_col="position").drop("at", "one").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    subroots = _grow(leaves.drop("row").join(sizes, "tree").select("tree", "position", "size", "digest"), folder, "nodes")
    placed = weight_before(subroots.withColumn("one", F.lit(1)), [], "tree", "one", before_col="place").drop("one").withColumn("places", F.lit(sizes.count()))
    placed.write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    top = _grow(trees.select(F.lit("").alias("tree"), F.col("place").alias("position"), F.col("places").alias("size"), F.col("subroot").alias("digest")), folder, "top").first()
    written = [spark.read.parquet(f"{folder}/{name}/*") for name, size in (("nodes", sizes.agg(F.max("size")).first()[0] or 0), ("top", sizes.count())) if size > 1]
    nodes = spark.createDataFrame([], "digest string, children array<string>")
    for some in written:
        nodes = nodes.unionByName(some.select("digest", "children"))
    nodes.groupBy("digest").agg(F.first("children").alias("children")).write.parquet(f"{folder}/store")
    address = F.concat(_digits(F.col("place"), F.col("places")), _digits(F.col("position"), F.col("size")))
    addressed = leaves.join(sizes, "tree").join(trees, "tree").select("row.*", "subroot", address.alias("address"))
    return Manifest(addressed, spark.read.parquet(f"{folder}/store"), top and top["subroot"])


def _segment(children: Column, digit: Column) -> Column:
    """The children left and right of the one taken, as joined digests."""
    return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("left"), F.array_join(F.slice(children, digit + 2, F.lit(FAN)), "").alias("right"))


def prove(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add ``proof`` to rows that have an ``address``: the siblings at each level, the leaf's own first.

    The walk goes down one level at a time for all requests together and opens each node on their way
    once. A leaf that is the root itself has an empty proof; an address that leads nowhere has none.
    """
    spark = requests.sparkSession
    folder = scratch_path(spark, "proofs")
    run = F.when(F.length("address") > 0, F.expr("left(address, length(address) - 1)"))
    runs = requests.select(run.alias("run")).where("run is not null").distinct()
    runs.select(F.explode(F.transform(F.sequence(F.lit(0), F.length("run")), lambda n: F.substring("run", F.lit(1), n))).alias("way")).distinct().write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    deepest = ways.agg(F.max(F.length("way"))).first()[0]
    opened = frontier = spark.createDataFrame([("", manifest.root, [])], f"way string, digest string, path {_SEGMENTS}")
    for depth in range(0 if deepest is None else deepest + 1):
        path = f"{folder}/opened/depth={depth}"
        wanted = ways.where(F.length("way") == depth)
        frontier.join(wanted, "way").join(manifest.nodes, "digest").select("way", "path", "children").write.parquet(path)
        step = spark.read.parquet(path).select("way", "path", "children", F.posexplode("children").alias("digit", "digest"))
        frontier = step.select(F.concat("way", F.col("digit").cast("string")).alias("way"), "digest", F.concat("path", F.array(_segment(F.col("children"), F.col("digit")))).alias("path"))
        opened = spark.read.parquet(f"{folder}/opened")
    if deepest is None:
        return requests.withColumn("proof", F.when(F.col("address") == "", F.array().cast(_SEGMENTS)))
    found = requests.withColumn("_run", run).join(opened.select(F.col("way").alias("_run"), F.col("path").alias("_path"), F.col("children").alias("_children")), "_run", "left")
    last = _segment(F.col("_children"), F.expr("cast(right(address, 1) as int)"))
    whole = F.reverse(F.concat("_path", F.array(last)))
    return found.withColumn("proof", F.when(F.col("address") == "", F.array().cast(_SEGMENTS)).otherwise(whole)).drop("_run", "_path", "_children")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's own level upwards, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
