"""Shards of bounded size by extendible hashing.

A directory over the leading bits of each row's hash names the shards. It starts with one bucket for
everything; a bucket over the byte limit splits on the next bit, alone, until all fit. The buckets
that a task would split one by one are found together: sizes are summed for every prefix length at
once, and a row's shard is its shortest prefix that fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabforge.session import checkpoint_root

SHARD_BYTES = 64 << 20
#: Bits by which one pass over the sizes can deepen the directory.
STEP_BITS = 12
HASH_BITS = 62
BROADCAST_BUCKETS = 100_000


def _prefix(bits: int):
    return F.shiftright("_hash", HASH_BITS - bits)


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The buckets over rows of ``sizes`` (_hash, _bytes): depth, prefix, n_bytes and n_rows.

    Buckets partition the hashes. One that is over the limit at full depth holds rows of equal hash,
    which no directory can part.
    """
    found, low, rest = None, 0, sizes
    while True:
        high = min(low + STEP_BITS, HASH_BITS)
        fine = rest.groupBy(_prefix(high).alias("_fine")).agg(F.sum("_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        levels = fine.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        levels = levels.groupBy("depth", F.expr(f"shiftright(_fine, {high} - depth)").alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows"))
        levels = levels.withColumn("fits", (F.col("n_bytes") <= limit) | (F.col("n_rows") == 1) | (F.col("depth") == HASH_BITS)).checkpoint()
        parent = levels.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("_up"), F.col("fits").alias("_up_fits"))
        leaves = (levels.where("fits").withColumn("_up", F.expr("shiftright(prefix, 1)")).join(parent, ["depth", "_up"], "left")
                  .where((F.col("depth") == low) | ~F.col("_up_fits")).select("depth", "prefix", "n_bytes", "n_rows"))
        found = leaves if found is None else found.union(leaves)
        over = levels.where((F.col("depth") == high) & ~F.col("fits")).select(F.col("prefix").alias("_over"))
        if over.isEmpty():
            return found
        rest = rest.join(over, _prefix(high) == F.col("_over"), "left_semi")
        low = high


def assign_shards(rows: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``rows`` with ``shard``, the bit string of its bucket, and ``shard_bytes``, the bucket's size.

    A row's size is that of its text in bytes, 0 for a null. The hash covers key and text, so rows that
    repeat a key still part; fully equal rows share a shard even when it is then over ``limit``, and a
    single row over the limit has a shard of its own. A table within the limit is one shard named "".
    Existing columns of these names are replaced.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.drop("shard", "shard_bytes")
    hashed = rows.withColumns({"_hash": F.shiftrightunsigned(F.xxhash64(key, text), 64 - HASH_BITS),
                               "_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long")})
    buckets = directory(hashed.select("_hash", "_bytes"), limit).checkpoint()
    base, n = buckets.agg(F.min("depth"), F.count("*")).first()
    base = base or 0
    named = buckets.select(
        F.expr(f"shiftright(prefix, depth - {base})").alias("_base"), "prefix", "depth",
        F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')")).alias("shard"), F.col("n_bytes").alias("shard_bytes"))
    # Rows meet buckets on the bits that all buckets have; a directory of checked size is broadcast.
    named = F.broadcast(named) if n <= BROADCAST_BUCKETS else named
    return (hashed.join(named, (_prefix(base) == F.col("_base")) & (F.expr(f"shiftright(_hash, {HASH_BITS} - depth)") == F.col("prefix")))
            .drop("_hash", "_bytes", "_base", "prefix", "depth"))


def write_shards(rows: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write each shard of ``rows`` as a folder of its own under ``path``, by one task."""
    assign_shards(rows, limit).drop("shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType, text: str = "text") -> DataFrame:
    """The rows that ``write_shards`` put under ``path``, of the given ``schema``, with ``shard`` and ``shard_bytes``."""
    # Named as a string, or else "010" would be read as the number 10; the shard "" is stored as null.
    rows = spark.read.schema(StructType([*schema.fields, StructField("shard", StringType())])).parquet(path).fillna("", "shard")
    sizes = rows.groupBy("shard").agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).alias("shard_bytes"))
    return rows.join(sizes, "shard").select(*schema.names, "shard", "shard_bytes")
