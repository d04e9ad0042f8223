"""A current table kept as the batches of versions that arrived, and reduced when it is read.

Each batch lies in a folder named by its id and is written with overwrite, so applying it again, or
after a stop halfway, leaves the same rows. Order of arrival doesn't matter: reading keeps, per key, the
newest version of all batches. Writing costs what a batch holds, never what the table holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import utc_date
from tabforge.sources.manifest import KEY, VERSION_ORDER, latest_versions


def write_batch(batch: DataFrame, root: str, batch_id: str) -> None:
    """Store one batch of versions under its id."""
    batch.write.mode("overwrite").parquet(f"{root}/versions/batch={batch_id}")


def read_current(spark: SparkSession, root: str, key: str = KEY, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """The newest version per key of all batches."""
    return latest_versions(spark.read.parquet(f"{root}/versions").drop("batch"), key, order)


def applied_days(spark: SparkSession, root: str) -> list[str]:
    """The receipt days recorded as applied, in order."""
    spark.createDataFrame([], "day string").write.mode("ignore").parquet(f"{root}/applied")
    return [r["day"] for r in spark.read.schema("day string").parquet(f"{root}/applied").distinct().orderBy("day").collect()]


def apply_days(feed: DataFrame, root: str, key: str = KEY, order: Sequence[str] = VERSION_ORDER, most: int | None = None) -> list[str]:
    """Store the first ``most`` receipt days of ``feed`` not applied yet, one batch per UTC day, and return them.

    All of them are written by one job over their range of the feed, each key's versions of a day reduced
    to the newest. The days are recorded once written; a stop before that means that they are written again.
    """
    spark = feed.sparkSession
    done = set(applied_days(spark, root))
    days = [str(r["day"]) for r in feed.select(utc_date("received_at").alias("day")).distinct().orderBy("day").collect()]
    days = [d for d in days if d not in done][:most]
    if days:
        day = utc_date("received_at")
        own = feed.where((F.col("received_at") >= F.lit(days[0]).cast("timestamp")) & day.isin([F.lit(d).cast("date") for d in days])).withColumn("batch", day.cast("string"))
        (latest_versions(own, [key, "batch"], order).write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{root}/versions"))
        spark.createDataFrame([(d,) for d in days], "day string").coalesce(1).write.mode("append").parquet(f"{root}/applied")
    return days
