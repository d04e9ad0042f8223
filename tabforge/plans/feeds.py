"""Feed jobs: reduce version feeds to current tables and measure redelivery and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import utc_date
from tabforge.operators.ranks import running_before
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE, CURRENT_SCORING_CTE
from tabforge.session import scratch_path
from tabforge.sources.manifest import (FEATURES, KEY, LABEL, MANIFEST_COLUMNS, SCORE_COLUMNS, VERSION_ORDER, current_manifest,
                                       current_scoring, read_table)


def current_manifest_table(spark: SparkSession, base: str) -> DataFrame:
    """The current labelled table: per passenger the latest (updated_at, received_at, record_id)."""
    return current_manifest(spark, base).select(*MANIFEST_COLUMNS)


def current_score_rows(spark: SparkSession, base: str) -> DataFrame:
    """The current scoring table, reduced the same way."""
    return current_scoring(spark, base).select(*SCORE_COLUMNS)


def write_keyed(df: DataFrame, path: str, key: str = KEY, files: int | None = None) -> None:
    """Write a table hash-partitioned and sorted by its key, so readers that join or look up by
    key find each key in one file range."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def save_current_manifest(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the current labelled table keyed by PassengerId and return it read back."""
    write_keyed(current_manifest_table(spark, base), out_path)
    return spark.read.parquet(out_path)


def stored_current_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The current labelled table, written keyed by PassengerId to a fresh shared folder."""
    return save_current_manifest(spark, base, scratch_path(spark, "current-manifest"))


def distinct_versions(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per record_id (copies are identical, so any copy will do)."""
    return df.select(*columns).dropDuplicates(["record_id"])


def late_versions(spark: SparkSession, base: str) -> DataFrame:
    """Versions received after a newer version of the same passenger had already arrived.

    The newest version received strictly earlier is a running maximum per passenger in receipt
    order, computed with bucketed running aggregates so one very active passenger cannot pin a
    task; no pairs of versions are formed.
    """
    v = distinct_versions(read_table(spark, base, "manifest"), ["record_id", KEY, "updated_at", "received_at"])
    v = v.withColumn("_t", F.unix_micros("received_at")).withColumn(
        "_uv", F.struct(F.col("updated_at").alias("u"), F.col("record_id").alias("r")))
    prior = running_before(v, [KEY], "_t", "_uv", how="max", out="_newest", frame="range")
    late = prior.where(F.col("_newest").isNotNull() & (F.col("_newest") > F.col("_uv")))
    return late.select("record_id", KEY, "updated_at", "received_at", F.col("_newest.r").alias("newer_record_id"))


def late_arrival_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC receipt day: versions, versions more than a day late, their share, and the max delay."""
    v = distinct_versions(read_table(spark, base, "manifest"), ["record_id", "updated_at", "received_at"])
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("updated_at")) / F.lit(1_000_000)).cast("bigint")
    per = v.groupBy(utc_date("received_at").alias("receipt_date")).agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(delay > 86400).alias("late"), F.max(delay).alias("max_delay_s"))
    return per.select("receipt_date", "versions", "late", (F.col("late") / F.col("versions")).alias("late_share"),
                      "max_delay_s")


def redelivered_records(spark: SparkSession, base: str) -> DataFrame:
    """Record versions delivered more than once, with their copy counts."""
    m = read_table(spark, base, "manifest").select("record_id", KEY)
    return m.groupBy("record_id").agg(F.max(KEY).alias(KEY), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def manifest_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each passenger with its period of validity and the columns it changed.

    The history is written with all manifest columns, so that the table of any past moment is a filter
    on ``valid_from`` and ``valid_to``; the summary columns are returned. Copies of a record count once.
    A passenger has few versions (corrections of one booking), so one task can order them.
    """
    versions = read_table(spark, base, "manifest").dropDuplicates(["record_id"])
    by_passenger = Window.partitionBy(KEY).orderBy(*VERSION_ORDER)
    number = F.row_number().over(by_passenger)
    names = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(by_passenger)), c) for c in [*FEATURES, LABEL]]
    changed = F.when(number > 1, F.array_join(F.array(*names), ","))  # leaves out the nulls of equal columns
    following = F.lead("updated_at").over(by_passenger)
    path = out_dir or scratch_path(spark, "manifest-history")
    (versions.select(*MANIFEST_COLUMNS, number.alias("version_no"), F.col("updated_at").alias("valid_from"), following.alias("valid_to"),
                     F.lead("record_id").over(by_passenger).isNull().alias("is_current"), changed.alias("changed")).write.parquet(path))
    return spark.read.parquet(path).select("record_id", KEY, "version_no", "valid_from", "valid_to", "is_current", "changed")


# Current labelled table.
CURRENT_MANIFEST_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT {", ".join(MANIFEST_COLUMNS)} FROM cur
"""

# Current scoring table.
CURRENT_SCORE_ROWS_SQL = f"""
WITH {CURRENT_SCORING_CTE}
SELECT {", ".join(SCORE_COLUMNS)} FROM cur_s
"""

# Versions that arrived after a newer version of the same passenger.
LATE_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT record_id, PassengerId, updated_at, received_at FROM manifest),
l AS (SELECT v.record_id, v.PassengerId, v.updated_at, v.received_at,
             max({'u': w.updated_at, 'r': w.record_id}) AS newest
      FROM v JOIN v AS w ON w.PassengerId = v.PassengerId AND w.received_at < v.received_at
      GROUP BY 1, 2, 3, 4)
SELECT record_id, PassengerId, updated_at, received_at, newest.r AS newer_record_id FROM l
WHERE newest > {'u': updated_at, 'r': record_id}
"""

# Lateness per UTC receipt day.
LATE_ARRIVAL_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT record_id, updated_at, received_at FROM manifest),
d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS receipt_date,
             CAST(floor((epoch_us(received_at) - epoch_us(updated_at)) / 1000000.0) AS BIGINT) AS delay FROM v)
SELECT receipt_date, count(*) AS versions, count_if(delay > 86400) AS late, count_if(delay > 86400) / count(*) AS late_share,
       max(delay) AS max_delay_s FROM d GROUP BY 1
"""

# Record versions delivered more than once.
REDELIVERED_RECORDS_SQL = """
SELECT record_id, max(PassengerId) AS PassengerId, count(*) AS copies FROM manifest GROUP BY record_id HAVING count(*) > 1
"""

# Every version of a passenger with its period and what it changed.
MANIFEST_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM manifest QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT record_id, PassengerId, CAST(row_number() OVER w AS INT) AS version_no, updated_at AS valid_from,
       lead(updated_at) OVER w AS valid_to, lead(record_id) OVER w IS NULL AS is_current,
       CASE WHEN row_number() OVER w > 1 THEN concat_ws(',', {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in [*FEATURES, LABEL])}) END AS changed
FROM v WINDOW w AS (PARTITION BY PassengerId ORDER BY updated_at, received_at, record_id)
"""
