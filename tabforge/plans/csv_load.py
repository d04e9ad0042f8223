"""Loading raw CSV export lines: typed rows, a quarantine of bad lines, and per-file acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.session import scratch_path
from tabforge.sources.csv_lines import (MANIFEST_FIELDS, MANIFEST_HEADER, NUMBER_FIELDS, PLAIN_DECIMAL, quarantine,
                                        split_lines, typed_manifest_rows, validate_manifest_lines)

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, landed_at timestamp"


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    """The landed lines, read with an explicit schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{base.rstrip('/')}/manifest_lines.parquet")


def load_manifest_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed labelled rows parsed from the good CSV lines."""
    return typed_manifest_rows(validate_manifest_lines(read_lines(spark, base)))


def load_and_quarantine(spark: SparkSession, base: str, typed_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed rows and the bad lines (with reasons) as two tables; return both read back."""
    checked = validate_manifest_lines(read_lines(spark, base)).cache()
    try:
        typed_manifest_rows(checked).write.mode("overwrite").parquet(typed_path)
        quarantine(checked).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()
    return spark.read.parquet(typed_path), spark.read.parquet(quarantine_path)


def stored_manifest_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of the good lines, written beside a quarantine table of the bad ones to a fresh shared folder."""
    folder = scratch_path(spark, "manifest-csv")
    return load_and_quarantine(spark, base, f"{folder}/rows", f"{folder}/quarantine")[0]


def csv_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Header, good and bad line counts per landed file, and the share of bad data lines."""
    checked = validate_manifest_lines(read_lines(spark, base))
    per = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if(F.col("kind") == "header").alias("header_lines"),
        F.count_if(F.col("kind") == "good").alias("good_lines"), F.count_if(F.col("kind") == "bad").alias("bad_lines"))
    return per.withColumn("bad_share", F.try_divide(F.col("bad_lines"), F.col("good_lines") + F.col("bad_lines")).cast("double"))


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV field: non-empty values, how many parse as plain decimals, and whether all do."""
    s = split_lines(read_lines(spark, base))
    rows = s.where(F.col("_well_formed") & (F.size("_fields") == len(MANIFEST_FIELDS)) & (F.col("line") != MANIFEST_HEADER))
    aggs = []
    for i, name in enumerate(MANIFEST_FIELDS):
        v = F.get(F.col("_fields"), i)
        aggs += [F.count_if(v != "").alias(f"{name}__non_empty"), F.count_if((v != "") & v.rlike(PLAIN_DECIMAL)).alias(f"{name}__parsable")]
    from tabforge.operators.profile import wide_to_long
    long = wide_to_long(rows.agg(*aggs), MANIFEST_FIELDS, {"non_empty": "bigint", "parsable": "bigint"}, name_col="field")
    return long.withColumn("is_numeric", (F.col("non_empty") > 0) & (F.col("parsable") == F.col("non_empty")))


_SPLIT = f"""s AS (SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw FROM manifest_lines),
p AS (SELECT *, array_to_string(raw, ',') = line AS well_formed,
             list_transform(raw, lambda x: CASE WHEN starts_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
      FROM s)"""


def _good_condition():
    flags = " AND ".join(f"f[{MANIFEST_FIELDS.index(c) + 1}] IN ('', 'True', 'False')" for c in ("CryoSleep", "VIP"))
    nums = " AND ".join(f"(f[{MANIFEST_FIELDS.index(c) + 1}] = '' OR regexp_matches(f[{MANIFEST_FIELDS.index(c) + 1}], '{PLAIN_DECIMAL}'))"
                        for c in NUMBER_FIELDS)
    return (f"line <> '{MANIFEST_HEADER}' AND well_formed AND len(f) = 14 AND f[1] <> '' AND {flags} "
            f"AND f[14] IN ('True', 'False') AND {nums}")


def _typed(i, name):
    v = f"nullif(f[{i + 1}], '')"
    if name in NUMBER_FIELDS:
        return f"CAST({v} AS DOUBLE) AS {name}"
    if name in ("CryoSleep", "VIP", "Transported"):
        return f"{v} = 'True' AS {name}"
    return f"{v} AS {name}"


# Typed rows of the good lines.
LOAD_MANIFEST_CSV_SQL = f"""
WITH {_SPLIT}
SELECT line_id, {", ".join(_typed(i, n) for i, n in enumerate(MANIFEST_FIELDS))} FROM p WHERE {_good_condition()}
"""

# Header, good and bad lines per file.
CSV_REJECT_SUMMARY_SQL = f"""
WITH {_SPLIT},
k AS (SELECT file_name, CASE WHEN line = '{MANIFEST_HEADER}' THEN 'header' WHEN {_good_condition()} THEN 'good' ELSE 'bad' END AS kind FROM p)
SELECT file_name, count(*) AS total_lines, count_if(kind = 'header') AS header_lines, count_if(kind = 'good') AS good_lines,
       count_if(kind = 'bad') AS bad_lines,
       CASE WHEN count_if(kind <> 'header') > 0 THEN count_if(kind = 'bad') / count_if(kind <> 'header') END AS bad_share
FROM k GROUP BY file_name
"""

# Parsable share of every field among 14-field data lines.
COERCE_NUMERIC_SQL = f"""
WITH {_SPLIT},
r AS (SELECT * FROM p WHERE well_formed AND len(f) = 14 AND line <> '{MANIFEST_HEADER}')
{" UNION ALL ".join(f"SELECT '{n}' AS field, count_if(f[{i + 1}] <> '') AS non_empty, count_if(f[{i + 1}] <> '' AND regexp_matches(f[{i + 1}], '{PLAIN_DECIMAL}')) AS parsable, count_if(f[{i + 1}] <> '') > 0 AND count_if(f[{i + 1}] <> '') = count_if(f[{i + 1}] <> '' AND regexp_matches(f[{i + 1}], '{PLAIN_DECIMAL}')) AS is_numeric FROM r" for i, n in enumerate(MANIFEST_FIELDS))}
"""
