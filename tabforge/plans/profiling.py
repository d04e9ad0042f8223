"""Profiling jobs over the passenger tables: what is in the feed, how complete and how spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.functions.columns import part, whole_number
from tabforge.operators import profile as P
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE
from tabforge.sources.manifest import (FEATURES, KEY, LABEL, MANIFEST_COLUMNS, NUMERIC, current_manifest,
                                       read_table)

QUANTILE_PROBS = [0.01, 0.2, 0.25, 0.33, 0.4, 0.5, 0.6, 0.67, 0.75, 0.8, 0.99]
TEXT_AND_FLAGS = ["HomePlanet", "CryoSleep", "Cabin", "Destination", "VIP", "Name"]
VALUE_COUNT_COLUMNS = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Transported"]
DISTINCT_COLUMNS = [KEY] + FEATURES + [LABEL]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Row count and per-column type and non-NULL count of the raw labelled feed."""
    return P.table_profile(read_table(spark, base, "manifest"))


def null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column of the current labelled table."""
    return P.null_counts(current_manifest(spark, base), MANIFEST_COLUMNS)


def null_patterns(spark: SparkSession, base: str) -> DataFrame:
    """Which feature columns are missing together, with the row count of each pattern."""
    return P.null_patterns(current_manifest(spark, base, FEATURES), FEATURES)


def infinite_counts(spark: SparkSession, base: str) -> DataFrame:
    """Infinities, NaN, NULL and negative values of the double columns."""
    return P.infinite_counts(current_manifest(spark, base, NUMERIC), NUMERIC)


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct values per feature and label column."""
    return P.distinct_counts(current_manifest(spark, base, DISTINCT_COLUMNS), DISTINCT_COLUMNS)


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct counts per column, exact for the small ones."""
    return P.approx_distinct_counts(current_manifest(spark, base, DISTINCT_COLUMNS), DISTINCT_COLUMNS)


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency, share, percent text and rank of each nominal and label value."""
    return P.value_counts(current_manifest(spark, base, VALUE_COUNT_COLUMNS), VALUE_COUNT_COLUMNS)


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of Age and the amounts."""
    return P.describe_numeric(current_manifest(spark, base, NUMERIC), NUMERIC)


def describe_by_label(spark: SparkSession, base: str) -> DataFrame:
    """The numeric summary split by the label."""
    return P.describe_numeric(current_manifest(spark, base, NUMERIC + [LABEL]), NUMERIC, by=[LABEL])


def describe_text(spark: SparkSession, base: str) -> DataFrame:
    """Count, distinct values, most frequent value and its frequency of text and flag columns."""
    return P.describe_text(current_manifest(spark, base, TEXT_AND_FLAGS), TEXT_AND_FLAGS)


def approx_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Bounded-memory percentile estimates of Age and the amounts."""
    return P.approx_quantiles(current_manifest(spark, base, NUMERIC), NUMERIC, QUANTILE_PROBS)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first five current labelled passengers by id."""
    return P.preview(current_manifest(spark, base, [KEY] + FEATURES + [LABEL]), KEY, 5)


def detect_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Which text columns have few enough distinct values to be treated as categories."""
    cols = [KEY, "HomePlanet", "Cabin", "Destination", "Name"]
    return P.detect_categorical(current_manifest(spark, base, cols), cols, 0.05)


def narrow_types(spark: SparkSession, base: str) -> DataFrame:
    """Compact storage types for the numeric columns and the cabin number."""
    cur = current_manifest(spark, base, NUMERIC + ["Cabin"]).withColumn(
        "cabin_number", whole_number(part("Cabin", 2)))
    return P.narrow_types(cur, NUMERIC, ["cabin_number"])


def _cols(names):
    return ", ".join(names)


# Per column: position, type name and non-NULL count of the raw feed.
TABLE_PROFILE_SQL = """
WITH t AS (SELECT column_name, ordinal_position AS position,
                  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                       WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DOUBLE' THEN 'double'
                       WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END AS data_type
           FROM information_schema.columns WHERE table_name = 'manifest'),
n AS (UNPIVOT (SELECT count(record_id) AS record_id, count(PassengerId) AS PassengerId,
        count(HomePlanet) AS HomePlanet, count(CryoSleep) AS CryoSleep, count(Cabin) AS Cabin,
        count(Destination) AS Destination, count(Age) AS Age, count(VIP) AS VIP,
        count(RoomService) AS RoomService, count(FoodCourt) AS FoodCourt,
        count(ShoppingMall) AS ShoppingMall, count(Spa) AS Spa, count(VRDeck) AS VRDeck,
        count(Name) AS Name, count(Transported) AS Transported, count(updated_at) AS updated_at,
        count(received_at) AS received_at FROM manifest)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null),
r AS (SELECT count(*) AS rows FROM manifest)
SELECT t.column_name, CAST(t.position AS INT) AS position, t.data_type, r.rows, CAST(n.non_null AS BIGINT) AS non_null
FROM t JOIN n USING (column_name), r
"""


def _missing(c, dtype):
    return f"count_if({c} IS NULL OR isnan({c}))" if dtype == "double" else f"count_if({c} IS NULL)"


_TYPES = {"record_id": "bigint", "Age": "double", "RoomService": "double", "FoodCourt": "double",
          "ShoppingMall": "double", "Spa": "double", "VRDeck": "double"}

# Missing values per column of the current table.
NULL_COUNTS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
w AS (SELECT count(*) AS n, {", ".join(f"{_missing(c, _TYPES.get(c, 'x'))} AS {c}" for c in MANIFEST_COLUMNS)} FROM cur),
l AS (UNPIVOT w ON {_cols(MANIFEST_COLUMNS)} INTO NAME column_name VALUE missing)
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing / n AS missing_share FROM l
"""

# Distinct patterns of missing feature columns.
NULL_PATTERNS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
f AS (SELECT concat_ws(',', {", ".join(f"CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in _TYPES else ''} THEN '{c}' END" for c in FEATURES)}) AS missing_columns,
             {" + ".join(f"CAST(({c} IS NULL{' OR isnan(' + c + ')' if c in _TYPES else ''}) AS INT)" for c in FEATURES)} AS n_missing
      FROM cur)
SELECT missing_columns, CAST(n_missing AS INT) AS n_missing, count(*) AS rows FROM f GROUP BY 1, 2
"""

# Infinities, NaN, NULL and finite negatives per double column.
INFINITE_COUNTS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(f'''SELECT '{c}' AS column_name, count_if({c} = 'inf'::DOUBLE) AS pos_inf,
  count_if({c} = '-inf'::DOUBLE) AS neg_inf, count_if(isnan({c})) AS nan, count_if({c} IS NULL) AS nulls,
  count_if(isfinite({c}) AND {c} < 0) AS negative FROM cur''' for c in NUMERIC)}
"""


def _distinct_sql(c):
    if c in _TYPES:
        return f"count(DISTINCT CASE WHEN NOT isnan({c}) THEN {c} + 0.0 END)"
    return f"count(DISTINCT {c})"


# Exact distinct values per column.
DISTINCT_COUNTS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, {_distinct_sql(c)} AS distinct, {_distinct_sql(c)} / count(*) AS distinct_share FROM cur" for c in DISTINCT_COLUMNS)}
"""

# Value frequencies with shares, percent text and rank.
VALUE_COUNTS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM cur WHERE {c} IS NOT NULL" for c in VALUE_COUNT_COLUMNS)}),
c AS (SELECT column_name, value, count(*) AS count FROM l GROUP BY 1, 2)
SELECT column_name, value, count, count / sum(count) OVER (PARTITION BY column_name) AS share,
       printf('%.1f%%', round(100.0 * count / sum(count) OVER (PARTITION BY column_name), 1)) AS percent,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INT) AS rank
FROM c
"""


def _fin(c):
    return f"CASE WHEN isfinite({c}) THEN {c} END"


def _summary_sql(c, by=""):
    x = _fin(c)
    return (f"SELECT '{c}' AS column_name{', ' + by if by else ''}, count({x}) AS count, avg({x}) AS mean, "
            f"stddev_samp({x}) AS std, min({x}) AS min, quantile_cont({x}, 0.25) AS q25, "
            f"quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75, max({x}) AS max "
            f"FROM cur{' GROUP BY ' + by if by else ''}")


# Numeric summaries over finite values.
DESCRIBE_NUMERIC_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(_summary_sql(c) for c in NUMERIC)}
"""

# Numeric summaries split by the label.
DESCRIBE_BY_LABEL_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(_summary_sql(c, "Transported") for c in NUMERIC)}
"""

# Count, distinct values, top value and its frequency of text and flag columns.
DESCRIBE_TEXT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM cur WHERE {c} IS NOT NULL" for c in TEXT_AND_FLAGS)}),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk,
             sum(n) OVER (PARTITION BY column_name) AS total, count(*) OVER (PARTITION BY column_name) AS uniq FROM c)
SELECT column_name, CAST(total AS BIGINT) AS count, CAST(uniq AS BIGINT) AS unique, value AS top, n AS freq FROM r WHERE rk = 1
"""

# First five current passengers by id.
PREVIEW_ROWS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT {_cols([KEY] + FEATURES + [LABEL])} FROM cur ORDER BY PassengerId LIMIT 5
"""

# Distinct share of text columns against the 0.05 threshold.
DETECT_CATEGORICAL_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct, count(*) AS rows, count(DISTINCT {c}) / count(*) AS ratio, count(DISTINCT {c}) / count(*) < 0.05 AS is_categorical FROM cur" for c in [KEY, 'HomePlanet', 'Cabin', 'Destination', 'Name'])}
"""

# Observed ranges and compact types.
NARROW_TYPES_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
n AS (SELECT *, CASE WHEN regexp_matches(split_part(Cabin, '/', 2), '^[0-9]+$')
                     THEN TRY_CAST(split_part(Cabin, '/', 2) AS BIGINT) END AS cabin_number FROM cur)
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, min({_fin(c)}) AS min, max({_fin(c)}) AS max, 'float' AS narrow_type FROM n" for c in NUMERIC)}
UNION ALL
SELECT 'cabin_number', CAST(min(cabin_number) AS DOUBLE), CAST(max(cabin_number) AS DOUBLE),
       CASE WHEN min(cabin_number) IS NULL THEN 'tinyint'
            WHEN min(cabin_number) >= -128 AND max(cabin_number) <= 127 THEN 'tinyint'
            WHEN min(cabin_number) >= -32768 AND max(cabin_number) <= 32767 THEN 'smallint'
            WHEN min(cabin_number) >= -2147483648 AND max(cabin_number) <= 2147483647 THEN 'int'
            ELSE 'bigint' END
FROM n
"""
