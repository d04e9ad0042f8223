"""Table profiling: counts, missing values, distinct values, summaries and quantiles.

Multi-column profiles are computed as one wide aggregate (a single scan with map-side partial
aggregation) and reshaped to long format afterwards, so the result has one row per column and
the cost does not grow with a per-column job count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.columns import finite, is_missing, no_nan

QUARTILES = [0.25, 0.5, 0.75]


def _dtype(df: DataFrame, c: str) -> str:
    return df.schema[c].dataType.simpleString()


def wide_to_long(wide: DataFrame, names: Sequence[str], stats: dict[str, str],
                 keep: Sequence[str] = (), name_col: str = "column_name") -> DataFrame:
    """Reshape columns ``<name>__<stat>`` into one row per name with one column per stat."""
    items = F.array(*[
        F.struct(F.lit(n).alias(name_col),
                 *[F.col(f"`{n}__{s}`").cast(t).alias(s) for s, t in stats.items()])
        for n in names
    ])
    return wide.select(*keep, F.explode(items).alias("_r")).select(*keep, "_r.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, its position, simple type name and non-NULL count."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in df.columns]
    wide = df.agg(*aggs)
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(_dtype(df, c)).alias("data_type"), F.col(f"`{c}__non_null`").alias("non_null"))
        for i, c in enumerate(df.columns)
    ])
    return wide.select(F.col("__rows").alias("rows"), F.explode(items).alias("_r")).select(
        "_r.column_name", "_r.position", "_r.data_type", "rows", "_r.non_null")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column (NULL, or NaN in floating columns) and their share of rows."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(F.col(f"`{c}`"), _dtype(df, c))).alias(f"{c}__missing") for c in cols]
    long = wide_to_long(df.agg(*aggs), cols, {"missing": "bigint"}, keep=["__rows"])
    return long.select("column_name", "missing",
                       F.try_divide(F.col("missing"), F.col("__rows")).cast("double").alias("missing_share"))


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct set of missing columns with its row count ('' for complete rows)."""
    flags = [F.when(is_missing(F.col(c), _dtype(df, c)), F.lit(c)) for c in columns]
    miss = df.select(F.concat_ws(",", *flags).alias("missing_columns"),
                     sum((is_missing(F.col(c), _dtype(df, c)).cast("int") for c in columns), F.lit(0)).alias("n_missing"))
    return miss.groupBy("missing_columns", "n_missing").agg(F.count(F.lit(1)).alias("rows")).select(
        "missing_columns", F.col("n_missing").cast("int").alias("n_missing"), "rows")


def infinite_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Counts of +inf, -inf, NaN, NULL and finite negative values per floating column."""
    inf = float("inf")
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x == F.lit(inf)).alias(f"{c}__pos_inf"),
            F.count_if(x == F.lit(-inf)).alias(f"{c}__neg_inf"),
            F.count_if(F.isnan(x)).alias(f"{c}__nan"),
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.count_if(finite(x) < 0).alias(f"{c}__negative"),
        ]
    stats = {s: "bigint" for s in ["pos_inf", "neg_inf", "nan", "nulls", "negative"]}
    return wide_to_long(df.agg(*aggs), columns, stats)


def _distinct_input(df: DataFrame, c: str) -> Column:
    x = F.col(c)
    if _dtype(df, c) in ("double", "float"):
        return no_nan(x) + F.lit(0.0)  # -0.0 + 0.0 is 0.0: one value
    return x


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact distinct non-missing values per column and their share of all rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_distinct(_distinct_input(df, c)).alias(f"{c}__distinct") for c in columns]
    long = wide_to_long(df.agg(*aggs), columns, {"distinct": "bigint"}, keep=["__rows"])
    return long.select("column_name", "distinct",
                       F.try_divide(F.col("distinct"), F.col("__rows")).cast("double").alias("distinct_share"))


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], rsd: float = 0.01,
                           exact_below: int = 200) -> DataFrame:
    """HyperLogLog estimates of distinct values; small counts are made exact.

    The sketch pass is bounded in memory whatever the cardinality.  Columns whose estimate is
    below ``exact_below`` are then counted exactly in a second pass over those columns only,
    which is cheap because their values are few (the partial aggregate holds at most that many
    keys per task).
    """
    est = df.agg(*[F.approx_count_distinct(_distinct_input(df, c), rsd).alias(c) for c in columns]).first().asDict()
    small = [c for c in columns if est[c] < exact_below]
    exact = {}
    if small:
        exact = df.agg(*[F.count_distinct(_distinct_input(df, c)).alias(c) for c in small]).first().asDict()
    spark = df.sparkSession
    rows = [(c, int(exact.get(c, est[c]))) for c in columns]
    return spark.createDataFrame(rows, "column_name string, distinct_estimate bigint")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency, share of non-NULL rows, one-decimal percent text and rank of every value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*")
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    from pyspark.sql import Window
    w_tot = Window.partitionBy("column_name")
    w_rank = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value"))
    share = F.col("count") / F.sum("count").over(w_tot)
    return counts.select(
        "column_name", "value", "count", share.alias("share"),
        F.format_string("%.1f%%", F.round(share * 100, 1)).alias("percent"),
        F.row_number().over(w_rank).cast("int").alias("rank"))


def numeric_summary_aggs(columns: Sequence[str], exact: bool = True) -> list[Column]:
    aggs = []
    for c in columns:
        x = finite(F.col(c))
        q = F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES])) if exact else \
            F.percentile_approx(x, F.array(*[F.lit(p) for p in QUARTILES]), 10000).cast("array<double>")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"), F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"), F.max(x).alias(f"{c}__max"),
        ]
    return aggs


def _summary_long(wide: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").cast("bigint").alias("count"),
                 F.col(f"{c}__mean").cast("double").alias("mean"), F.col(f"{c}__std").cast("double").alias("std"),
                 F.col(f"{c}__min").cast("double").alias("min"),
                 F.get(F.col(f"{c}__q"), 0).alias("q25"), F.get(F.col(f"{c}__q"), 1).alias("q50"),
                 F.get(F.col(f"{c}__q"), 2).alias("q75"), F.col(f"{c}__max").cast("double").alias("max"))
        for c in columns])
    out = wide.select(*keep, F.explode(items).alias("_r"))
    return out.select("_r.column_name", *keep, "_r.count", "_r.mean", "_r.std", "_r.min",
                      "_r.q25", "_r.q50", "_r.q75", "_r.max")


def describe_numeric(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), exact: bool = True) -> DataFrame:
    """count, mean, sample std, min, linear-interpolated quartiles and max over finite values.

    ``exact`` uses ``percentile`` (every distinct value held in the aggregation buffer, as the
    definition needs); ``exact=False`` switches to a bounded-memory sketch for very high
    cardinality columns.
    """
    aggs = numeric_summary_aggs(columns, exact)
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return _summary_long(wide, columns, list(by))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, number of distinct values, most frequent value (ties: smallest) and its count."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = (df.select(F.explode(pairs).alias("p")).select("p.*").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    per = counts.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"), best.alias("_b"))
    return per.select("column_name", F.col("count").cast("bigint"), F.col("unique").cast("bigint"),
                      F.col("_b.value").alias("top"), (-F.col("_b.neg")).cast("bigint").alias("freq"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna estimates; each value's rank error is at most ``n / accuracy``."""
    arr = F.array(*[F.lit(p) for p in probs])
    wide = df.agg(*[F.percentile_approx(finite(F.col(c)), arr, accuracy).alias(c) for c in columns])
    items = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("p"), F.get(F.col(c), i).cast("double").alias("value"))
        for c in columns for i, p in enumerate(probs)])
    return wide.select(F.explode(items).alias("_r")).select("_r.*")


def detect_categorical(df: DataFrame, columns: Sequence[str], threshold: float = 0.05) -> DataFrame:
    """A text column is categorical when distinct non-NULL values / all rows < threshold."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_distinct(F.col(c)).alias(f"{c}__distinct") for c in columns]
    long = wide_to_long(df.agg(*aggs), columns, {"distinct": "bigint"}, keep=["__rows"])
    ratio = F.try_divide(F.col("distinct"), F.col("__rows")).cast("double")
    return long.select("column_name", "distinct", F.col("__rows").alias("rows"), ratio.alias("ratio"),
                       F.coalesce(ratio < F.lit(threshold), F.lit(False)).alias("is_categorical"))


INTEGER_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
                 ("int", -2147483648, 2147483647), ("bigint", -(2 ** 63), 2 ** 63 - 1)]


def narrow_types(df: DataFrame, float_columns: Sequence[str], integer_columns: Sequence[str]) -> DataFrame:
    """Observed finite min/max and the narrowest storage type that holds them."""
    cols = list(float_columns) + list(integer_columns)
    aggs = []
    for c in cols:
        x = finite(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    long = wide_to_long(df.agg(*aggs), cols, {"min": "double", "max": "double"})
    lo, hi = F.col("min"), F.col("max")
    int_type = F.when(lo.isNull(), F.lit("tinyint"))
    for name, a, b in INTEGER_TYPES:
        int_type = int_type.when((lo >= a) & (hi <= b), F.lit(name))
    return long.select("column_name", "min", "max",
                       F.when(F.col("column_name").isin(list(float_columns)), F.lit("float"))
                       .otherwise(int_type).alias("narrow_type"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by key (a top-k: each task keeps only its own n best)."""
    return df.orderBy(F.col(key).asc()).limit(n)
