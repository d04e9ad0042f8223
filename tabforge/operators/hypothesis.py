"""Hypothesis tests of features against a binary label.

Spark reduces the rows to sufficient statistics (cell counts, moments, rank sums) in one
aggregate per test; the p-value is a scalar function of the few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import finite, no_nan
from tabforge.functions.pvalues import chi2_pvalue, normal_pvalue, t_pvalue
from tabforge.operators.ranks import weight_before


def chi_square(df: DataFrame, features: dict[str, Column], label: str) -> DataFrame:
    """Chi-square test of independence of each feature and the label (Yates at one dof).

    Each (feature, value) row carries both label cells, so a value seen with one label only still
    contributes its empty cell.
    """
    y = F.col(label).cast("boolean")
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.cast("string").alias("value")) for n, e in features.items()])
    cells = (df.select(F.explode(pairs).alias("p"), y.alias("_y")).select("p.*", "_y")
             .where(F.col("value").isNotNull())
             .groupBy("feature", "value")
             .agg(F.count_if(F.col("_y")).alias("o1"), F.count_if(~F.col("_y")).alias("o0")))
    per = Window.partitionBy("feature")
    t = cells.select(
        "feature", "o1", "o0", (F.col("o1") + F.col("o0")).alias("r"),
        F.sum("o1").over(per).alias("c1"), F.sum("o0").over(per).alias("c0"),
        F.count(F.lit(1)).over(per).alias("k"))
    n = F.col("c1") + F.col("c0")
    dof = F.col("k") - 1
    e1 = F.col("r").cast("double") * F.col("c1") / n
    e0 = F.col("r").cast("double") * F.col("c0") / n

    def term(o, e):
        d = F.abs(o - e)
        corr = F.when(dof == 1, F.least(F.lit(0.5), d)).otherwise(F.lit(0.0))
        return F.try_divide((d - corr) * (d - corr), e)

    t = t.select("feature", n.alias("n"), F.col("k"), dof.alias("dof"),
                 (F.coalesce(term(F.col("o1"), e1), F.lit(0.0)) + F.coalesce(term(F.col("o0"), e0), F.lit(0.0))).alias("s"))
    out = t.groupBy("feature", "n", "k", "dof").agg(F.sum("s").alias("statistic"))
    return out.select("feature", F.col("n").cast("bigint").alias("n"), F.col("k").cast("int").alias("categories"),
                      "statistic", F.col("dof").cast("int").alias("dof"),
                      F.when(F.col("dof") == 0, F.lit(1.0)).otherwise(chi2_pvalue("statistic", "dof")).alias("p_value"))


def t_test(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pooled-variance two-sample t-test between label true (sample 1) and false (sample 0)."""
    y = F.col(label).cast("boolean")
    aggs = []
    for c in columns:
        x = finite(F.col(c))
        x1, x0 = F.when(y, x), F.when(~y, x)
        aggs += [F.count(x1).alias(f"{c}__n1"), F.count(x0).alias(f"{c}__n0"), F.avg(x1).alias(f"{c}__mean1"),
                 F.avg(x0).alias(f"{c}__mean0"), F.var_samp(x1).alias(f"{c}__v1"), F.var_samp(x0).alias(f"{c}__v0")]
    from tabforge.operators.profile import wide_to_long
    long = wide_to_long(df.agg(*aggs), columns, {"n1": "bigint", "n0": "bigint", "mean1": "double",
                                                 "mean0": "double", "v1": "double", "v0": "double"})
    n1, n0 = F.col("n1"), F.col("n0")
    dof = n1 + n0 - 2
    sp2 = ((n1 - 1) * F.col("v1") + (n0 - 1) * F.col("v0")) / dof
    ok = (n1 >= 2) & (n0 >= 2) & (sp2 > 0)
    t = F.when(ok, (F.col("mean1") - F.col("mean0")) / F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0)))
    out = long.select("column_name", "n1", "n0", "mean1", "mean0", t.alias("t"), dof.cast("bigint").alias("dof"))
    return out.withColumn("p_value", F.when(F.col("t").isNotNull(), t_pvalue("t", "dof")))


def point_biserial(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Pearson correlation of the 0/1 label with each column (missing as 0, infinite rows dropped)."""
    y = F.col(label).cast("int").cast("double")
    aggs = []
    for c in columns:
        raw = F.col(c)
        x = F.when(F.isnan(raw) | raw.isNull(), F.lit(0.0)).otherwise(raw)
        keep = F.abs(x) != F.lit(float("inf"))
        xv, yv = F.when(keep, x), F.when(keep, y)
        aggs += [F.count(xv).alias(f"{c}__n"), F.covar_pop(xv, yv).alias(f"{c}__cov"),
                 F.stddev_pop(xv).alias(f"{c}__sx"), F.stddev_pop(yv).alias(f"{c}__sy")]
    from tabforge.operators.profile import wide_to_long
    long = wide_to_long(df.agg(*aggs), columns, {"n": "bigint", "cov": "double", "sx": "double", "sy": "double"})
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    r = F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    out = long.select("column_name", "n", r.alias("r"))
    # The argument of a UDF is computed for every row, also where r is 1 or -1.
    tstat = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2, F.lit(1.0) - F.col("r") * F.col("r")))
    p = F.when(F.col("r").isNull(), None).when(F.abs(F.col("r")) == 1, F.lit(0.0)) \
        .otherwise(t_pvalue(tstat, (F.col("n") - 2).cast("double")))
    return out.withColumn("p_value", p)


def mann_whitney(df: DataFrame, columns: Sequence[str], label: str, missing_as_zero: bool = True) -> DataFrame:
    """Mann-Whitney U of label-true vs label-false samples, normal approximation with tie and
    continuity corrections.

    Rows are first counted per distinct value and label, then mid-ranks come from running
    totals over the sorted distinct values (:func:`weight_before`), so no sample is sorted whole.
    """
    y = F.col(label).cast("boolean")
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               (F.coalesce(no_nan(F.col(c)), F.lit(0.0)) if missing_as_zero else no_nan(F.col(c))).alias("x"))
                      for c in columns])
    long = df.select(F.explode(items).alias("_r"), y.alias("_y")).select("_r.*", "_y").where(F.col("x").isNotNull())
    values = long.groupBy("column_name", "x").agg(
        F.count_if(F.col("_y")).alias("c1"), F.count_if(~F.col("_y")).alias("c0")).withColumn(
        "t", F.col("c1") + F.col("c0"))
    ranked = weight_before(values, ["column_name"], "x", "t")
    mid = F.col("before") + (F.col("t") + 1) / 2.0
    tied = F.col("t").cast("double")
    per = ranked.groupBy("column_name").agg(
        F.sum("c1").alias("n1"), F.sum("c0").alias("n0"), F.sum(F.col("c1") * mid).alias("r1"),
        F.sum(tied * tied * tied - tied).alias("ties"))
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    n = n1 + n0
    u1 = F.col("r1") - n1 * (n1 + 1) / 2
    var = n1 * n0 / 12.0 * ((n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    z = (F.greatest(u1, n1 * n0 - u1) - n1 * n0 / 2.0 - 0.5) / F.sqrt(var)
    out = per.select("column_name", F.col("n1").cast("bigint").alias("n1"), F.col("n0").cast("bigint").alias("n0"),
                     u1.alias("u1"), F.when(var > 0, z).alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), normal_pvalue("z"))))
