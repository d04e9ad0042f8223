"""Jobs over the hyperparameter-search log: per-trial summaries, winners, and score curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.sources.manifest import read_table


def _present(arr):
    return F.filter(arr, lambda x: x.isNotNull())


def array_mean(arr):
    xs = _present(arr)
    return F.try_divide(F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + x), F.size(xs).cast("double"))


def array_std_pop(arr):
    xs = _present(arr)
    m = array_mean(arr)
    ss = F.aggregate(xs, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m))
    return F.sqrt(F.try_divide(ss, F.size(xs).cast("double")))


def scored_trials(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-failed trials with mean and population std of their present fold scores."""
    t = read_table(spark, base, "search_trials").dropDuplicates(["trial_id"]).where(F.col("status") != "failed")
    return t.select("search_id", "trial_id", "trial_no", "family", "params",
                    array_mean(F.col("fold_scores")).alias("mean_score"),
                    array_std_pop(F.col("fold_scores")).alias("std_score"),
                    array_mean(F.col("fit_seconds")).alias("mean_fit_seconds"))


def search_results(spark: SparkSession, base: str) -> DataFrame:
    """Per trial: mean/std of fold accuracy, mean fit time, and rank within its search."""
    s = scored_trials(spark, base)
    w = Window.partitionBy("search_id").orderBy(F.desc_nulls_last("mean_score"), F.asc("trial_no"))
    return s.select("search_id", "trial_id", "trial_no", "family", "mean_score", "std_score", "mean_fit_seconds",
                    F.row_number().over(w).cast("int").alias("rank"))


def search_best(spark: SparkSession, base: str) -> DataFrame:
    """The winning trial per search (ties to the smaller trial_no), as a partial aggregate."""
    s = scored_trials(spark, base)
    best = F.max(F.struct(F.coalesce(F.col("mean_score"), F.lit(float("-inf"))).alias("s"),
                          (-F.col("trial_no")).alias("neg_no"), F.col("trial_id").alias("id"),
                          F.col("mean_score").alias("score"), F.col("std_score").alias("std")))
    g = s.groupBy("search_id").agg(F.first("family").alias("family"), F.count(F.lit(1)).alias("trials"), best.alias("b"))
    return g.select("search_id", "family", "trials", F.col("b.id").alias("best_trial_id"),
                    (-F.col("b.neg_no")).cast("int").alias("best_trial_no"), F.col("b.score").alias("best_score"),
                    F.col("b.std").alias("best_std"))


def search_curve(spark: SparkSession, base: str, param: str = "max_depth") -> DataFrame:
    """Mean and spread of trial scores per value of one hyperparameter, per family."""
    s = scored_trials(spark, base).withColumn("_p", F.col(f"params.{param}"))
    fams = s.groupBy("family").agg(F.count(F.col("_p")).alias("_has")).where(F.col("_has") > 0).select("family")
    s = s.join(fams, "family", "left_semi")
    g = s.groupBy("family", "_p").agg(F.count(F.lit(1)).alias("trials"), F.avg("mean_score").alias("mean_score"),
                                      F.stddev_pop("mean_score").alias("std_score"))
    w = Window.partitionBy("family").orderBy(F.desc_nulls_last("mean_score"), F.asc_nulls_first("_p"))
    return g.select("family", F.coalesce(F.col("_p").cast("string"), F.lit("None")).alias("value"), "trials",
                    "mean_score", "std_score", (F.row_number().over(w) == 1).alias("is_best"))


_SCORED = """t AS (SELECT DISTINCT ON (trial_id) * FROM search_trials WHERE status <> 'failed'),
s AS (SELECT search_id, trial_id, trial_no, family, params,
             list_avg(list_filter(fold_scores, lambda x: x IS NOT NULL)) AS mean_score,
             sqrt(list_avg(list_transform(list_filter(fold_scores, lambda x: x IS NOT NULL),
                   lambda x: (x - list_avg(list_filter(fold_scores, lambda y: y IS NOT NULL))) ** 2))) AS std_score,
             list_avg(list_filter(fit_seconds, lambda x: x IS NOT NULL)) AS mean_fit_seconds FROM t)"""

# Per-trial summary and rank within each search.
SEARCH_RESULTS_SQL = f"""
WITH {_SCORED}
SELECT search_id, trial_id, trial_no, family, mean_score, std_score, mean_fit_seconds,
       CAST(row_number() OVER (PARTITION BY search_id ORDER BY mean_score DESC NULLS LAST, trial_no) AS INT) AS rank FROM s
"""

# Winner of each search.
SEARCH_BEST_SQL = f"""
WITH {_SCORED},
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY mean_score DESC NULLS LAST, trial_no) AS rk,
             count(*) OVER (PARTITION BY search_id) AS trials FROM s)
SELECT search_id, family, trials, trial_id AS best_trial_id, trial_no AS best_trial_no, mean_score AS best_score,
       std_score AS best_std FROM r WHERE rk = 1
"""

# Score curve over max_depth per family.
SEARCH_CURVE_SQL = f"""
WITH {_SCORED},
f AS (SELECT family FROM s GROUP BY family HAVING count(params.max_depth) > 0),
g AS (SELECT family, params.max_depth AS p, count(*) AS trials, avg(mean_score) AS mean_score,
             stddev_pop(mean_score) AS std_score FROM s WHERE family IN (SELECT family FROM f) GROUP BY 1, 2)
SELECT family, coalesce(CAST(p AS VARCHAR), 'None') AS value, trials, mean_score, std_score,
       row_number() OVER (PARTITION BY family ORDER BY mean_score DESC NULLS LAST, p NULLS FIRST) = 1 AS is_best FROM g
"""
