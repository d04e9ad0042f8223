"""Split jobs over the current labelled table, and the accuracy of stored base-model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import no_nan
from tabforge.operators import splits as S
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE
from tabforge.sources.manifest import current_manifest, read_table


def holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split of the current labelled passengers."""
    return S.holdout_split(current_manifest(spark, base, ["PassengerId"]), "PassengerId", 0.2, 42) \
        .select("PassengerId", "split")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Seeded 80/20 split keeping the label's class shares."""
    cur = current_manifest(spark, base, ["Transported"])
    return S.stratified_split(cur, "PassengerId", "Transported", 0.2, 42).select("PassengerId", "split")


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    """Seeded assignment of current labelled passengers to five class-balanced folds."""
    cur = current_manifest(spark, base, ["Transported"])
    return S.stratified_folds(cur, "PassengerId", "Transported", 5, 42).select("PassengerId", "fold")


MODELS = ["random_forest", "gradient_boosting", "mlp", "kernel_svm", "boosted_categorical"]


def stored_scores(spark: SparkSession, base: str, runs: list[int] | None = None) -> DataFrame:
    """Distinct stored scores (one row per score_id) with a finite score, joined to current labels."""
    ms = read_table(spark, base, "model_scores")
    if runs is not None:
        ms = ms.where(F.col("run_id").isin(runs))
    ms = ms.dropDuplicates(["score_id"]).where(no_nan("score").isNotNull())
    labels = current_manifest(spark, base, ["Transported"])
    return ms.join(labels, "PassengerId", "inner")


def model_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and clipped log loss of each stored model's scores per run and split."""
    s = stored_scores(spark, base)
    margin = F.col("model") == "kernel_svm"
    pred = F.when(margin, F.col("score") > 0).otherwise(F.col("score") > 0.5)
    y = F.col("Transported").cast("double")
    p = F.least(F.greatest(F.col("score"), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = F.when(~margin, -(y * F.log(p) + (1 - y) * F.log(1 - p)))
    return s.groupBy("run_id", "model", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg((pred == F.col("Transported")).cast("double")).alias("accuracy"),
        F.avg(ll).alias("log_loss"))


_HASH = "CAST(('0x' || substr(md5('42:' || PassengerId), 1, 15)) AS BIGINT)"

# Exactly ceil(0.2 n) test passengers, the smallest seeded hashes.
HOLDOUT_SPLIT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
r AS (SELECT PassengerId, row_number() OVER (ORDER BY {_HASH}, PassengerId) - 1 AS rk, count(*) OVER () AS n FROM cur)
SELECT PassengerId, CASE WHEN rk < ceil(n / 5.0) THEN 'test' ELSE 'train' END AS split FROM r
"""

# Five folds: hash rank within each class modulo 5.
STRATIFIED_FOLDS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}
SELECT PassengerId, CAST((row_number() OVER (PARTITION BY Transported ORDER BY {_HASH}, PassengerId) - 1) % 5 AS INT) AS fold FROM cur
"""

# Accuracy and log loss of stored scores.
MODEL_ACCURACY_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)),
j AS (SELECT s.*, cur.Transported, least(greatest(score, 1e-15), 1 - 1e-15) AS p FROM s JOIN cur USING (PassengerId))
SELECT run_id, model, split, count(*) AS n,
       avg(CAST((CASE WHEN model = 'kernel_svm' THEN score > 0 ELSE score > 0.5 END) = Transported AS DOUBLE)) AS accuracy,
       avg(CASE WHEN model <> 'kernel_svm' THEN -(CAST(Transported AS DOUBLE) * ln(p) + (1 - CAST(Transported AS DOUBLE)) * ln(1 - p)) END) AS log_loss
FROM j GROUP BY 1, 2, 3
"""
