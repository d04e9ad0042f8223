"""Jobs that judge stored model scores: run against run, segment by segment, cut-off by cut-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.functions.columns import finite, no_nan, part, right_closed_bins
from tabforge.functions.pvalues import chi2_pvalue
from tabforge.operators.ranks import weight_before
from tabforge.plans.features import AGE_BINS_SQL, AGE_BIN_EDGES, AGE_BIN_LABELS
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE
from tabforge.sources.manifest import current_manifest, read_table

SEGMENTS = ["HomePlanet", "CryoSleep", "Destination", "VIP", "deck", "side", "age_group"]


def latest_scores(spark: SparkSession, base: str, runs: list[int], keys: list[str]) -> DataFrame:
    """The newest finite score per ``keys`` of the given runs."""
    scores = read_table(spark, base, "model_scores").where(F.col("run_id").isin(runs) & finite("score").isNotNull())
    return (scores.groupBy(*keys).agg(F.max(F.struct("scored_at", "score_id", "score")).alias("_s"))
            .select(*keys, F.col("_s.score").alias("score")))


def says_true(score: str = "score") -> Column:
    """The usual cut-off: above 0 for the margins of the kernel model, above 0.5 for probabilities."""
    return F.col(score) > F.when(F.col("model") == "kernel_svm", 0.0).otherwise(0.5)


def compare_runs(spark: SparkSession, base: str, old: int = 101, new: int = 102) -> DataFrame:
    """Per model, accuracy of two runs on the passengers both scored, with McNemar's test.

    ``repaired`` passengers were wrong in the old run and are right in the new one, ``broken`` the
    reverse; only these tell the runs apart.
    """
    scores = latest_scores(spark, base, [old, new], ["run_id", "model", "PassengerId"])
    right = (scores.join(current_manifest(spark, base, ["Transported"]), "PassengerId")
             .withColumn("right", says_true() == F.col("Transported")))
    pairs = (right.groupBy("model", "PassengerId")
             .agg(F.max(F.when(F.col("run_id") == old, F.col("right"))).alias("old"),
                  F.max(F.when(F.col("run_id") == new, F.col("right"))).alias("new")).dropna())
    found = pairs.groupBy("model").agg(
        F.count("*").alias("n"), F.avg(F.col("old").cast("double")).alias("old_accuracy"),
        F.avg(F.col("new").cast("double")).alias("new_accuracy"), F.count_if(~F.col("old") & F.col("new")).alias("repaired"),
        F.count_if(F.col("old") & ~F.col("new")).alias("broken"))
    excess = F.greatest(F.abs(F.col("repaired") - F.col("broken")) - 1, F.lit(0)).cast("double")
    statistic = F.coalesce(F.try_divide(excess * excess, (F.col("repaired") + F.col("broken")).cast("double")), F.lit(0.0))
    return found.withColumn("p_value", chi2_pvalue(statistic, F.lit(1.0)))


def accuracy_by_segment(spark: SparkSession, base: str, run: int = 101) -> DataFrame:
    """Per model and feature value: accuracy, and its gap to the model's accuracy overall."""
    people = current_manifest(spark, base, ["Transported", "HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin", "Age"])
    people = (people.withColumn("deck", F.nullif(part("Cabin", 1), F.lit(""))).withColumn("side", F.nullif(part("Cabin", 3), F.lit("")))
              .withColumn("age_group", right_closed_bins(no_nan("Age"), AGE_BIN_EDGES, AGE_BIN_LABELS)))
    scored = latest_scores(spark, base, [run], ["model", "PassengerId"]).join(people, "PassengerId")
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in SEGMENTS]))
    counts = (scored.select("model", (says_true() == F.col("Transported")).cast("long").alias("right"), values.alias("s"))
              .groupBy("model", "s.feature", "s.value").agg(F.count("*").alias("n"), F.sum("right").alias("right")))
    whole = Window.partitionBy("model", "feature")
    accuracy = F.col("right") / F.col("n")
    return counts.select("model", "feature", "value", "n", accuracy.alias("accuracy"),
                         (accuracy - F.sum("right").over(whole) / F.sum("n").over(whole)).alias("gap"))


def tune_threshold(spark: SparkSession, base: str, run: int = 101) -> DataFrame:
    """Per model, the cut-off that is right most often on out-of-fold scores, tried on the holdout.

    Lowering the cut-off past a score changes the answer for that score's passengers alone, so one
    running total over the sorted distinct scores gives the hits of every cut-off.
    """
    scores = (latest_scores(spark, base, [run], ["model", "split", "PassengerId"])
              .join(current_manifest(spark, base, ["Transported"]), "PassengerId"))
    # How many more passengers of a score are right when it lies below the cut-off than above.
    gain = F.sum(F.when(F.col("Transported"), -1).otherwise(1))
    oof = scores.where("split = 'oof'")
    steps = weight_before(oof.groupBy("model", "score").agg(gain.alias("gain")), ["model"], "score", "gain")
    best = steps.groupBy("model").agg(F.min(F.struct((-F.col("before")).alias("lost"), "score")).alias("best"))
    totals = oof.groupBy("model").agg(F.count("*").alias("n"), F.count_if("Transported").alias("positive"))
    chosen = best.join(totals, "model").select(
        "model", F.col("best.score").alias("threshold"), ((F.col("positive") - F.col("best.lost")) / F.col("n")).alias("oof_accuracy"))
    # One row per model.
    held = scores.where("split = 'holdout'").join(F.broadcast(chosen.select("model", "threshold")), "model")
    tried = held.groupBy("model").agg(
        F.count("*").alias("holdout_n"),
        F.avg(((F.col("score") >= F.col("threshold")) == F.col("Transported")).cast("double")).alias("holdout_accuracy"),
        F.avg((says_true() == F.col("Transported")).cast("double")).alias("default_accuracy"))
    return chosen.join(tried, "model", "left").select(
        "model", "threshold", "oof_accuracy", F.coalesce("holdout_n", F.lit(0)).alias("holdout_n"), "holdout_accuracy", "default_accuracy")


_FINITE = "score IS NOT NULL AND isfinite(score)"
_SAYS_TRUE = "(score > CASE WHEN model = 'kernel_svm' THEN 0 ELSE 0.5 END)"

# Paired accuracy of runs 101 and 102, without the p-value.
COMPARE_RUNS_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
s AS (SELECT * FROM model_scores WHERE run_id IN (101, 102) AND {_FINITE}
      QUALIFY row_number() OVER (PARTITION BY run_id, model, PassengerId ORDER BY scored_at DESC, score_id DESC) = 1),
r AS (SELECT run_id, model, PassengerId, {_SAYS_TRUE} = Transported AS ok FROM s JOIN cur USING (PassengerId)),
p AS (SELECT a.model, a.ok AS o, b.ok AS n FROM r a JOIN r b USING (model, PassengerId) WHERE a.run_id = 101 AND b.run_id = 102)
SELECT model, count(*) AS n, avg(CAST(o AS DOUBLE)) AS old_accuracy, avg(CAST(n AS DOUBLE)) AS new_accuracy,
       count(*) FILTER (NOT o AND p.n) AS repaired, count(*) FILTER (o AND NOT p.n) AS broken FROM p GROUP BY model
"""

# Accuracy of run 101 per feature value.
ACCURACY_BY_SEGMENT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
ages AS ({AGE_BINS_SQL}),
s AS (SELECT * FROM model_scores WHERE run_id = 101 AND {_FINITE}
      QUALIFY row_number() OVER (PARTITION BY model, PassengerId ORDER BY scored_at DESC, score_id DESC) = 1),
j AS (SELECT s.model, CAST({_SAYS_TRUE} = Transported AS DOUBLE) AS ok, HomePlanet, CAST(CryoSleep AS VARCHAR) AS CryoSleep, Destination,
             CAST(VIP AS VARCHAR) AS VIP, nullif(string_split(Cabin, '/')[1], '') AS deck, nullif(string_split(Cabin, '/')[3], '') AS side, age_group
      FROM s JOIN cur USING (PassengerId) JOIN ages USING (PassengerId)),
o AS (SELECT model, avg(ok) AS overall FROM j GROUP BY model),
u AS ({" UNION ALL ".join(f"SELECT model, ok, '{c}' AS feature, {c} AS value FROM j" for c in SEGMENTS)})
SELECT model, feature, value, count(*) AS n, avg(ok) AS accuracy, avg(ok) - any_value(overall) AS gap FROM u JOIN o USING (model) GROUP BY 1, 2, 3
"""

# Every out-of-fold score of run 101 tried as the cut-off.
TUNE_THRESHOLD_SQL = f"""
WITH {CURRENT_MANIFEST_CTE},
s AS (SELECT * FROM model_scores WHERE run_id = 101 AND {_FINITE}
      QUALIFY row_number() OVER (PARTITION BY model, split, PassengerId ORDER BY scored_at DESC, score_id DESC) = 1),
j AS (SELECT model, split, score, Transported FROM s JOIN cur USING (PassengerId)),
d AS (SELECT model, score, count(*) FILTER (Transported) AS pos, count(*) FILTER (NOT Transported) AS neg FROM j WHERE split = 'oof' GROUP BY 1, 2),
h AS (SELECT model, score, (sum(pos) OVER (PARTITION BY model ORDER BY score DESC) + sum(neg) OVER (PARTITION BY model ORDER BY score) - neg)
             / sum(pos + neg) OVER (PARTITION BY model) AS acc FROM d),
b AS (SELECT model, score AS threshold, acc AS oof_accuracy FROM h QUALIFY row_number() OVER (PARTITION BY model ORDER BY acc DESC, score) = 1)
SELECT b.model, threshold, oof_accuracy, count(score) AS holdout_n, avg(CAST((score >= threshold) = Transported AS DOUBLE)) AS holdout_accuracy,
       avg(CAST((score > CASE WHEN b.model = 'kernel_svm' THEN 0 ELSE 0.5 END) = Transported AS DOUBLE)) AS default_accuracy
FROM b LEFT JOIN j ON j.model = b.model AND split = 'holdout' GROUP BY 1, 2, 3
"""
