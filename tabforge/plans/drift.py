"""Compare the passengers to be scored with those a model learnt from, before it is applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import no_nan, part
from tabforge.operators.ranks import weight_before
from tabforge.plans.sql_common import CURRENT_MANIFEST_CTE, CURRENT_SCORING_CTE
from tabforge.session import scratch_path
from tabforge.sources.manifest import NUMERIC, current_manifest, current_scoring

NOMINAL = ["HomePlanet", "CryoSleep", "Destination", "VIP", "deck", "side"]
_COLUMNS = ["HomePlanet", "CryoSleep", "Destination", "VIP", "Cabin", *NUMERIC]


def value_shares(train: DataFrame, score: DataFrame, nominal: dict, numeric: dict) -> DataFrame:
    """(feature, text, number, train, score): rows of both tables per value; a missing value is null in both."""
    parts = [F.struct(F.lit(n).alias("feature"), c.cast("string").alias("text"), F.lit(None).cast("double").alias("number")) for n, c in nominal.items()]
    parts += [F.struct(F.lit(n).alias("feature"), F.lit(None).cast("string").alias("text"), c.alias("number")) for n, c in numeric.items()]
    sides = [df.select(F.explode(F.array(*parts)).alias("v"), F.lit(t).alias("t"), F.lit(1 - t).alias("s")) for df, t in ((train, 1), (score, 0))]
    return sides[0].unionByName(sides[1]).groupBy("v.feature", "v.text", "v.number").agg(F.sum("t").alias("train"), F.sum("s").alias("score"))


def compare_distributions(train: DataFrame, score: DataFrame, nominal: dict, numeric: dict) -> DataFrame:
    """Per feature: shares missing, share of scored values unseen in training, and distance.

    The distance is half the summed difference of the shares of all values, or for numbers the largest
    difference of the two cumulative distributions. It and ``unseen`` are null where a table has no value.
    Values are counted first, so a common value is one row; the running difference over a feature's
    numbers is taken in ranges.
    """
    spark = train.sparkSession
    path = scratch_path(spark, "value-counts")
    value_shares(train, score, nominal, numeric).write.parquet(path)
    counts = spark.read.parquet(path)
    present = F.coalesce("text", F.col("number").cast("string")).isNotNull()
    known = F.when(present & (F.col("train") > 0), F.col("number"))
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"), F.sum("score").alias("score_rows"), F.sum(F.when(present, F.col("train")).otherwise(0)).alias("train_values"),
        F.sum(F.when(present, F.col("score")).otherwise(0)).alias("score_values"), F.min(known).alias("low"), F.max(known).alias("high"))
    held = counts.where(present).join(F.broadcast(totals), "feature").where("train_values > 0 AND score_values > 0")
    new = F.when(F.col("text").isNotNull(), F.col("train") == 0).otherwise((F.col("number") < F.col("low")) | (F.col("number") > F.col("high")))
    held = held.select("feature", "text", "number", (F.col("train") / F.col("train_values") - F.col("score") / F.col("score_values")).alias("gap"),
                       F.when(new, F.col("score") / F.col("score_values")).otherwise(0.0).alias("unseen"))
    by_value = held.where("text IS NOT NULL").groupBy("feature").agg(F.sum("unseen").alias("unseen"), (F.sum(F.abs("gap")) / 2).alias("distance"))
    running = weight_before(held.where("number IS NOT NULL"), ["feature"], "number", "gap")
    by_number = running.groupBy("feature").agg(F.sum("unseen").alias("unseen"), F.max(F.abs(F.col("before") + F.col("gap"))).alias("distance"))
    missing = lambda side: (1 - F.col(f"{side}_values") / F.expr(f"nullif({side}_rows, 0)")).alias(f"{side}_missing")
    return totals.join(by_value.unionByName(by_number), "feature", "left").select("feature", missing("train"), missing("score"), "unseen", "distance")


def score_drift(spark: SparkSession, base: str) -> DataFrame:
    """How far the current scoring passengers differ from the labelled ones, per feature."""
    present = lambda c: F.nullif(c, F.lit(""))
    nominal = {c: F.col(c) for c in ("HomePlanet", "CryoSleep", "Destination", "VIP")} | {"deck": present(part("Cabin", 1)), "side": present(part("Cabin", 3))}
    return compare_distributions(current_manifest(spark, base, _COLUMNS), current_scoring(spark, base, _COLUMNS), nominal, {c: no_nan(c) for c in NUMERIC})


# Gaps, unseen values and distance of each feature between labelled and scoring passengers.
_TEXTS = {c: f"CAST({c} AS VARCHAR)" for c in ("HomePlanet", "CryoSleep", "Destination", "VIP")} | {
    "deck": "nullif(string_split(Cabin, '/')[1], '')", "side": "nullif(string_split(Cabin, '/')[3], '')"}
_NUMBERS = {c: f"CASE WHEN NOT isnan({c}) THEN {c} END" for c in NUMERIC}
_LONG = " UNION ALL ".join(f"SELECT '{n}' AS feature, {t} AS text, {x} AS number, {side} AS t FROM {table}"
                           for table, side in (("cur", 1), ("cur_s", 0))
                           for n, t, x in [*((n, t, "NULL::DOUBLE") for n, t in _TEXTS.items()), *((n, "NULL::VARCHAR", x) for n, x in _NUMBERS.items())])
SCORE_DRIFT_SQL = f"""
WITH {CURRENT_MANIFEST_CTE}, {CURRENT_SCORING_CTE}, l AS ({_LONG}),
n AS (SELECT feature, sum(t) AS rt, sum(1 - t) AS rs, count_if(t = 1 AND (text IS NOT NULL OR number IS NOT NULL)) AS ct,
             count_if(t = 0 AND (text IS NOT NULL OR number IS NOT NULL)) AS cs, min(number) FILTER (t = 1) AS lo, max(number) FILTER (t = 1) AS hi FROM l GROUP BY 1),
v AS (SELECT feature, text, number, sum(t) AS t, sum(1 - t) AS s FROM l WHERE text IS NOT NULL OR number IS NOT NULL GROUP BY 1, 2, 3),
g AS (SELECT v.*, v.t / ct - v.s / cs AS gap, sum(v.t / ct - v.s / cs) OVER (PARTITION BY v.feature ORDER BY v.number) AS run,
             CASE WHEN v.text IS NOT NULL AND v.t = 0 OR v.number < lo OR v.number > hi THEN v.s / cs ELSE 0 END AS new FROM v JOIN n USING (feature) WHERE ct > 0 AND cs > 0),
d AS (SELECT feature, sum(new) AS unseen, CASE WHEN count(number) > 0 THEN max(abs(run)) ELSE sum(abs(gap)) / 2 END AS distance FROM g GROUP BY 1)
SELECT feature, 1 - ct / rt AS train_missing, 1 - cs / rs AS score_missing, unseen, distance FROM n LEFT JOIN d USING (feature)
"""
