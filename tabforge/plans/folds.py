"""Feature rows of several fits in one stored table, and base-model scores over them.

A *fit* is a set of training rows with its own fitted features: all labelled rows, or all folds but
one. The table has one row per fit and passenger: fit, held, PassengerId, features, label and, for
embeddings, code. Models learn from the rows of a fit that are not held and score those that are, so no
row is scored by features or a model that saw it. Features are applied to a whole table at once;
statistics of the table itself, such as group sizes, count all its rows.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.models import classifiers as C
from tabforge.models.boosting import BoostSpec, fit_boosters
from tabforge.models.forests import prune
from tabforge.models.network import NetworkSpec, fit_networks
from tabforge.operators.splits import stratified_folds, stratified_split
from tabforge.plans.chain import fit_features
from tabforge.session import scratch_path

LABEL = "Transported"
THREADS = 6
ROWS_PER_TASK = 50_000
Transform = Callable[[DataFrame], DataFrame]
Fit = tuple[DataFrame, list[DataFrame]]
SCORE = "fit int, PassengerId string, score double"


def main_vectors(train: DataFrame, number: int = 0) -> Transform:
    """The main feature chain fitted on ``train``: adds features as an array."""
    model = fit_features(train)
    return lambda df: model.transform(df).withColumn("features", vector_to_array("features"))


def whole_fit(train: DataFrame, score: DataFrame) -> Fit:
    """All labelled rows to learn from; the rows of the scoring table are held."""
    return train, [train.withColumn("held", F.lit(False)), score.withColumn("held", F.lit(True)).withColumn(LABEL, F.lit(None).cast("boolean"))]


def fold_fits(train: DataFrame, k: int = 5, seed: int = 42) -> list[Fit]:
    """One fit per stratified fold, which it holds out; features are fitted on the other folds."""
    folded = stratified_folds(train, "PassengerId", LABEL, k, seed).cache()
    return [(folded.where(F.col("fold") != f).drop("fold"), [folded.withColumn("held", F.col("fold") == f).drop("fold")]) for f in range(k)]


def holdout_fit(train: DataFrame, seed: int = 42) -> Fit:
    """A fit that holds out a stratified fifth of the rows."""
    split = stratified_split(train, "PassengerId", LABEL, 0.2, seed).withColumn("held", F.col("split") == "test").drop("split").cache()
    return split.where("NOT held").drop("held"), [split]


def feature_rows(fits: list[Fit], fit_vectors: Callable[[DataFrame, int], Transform] = main_vectors) -> DataFrame:
    """Fit the features of each fit on its training rows and store the rows of all fits, numbered from 0."""
    spark = fits[0][0].sparkSession
    folder = scratch_path(spark, "feature-rows")

    def work(number: int) -> None:
        part, tables = fits[number]
        transform = fit_vectors(part, number)
        for i, table in enumerate(tables):
            rows = transform(table)
            label = F.col(LABEL) if LABEL in rows.columns else F.col("label")
            rows.select(F.lit(number).alias("fit"), "held", "PassengerId", "features", label.cast("double").alias("label"),
                        *(["code"] if "code" in rows.columns else [])).write.parquet(f"{folder}/{number}-{i}")

    with ThreadPoolExecutor(THREADS) as pool:
        list(pool.map(work, range(len(fits))))
    return spark.read.parquet(*[f"{folder}/{n}-{i}" for n, (_, tables) in enumerate(fits) for i in range(len(tables))])


def learn_each(rows: DataFrame, learn: Callable[[DataFrame, int], Callable[[DataFrame], DataFrame]], margin: bool = False) -> DataFrame:
    """Scores of held rows by an MLlib model per fit; the fits run side by side."""
    spark = rows.sparkSession
    folder = scratch_path(spark, "scores")
    counts = {r["fit"]: r["count"] for r in rows.where("NOT held").groupBy("fit").count().collect()}
    vectors = rows.withColumn("features", array_to_vector("features"))

    def work(fit: int) -> None:
        own = vectors.where(F.col("fit") == fit)
        train, tasks = own.where("NOT held"), -(-counts[fit] // ROWS_PER_TASK)
        # Dealt anew, as stored rows are packed so well that one task would read a whole file of millions.
        train = (train.repartition(tasks, "PassengerId") if tasks > 1 else train.coalesce(1)).cache()
        scored = learn(train, counts[fit])(own.where("held"))
        scored.select("fit", "PassengerId", C.positive_score(scored, "margin" if margin else "probability").alias("score")).write.parquet(f"{folder}/{fit}")
        train.unpersist()

    with ThreadPoolExecutor(THREADS) as pool:
        list(pool.map(work, counts))
    return spark.read.schema(SCORE).parquet(*[f"{folder}/{fit}" for fit in counts])


def standardised(rows: DataFrame) -> DataFrame:
    """Features less the mean, by the deviation, of the training rows of their fit."""
    stats = (rows.where("NOT held").select("fit", F.posexplode("features")).groupBy("fit", "pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("sd"))
             .groupBy("fit").agg(F.sort_array(F.collect_list(F.struct("pos", "mean", "sd"))).alias("stats")))
    scaled = F.zip_with("features", "stats", lambda x, s: (x - s["mean"]) / F.when(s["sd"] > 0, s["sd"]).otherwise(1.0))
    return rows.join(F.broadcast(stats), "fit").withColumn("features", scaled).drop("stats")


def held_scores(kind: str, rows: DataFrame, nominal: dict[int, dict[int, int]] | None = None, seed: int = 42) -> DataFrame:
    """(fit, PassengerId, score) of all held rows by one kind of model, learnt on each fit's other rows.

    Scores are probabilities, and signed margins for ``kernel_svm``. ``nominal`` is the features that are
    categories, as in ``boosting.fit_boosters``.
    """
    fits = [r["fit"] for r in rows.select("fit").distinct().orderBy("fit").collect()]
    train, held = rows.where("NOT held"), rows.where("held")
    if kind in ("gradient_boosting", "boosted_categorical"):
        spec = BoostSpec(seed=seed) if kind == "gradient_boosting" else BoostSpec(rounds=100, rate=0.3, depth=6, subsample=1.0, min_leaf=1, min_split=2, seed=seed)
        scored = fit_boosters(train, [(f, spec) for f in fits], nominal=nominal).predict(held, ["fit", "PassengerId"])
    elif kind == "mlp":
        # The penalty 0.00812 is half the squared weights over the rows of a batch.
        spec = NetworkSpec(hidden=(50,), l2=0.00812 / 2 / 200, learning_rate=0.00116, epochs=300, batch_size=200, tolerance=1e-4, seed=seed)
        rows = standardised(rows)
        scored = fit_networks(rows.where("NOT held"), [(f, spec) for f in fits]).predict(rows.where("held"), ["fit", "PassengerId"])
    elif kind == "random_forest":
        return learn_each(rows, lambda x, n: prune(C.random_forest(seed=seed).fit(x), 11).transform)
    elif kind == "kernel_svm":
        return learn_each(rows, lambda x, n: C.KernelSVM(components=500, seed=seed, c=1.0).fit(x).transform, margin=True)
    elif kind == "logistic_regression":
        return learn_each(rows, lambda x, n: C.logistic_regression(n).fit(x).transform)
    else:
        raise ValueError(f"unknown model kind {kind}")
    return scored.select("fit", "PassengerId", F.col("probability").alias("score"))
