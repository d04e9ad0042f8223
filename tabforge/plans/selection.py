"""Model-selection loops: randomized search over the logged search space, forest importance
stability, and greedy backward feature elimination of a stacked model.

Each loop runs on the driver but every fit is a distributed MLlib job over one cached vector
table; independent fits are submitted concurrently from a bounded thread pool so the cluster
stays busy.  Features are fitted on training rows (or training folds) only and are shared by all
candidates of that fold.  The defaults are the workflow's own sizes (100 candidates x 5 folds,
100 refits, elimination down to 10 features); they are arguments because each fit is a full job.
"""

from __future__ import annotations

import json
import random
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.models import classifiers as C
from tabforge.operators.splits import stratified_folds, stratified_split
from tabforge.plans.chain import feature_names, fit_features
from tabforge.session import scratch_path
from tabforge.sources.manifest import current_manifest, read_table


def load_space(spark: SparkSession, base: str) -> dict[str, list[dict]]:
    """The search grid (a small fixed table) as {family: [param rows]}, in space_id order."""
    rows = read_table(spark, base, "search_space").orderBy("space_id").collect()
    space: dict[str, list[dict]] = {}
    for r in rows:
        space.setdefault(r.family, []).append(r.asDict())
    return space


def draw_candidates(params: list[dict], n_iter: int, seed: int) -> list[dict]:
    """Seeded draws: int -> whole number in [low, high]; float -> uniform; choice -> one value
    (a NULL choice means 'none')."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_iter):
        cand = {}
        for p in params:
            if p["kind"] == "int":
                cand[p["param"]] = rng.randint(int(p["low"]), int(p["high"]))
            elif p["kind"] == "float":
                cand[p["param"]] = rng.uniform(p["low"], p["high"])
            else:
                cand[p["param"]] = rng.choice(list(p["choices"]))
        out.append(cand)
    return out


def _int_or_none(v):
    return None if v is None or str(v).lower() == "none" else int(v)


def candidate_estimator(family: str, cand: dict, n_features: int, seed: int = 42):
    """Map a candidate to the MLlib learner (depth capped at 30; min split has no MLlib control)."""
    if family == "random_forest":
        depth = _int_or_none(cand.get("max_depth"))
        feats = cand.get("max_features")
        strategy = {"sqrt": "sqrt", "log2": "log2"}.get(str(feats), "all")
        return RandomForestClassifier(numTrees=int(cand.get("n_estimators", 100)),
                                      maxDepth=min(depth or C.MLLIB_MAX_DEPTH, C.MLLIB_MAX_DEPTH),
                                      minInstancesPerNode=int(cand.get("min_samples_leaf", 1)),
                                      featureSubsetStrategy=strategy, seed=seed, cacheNodeIds=True, maxMemoryInMB=1024)
    if family == "gradient_boosting":
        return GBTClassifier(maxIter=int(cand.get("n_estimators", 100)), stepSize=float(cand.get("learning_rate", 0.1)),
                             maxDepth=int(cand.get("max_depth", 3)), subsamplingRate=float(cand.get("subsample", 1.0)),
                             minInstancesPerNode=int(cand.get("min_samples_leaf", 1)), seed=seed, cacheNodeIds=True)
    if family == "mlp":
        hidden = [int(x) for x in str(cand.get("hidden_layer_sizes", "100")).split(",") if x]
        return MultilayerPerceptronClassifier(layers=[n_features, *hidden, 2], maxIter=int(cand.get("max_iter", 200)),
                                              stepSize=float(cand.get("learning_rate_init", 0.001)), seed=seed)
    raise ValueError(family)


def _accuracy(model, test: DataFrame) -> float:
    out = model.transform(test)
    pred = C.positive_score(out, "probability") > 0.5
    return out.agg(F.avg((pred.cast("double") == F.col("label")).cast("double"))).first()[0]


def _vectors(feats, df):
    return feats.transform(df).select("PassengerId", "features", F.col("Transported").cast("double").alias("label"))


def random_search(spark: SparkSession, base: str, n_iter: int = 100, folds: int = 5, seed: int = 42,
                  parallelism: int = 4, model_dir: str | None = None, space: dict | None = None) -> DataFrame:
    """Seeded randomized search per family of the search space, scored by stratified k-fold
    accuracy; the best candidate per family is refitted on all training rows and saved.

    ``space`` replaces the logged ``search_space`` table (same row layout) when given."""
    train = current_manifest(spark, base).cache()
    folded = stratified_folds(train, "PassengerId", "Transported", folds, seed).cache()
    fold_data = {}
    for f in range(folds):
        fit_part = folded.where(F.col("fold") != f).drop("fold")
        feats = fit_features(fit_part)
        fold_data[f] = (_vectors(feats, fit_part).cache(), _vectors(feats, folded.where(F.col("fold") == f).drop("fold")).cache(),
                        len(feature_names(feats)))
    space = space or load_space(spark, base)
    cands = {fam: draw_candidates(params, n_iter, seed) for fam, params in space.items()}
    jobs = [(fam, i, f) for fam in cands for i in range(n_iter) for f in range(folds)]

    def run(job):
        fam, i, f = job
        tr, te, d = fold_data[f]
        return job, _accuracy(candidate_estimator(fam, cands[fam][i], d, seed).fit(tr), te)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = dict(pool.map(run, jobs))
    rows = []
    for fam in cands:
        for i in range(n_iter):
            accs = [scores[(fam, i, f)] for f in range(folds)]
            rows.append([fam, i, json.dumps(cands[fam][i], sort_keys=True), statistics.fmean(accs), statistics.pstdev(accs)])
    for fam in cands:
        mine = sorted([r for r in rows if r[0] == fam], key=lambda r: (-r[3], r[1]))
        for rank, r in enumerate(mine, start=1):
            r.append(rank)
    out_dir = model_dir or scratch_path(spark, "search-models")
    feats = fit_features(train)
    full = _vectors(feats, train).cache()
    d = len(feature_names(feats))
    for fam in cands:
        best = next(r for r in rows if r[0] == fam and r[5] == 1)
        candidate_estimator(fam, cands[fam][best[1]], d, seed).fit(full).write().overwrite().save(f"{out_dir}/{fam}")
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "family string, trial_no int, params string, mean_score double, std_score double, rank int")


def _holdout(spark, base, seed=42):
    train = current_manifest(spark, base).cache()
    split = stratified_split(train, "PassengerId", "Transported", 0.2, seed).cache()
    fit_part, test_part = split.where("split = 'train'").drop("split"), split.where("split = 'test'").drop("split")
    feats = fit_features(fit_part)
    return feats, _vectors(feats, fit_part).cache(), _vectors(feats, test_part).cache()


def importance_stability(spark: SparkSession, base: str, refits: int = 100, parallelism: int = 4) -> DataFrame:
    """Mean and population spread of impurity importances and holdout accuracy over seeded
    refits of the saved forest (198 trees, depth 45 -> 30, min leaf 2)."""
    feats, tr, te = _holdout(spark, base)
    names = feature_names(feats)

    def run(s):
        model = C.random_forest(seed=s).fit(tr)
        return model.featureImportances.toArray().tolist(), _accuracy(model, te)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        res = list(pool.map(run, range(refits)))
    stats = []
    for j, name in enumerate(names):
        vals = [imp[j] for imp, _ in res]
        stats.append((name, statistics.fmean(vals), statistics.pstdev(vals)))
    ranked = sorted(stats, key=lambda t: (-t[1], t[0]))
    rows = [(n, m, s, i) for i, (n, m, s) in enumerate(ranked, start=1)]
    accs = [a for _, a in res]
    rows.append(("__accuracy__", statistics.fmean(accs), statistics.pstdev(accs), None))
    return spark.createDataFrame(rows, "feature string, mean_importance double, std_importance double, rank int")


def fit_stack(tr: DataFrame, base_learners, n_rows: int):
    """Bases fitted on ``tr``; a logistic meta-learner on their positive-class probabilities."""
    from pyspark.ml.feature import VectorAssembler
    bases = [b.fit(tr) for b in base_learners]

    def lift(df):
        out = df
        for i, m in enumerate(bases):
            out = m.transform(out).withColumn(f"_s{i}", C.positive_score(None, "probability")) \
                .drop("rawPrediction", "probability", "prediction")
        return VectorAssembler(inputCols=[f"_s{i}" for i in range(len(bases))], outputCol="_meta").transform(out)

    meta = C.logistic_regression(n_rows, features="_meta").fit(lift(tr))
    return lambda df: meta.transform(lift(df))


def default_elimination_bases(n_rows: int):
    """Bases of the stack used for elimination: logistic regression and a small boosted model."""
    return [C.logistic_regression(n_rows, features="sel"),
            GBTClassifier(featuresCol="sel", maxIter=20, maxDepth=3, seed=42)]


def eliminate(tr: DataFrame, te: DataFrame, names: list[str], target: int = 10, parallelism: int = 4,
              base_learners=None):
    """Run the elimination on vector tables; returns (history rows, refitted best stack, subset)."""
    n = tr.count()
    learners = base_learners or default_elimination_bases(n)
    remaining = list(range(len(names)))
    history = []

    def score(subset):
        sl = VectorSlicer(inputCol="features", outputCol="sel", indices=subset)
        out = fit_stack(sl.transform(tr), learners, n)(sl.transform(te))
        pred = C.positive_score(out, "probability") > 0.5
        return out.agg(F.avg((pred.cast("double") == F.col("label")).cast("double"))).first()[0]

    rnd = 0
    while len(remaining) > target:
        rnd += 1
        cands = [[i for i in remaining if i != j] for j in remaining]
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            accs = list(pool.map(score, cands))
        best = max(range(len(cands)), key=lambda k: (accs[k], -k))
        history.append((rnd, names[remaining[best]], len(cands[best]), accs[best], cands[best]))
        remaining = cands[best]
    if not history:
        return [], None, remaining
    top = max(h[3] for h in history)
    best_round = next(h[0] for h in history if h[3] == top)
    subset = next(h[4] for h in history if h[0] == best_round)
    slicer = VectorSlicer(inputCol="features", outputCol="sel", indices=subset)
    stack = fit_stack(slicer.transform(tr), learners, n)
    rows = [(r, rem, left, acc, r == best_round) for r, rem, left, acc, _ in history]
    return rows, (lambda df: stack(slicer.transform(df))), subset


def backward_elimination(spark: SparkSession, base: str, target: int = 10, parallelism: int = 4,
                         base_learners=None) -> DataFrame:
    """Greedy backward elimination of a stacked model down to ``target`` features, on the main
    feature chain fitted on the 80% part of a stratified split; the holdout scores each removal
    (ties: the feature earliest in column order) and the best subset seen is refitted."""
    feats, tr, te = _holdout(spark, base)
    rows, _, _ = eliminate(tr, te, feature_names(feats), target, parallelism, base_learners)
    return spark.createDataFrame(rows, "round int, removed string, features_left int, accuracy double, is_best boolean")
