import json

from tabforge.plans import selection as sel


def test_importance_stability_small(spark, sf0001):
    rows = {r.feature: r for r in sel.importance_stability(spark, sf0001, refits=2).collect()}
    acc = rows.pop("__accuracy__")
    assert acc.rank is None and 0 <= acc.mean_importance <= 1
    total = sum(r.mean_importance for r in rows.values())
    assert abs(total - 1.0) < 1e-6
    ranks = sorted(rows.values(), key=lambda r: r.rank)
    assert [r.mean_importance for r in ranks] == sorted([r.mean_importance for r in ranks], reverse=True)


def test_elimination_round_invariants(spark, sf0001):
    from pyspark.ml.classification import LogisticRegression
    feats, tr, te = sel._holdout(spark, sf0001)
    names = sel.feature_names(feats)
    rows, stack, subset = sel.eliminate(tr, te, names, target=len(names) - 2, parallelism=4,
                                        base_learners=[LogisticRegression(featuresCol="sel", maxIter=15)])
    assert [r[0] for r in rows] == [1, 2]
    assert [r[2] for r in rows] == [len(names) - 1, len(names) - 2]
    assert sum(r[4] for r in rows) == 1
    best = max(r[3] for r in rows)
    assert next(r for r in rows if r[4])[3] == best
    assert stack is not None and len(subset) in (len(names) - 1, len(names) - 2)
