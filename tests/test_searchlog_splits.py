import math

import pytest

from tabforge.plans import searchlog as sl
from tabforge.plans import splits as sp
from tests.oracle import assert_matches_sql

CASES = [
    (sl.search_results, sl.SEARCH_RESULTS_SQL),
    (sl.search_best, sl.SEARCH_BEST_SQL),
    (sl.search_curve, sl.SEARCH_CURVE_SQL),
    (sp.model_accuracy, sp.MODEL_ACCURACY_SQL),
    (sp.holdout_split, sp.HOLDOUT_SPLIT_SQL),
    (sp.stratified_folds, sp.STRATIFIED_FOLDS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), sql, base)


def test_stratified_split_quotas(spark, sf001):
    from tabforge.sources.manifest import current_manifest
    cur = current_manifest(spark, sf001, ["Transported"])
    out = sp.stratified_split(spark, sf001).join(cur, "PassengerId")
    n = cur.count()
    n1 = cur.where("Transported").count()
    test = out.where("split = 'test'")
    assert test.count() == math.ceil(0.2 * n)
    t1 = test.where("Transported").count()
    assert t1 in (math.floor(0.2 * n1), math.ceil(0.2 * n1))
