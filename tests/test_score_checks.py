import math

import pytest
from pyspark.sql import functions as F

from tabforge.plans import cleaning, model_checks
from tests.oracle import assert_matches_sql

CASES = [
    (model_checks.accuracy_by_segment, model_checks.ACCURACY_BY_SEGMENT_SQL),
    (model_checks.tune_threshold, model_checks.TUNE_THRESHOLD_SQL),
    (cleaning.clean_categories, cleaning.CLEAN_CATEGORIES_SQL),
    (cleaning.impute_from_group, cleaning.IMPUTE_FROM_GROUP_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES)
@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), sql, base)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_compare_runs(spark, request, which):
    base = request.getfixturevalue(which)
    out = model_checks.compare_runs(spark, base)
    assert_matches_sql(out.drop("p_value"), model_checks.COMPARE_RUNS_SQL, base)
    for r in out.collect():
        apart = r.repaired + r.broken
        statistic = max(0, abs(r.repaired - r.broken) - 1) ** 2 / apart if apart else 0.0
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(statistic / 2)), abs=1e-9)


def test_spellings_leave_no_variants(spark, sf001):
    out = cleaning.clean_categories(spark, sf001)
    for c in cleaning.SPELLED:
        assert out.groupBy(F.lower(F.trim(c)).alias("k")).agg(F.countDistinct(c).alias("n")).where("n > 1").count() == 0
