import pytest

from tabforge.plans import profiling as pr
from tests.oracle import assert_matches_sql

CASES = [
    ("table_profile", pr.TABLE_PROFILE_SQL),
    ("null_counts", pr.NULL_COUNTS_SQL),
    ("null_patterns", pr.NULL_PATTERNS_SQL),
    ("infinite_counts", pr.INFINITE_COUNTS_SQL),
    ("distinct_counts", pr.DISTINCT_COUNTS_SQL),
    ("value_counts", pr.VALUE_COUNTS_SQL),
    ("describe_numeric", pr.DESCRIBE_NUMERIC_SQL),
    ("describe_by_label", pr.DESCRIBE_BY_LABEL_SQL),
    ("describe_text", pr.DESCRIBE_TEXT_SQL),
    ("preview_rows", pr.PREVIEW_ROWS_SQL),
    ("detect_categorical", pr.DETECT_CATEGORICAL_SQL),
    ("narrow_types", pr.NARROW_TYPES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(pr, name)(spark, base), sql, base)


def test_approx_distinct_within_tolerance(spark, odd):
    exact = {r.column_name: r.distinct for r in pr.distinct_counts(spark, odd).collect()}
    for r in pr.approx_distinct_counts(spark, odd).collect():
        e = exact[r.column_name]
        if e <= 100:
            assert r.distinct_estimate == e
        else:
            assert abs(r.distinct_estimate - e) <= 0.05 * e


def test_approx_quantiles_rank_error(spark, sf001):
    from pyspark.sql import functions as F
    from tabforge.functions.columns import finite
    from tabforge.sources.manifest import current_manifest
    cur = current_manifest(spark, sf001, ["Age", "Spa"])
    est = {(r.column_name, r.p): r.value for r in pr.approx_quantiles(spark, sf001).collect()}
    for c in ["Age", "Spa"]:
        vals = sorted(v[0] for v in cur.select(finite(F.col(c))).where(F.col(c).isNotNull()).collect() if v[0] is not None)
        n = len(vals)
        for p in pr.QUANTILE_PROBS:
            v = est[(c, p)]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n
