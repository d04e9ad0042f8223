import pytest

from tabforge.plans import features as fe
from tests.oracle import assert_matches_sql

CASES = [
    ("name_initials", fe.NAME_INITIALS_SQL),
    ("surname_features", fe.SURNAME_FEATURES_SQL),
    ("age_bins", fe.AGE_BINS_SQL),
    ("split_cabin", fe.SPLIT_CABIN_SQL),
    ("cabin_number_bins", fe.CABIN_NUMBER_BINS_SQL),
    ("any_spending_flags", fe.ANY_SPENDING_FLAGS_SQL),
    ("bool_to_int", fe.BOOL_TO_INT_SQL),
    ("missing_indicators", fe.MISSING_INDICATORS_SQL),
    ("split_label", fe.SPLIT_LABEL_SQL),
    ("impute_numeric", fe.IMPUTE_NUMERIC_SQL),
    ("impute_categorical", fe.IMPUTE_CATEGORICAL_SQL),
    ("standardize", fe.STANDARDIZE_SQL),
    ("one_hot_encode", fe.ONE_HOT_ENCODE_SQL),
    ("label_encode", fe.LABEL_ENCODE_SQL),
    ("first_seen_encode", fe.FIRST_SEEN_ENCODE_SQL),
    ("location_features", fe.LOCATION_FEATURES_SQL),
    ("amount_features", fe.AMOUNT_FEATURES_SQL),
    ("member_features", fe.MEMBER_FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_features_match_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(fe, name)(spark, base), sql, base)


def test_pca_matches_numpy(spark, sf001):
    import numpy as np
    from tabforge.sources.manifest import NUMERIC
    rows = {r.PassengerId: r for r in fe.standardize(spark, sf001).collect()}
    train = np.array([[getattr(r, c) for c in NUMERIC] for r in rows.values() if r.is_training])
    cov = np.cov(train, rowvar=False, bias=True)
    vals, vecs = np.linalg.eigh(cov)
    comps = []
    for i in np.argsort(vals)[::-1][:2]:
        v = vecs[:, i]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    mean = train.mean(axis=0)
    for r in fe.pca_projection(spark, sf001).collect():
        z = np.array([getattr(rows[r.PassengerId], c) for c in NUMERIC]) - mean
        assert r.pc1 == pytest.approx(float(z @ comps[0]), abs=1e-6)
        assert r.pc2 == pytest.approx(float(z @ comps[1]), abs=1e-6)
