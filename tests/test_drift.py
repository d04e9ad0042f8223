"""Drift between two tables against SQL, and its laws on made-up rows."""

import pytest
from pyspark.sql import functions as F

from tabforge.plans.drift import SCORE_DRIFT_SQL, compare_distributions, score_drift
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(score_drift(spark, base), SCORE_DRIFT_SQL, base)


def test_distance_is_symmetric_and_empty_columns_have_none(spark):
    a = spark.createDataFrame([("x", 1.0, None), ("y", 2.0, 5.0), (None, float("inf"), None)], "t string, n double, e double")
    b = spark.createDataFrame([("x", 1.0, None), ("z", 9.0, None)], "t string, n double, e double")
    nominal, numeric = {"t": F.col("t")}, {"n": F.col("n"), "e": F.col("e")}
    one, two = ({r["feature"]: r for r in compare_distributions(*t, nominal, numeric).collect()} for t in ((a, b), (b, a)))
    assert one["t"]["distance"] == pytest.approx(0.5) and one["t"]["unseen"] == 0.5 and one["t"]["train_missing"] == pytest.approx(1 / 3)
    assert one["n"]["distance"] == pytest.approx(1 / 3) and one["n"]["unseen"] == 0 and two["n"]["unseen"] == pytest.approx(1 / 3)
    assert all(one[f]["distance"] == pytest.approx(two[f]["distance"]) for f in "tn") and one["e"]["distance"] is one["e"]["unseen"] is None
