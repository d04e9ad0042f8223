import math

import pytest

from tabforge.functions.pvalues import beta_i, chi2_sf, gamma_q, normal_upper_doubled, t_two_sided
from tabforge.operators.hypothesis import chi_square, mann_whitney, point_biserial
from tabforge.plans import evidence as ev
from tests.oracle import assert_matches_sql


def test_closed_form_tails():
    assert chi2_sf(5.4, 1) == pytest.approx(math.erfc(math.sqrt(2.7)), rel=1e-9)
    assert chi2_sf(20.0, 2) == pytest.approx(math.exp(-10.0), rel=1e-9)
    for x in [0.3, 2.0, 7.5, 40.0]:
        k4 = math.exp(-x / 2) * (1 + x / 2)
        assert chi2_sf(x, 4) == pytest.approx(k4, rel=1e-9)
    assert t_two_sided(-2.828427, 2) == pytest.approx(1 - math.sqrt(0.8), abs=1e-6)
    for t in [0.1, 1.0, 3.0]:
        assert t_two_sided(t, 1) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-9)
    assert t_two_sided(1.96, 1e7) == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-5)
    assert normal_upper_doubled(2 / math.sqrt(4.65)) == pytest.approx(0.353679, abs=1e-6)
    assert gamma_q(1.0, 2.0) == pytest.approx(math.exp(-2.0))
    assert beta_i(1.0, 1.0, 0.3) == pytest.approx(0.3)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_statistics_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(ev.chi_square_independence(spark, base).drop("p_value"), ev.CHI_SQUARE_STATISTICS_SQL, base)
    assert_matches_sql(ev.t_test_by_label(spark, base).drop("p_value"), ev.T_TEST_STATISTICS_SQL, base)
    assert_matches_sql(ev.point_biserial(spark, base).drop("p_value"), ev.POINT_BISERIAL_STATISTICS_SQL, base)
    assert_matches_sql(ev.mann_whitney_by_label(spark, base).drop("p_value"), ev.MANN_WHITNEY_STATISTICS_SQL, base)


def test_pvalues_consistent(spark, sf001):
    for r in ev.chi_square_independence(spark, sf001).collect():
        if r.dof == 1:
            assert r.p_value == pytest.approx(math.erfc(math.sqrt(r.statistic / 2)), rel=1e-6, abs=1e-300)
        if r.dof == 2:
            assert r.p_value == pytest.approx(math.exp(-r.statistic / 2), rel=1e-6, abs=1e-300)
    for r in ev.mann_whitney_by_label(spark, sf001).collect():
        assert r.p_value == pytest.approx(min(1.0, math.erfc(r.z / math.sqrt(2))), rel=1e-9, abs=1e-300)
    screen = ev.feature_screen(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in screen] == list(range(1, 13))
    ps = [r.p_value for r in screen]
    assert ps == sorted(ps)


def test_chi_square_fixture(spark):
    from pyspark.sql import functions as F
    from tabforge.operators.hypothesis import chi_square
    rows = [("a", True)] * 10 + [("a", False)] * 20 + [("b", True)] * 20 + [("b", False)] * 10
    df = spark.createDataFrame(rows, "f string, y boolean")
    r = chi_square(df, {"f": F.col("f")}, "y").first()
    assert r.statistic == pytest.approx(5.4) and r.dof == 1
    rows = [("a", True)] * 10 + [("b", True)] * 5 + [("b", False)] * 5 + [("c", False)] * 10
    r = chi_square(spark.createDataFrame(rows, "f string, y boolean"), {"f": F.col("f")}, "y").first()
    assert r.statistic == pytest.approx(20.0) and r.dof == 2 and r.p_value == pytest.approx(math.exp(-10))


def test_mann_whitney_fixture(spark):
    from tabforge.operators.hypothesis import mann_whitney
    rows = [(0.0, True), (0.0, True), (1.0, True), (0.0, False), (2.0, False), (3.0, False)]
    r = mann_whitney(spark.createDataFrame(rows, "x double, y boolean"), ["x"], "y").first()
    assert r.u1 == pytest.approx(2.0)
    assert r.p_value == pytest.approx(0.353679, abs=1e-6)


def test_beta_integral_matches_closed_forms():
    for a in (0.5, 1.0, 3.0, 40.0, 900.0):
        for x in (0.01, 0.4, 0.97, 0.9999):
            assert beta_i(a, 1.0, x) == pytest.approx(x ** a, rel=1e-9, abs=1e-14)
            assert beta_i(1.0, a, x) == pytest.approx(-math.expm1(a * math.log1p(-x)), rel=1e-9)
    assert t_two_sided(40.0, 3) == pytest.approx(3.44e-5, rel=5e-3)


def test_perfect_correlation_has_p_value_zero(spark):
    rows = spark.createDataFrame([(i % 2 == 0, float(i % 2), float(1 - i % 2), 1.0) for i in range(20)], "y boolean, a double, b double, c double")
    out = {r.column_name: (r.r, r.p_value) for r in point_biserial(rows, ["a", "b", "c"], "y").collect()}
    assert out == {"a": (-1.0, 0.0), "b": (1.0, 0.0), "c": (None, None)}


def test_millions_of_equal_values_do_not_overflow(spark):
    rows = spark.range(4_500_000).selectExpr("id % 3 = 0 as y", "if(id % 1000 = 0, 1.0D, 0.0D) as x")
    row = mann_whitney(rows, ["x"], "y").first()
    assert row.n1 + row.n0 == 4_500_000 and 0 <= row.p_value <= 1


def test_chi_square_of_a_split_feature(spark):
    rows = spark.range(8).selectExpr("id % 2 = 0 as y", "cast(id % 4 as string) as v")
    row = chi_square(rows, {"v": rows["v"]}, "y").first()
    assert row.statistic == pytest.approx(8.0) and row.dof == 3
