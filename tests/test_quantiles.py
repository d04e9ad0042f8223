"""Exact quantiles against NumPy, also where the first sketch is far off."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators.quantiles import exact_quantiles

SHARES = [0.0, 0.2, 0.33, 0.5, 0.67, 0.8, 1.0]


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_match_numpy(spark, accuracy):
    rng = np.random.default_rng(5)
    columns = {"dense": rng.normal(size=3000), "ties": np.where(rng.random(3000) < 0.7, 0.0, rng.integers(0, 500, 3000).astype(float)), "few": rng.integers(0, 3, 3000).astype(float)}
    df = spark.createDataFrame([tuple(float(v) for v in r) for r in zip(*columns.values())], "dense double, ties double, few double").cache()
    found = exact_quantiles(df, {c: (F.col(c), SHARES) for c in columns}, accuracy)
    for c, values in columns.items():
        assert found[c] == pytest.approx(np.quantile(values, SHARES).tolist(), rel=1e-12, abs=1e-12), c


def test_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0, None, float("inf")), (2.0, None, 3.0), (None, None, 1.0)], "a double, b double, c double")
    assert exact_quantiles(df, {"a": (F.col("a"), [0.5]), "b": (F.col("b"), [0.5]), "c": (F.col("c"), [0.5, 1.0])}) == {"a": [1.5], "b": None, "c": [3.0, float("inf")]}


def test_columns_of_mostly_zeros_need_no_sketch(spark, monkeypatch):
    df = spark.range(100).select((F.col("id") % 3 == 0).cast("int").alias("flag"), (F.col("id") % 3 != 0).cast("int").alias("often"), (F.col("id") % 9 - 1).cast("double").alias("x"))
    monkeypatch.setattr(F, "percentile_approx", None)
    assert exact_quantiles(df, {"flag": (F.col("flag"), [0.5, 1.0]), "often": (F.col("often"), [0.5]), "x": (F.greatest("x", F.lit(0.0)) * (F.col("x") > 4).cast("int"), [0.5])}) == {"flag": [0.0, 1.0], "often": [1.0], "x": [0.0]}


def test_quantiles_of_a_column_share_a_sketch(spark, monkeypatch):
    sketch, made = F.percentile_approx, []
    monkeypatch.setattr(F, "percentile_approx", lambda *a: made.append(a) or sketch(*a))
    df = spark.range(1, 102).select(F.col("id").cast("double").alias("x"))
    assert exact_quantiles(df, {"x": (F.col("x"), [0.2, 0.5, 0.8])}) == {"x": [21.0, 51.0, 81.0]} and len(made) == 1
