"""Model jobs: what they may learn from, and that they learn."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tabforge.plans.folds import feature_rows, fold_fits
from tabforge.sources.manifest import current_manifest


@pytest.fixture(scope="module")
def train(spark, sf0001):
    return current_manifest(spark, sf0001).cache()


def test_folds_score_each_row_once_by_features_that_did_not_see_it(spark, train):
    fits = fold_fits(train, 3)
    group, seen = Window.partitionBy(F.substring_index("PassengerId", "_", 1)), []

    def vectors(part, number):
        """Each row's features are the whole table's group size and whether its own id was there at the fit."""
        ids = part.select("PassengerId", F.lit(1.0).alias("known"))
        seen.append(number)
        return lambda df: (df.join(ids, "PassengerId", "left").withColumn("size", F.count(F.lit(1)).over(group))
                           .withColumn("features", F.array(F.col("size").cast("double"), F.coalesce("known", F.lit(0.0)))))

    rows = feature_rows(fits, vectors)
    assert sorted(seen) == [0, 1, 2] and rows.count() == 3 * train.count()
    assert rows.where(F.col("held") == (F.col("features")[1] == 1.0)).count() == 0
    held = rows.where("held").groupBy("PassengerId").count()
    assert held.count() == train.count() and held.where("count != 1").count() == 0
    sizes = rows.select("PassengerId", F.col("features")[0].alias("n")).distinct()
    assert sizes.count() == train.count()  # a group counts the same in every fold
