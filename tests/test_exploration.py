import pytest

from tabforge.plans import exploration as ex
from tests.oracle import assert_matches_sql

CASES = [
    ("deck_solo_rates", ex.DECK_SOLO_RATES_SQL),
    ("rate_by_category", ex.RATE_BY_CATEGORY_SQL),
    ("crosstab", ex.CROSSTAB_SQL),
    ("zero_split", ex.ZERO_SPLIT_SQL),
    ("spending_levels", ex.SPENDING_LEVELS_SQL),
    ("top_groups", ex.TOP_GROUPS_SQL),
    ("duplicate_names", ex.DUPLICATE_NAMES_SQL),
    ("family_rates", ex.FAMILY_RATES_SQL),
    ("group_size_summary", ex.GROUP_SIZE_SUMMARY_SQL),
    ("group_size", ex.GROUP_SIZE_SQL),
    ("histogram_by_label", ex.HISTOGRAM_BY_LABEL_SQL),
    ("box_stats", ex.BOX_STATS_SQL),
    ("density_by_label", ex.DENSITY_BY_LABEL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_exploration_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(ex, name)(spark, base), sql, base)


def test_group_size_split_paths_agree(spark):
    from pyspark.sql import functions as F
    from tabforge.operators.groups import with_group_size
    # A hot group of 300 rows among small ones; the hot path is forced with a low threshold.
    rows = [(f"h_{i}",) for i in range(300)] + [(f"g{i % 40}_{i}",) for i in range(200)] + [("solo_1",)]
    df = spark.createDataFrame(rows, "id string")
    grp = F.substring_index("id", "_", 1)
    a = {r.id: r.group_size for r in with_group_size(df, grp, hot_rows=50, max_hot=2).collect()}
    b = {r.id: r.group_size for r in with_group_size(df, grp, hot_rows=10 ** 9).collect()}
    # More heavy groups than the broadcast bound allows: the rest still get their counts.
    c = {r.id: r.group_size for r in with_group_size(df, grp, hot_rows=2, max_hot=1).collect()}
    want = {}
    for (i,) in rows:
        g = i.split("_")[0]
        want[i] = sum(1 for (j,) in rows if j.split("_")[0] == g)
    assert a == b == c == want
