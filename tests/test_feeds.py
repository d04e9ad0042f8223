import pytest

from tabforge.plans import feeds as fd
from tests.oracle import assert_matches_sql

CASES = [
    ("current_manifest_table", fd.CURRENT_MANIFEST_SQL),
    ("current_score_rows", fd.CURRENT_SCORE_ROWS_SQL),
    ("late_versions", fd.LATE_VERSIONS_SQL),
    ("late_arrival_counts", fd.LATE_ARRIVAL_COUNTS_SQL),
    ("redelivered_records", fd.REDELIVERED_RECORDS_SQL),
    ("manifest_history", fd.MANIFEST_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feeds_match_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(getattr(fd, name)(spark, base), sql, base)


def test_running_max_spreads_a_hot_key(spark):
    from pyspark.sql import functions as F
    from tabforge.operators.ranks import running_before
    rows = [("hot", t, (t * 7919) % 1000) for t in range(2000)] + [("cold", t, t) for t in range(5)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = {(r.k, r.t): r.before for r in running_before(df, ["k"], "t", "v", "max", frame="range", buckets=16).collect()}
    best = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(k, t)] == best.get(k)
        best[k] = v if best.get(k) is None else max(best[k], v)


def test_history_rebuilds_past_and_present_tables(spark, sf001, tmp_path):
    from pyspark.sql import functions as F
    from tabforge.sources.manifest import latest_versions, read_table
    fd.manifest_history(spark, sf001, str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    assert history.where("is_current").select("record_id").exceptAll(fd.current_manifest_table(spark, sf001).select("record_id")).count() == 0
    moment = F.lit("2026-05-01").cast("timestamp")
    then = history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select("record_id")
    want = latest_versions(read_table(spark, sf001, "manifest").where(F.col("updated_at") <= moment)).select("record_id")
    assert then.count() == want.count() > 0 and then.exceptAll(want).count() == 0
