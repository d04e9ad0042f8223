import os
import tempfile

from pyspark.sql import functions as F

from tabforge.plans import feeds, maintenance
from tabforge.sources.manifest import MANIFEST_COLUMNS, current_manifest, latest_versions, read_table
from tabforge.streaming.batches import applied_days, apply_days, read_current
from tabforge.streaming.upsert import current_state, manifest_stream, store_stream
from tests.oracle import spark_rows


def _same(a, b):
    ca, ra = spark_rows(a.select(*MANIFEST_COLUMNS))
    cb, rb = spark_rows(b.select(*MANIFEST_COLUMNS))
    assert ca == cb
    assert sorted(ra, key=str) == sorted(rb, key=str)


def test_upsert_by_day_restart_and_rerun(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "manifest").select(*MANIFEST_COLUMNS)
    root = str(tmp_path / "store")
    first = apply_days(feed, root, most=5)
    assert len(first) == 5 and applied_days(spark, root) == first
    five = feed.where(F.to_date("received_at") <= F.lit(first[-1]).cast("date"))
    _same(read_current(spark, root), latest_versions(five))
    spark.createDataFrame([], "day string").write.mode("overwrite").parquet(f"{root}/applied")  # as if stopped before days were recorded
    assert apply_days(feed, root, most=7)[:5] == first
    rest = apply_days(feed, root)
    assert rest and min(rest) > first[-1] and apply_days(feed, root) == []
    _same(read_current(spark, root), feeds.current_manifest_table(spark, sf0001))


def test_stream_upsert_with_restart(spark, sf0001):
    # Split the feed into day files so the stream sees several micro-batches.
    src = tempfile.mkdtemp(prefix="feed-")
    feed = read_table(spark, sf0001, "manifest").select(*MANIFEST_COLUMNS)
    days = sorted(str(r[0]) for r in feed.select(F.to_date("received_at")).distinct().collect())
    half = feed.withColumn("late", F.to_date("received_at") > F.lit(days[10]).cast("date")).cache()
    root = tempfile.mkdtemp(prefix="sstore-")

    def batches():
        return spark.read.parquet(f"{root}/versions").select("batch").distinct().count()

    def run(files):
        state = current_state(manifest_stream(spark, src, files_per_batch=files), columns=MANIFEST_COLUMNS)
        store_stream(state, root, f"{root}/checkpoint").awaitTermination()

    half.where("NOT late").drop("late").repartition(6).write.parquet(os.path.join(src, "part=0"))
    run(3)
    n_first = batches()
    half.where("late").drop("late").repartition(6).write.parquet(os.path.join(src, "part=1"))
    run(50)
    assert batches() > n_first >= 2
    _same(read_current(spark, root), feeds.current_manifest_table(spark, sf0001))


def test_stream_upsert_query(spark, sf0001):
    _same(maintenance.stream_upsert_manifest(spark, sf0001), feeds.current_manifest_table(spark, sf0001))
    _same(maintenance.upsert_manifest(spark, sf0001), feeds.current_manifest_table(spark, sf0001))


def test_stream_upsert_of_a_table_of_many_files(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "manifest").repartition(3).write.parquet(str(tmp_path / "manifest.parquet"))
    _same(maintenance.stream_upsert_manifest(spark, str(tmp_path)), feeds.current_manifest_table(spark, sf0001))


def test_stream_score_arrivals_of_a_table_of_many_files(spark, sf0001, tmp_path):
    for name in ("manifest", "manifest_score"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    scored = maintenance.stream_score_arrivals(spark, str(tmp_path))
    assert scored.count() == feeds.current_score_rows(spark, sf0001).count()


def test_stream_score_arrivals(spark, sf0001):
    from tabforge.plans.feeds import current_score_rows
    out = maintenance.stream_score_arrivals(spark, sf0001)
    cur = current_score_rows(spark, sf0001).select("PassengerId", "record_id")
    assert out.count() == cur.count()
    assert out.join(cur, ["PassengerId", "record_id"]).count() == cur.count()
    share = out.agg(F.avg(F.col("Transported").cast("double"))).first()[0]
    labelled = current_manifest(spark, sf0001).agg(F.avg(F.col("Transported").cast("double"))).first()[0]
    assert abs(share - labelled) < 0.2  # predictions of both kinds, about as many as among the labelled
