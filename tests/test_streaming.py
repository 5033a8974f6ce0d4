"""Streaming jobs resume after a stop and end equal to the batch results."""

from pathlib import Path

from pyspark.sql import functions as F

from pricelake.jobs import streaming
from pricelake.operators import quality as q
from pricelake.plans.silver import build_silver
from pricelake.sources.tables import read_input
from pricelake.streaming.silver import SilverUpdater
from tests.helpers import bar, bronze_df, days


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def stage(spark, bronze, folder, loads):
    for ts in loads:
        bronze.where(F.col("lakehouse_load_ts") == F.lit(ts)).coalesce(1).write.mode("append").parquet(folder)


def loads_of(bronze):
    return [r[0] for r in bronze.select("lakehouse_load_ts").distinct().orderBy("lakehouse_load_ts").collect()]


def test_silver_stream_resumes_and_matches_batch(spark, small_dir, scratch_dir):
    bronze = read_input(spark, small_dir, "bronze_bars")
    loads = loads_of(bronze)
    half = len(loads) // 2
    landing, root = f"{scratch_dir}/loads", f"{scratch_dir}/stream"
    stage(spark, bronze, landing, loads[:half])
    streaming.streaming_silver(spark, landing, root=root, files_per_batch=2).count()
    stage(spark, bronze, landing, loads[half:])
    resumed = streaming.streaming_silver(spark, landing, root=root, files_per_batch=2)
    assert canon(resumed) == canon(build_silver(bronze))


def test_quality_stream_counts_each_row_once(spark, small_dir, scratch_dir):
    bronze = read_input(spark, small_dir, "bronze_bars")
    loads = loads_of(bronze)
    landing, root = f"{scratch_dir}/loads", f"{scratch_dir}/quality"
    stage(spark, bronze, landing, loads[:1])
    streaming.streaming_quality_profile(spark, landing, root=root).count()
    stage(spark, bronze, landing, loads[1:])
    again = streaming.streaming_quality_profile(spark, landing, root=root)
    assert canon(again) == canon(q.profile(q.defect_counts(bronze)))


def test_replayed_batch_changes_nothing(spark, small_dir, scratch_dir):
    bronze = read_input(spark, small_dir, "bronze_bars")
    updater = SilverUpdater(f"{scratch_dir}/replay", buckets=16)
    updater(bronze, 0)
    first = canon(updater.silver(spark))
    updater(bronze, 0)
    assert canon(updater.silver(spark)) == first == canon(build_silver(bronze))


def test_valid_and_invalid_versions_are_written_in_one_pass(spark, scratch_dir):
    rows = [bar(day=day, close=close) for day, close in zip(days(3), (10.0, 0.0, 12.0))]
    updater = SilverUpdater(f"{scratch_dir}/mixed", buckets=16)
    updater(bronze_df(spark, rows), 0)
    assert canon(updater.silver(spark)) == canon(build_silver(bronze_df(spark, rows)))
    stored = spark.read.parquet(updater.current_path).where("not _valid").collect()
    assert [(r.close, r["7_day_moving_avg"]) for r in stored] == [(0.0, None)]
    assert len(list(Path(updater.current_path).glob("source_system=*/*/*.parquet"))) == 1


def test_batches_start_no_python_workers(spark, scratch_dir, monkeypatch):
    loads = [bronze_df(spark, [bar(day=day, close=close) for day in days(3)]) for close in (10.0, 12.0)]
    updater = SilverUpdater(f"{scratch_dir}/views", buckets=16, views=("latest_bar", "monthly_summary", "price_alerts"), as_of_year=2026)
    # Rows given as Python objects are turned into Spark's by a Python worker.
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    for epoch, load in enumerate(loads):
        updater(load, epoch)
    assert updater.silver(spark).count() == 3
    assert updater.view_rows(spark, "latest_bar").count() == 1


def test_rows_without_a_feed_survive_later_batches(spark, scratch_dir):
    first, second = days(2)
    updater = SilverUpdater(f"{scratch_dir}/no-feed", buckets=16)
    for epoch, day in enumerate((first, second)):
        updater(bronze_df(spark, [bar(day=day)]).withColumn("source_system", F.lit(None).cast("string")), epoch)
    assert sorted(r.date for r in updater.silver(spark).collect()) == [first, second]
