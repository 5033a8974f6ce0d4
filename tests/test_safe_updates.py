"""Stored tables keep every row through refreshes, replays, odd names and failing runs."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricelake.functions.keys import split_key_list
from pricelake.jobs import gold, quality
from pricelake.operators.quality import QualityGateFailed
from pricelake.plans.silver import build_silver_bucketed, read_silver, refresh_changed_series, write_silver
from pricelake.sources import catalog
from pricelake.sources.tables import committed
from pricelake.streaming.store import Snapshots
from tests.helpers import T0, bar, bronze_df


def silver_keys(df):
    return sorted((r.source_system, r.lakehouse_pk, r.close) for r in df.collect())


def test_refresh_of_hundreds_of_partitions_and_emptied_ones(spark, scratch_dir):
    buckets = 200
    old = [bar(f"T{i}", feed=feed) for i in range(500) for feed in ("feed_a", "feed_b", "feed_c")]
    later = T0 + dt.timedelta(days=1)
    new = old + [bar(f"T{i}", close=0.0 if i % 2 else 7.0, feed=feed, load=later) for i in range(500) for feed in ("feed_a", "feed_b", "feed_c")]
    write_silver(build_silver_bucketed(bronze_df(spark, old), buckets), f"{scratch_dir}/silver", buckets)
    changed = bronze_df(spark, new).select("source_system", "source_table").distinct()
    assert refresh_changed_series(spark, f"{scratch_dir}/silver", bronze_df(spark, new), changed, f"{scratch_dir}/staged", buckets) > 400
    assert silver_keys(read_silver(spark, f"{scratch_dir}/silver")) == silver_keys(build_silver_bucketed(bronze_df(spark, new), buckets))


def test_silver_without_valid_bars_reads_back_empty(spark, scratch_dir):
    write_silver(build_silver_bucketed(bronze_df(spark, [bar(close=0.0)]), 4), f"{scratch_dir}/silver", 4)
    assert read_silver(spark, f"{scratch_dir}/silver").count() == 0


def test_replayed_snapshot_gives_the_same_table(spark, scratch_dir):
    view = Snapshots(f"{scratch_dir}/view")
    view.upsert(spark.range(50_000).select("id", F.lit(1).alias("n")), ["id"], 0)
    update = spark.range(25_000, 75_000).select("id", F.lit(2).alias("n"))
    for _ in range(2):
        view.upsert(update, ["id"], 1)
        rows = view.current(spark)
        assert (rows.count(), rows.agg(F.sum("n")).first()[0]) == (75_000, 125_000)


def test_upper_case_tables_stay(spark, scratch_dir):
    rows = spark.createDataFrame([("Case_ns", "ABC", 1), ("Case_ns", "def", 2)], "ns string, tab string, n int")
    catalog.write_tables_by_key(rows, "ns", "tab", f"{scratch_dir}/tables")
    assert sorted(r.n for r in catalog.scan_namespaces(spark, ["Case_ns"]).collect()) == [1, 2]
    with pytest.raises(ValueError, match="differ only in case"):
        catalog.write_tables_by_key(rows.union(spark.createDataFrame([("Case_ns", "abc", 3)], rows.schema)), "ns", "tab", f"{scratch_dir}/alike")


def test_a_managed_table_makes_room(spark, scratch_dir):
    catalog.create_namespace(spark, "room_ns")
    spark.range(3).write.saveAsTable("room_ns.bars")
    assert catalog.write_table(spark.range(5), "room_ns", "bars", f"{scratch_dir}/bars").count() == 5
    assert catalog.scan_namespaces(spark, ["room_ns"]).count() == 5


def test_appending_to_a_named_table(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "a")], "n int, s string")
    catalog.write_table(rows, "append_ns", "bars", f"{scratch_dir}/bars", mode="append")
    more = spark.createDataFrame([("b", 2)], "s string, n int")
    out = catalog.write_table(more, "append_ns", "bars", f"{scratch_dir}/unused", mode="append")
    assert sorted((r.n, r.s) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_published_gold_is_read_by_name(spark, small_dir):
    written = {r.table_name: r.row_count for r in gold.gold_refresh(spark, small_dir, namespace="gold_case").collect()}
    assert written == {name: spark.table(f"gold_case.{name}").count() for name in written}
    assert sorted(gold.published_alerts(spark, "gold_case").collect()) == sorted(gold.price_alert_job(spark, small_dir).collect())


def test_key_lists_lose_all_white_space(spark):
    row = spark.createDataFrame([("source_table,\tdate\n, ",)], "k string").select(split_key_list("k").alias("k")).first()
    assert row.k == ["source_table", "date"]


def test_reports_can_be_read_after_the_job_failed(spark, mid_dir):
    for job in (quality.quality_gate, quality.bronze_validation_alert):
        with pytest.raises(QualityGateFailed) as failure:
            job(spark, mid_dir, on_failure="raise")
        path = re.search(r"in (\S+)$", str(failure.value))[1]
        assert committed(spark, path)
        assert spark.read.parquet(path).count() == job(spark, mid_dir).count()


def test_trailing_years_end_with_the_current_year(spark, mid_dir):
    year = dt.datetime.now(dt.timezone.utc).year
    assert gold.trailing_years(spark, mid_dir).agg(F.min("date")).first()[0] >= dt.date(year - 10, 1, 1)
    assert gold.gold_monthly_refresh(spark, mid_dir, as_of_year=2030).agg(F.min("year")).first()[0] == 2020
