"""Hand-worked cases for manifest, ingest, load status and bronze loads."""

import datetime as dt

import pytest

from pricelake.jobs import bronze as bronze_job
from pricelake.sources import landing
from pricelake.sources.manifest import ConfigurationError, build_manifest
from pricelake.sources.schemas import (
    FEED_OBJECTS_SCHEMA,
    FETCH_FAILURES_SCHEMA,
    INTEGRATIONS_SCHEMA,
    LANDED_DATASETS_SCHEMA,
    LANDED_HISTORY_SCHEMA,
)
from tests.helpers import T0, bar, bronze_df

UTC = dt.timezone.utc
RUN = dt.datetime(2026, 7, 1, tzinfo=UTC)


def feeds(spark):
    return spark.createDataFrame(
        [("feed_a", "bronze_feed_a", None), ("feed_b", "bronze_feed_b", "DBB")], INTEGRATIONS_SCHEMA
    )


def objects(spark, extra=()):
    rows = [
        ("AAA", "feed_a", "aaa", "source_table, date", "incremental", "date"),
        ("BBB", "feed_a", "bbb", " source_table ,  date", "full", None),
        ("CCC", "feed_a", "ccc", "source_table,date", "incremental", "date"),
        ("DDD", "feed_b", "ddd", "source_table, date", "INCREMENTAL", "date"),
        ("EEE", "feed_b", "eee", "source_table, date", "incremental", "date"),
    ] + list(extra)
    return spark.createDataFrame(rows, FEED_OBJECTS_SCHEMA)


def failures(spark):
    at = dt.datetime(2026, 7, 1, 2, tzinfo=UTC)
    return spark.createDataFrame(
        [
            (1, "feed_a", "CCC", at, 1, "ReadTimeout", "made-up error text for the test", False),
            (2, "feed_a", "CCC", at, 2, "NotFound", "made-up error text for the test", True),
            (3, "feed_b", "EEE", at, 1, "ConnectionReset", "made-up error text for the test", True),
            (4, "feed_a", "AAA", at, 1, "RateLimitExceeded", "made-up error text for the test", False),
        ],
        FETCH_FAILURES_SCHEMA,
    )


def history(spark):
    def row(sym, instant, tz, close=10.0):
        return (sym, instant, 9.0, 11.0, 8.0, close, 100, 0.0, 0.0, tz)

    return spark.createDataFrame(
        [
            row("AAA", dt.datetime(2024, 1, 1, 15, tzinfo=UTC), "Asia/Tokyo"),
            row("AAA", dt.datetime(2024, 1, 2, 5, tzinfo=UTC), "America/Bogota", float("nan")),
            row("ZZZ", dt.datetime(2024, 1, 2, 5, tzinfo=UTC), "America/Bogota"),
        ],
        LANDED_HISTORY_SCHEMA,
    )


def datasets(spark):
    def row(code, page, day, close=5.0):
        return ("DBB", code, page, day, 4.0, 6.0, 3.0, close, 10.0, 0.0, 1.0, 4.0, 6.0, 3.0, close, 10.0)

    d1, d2 = dt.date(2024, 1, 3), dt.date(2024, 1, 2)
    return spark.createDataFrame(
        [row("DDD", 1, d1), row("DDD", 1, d2), row("DDD", 2, d2), row("EEE", 1, d1)], LANDED_DATASETS_SCHEMA
    )


def test_exchange_date_is_local(spark):
    out = landing.ingest_history(history(spark), objects(spark)).orderBy("date").collect()
    assert [r.date for r in out] == [dt.date(2024, 1, 2), dt.date(2024, 1, 2)]
    assert {r.source_table for r in out} == {"AAA"}
    assert sorted([r.close for r in out], key=lambda v: v is None) == [10.0, None]
    assert all(isinstance(r.volume, float) for r in out)


def test_dataset_pages_dedupe_and_failed_objects_drop(spark):
    out = landing.ingest_datasets(datasets(spark), feeds(spark), objects(spark), failures(spark)).collect()
    assert sorted((r.source_system, r.source_table, r.date) for r in out) == [
        ("feed_b", "DDD", dt.date(2024, 1, 2)), ("feed_b", "DDD", dt.date(2024, 1, 3))]


def status(spark):
    h = landing.ingest_history(history(spark), objects(spark))
    d = landing.ingest_datasets(datasets(spark), feeds(spark), objects(spark), failures(spark))
    return landing.load_status(objects(spark), landing.landed_counts(h, d), failures(spark)), h, d


def test_load_status_outcomes(spark):
    s, _, _ = status(spark)
    got = {r.source_table: (r.status, r.rows_landed, r.attempts, r.error_type) for r in s.collect()}
    assert got == {
        "AAA": ("loaded", 2, 1, None),
        "BBB": ("empty", 0, 0, None),
        "CCC": ("failed", 0, 2, "NotFound"),
        "DDD": ("loaded", 2, 0, None),
        "EEE": ("failed", 0, 1, "ConnectionReset"),
    }


def test_manifest_matches_by_name_and_parses_keys(spark):
    obj = objects(spark)
    reordered = obj.select(*reversed(obj.columns))
    a = sorted(build_manifest(feeds(spark), obj).collect())
    b = sorted(build_manifest(feeds(spark), reordered).collect())
    assert a == b
    assert {tuple(r.pk_list) for r in a} == {("source_table", "date")}


@pytest.mark.parametrize("extra", [
    [("AAA", "feed_a", "other", "source_table, date", "incremental", "date")],
    [("QQQ", "feed_q", "qqq", "source_table, date", "full", None)],
])
def test_manifest_rejects_bad_configuration(spark, extra):
    with pytest.raises(ConfigurationError):
        build_manifest(feeds(spark), objects(spark, extra))


def test_identical_repeated_listing_counts_once(spark):
    extra = [("AAA", "feed_a", "aaa", "source_table, date", "incremental", "date")]
    assert build_manifest(feeds(spark), objects(spark, extra)).count() == 5


def old_bronze(spark):
    old = T0
    return bronze_df(spark, [
        bar("AAA", dt.date(2023, 12, 20), 1.0, 1.0, load=old),
        bar("AAA", dt.date(2024, 1, 2), 1.0, 1.0, load=old),
        bar("BBB", dt.date(2023, 12, 20), 2.0, 2.0, load=old),
        bar("CCC", dt.date(2023, 12, 20), 3.0, 3.0, load=old),
    ])


def test_a_failed_load_names_its_outcomes_after_writing(spark, mid_dir, scratch_dir):
    with pytest.raises(bronze_job.LoadFailed, match="every outcome is in"):
        bronze_job.bronze_load(spark, mid_dir, bronze_dir=scratch_dir, on_failure="raise", raising_feeds=("feed_a", "feed_b", "feed_c"))
    assert spark.read.parquet(f"{scratch_dir}/outcomes").where("status = 'failed'").count() > 0
