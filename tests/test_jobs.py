"""Folder-level jobs: failing runs raise after reporting, restarts resume."""

import os
from pathlib import Path

import pytest

from pricelake.jobs import bronze, daily, quality
from pricelake.operators.quality import QualityGateFailed
from tests.test_loads import status


def files_with_times(folder):
    return sorted((str(p), os.path.getmtime(p)) for p in Path(folder).rglob("*.parquet"))


def test_quality_gate_raises_after_reporting(spark, mid_dir):
    report = quality.quality_gate(spark, mid_dir)
    assert report.count() == 3
    with pytest.raises(QualityGateFailed):
        quality.quality_gate(spark, mid_dir, on_failure="raise")
    with pytest.raises(QualityGateFailed):
        quality.bronze_validation_alert(spark, mid_dir, on_failure="raise")


def test_only_raising_feeds_fail_a_load(spark):
    s, _, _ = status(spark)
    with pytest.raises(bronze.LoadFailed, match="feed_a/CCC"):
        bronze._raise_on_failed_feeds(s, ("feed_a",))
    bronze._raise_on_failed_feeds(s.where("source_system <> 'feed_a'"), ("feed_a",))


def test_daily_refresh_fails_after_all_steps_and_resumes(spark, small_dir, scratch_dir):
    with pytest.raises(daily.RunFailed):
        daily.daily_refresh(spark, small_dir, lake_dir=scratch_dir, on_failure="raise")
    runs = list(Path(scratch_dir).iterdir())
    assert len(runs) == 1
    steps = {p.name for p in runs[0].iterdir()}
    assert {"manifest", "load_status", "bronze", "validation", "silver", "gold", "alerts"} <= steps
    before = files_with_times(runs[0])
    alerts = daily.daily_refresh(spark, small_dir, lake_dir=scratch_dir)
    assert files_with_times(runs[0]) == before
    assert alerts.count() == spark.read.parquet(str(runs[0] / "alerts")).count()
