"""Report jobs: restatements, duplicates, staleness, overlaps, orphans, errors,
gaps, coverage, quarantine and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.jobs.silver import bronze, silver
from pricelake.operators import approx, reports
from pricelake.operators.movement import conform
from pricelake.operators.versions import latest_version, quarantine_invalid
from pricelake.plans.silver import GOLD_INPUT_COLUMNS
from pricelake.sources.tables import fresh_dir, read_input


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys whose close differs between loads."""
    return reports.restatements(bronze(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar keys written more than once by one load."""
    return reports.duplicate_keys(bronze(spark, data_dir))


def stale_series(spark: SparkSession, data_dir: str, as_of=None, max_age_days: int = 30) -> DataFrame:
    """Series whose latest valid bar is older than the cutoff."""
    return reports.stale_series(silver(spark, data_dir, GOLD_INPUT_COLUMNS), as_of, max_age_days)


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes present in more than one feed."""
    return reports.cross_feed_overlap(bronze(spark, data_dir), read_input(spark, data_dir, "feed_objects"))


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured series without bars and bronze series without configuration."""
    return reports.orphan_series(bronze(spark, data_dir), read_input(spark, data_dir, "feed_objects"))


def fetch_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's fetch errors per feed and error class."""
    return reports.fetch_errors(read_input(spark, data_dir, "fetch_failures"))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays missing inside each series' silver history."""
    return reports.history_gaps(silver(spark, data_dir, GOLD_INPUT_COLUMNS))


def feed_coverage_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and valid bars per feed and year."""
    return reports.feed_coverage(silver(spark, data_dir, GOLD_INPUT_COLUMNS))


def quarantine_invalid_bars(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Current versions silver drops, with reasons, written to their own table."""
    path = quarantine_dir or fresh_dir(spark, "quarantine")
    quarantine_invalid(latest_version(bronze(spark, data_dir))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate series trading per feed and day."""
    return approx.distinct_series_daily(silver(spark, data_dir, GOLD_INPUT_COLUMNS))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate return percentiles per feed and year."""
    return approx.return_quantiles(silver(spark, data_dir, GOLD_INPUT_COLUMNS))


def approx_monthly_median_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median close per stock and month."""
    return approx.monthly_median_close(conform(silver(spark, data_dir, GOLD_INPUT_COLUMNS), keep_feed=False))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys and loads per feed, to size dedupe work."""
    return approx.key_cardinality(bronze(spark, data_dir))


def approx_top_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-volume series per feed and year."""
    return approx.top_volume_series(silver(spark, data_dir, GOLD_INPUT_COLUMNS))
