"""Bronze quality jobs: profile, verdict, per-feed gate and the validation alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.operators import quality as q
from pricelake.sources.tables import read_input, saved_report


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = read_input(spark, data_dir, "bronze_bars")
    configured = read_input(spark, data_dir, "feed_objects")
    return q.with_configured_series(q.defect_counts(bronze), configured)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL/NaN and zero counts of each price column for every series."""
    return q.profile(_counts(spark, data_dir))


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per series with its failing columns."""
    return q.verdict(_counts(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, on_failure: str = "report") -> DataFrame:
    """Per feed: series checked and failed. With ``on_failure="raise"`` the job
    fails after every feed has been reported."""
    report = q.gate(q.verdict(_counts(spark, data_dir)), read_input(spark, data_dir, "integrations"))
    if on_failure == "raise":
        report, path = saved_report(report, "quality-gate")
        q.raise_if_failed(report, report_path=path)
    return report


def bronze_validation_alert(spark: SparkSession, data_dir: str, on_failure: str = "report") -> DataFrame:
    """Every (series, column) holding a NULL or zero price value.

    All feeds are examined before deciding; with ``on_failure="raise"`` the job
    fails after the report is complete when any series failed.
    """
    rows = q.failing_cells(q.profile(_counts(spark, data_dir)))
    if on_failure == "raise":
        rows, path = saved_report(rows, "bronze-validation")
        if not rows.isEmpty():
            raise q.QualityGateFailed(f"bronze failed validation; series and columns are in {path}")
    return rows
