"""Data-quality audit of bronze: NULL/NaN and zero counts of the price columns.

Every version of every bar is checked. One conditional aggregate produces all
counts in a single pass over bronze, partially aggregated in each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import is_missing
from pricelake.sources.schemas import PRICE_COLUMNS

SERIES_KEY = ["source_system", "source_table"]


def defect_counts(bronze: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per series with ``<col>_nulls`` and ``<col>_zeros`` for each column."""
    aggs = []
    for c in columns:
        aggs.append(F.count_if(is_missing(c)).alias(f"{c}_nulls"))
        aggs.append(F.count_if(F.col(c) == 0).alias(f"{c}_zeros"))
    return bronze.groupBy(*series).agg(*aggs)


def with_configured_series(counts: DataFrame, configured: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add configured series without bronze rows, with zero counts."""
    keys = configured.select(*series).distinct()
    filled = {f"{c}_{k}": 0 for c in columns for k in ("nulls", "zeros")}
    return counts.join(keys, list(series), "full_outer").fillna(filled)


def profile(counts: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Five rows per series: ``column_name``, ``null_count``, ``zero_count``."""
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}_nulls").cast("long").alias("null_count"),
                F.col(f"{c}_zeros").cast("long").alias("zero_count"),
            )
            for c in columns
        ]
    )
    return counts.select(*series, F.inline(cells))


def failing_cells(profile_rows: DataFrame) -> DataFrame:
    """Profile rows with at least one NULL or zero value."""
    return profile_rows.where((F.col("null_count") > 0) | (F.col("zero_count") > 0))


def verdict(counts: DataFrame, columns: Sequence[str] = PRICE_COLUMNS, series: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Pass or fail per series, with the failing column names sorted ascending."""
    failing = F.array_sort(
        F.array_compact(
            F.array(*[F.when((F.col(f"{c}_nulls") > 0) | (F.col(f"{c}_zeros") > 0), F.lit(c)) for c in columns])
        )
    )
    return counts.select(*series, (F.size(failing) == 0).alias("passed"), failing.alias("failed_columns"))


def gate(verdicts: DataFrame, feeds: DataFrame, feed: str = "source_system") -> DataFrame:
    """Per feed: series checked, series failed, and whether the feed passes.

    Every feed in ``feeds`` is reported; one without series passes with zeros.
    """
    per_feed = verdicts.groupBy(feed).agg(
        F.count(F.lit(1)).alias("series_checked"),
        F.count_if(~F.col("passed")).alias("series_failed"),
    )
    return (
        feeds.select(feed).distinct()
        .join(per_feed, feed, "left")
        .fillna({"series_checked": 0, "series_failed": 0})
        .withColumn("passed", F.col("series_failed") == 0)
    )


class QualityGateFailed(RuntimeError):
    """Raised after reporting, when at least one feed or series failed the audit."""


def raise_if_failed(gate_rows: DataFrame, feed: str = "source_system", report_path: str | None = None) -> None:
    """Fail the job when any feed failed; the per-feed report is small, one row per feed."""
    failed = [r[feed] for r in gate_rows.where(~F.col("passed")).select(feed).collect()]
    if failed:
        raise QualityGateFailed(f"bronze failed validation for feed(s): {', '.join(sorted(failed))}" + (f"; the report is in {report_path}" if report_path else ""))
