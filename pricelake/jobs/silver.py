"""Silver jobs: versions, validity, indicators and the stored silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs.clock import resolve_run_instant
from pricelake.operators.joins import broadcast_if_bounded
from pricelake.operators.movement import stack_frames
from pricelake.operators.indicators import SERIES_KEY, daily_return as return_expr, with_indicators
from pricelake.operators.versions import as_of, latest_version as latest, valid_prices as valid
from pricelake.plans.silver import (
    build_silver,
    build_silver_bucketed,
    GOLD_INPUT_COLUMNS,
    changed_series,
    default_buckets,
    read_silver,
    refresh_changed_series,
    stored_buckets,
    write_silver,
)
from pricelake.sources.batches import batch_name
from pricelake.sources.tables import fresh_dir, read_input


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_bars")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently loaded version of every (feed, row key); no price filter."""
    return latest(bronze(spark, data_dir))


def bronze_as_of(spark: SparkSession, data_dir: str, instant="2026-01-01T00:00:00+00:00") -> DataFrame:
    """Current versions as bronze stood at ``instant``, for audits and reprocessing."""
    return latest(as_of(bronze(spark, data_dir), instant))


def valid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row, all versions, whose open and close are usable."""
    return valid(bronze(spark, data_dir))


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close return of every usable bronze row, in percent."""
    return valid(bronze(spark, data_dir)).select(
        "source_system", "lakehouse_pk", "lakehouse_load_ts", return_expr().alias("percentage_change_1d")
    )


def _current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid(latest(bronze(spark, data_dir).select(*GOLD_INPUT_COLUMNS)))


def moving_average(spark: SparkSession, data_dir: str, rows: int = 7) -> DataFrame:
    """Mean close over each current bar and the ``rows - 1`` before it in its series."""
    out = with_indicators(_current_bars(spark, data_dir), average_rows=rows, hot=[])
    return out.select(*SERIES_KEY, "date", f"`{rows}_day_moving_avg`")


def rolling_volatility(spark: SparkSession, data_dir: str, rows: int = 30) -> DataFrame:
    """Sample deviation of the rounded return over each current bar and the ``rows - 1`` before it."""
    out = with_indicators(_current_bars(spark, data_dir), volatility_rows=rows, hot=[])
    return out.select(*SERIES_KEY, "date", f"`{rows}_day_volatility`")


def silver(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Silver computed from bronze, not stored; ``columns`` limits the bronze
    columns read (the versioning order columns are always kept)."""
    rows = bronze(spark, data_dir)
    if columns is not None:
        rows = rows.select(*columns)
    return build_silver(rows)


def silver_refresh(spark: SparkSession, data_dir: str, silver_dir: str | None = None, buckets: int | None = None) -> DataFrame:
    """Build silver from bronze, replace the stored table, return what was written."""
    path = silver_dir or fresh_dir(spark, "silver")
    buckets = buckets or default_buckets(spark)
    write_silver(build_silver_bucketed(bronze(spark, data_dir), buckets), path, buckets)
    return read_silver(spark, path)


def feed_routing(spark: SparkSession, data_dir: str, silver_dir: str | None = None) -> DataFrame:
    """Write silver partitioned by feed, read each feed's part back, count it."""
    path = silver_dir or fresh_dir(spark, "silver")
    buckets = default_buckets(spark)
    write_silver(build_silver_bucketed(bronze(spark, data_dir), buckets), path, buckets)
    feeds = [r[0] for r in read_silver(spark, path).select("source_system").distinct().collect()]
    parts = [
        read_silver(spark, path, feed).groupBy("source_system").agg(
            F.count(F.lit(1)).alias("silver_rows"), F.countDistinct("source_table").alias("series")
        )
        for feed in sorted(feeds)
    ]
    if not parts:
        return spark.createDataFrame([], "source_system string, silver_rows long, series long")
    return stack_frames(parts)


def silver_incremental_refresh(
    spark: SparkSession, data_dir: str, run_at=None, silver_dir: str | None = None
) -> DataFrame:
    """Load the fetch run into bronze, then recompute silver only for changed series.

    ``silver_dir`` holds the current silver of the folder's bronze; when not given it
    is built first. The result equals a full rebuild on the new bronze, while
    partitions holding only unchanged series keep their files.
    """
    from pricelake.jobs.bronze import fetch_run, load_run

    run = fetch_run(spark, data_dir)
    old_bronze = run.bronze
    path = silver_dir
    if path is None:
        path = fresh_dir(spark, "silver")
        write_silver(build_silver_bucketed(old_bronze, default_buckets(spark)), path, default_buckets(spark))
    buckets = stored_buckets(spark, path) or default_buckets(spark)
    t = resolve_run_instant(old_bronze, run_at)
    store = load_run(spark, run, t, fresh_dir(spark, "bronze"))
    new_bronze = store.read().drop("adj_open", "adj_high", "adj_low", "adj_volume")
    # Only series that the load brought rows of can have changed.
    loaded = broadcast_if_bounded(store.objects(batch_name(t)), run.config_rows)
    changed = changed_series(old_bronze.join(loaded, [*SERIES_KEY], "left_semi").select(*new_bronze.columns), new_bronze.join(loaded, [*SERIES_KEY], "left_semi"))
    refresh_changed_series(spark, path, new_bronze, changed, fresh_dir(spark, "silver-staging"), buckets)
    return read_silver(spark, path)


def silver_as_of(spark: SparkSession, data_dir: str, instant="2026-01-01T00:00:00+00:00") -> DataFrame:
    """Silver rebuilt from bronze as it stood at ``instant``: the input a gold
    refresh saw then, for reproducing past reports."""
    return build_silver(as_of(bronze(spark, data_dir), instant))
