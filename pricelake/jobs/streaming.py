"""Streaming jobs: each consumes the files present in its input folders and returns
the table it maintains.

Inputs are folders of Parquet files: bronze loads for the silver-side jobs, landed
exports and fetch failures for ingest and load status. The static configuration
(feeds, objects) comes from a data folder. Every job keeps its checkpoint beside
its output, so calling it again resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.quality import profile
from pricelake.sources import manifest as mf
from pricelake.sources.landing import status_from_summaries
from pricelake.sources.tables import fresh_dir, read_input
from pricelake.streaming import counts, ingest
from pricelake.streaming.silver import run_silver_stream
from pricelake.streaming.sources import bronze_stream, dataset_stream, failure_stream, history_stream
from pricelake.streaming.store import Snapshots


def streaming_silver(spark: SparkSession, bronze_dir: str, root: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Silver kept current as bronze load files arrive; returns stored silver."""
    root = root or fresh_dir(spark, "stream-silver")
    updater = run_silver_stream(bronze_stream(spark, bronze_dir, files_per_batch), root, f"{root}/_checkpoint")
    return updater.silver(spark)


def _view(spark, bronze_dir, root, files_per_batch, name, as_of_year=None) -> DataFrame:
    root = root or fresh_dir(spark, f"stream-{name}")
    updater = run_silver_stream(
        bronze_stream(spark, bronze_dir, files_per_batch), root, f"{root}/_checkpoint", views=(name,), as_of_year=as_of_year
    )
    return updater.view_rows(spark, name)


def streaming_latest_bar(spark: SparkSession, bronze_dir: str, root: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Each stock's latest valid bar, kept current as bronze loads arrive."""
    return _view(spark, bronze_dir, root, files_per_batch, "latest_bar")


def streaming_monthly_summary(
    spark: SparkSession, bronze_dir: str, as_of_year: int | None = None, root: str | None = None, files_per_batch: int = 4
) -> DataFrame:
    """The monthly per-stock summary, kept current as bronze loads arrive."""
    return _view(spark, bronze_dir, root, files_per_batch, "monthly_summary", as_of_year)


def streaming_price_alerts(spark: SparkSession, bronze_dir: str, root: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Price alerts updated or retracted per stock as bronze loads arrive."""
    return _view(spark, bronze_dir, root, files_per_batch, "price_alerts").select(
        "stock_name", "percentage_change_1d", "percentage_change_10d", "percentage_change_30d", "triggered", "message"
    )


def streaming_quality_profile(spark: SparkSession, bronze_dir: str, root: str | None = None, files_per_batch: int = 4) -> DataFrame:
    """Running NULL/zero counts per series and price column over every received row."""
    root = root or fresh_dir(spark, "stream-quality")
    table = Snapshots(f"{root}/counts")
    counts.run_upserting(
        counts.quality_counts_stream(bronze_stream(spark, bronze_dir, files_per_batch)),
        table,
        counts.KEYS,
        f"{root}/_checkpoint",
    )
    return profile(table.current(spark))


def streaming_bronze_ingest(
    spark: SparkSession, data_dir: str, history_dir: str, datasets_dir: str, bronze_dir: str | None = None,
    files_per_batch: int = 4,
) -> DataFrame:
    """Append landed export files to bronze with lineage as they arrive."""
    feeds = read_input(spark, data_dir, "integrations")
    objects = read_input(spark, data_dir, "feed_objects")
    failures = read_input(spark, data_dir, "fetch_failures")
    manifest = mf.build_manifest(feeds, objects)
    rows = ingest.ingested_rows(
        history_stream(spark, history_dir, files_per_batch),
        dataset_stream(spark, datasets_dir, files_per_batch),
        feeds, objects, failures, manifest,
    )
    out = bronze_dir or fresh_dir(spark, "stream-bronze")
    ingest.append_to_bronze(rows, out, f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(out).select(*ingest.INGEST_COLUMNS)


def streaming_load_status(
    spark: SparkSession, data_dir: str, history_dir: str, datasets_dir: str, failures_dir: str,
    root: str | None = None, files_per_batch: int = 4,
) -> DataFrame:
    """Per configured object's fetch outcome while landed files and failures arrive."""
    feeds = read_input(spark, data_dir, "integrations")
    objects = read_input(spark, data_dir, "feed_objects")
    root = root or fresh_dir(spark, "stream-status")
    table = Snapshots(f"{root}/totals")
    events = counts.fetch_outcome_events(
        history_stream(spark, history_dir, files_per_batch),
        dataset_stream(spark, datasets_dir, files_per_batch),
        failure_stream(spark, failures_dir, files_per_batch),
        feeds, objects,
    )
    counts.run_upserting(counts.outcome_totals(events), table, counts.KEYS, f"{root}/_checkpoint")
    totals = table.current(spark)
    if totals is None:
        totals = spark.createDataFrame([], "source_system string, source_table string, rows_landed long, attempts int, "
                                           "_final struct<attempt:int,error_type:string>")
    landed = totals.select(*counts.KEYS, F.col("rows_landed").cast("long").alias("rows_landed"))
    tried = totals.where(F.col("attempts") > 0).select(*counts.KEYS, "attempts", "_final")
    return status_from_summaries(objects, landed, tried)
