"""File streams of bronze loads, landed exports and fetch failures, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.schemas import BRONZE_SCHEMA, FETCH_FAILURES_SCHEMA, LANDED_DATASETS_SCHEMA, LANDED_HISTORY_SCHEMA


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 4) -> DataFrame:
    """Parquet files of ``folder`` as they arrive, oldest first, a few files per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def bronze_stream(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    return file_stream(spark, folder, BRONZE_SCHEMA, files_per_batch)


def history_stream(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    return file_stream(spark, folder, LANDED_HISTORY_SCHEMA, files_per_batch)


def dataset_stream(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    return file_stream(spark, folder, LANDED_DATASETS_SCHEMA, files_per_batch)


def failure_stream(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    return file_stream(spark, folder, FETCH_FAILURES_SCHEMA, files_per_batch)
