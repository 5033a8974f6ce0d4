"""Landed exports of the current fetch run, turned into bronze-shaped rows.

Two export shapes exist: full price histories per ticker (feed_a) and paginated
datasets addressed as ``database/dataset`` (feed_b, feed_c). Both are read with
declared schemas; vendor NaN becomes NULL; nothing is filtered on price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import nan_to_null

_DAY_MICROS = 86_400_000_000

HISTORY_COLUMNS = ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits", "source_table", "source_system"]
DATASET_COLUMNS = [
    "date", "open", "high", "low", "close", "volume", "exdividend", "split_ratio",
    "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume", "source_table", "source_system",
]
_HISTORY_DOUBLES = ["open", "high", "low", "close", "dividends", "stock_splits"]
_DATASET_DOUBLES = [c for c in DATASET_COLUMNS if c not in ("date", "source_table", "source_system")]


def exchange_date(instant: str = "date", zone: str = "exchange_tz"):
    """Calendar date of an instant in its exchange's zone, whatever the session zone.

    ``from_utc_timestamp`` moves the instant to the exchange's wall clock; whole
    days of that wall-clock value since the epoch give the trading date. Taking the
    UTC date instead would put east-of-Greenwich bars on the previous day.
    """
    wall = F.unix_micros(F.from_utc_timestamp(F.col(instant), F.col(zone)))
    return F.date_from_unix_date(F.floor(wall / F.lit(_DAY_MICROS)).cast("int"))


def configured(objects: DataFrame, feed: str | None = None) -> DataFrame:
    rows = objects if feed is None else objects.where(F.col("source_system") == F.lit(feed))
    return rows.select("source_system", "source_table").distinct()


def ingest_history(landed: DataFrame, objects: DataFrame, feed: str = "feed_a") -> DataFrame:
    """Landed histories of configured tickers as bronze-shaped rows of ``feed``."""
    tickers = configured(objects, feed).select(F.col("source_table").alias("symbol"))
    rows = landed.join(tickers, "symbol", "left_semi")
    return rows.select(
        exchange_date().alias("date"),
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("double").alias("volume"),
        *[nan_to_null(c).alias(c) for c in ("dividends", "stock_splits")],
        F.col("symbol").alias("source_table"),
        F.lit(feed).alias("source_system"),
    )


def ingest_datasets(landed: DataFrame, feeds: DataFrame, objects: DataFrame, failures: DataFrame) -> DataFrame:
    """Landed dataset pages of configured objects as bronze-shaped rows.

    The feed is the one whose database code the page names. An object with a final
    failure is dropped whole, partial pages included. A row repeated on two pages
    counts once.
    """
    databases = feeds.where(F.col("source_database").isNotNull()).select(
        "source_system", F.col("source_database").alias("database_code")
    )
    rows = landed.join(databases, "database_code").withColumnRenamed("dataset_code", "source_table")
    rows = rows.join(configured(objects), ["source_system", "source_table"], "left_semi")
    gave_up = failures.where(F.col("final")).select("source_system", "source_table").distinct()
    rows = rows.join(gave_up, ["source_system", "source_table"], "left_anti")
    rows = rows.drop("page_no", "database_code").dropDuplicates()
    return rows.select(
        "date",
        *[nan_to_null(c).alias(c) for c in _DATASET_DOUBLES],
        "source_table",
        "source_system",
    )


def landed_counts(history: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows landed per object, from both ingest outputs."""
    keys = ["source_system", "source_table"]
    return row_counts(history.select(*keys).unionByName(datasets.select(*keys)))


def row_counts(rows: DataFrame) -> DataFrame:
    """Rows landed per object, from the rows of all."""
    return rows.groupBy("source_system", "source_table").agg(F.count(F.lit(1)).alias("rows_landed"))


def failure_summary(failures: DataFrame) -> DataFrame:
    """Per object: attempts, and the final failure with the highest attempt (if any)."""
    return failures.groupBy("source_system", "source_table").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max(F.when(F.col("final"), F.struct("attempt", "error_type"))).alias("_final"),
    )


def load_status(objects: DataFrame, counts: DataFrame, failures: DataFrame) -> DataFrame:
    """Per configured object: ``loaded``, ``empty`` or ``failed``, rows landed, attempts, error.

    A final failure wins; a retried fetch that later succeeded has only non-final
    failures and counts as loaded or empty. Unconfigured objects are ignored.
    """
    return status_from_summaries(objects, counts, failure_summary(failures))


def status_from_summaries(objects: DataFrame, counts: DataFrame, tried: DataFrame) -> DataFrame:
    """Load status from per-object landed counts and failure summaries."""
    keys = ["source_system", "source_table"]
    status = (
        F.when(F.col("_final").isNotNull(), F.lit("failed"))
        .when(F.coalesce(F.col("rows_landed"), F.lit(0)) > 0, F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    return (
        configured(objects)
        .join(counts, keys, "left")
        .join(tried, keys, "left")
        .select(
            *keys,
            status.alias("status"),
            F.when(F.col("_final").isNotNull(), F.lit(0).cast("long"))
            .otherwise(F.coalesce(F.col("rows_landed"), F.lit(0).cast("long")))
            .alias("rows_landed"),
            F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
            F.col("_final")["error_type"].alias("error_type"),
        )
    )
