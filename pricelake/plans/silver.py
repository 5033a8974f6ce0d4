"""Silver: the current, valid version of every bar with its indicators.

Order matters: versions are resolved first, then invalid prices dropped, so an
invalid newest version removes that day instead of resurrecting an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.indicators import SERIES_KEY, with_indicators
from pricelake.operators.joins import broadcast_if_bounded
from pricelake.operators.segments import hot_groups
from pricelake.operators.versions import latest_version, valid_prices
from pricelake.sources.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from pricelake.sources.tables import exists, one_row, saved_report

BUCKET = "series_bucket"
MIN_BUCKETS = 16


def default_buckets(spark) -> int:
    """Series buckets for a new silver table: at least the session's shuffle
    partitions, so the bucketed shuffle never caps a cluster's parallelism."""
    try:
        return max(MIN_BUCKETS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return MIN_BUCKETS


def stored_buckets(spark, path: str) -> int | None:
    """The bucket count a stored silver table was written with, if it exists."""
    layout = f"{path.rstrip('/')}/_layout"
    return spark.read.parquet(layout).first()["buckets"] if exists(spark, layout) else None


def write_layout(spark, path: str, buckets: int) -> None:
    one_row(spark, {"buckets": F.lit(buckets).cast("int")}).write.mode("overwrite").parquet(f"{path.rstrip('/')}/_layout")


def series_bucket(buckets: int, ticker: str = "source_table"):
    """Stable bucket of a series, so its rows always land in the same files."""
    return F.pmod(F.xxhash64(F.col(ticker)), F.lit(buckets)).cast("int")


def build_silver(
    bronze: DataFrame, average_rows: int = 7, volatility_rows: int = 30, hot_rows: int | None = None, **split
) -> DataFrame:
    """Versioned, filtered bars with return, moving average and volatility.

    After versioning a series has one row per trading day, about 8,000 in thirty
    years, however often it was loaded, so its window fits a task. For finer bars,
    ``hot_rows`` splits the windows of series with more bronze rows than that.
    """
    hot = [] if hot_rows is None else hot_groups(bronze, SERIES_KEY, hot_rows)
    current = valid_prices(latest_version(bronze))
    if hot:
        return with_indicators(current, average_rows, volatility_rows, hot=hot, **split)
    # Hashing by ticker alone satisfies the series windows and every later
    # step keyed by stock (the ticker), so gold reuses this one shuffle.
    return with_indicators(current.repartition("source_table"), average_rows, volatility_rows, hot=[])


def build_silver_bucketed(
    bronze: DataFrame, buckets: int, average_rows: int = 7, volatility_rows: int = 30, hot_rows: int | None = None
) -> DataFrame:
    """Silver laid out for storage: one shuffle by (feed, bucket) feeds both the
    per-series windows and the partitioned write, so each stored partition is
    written by one task into one file and no second exchange is planned.
    ``hot_rows`` is as in ``build_silver``."""
    series = ["source_system", BUCKET, "source_table"]
    hot = [] if hot_rows is None else hot_groups(bronze.withColumn(BUCKET, series_bucket(buckets)), series, hot_rows)
    current = valid_prices(latest_version(bronze)).withColumn(BUCKET, series_bucket(buckets))
    if not hot:
        current = current.repartition("source_system", BUCKET)
    return with_indicators(current, average_rows, volatility_rows, series=series, hot=hot)


# Bronze columns the gold layer and the indicators need; the rest are feed extras.
GOLD_INPUT_COLUMNS = [
    "date", "open", "high", "low", "close", "volume", "source_table", "lakehouse_load_ts", "lakehouse_pk", "source_system",
]


def silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in SILVER_COLUMNS])


def write_silver(silver: DataFrame, path: str, buckets: int) -> None:
    """Replace the silver table at ``path``, partitioned by feed and series bucket,
    and record the bucket count beside it (folders starting with ``_`` are not data)."""
    silver.write.mode("overwrite").partitionBy("source_system", BUCKET).parquet(path)
    write_layout(silver.sparkSession, path, buckets)


def read_silver(spark, path: str, feed: str | None = None) -> DataFrame:
    """Read stored silver, or one feed's part of it, in the silver column order.

    The declared schema also reads a table without rows. Rows without a ticker only
    mark partitions that a refresh emptied.
    """
    df = spark.read.schema(SILVER_SCHEMA).parquet(path).where(F.col("source_table").isNotNull())
    return silver_columns(df if feed is None else df.where(F.col("source_system") == feed))


__all__ = ["SERIES_KEY", "build_silver", "build_silver_bucketed", "write_silver", "read_silver", "series_bucket"]


def series_fingerprints(bronze: DataFrame, series=SERIES_KEY) -> DataFrame:
    """Row count and an order-independent content hash per series."""
    row_hash = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in bronze.columns]), F.lit(2_147_483_647))
    return bronze.groupBy(*series).agg(F.count(F.lit(1)).alias("_rows"), F.sum(row_hash).alias("_hash"))


def changed_series(old_bronze: DataFrame, new_bronze: DataFrame, series=SERIES_KEY) -> DataFrame:
    """Series whose bronze rows differ between two bronze versions (added, removed or altered)."""
    old = series_fingerprints(old_bronze, series).withColumnsRenamed({"_rows": "_old_rows", "_hash": "_old_hash"})
    new = series_fingerprints(new_bronze, series)
    both = old.join(new, list(series), "full_outer")
    same = F.col("_rows").eqNullSafe(F.col("_old_rows")) & F.col("_hash").eqNullSafe(F.col("_old_hash"))
    return both.where(~same).select(*series)


def refresh_changed_series(
    spark,
    silver_path: str,
    new_bronze: DataFrame,
    changed: DataFrame,
    staging_path: str,
    buckets: int,
) -> int:
    """Recompute silver for ``changed`` series and rewrite only their partitions.

    Silver is partitioned by (feed, series bucket). The partitions of changed series
    are picked by a semi-join, which prunes the scan. Their new content, unchanged
    series' rows plus recomputed rows, is staged first, because a table cannot be
    overwritten while it is being read, then swapped in with a dynamic partition
    overwrite; every other partition keeps its files. A partition that loses its last
    row gets one row without a ticker, or the old files would stay. Returns the number
    of partitions rewritten.
    """
    place = ["source_system", BUCKET]
    # Kept, since finding the changed series compares two whole versions of bronze.
    changed, _ = saved_report(changed, "changed-series")
    affected = changed.withColumn(BUCKET, series_bucket(buckets)).select(*place).distinct().checkpoint()
    count = affected.count()
    if not count:
        return 0
    # The changed series are counted once, so joins against them broadcast only
    # when that count is within the limit; a heavy series never meets its key in
    # one task of a shuffled join.
    changed = broadcast_if_bounded(changed, changed.count())
    affected = broadcast_if_bounded(affected, count)
    stored = spark.read.schema(T.StructType([*SILVER_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(silver_path)
    kept = stored.join(affected, place, "left_semi").join(changed, list(SERIES_KEY), "left_anti")
    rebuilt = build_silver_bucketed(new_bronze.join(changed, list(SERIES_KEY), "left_semi"), buckets)
    columns = [*(F.col(f"`{c}`") for c in SILVER_COLUMNS), F.col(BUCKET)]
    kept.select(*columns).unionByName(rebuilt.select(*columns)).write.mode("overwrite").partitionBy(*place).parquet(staging_path)
    content = spark.read.schema(stored.schema).parquet(staging_path)
    emptied = affected.join(content.select(*place).distinct(), place, "left_anti")
    (
        content.unionByName(emptied, allowMissingColumns=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*place)
        .parquet(silver_path)
    )
    return count
