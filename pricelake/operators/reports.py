"""Operational reports over bronze, silver, configuration and fetch errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numeric import nan_to_null
from pricelake.operators.movement import stack_frames

SERIES = ["source_system", "source_table"]
KEY = ["source_system", "lakehouse_pk"]
_VALUES = ["open", "high", "low", "close", "volume"]


#: Bars that one task compares, about.
TASK_ROWS = 1_000_000


def restatements(bronze: DataFrame) -> DataFrame:
    """Keys whose usable closes differ between loads, with first and latest close.

    First, one row per key, load and close; then per key the earliest and latest load's
    chosen version. One shuffle by key serves both, into as many parts as the rows need,
    so that a task's memory doesn't grow with bronze. The chosen version
    of a load is its greatest by open, high, low, close, volume, NULLs lowest, as in
    versioning.
    """
    configured = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(configured, bronze.count() // TASK_ROWS)
    rows = bronze.select(*KEY, "lakehouse_load_ts", *_VALUES, "source_table", "date").repartition(parts, *KEY)
    per_load = rows.groupBy(*KEY, "lakehouse_load_ts", nan_to_null("close").alias("_close")).agg(
        F.max(F.struct(*_VALUES, "source_table", "date")).alias("_best")
    )
    ts = F.unix_micros("lakehouse_load_ts")
    per_key = per_load.groupBy(*KEY).agg(
        # Sets, since counting distinct values of two columns would shuffle three copies of the rows.
        F.size(F.collect_set("lakehouse_load_ts")).cast("long").alias("loads"),
        F.size(F.collect_set("_close")).cast("long").alias("distinct_closes"),
        F.max(F.struct((-ts).alias("t"), F.col("_best").alias("v"))).alias("_first"),
        F.max(F.struct(ts.alias("t"), F.col("_best").alias("v"))).alias("_latest"),
    )
    return per_key.where(F.col("distinct_closes") >= 2).select(
        *KEY,
        F.col("_latest.v.source_table").alias("source_table"),
        F.col("_latest.v.date").alias("date"),
        "loads",
        F.col("_first.v.close").alias("first_close"),
        F.col("_latest.v.close").alias("latest_close"),
        "distinct_closes",
    )


def duplicate_keys(bronze: DataFrame) -> DataFrame:
    """Keys written more than once by one load, with how many copies differ.

    Grouping by every column treats NULLs as equal and NaN as equal to NaN, so the
    number of groups is the number of distinct copies.
    """
    per_copy = bronze.groupBy(*[F.col(f"`{c}`") for c in bronze.columns]).count()
    return (
        per_copy.groupBy(*KEY, "lakehouse_load_ts")
        .agg(F.sum("count").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def stale_series(silver: DataFrame, as_of=None, max_age_days: int = 30) -> DataFrame:
    """Series whose last silver date is more than ``max_age_days`` before ``as_of``.

    ``as_of`` defaults to the greatest silver date; that one value is computed first.
    """
    last = silver.groupBy(*SERIES).agg(F.max("date").alias("last_date"))
    if as_of is None:
        as_of = last.agg(F.max("last_date")).first()[0]
        if as_of is None:
            return last.select(*SERIES, "last_date", F.lit(None).cast("int").alias("age_days")).limit(0)
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    return last.select(*SERIES, "last_date", age.alias("age_days")).where(F.col("age_days") > max_age_days)


def cross_feed_overlap(bronze: DataFrame, objects: DataFrame) -> DataFrame:
    """Codes found under two or more feeds across configuration and bronze."""
    series = objects.select(*SERIES).unionByName(bronze.select(*SERIES)).distinct()
    feeds = series.groupBy("source_table").agg(F.array_sort(F.collect_list("source_system")).alias("feeds"))
    rows = bronze.groupBy("source_table").agg(F.count(F.lit(1)).alias("bronze_rows"))
    return (
        feeds.where(F.size("feeds") >= 2)
        .join(rows, "source_table", "left")
        .select("source_table", "feeds", F.coalesce("bronze_rows", F.lit(0).cast("long")).alias("bronze_rows"))
    )


def orphan_series(bronze: DataFrame, objects: DataFrame) -> DataFrame:
    """Configured series without bars (``no_bars``) and bronze series without configuration."""
    configured = objects.select(*SERIES).distinct().withColumn("_configured", F.lit(True))
    present = bronze.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("bronze_rows"))
    both = configured.join(present, SERIES, "full_outer")
    return both.where(F.col("_configured").isNull() | F.col("bronze_rows").isNull()).select(
        *SERIES,
        F.when(F.col("_configured").isNull(), F.lit("unconfigured")).otherwise(F.lit("no_bars")).alias("kind"),
        F.coalesce("bronze_rows", F.lit(0).cast("long")).alias("bronze_rows"),
    )


def fetch_errors(failures: DataFrame) -> DataFrame:
    """Attempts, objects, objects given up on, and first/last time per feed and error class."""
    return failures.groupBy("source_system", "error_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("source_table").alias("objects"),
        F.count_distinct(F.when(F.col("final"), F.col("source_table"))).alias("gave_up"),
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
    )


def _weekdays_through(day):
    """Weekdays from a fixed Monday up to and including ``day`` (may be negative)."""
    m = F.unix_date(day) + F.lit(3)  # 1970-01-01 was a Thursday: day 3 of its week
    weeks = F.floor(m / F.lit(7))
    rest = m - weeks * F.lit(7)
    return weeks * F.lit(5) + F.least(rest + F.lit(1), F.lit(5))


def history_gaps(silver: DataFrame) -> DataFrame:
    """Per series: first and last date, bars, and weekdays in between without a bar.

    Weekdays in a range come from arithmetic on day numbers, so no calendar is
    generated; only the series' own distinct weekday dates are counted.
    """
    weekday = F.dayofweek("date").between(2, 6)
    per = silver.groupBy(*SERIES).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_distinct(F.when(weekday, F.col("date"))).alias("_covered"),
    )
    span = _weekdays_through(F.col("last_date")) - _weekdays_through(F.date_sub(F.col("first_date"), 1))
    return per.select(*SERIES, "first_date", "last_date", "bars", (span - F.col("_covered")).cast("long").alias("missing_weekdays"))


def feed_coverage(silver: DataFrame) -> DataFrame:
    """Per feed and year: series, bars, first and last date."""
    return silver.groupBy("source_system", F.year("date").alias("year")).agg(
        F.count_distinct("source_table").alias("series"),
        F.count(F.lit(1)).alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def top_per_group(df: DataFrame, group: list[str], order_col: str, k: int) -> DataFrame:
    """The ``k`` rows of each group greatest in ``order_col``; ties broken by the rest."""
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc(), *[F.col(c) for c in df.columns if c not in group and c != order_col])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def rows_per_layer(layers: dict[str, DataFrame], key: str) -> DataFrame:
    """Per value of ``key``: its rows in each layer, 0 where it has none.

    Each layer is counted by itself, so only one row per key and layer meets in the end.
    """
    counts = [
        layer.groupBy(key).agg(*[(F.count(F.lit(1)) if name == own else F.lit(0).cast("long")).alias(name) for name in layers])
        for own, layer in layers.items()
    ]
    return stack_frames(counts).groupBy(key).agg(*[F.sum(name).alias(name) for name in layers])
