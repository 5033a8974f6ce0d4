"""Approximate sizing and distribution statistics.

Each uses a mergeable sketch or a partial aggregate, so the work is one pass with
map-side combining, whatever the skew of the grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.reports import top_per_group


def distinct_series_daily(silver: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate number of series with a bar, per feed and day (HyperLogLog++).

    One sketch per feed and day, so the sketch is kept small (2% relative error,
    4,096 registers); small counts are exact through linear counting.
    """
    return silver.groupBy("source_system", "date").agg(
        F.approx_count_distinct("source_table", rsd).alias("series_estimate")
    )


def return_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """1st, 50th and 99th percentile of bar returns per feed and year, from one sketch each."""
    q = F.percentile_approx("percentage_change_1d", [0.01, 0.5, 0.99], accuracy)
    per = silver.where(F.col("percentage_change_1d").isNotNull()).groupBy(
        "source_system", F.year("date").alias("year")
    ).agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
    return per.select("source_system", "year", "bars", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p01", "p50", "p99"])])


def monthly_median_close(conformed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median close per stock and month."""
    return conformed.groupBy("stock_name", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("bars"), F.percentile_approx("close", 0.5, accuracy).alias("median_close")
    )


def key_cardinality(bronze: DataFrame, rsd: float = 0.015) -> DataFrame:
    """Rows, and approximate distinct row keys and loads, per feed."""
    return bronze.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("lakehouse_pk", rsd).alias("keys_estimate"),
        F.approx_count_distinct("lakehouse_load_ts", rsd).alias("loads_estimate"),
    )


def top_volume_series(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` series with the most traded volume per feed and year.

    Totals are exact sums, partially aggregated per task, which is within any
    heavy-hitter tolerance; the top-``k`` filter is cut per task before the shuffle.
    """
    totals = silver.groupBy("source_system", F.year("date").alias("year"), "source_table").agg(
        F.sum(F.coalesce(F.col("volume"), F.lit(0.0))).alias("volume_estimate")
    )
    return top_per_group(totals, ["source_system", "year"], "volume_estimate", k)
