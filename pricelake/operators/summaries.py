"""Calendar summaries of conformed rows."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_half_away

MONTHLY_MEASURES = [
    ("avg_open", "avg", "open", 4),
    ("avg_high", "avg", "high", 4),
    ("avg_low", "avg", "low", 4),
    ("avg_close", "avg", "close", 4),
    ("avg_volume", "avg", "volume", 4),
    ("max_high", "max", "high", 4),
    ("min_low", "min", "low", 4),
    ("avg_percentage_change_1d", "avg", "percentage_change_1d", 2),
    ("avg_7_day_moving_avg", "avg", "7_day_moving_avg", 4),
    ("avg_30_day_volatility", "avg", "30_day_volatility", 4),
]
_AGGS = {"avg": F.avg, "max": F.max, "min": F.min}


def trailing_years(rows: DataFrame, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """Rows dated on or after 1 January of ``as_of_year - years``; no upper bound.

    The cutoff is a date literal, so on stored silver it reaches the Parquet scan.
    ``as_of_year`` defaults to the current UTC year.
    """
    if as_of_year is None:
        as_of_year = dt.datetime.now(dt.timezone.utc).year
    first_day = dt.date(as_of_year - years, 1, 1)
    return rows.where(F.col("date") >= F.lit(first_day))


def monthly_summary(rows: DataFrame, keys: Sequence[str] = ("stock_name",)) -> DataFrame:
    """Per key and calendar month: rounded means, highest high and lowest low.

    Means are unweighted and skip NULLs. Spark aggregates partially in each task
    before the shuffle, so a heavy stock costs no more than a light one downstream.
    """
    aggs = [round_half_away(_AGGS[fn](F.col(f"`{src}`")), scale).alias(name) for name, fn, src, scale in MONTHLY_MEASURES]
    return rows.groupBy(
        *keys, F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(*aggs)


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose figures differ between two monthly summaries, with the measures that do.

    NULL equals NULL and NaN equals NaN. ``changed_columns`` is empty for months that only one
    side has.
    """
    keys, measures = ["stock_name", "year", "month"], [name for name, *_ in MONTHLY_MEASURES]
    sides = [
        summary.select(*keys, F.struct(*measures).alias(side)) for side, summary in (("_before", before), ("_after", after))
    ]
    old, new = F.col("_before"), F.col("_after")
    differing = F.array_compact(F.array(*[F.when(~old[m].eqNullSafe(new[m]), F.lit(m)) for m in measures]))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").when(F.size(differing) > 0, "changed")
    both = sides[0].join(sides[1], keys, "full_outer").withColumn("change", change).where(F.col("change").isNotNull())
    return both.select(
        *keys,
        "change",
        F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        old["avg_close"].alias("avg_close_before"),
        new["avg_close"].alias("avg_close_after"),
    )


def monthly_returns(silver: DataFrame) -> DataFrame:
    """Per series and month: the return from the last close of the month before to its own.

    That is what the month's close-to-close returns compound to. Months without rows are
    skipped: the base is the last close of the nearest earlier month, NULL in the first one.
    The unweighted mean of the daily returns stands next to it.
    """
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    months = silver.groupBy("source_system", F.col("source_table").alias("stock_name"), *month).agg(
        F.max_by("close", F.struct("date", "lakehouse_pk")).alias("last_close"),
        round_half_away(F.avg("percentage_change_1d"), 2).alias("avg_percentage_change_1d"),
    )
    earlier = Window.partitionBy("source_system", "stock_name").orderBy("year", "month")
    base = F.col("base_close")
    return months.withColumn("base_close", F.lag("last_close").over(earlier)).select(
        "source_system", "stock_name", "year", "month", "base_close", "last_close",
        round_half_away(F.try_divide(F.col("last_close") - base, base) * 100, 2).alias("compounded_return"),
        "avg_percentage_change_1d",
    )


def report_order(summary: DataFrame, stock: str = "stock_name") -> DataFrame:
    """Stock ascending, then the newest month first."""
    return summary.orderBy(F.col(stock).asc(), F.col("year").desc(), F.col("month").desc())
