"""Per-bar indicators of silver.

All windows count rows of one series, ordered by date, not calendar days: gaps
between trading days do not matter, and early rows use partial frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_half_away
from pricelake.operators.segments import DEFAULT_CHUNK_ROWS, DEFAULT_HOT_ROWS, POSITION, windowed_by_rows

SERIES_KEY = ["source_system", "source_table"]
RETURN = "percentage_change_1d"


def series_window(series: Sequence[str] = SERIES_KEY, order: Sequence[str] = ("date", "lakehouse_pk")):
    """Window over one series in date order; the row key breaks date ties."""
    return Window.partitionBy(*series).orderBy(*order)


def daily_return(open_col: str = "open", close_col: str = "close") -> Column:
    """Open-to-close return of one bar in percent, two decimals."""
    o, c = F.col(open_col), F.col(close_col)
    return round_half_away(F.try_divide(c - o, o) * 100, 2)


def with_daily_return(bars: DataFrame, name: str = RETURN) -> DataFrame:
    return bars.withColumn(name, daily_return())


def moving_average(value: str = "close", rows: int = 7, window=None) -> Column:
    """Mean of ``value`` over this row and up to ``rows - 1`` before it."""
    w = (window or series_window()).rowsBetween(-(rows - 1), Window.currentRow)
    return F.avg(value).over(w)


def rolling_volatility(value: str = RETURN, rows: int = 30, window=None) -> Column:
    """Sample standard deviation of ``value`` over this row and up to ``rows - 1`` before it.

    NULL when the frame holds one row. Neither annualised nor rounded.
    """
    w = (window or series_window()).rowsBetween(-(rows - 1), Window.currentRow)
    return F.stddev_samp(value).over(w)


def with_indicators(
    bars: DataFrame,
    average_rows: int = 7,
    volatility_rows: int = 30,
    series: Sequence[str] = SERIES_KEY,
    hot: list[tuple] | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    segments: int | None = None,
) -> DataFrame:
    """Add return, moving average and volatility to valid, current bars.

    Both frames share one ordering, so Spark sorts each series once and evaluates
    them in a single window operator. After versioning a series has one row per
    key; a series with more than ``hot_rows`` rows (or listed in ``hot``) is split
    into chunks with a look-back halo instead of landing in one task.
    """
    def frames(w):
        return [
            moving_average("close", average_rows, w).alias(f"{average_rows}_day_moving_avg"),
            rolling_volatility(RETURN, volatility_rows, w).alias(f"{volatility_rows}_day_volatility"),
        ]

    lookback = max(average_rows, volatility_rows) - 1
    out = windowed_by_rows(
        with_daily_return(bars), series, ["date", "lakehouse_pk"], lookback, frames,
        hot_rows=hot_rows, chunk_rows=chunk_rows, segments=segments, hot=hot,
    )
    return out.drop(POSITION)
