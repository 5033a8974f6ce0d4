"""Small frames built inside tests."""

import datetime as dt

from pricelake.sources.schemas import BRONZE_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bar(ticker="AAA", day=dt.date(2024, 1, 2), open_=100.0, close=100.0, high=None, low=None, volume=1.0,
        feed="feed_a", load=T0, key=None):
    """One bronze row; high and low default to the open/close range."""
    high = max(x for x in (open_, close) if x is not None) if high is None and (open_ is not None or close is not None) else high
    low = min(x for x in (open_, close) if x is not None) if low is None and (open_ is not None or close is not None) else low
    return (day, open_, high, low, close, volume, None, None, None, None, None, ticker, load,
            key or f"{ticker}_{day.isoformat()}", feed)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def days(n, start=dt.date(2024, 1, 1), step=1):
    return [start + dt.timedelta(days=i * step) for i in range(n)]
