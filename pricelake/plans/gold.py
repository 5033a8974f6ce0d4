"""Gold: the monthly summary and the movement table, stamped with one refresh instant."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.alerts import DEFAULT_RULES, alert_messages, price_alerts
from pricelake.operators.movement import conform, movement
from pricelake.operators.summaries import monthly_summary, trailing_years

MONTHLY_TABLE = "monthly_agg_10yrs"
MOVEMENT_TABLE = "price_movement_by_timeframe"


def _stamp(df: DataFrame, run_at: dt.datetime) -> DataFrame:
    return df.withColumn("last_updated_UTC", F.lit(run_at).cast("timestamp"))


def monthly_gold(silver: DataFrame, run_at: dt.datetime, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """Monthly summary of the trailing ``years + 1`` calendar years, pooled by stock name."""
    year = as_of_year if as_of_year is not None else run_at.astimezone(dt.timezone.utc).year
    rows = trailing_years(conform(silver, keep_feed=False), year, years)
    return _stamp(monthly_summary(rows), run_at)


def movement_gold(silver: DataFrame, run_at: dt.datetime, horizons: Sequence[int] = (10, 30)) -> DataFrame:
    """Each stock's latest bar with its change over each horizon."""
    return _stamp(movement(conform(silver), horizons), run_at)


def alert_rows(movement_rows: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Stocks crossing a threshold, their three changes, labels and message."""
    return alert_messages(price_alerts(movement_rows, rules), rules)
