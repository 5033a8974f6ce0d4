"""Price alerts over the movement table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.labels import short_decimal

# (horizon in rows, column, threshold): a change alerts when strictly above the
# threshold or strictly below its negative.
DEFAULT_RULES = [
    (1, "percentage_change_1d", 1.5),
    (10, "percentage_change_10d", 10.0),
    (30, "percentage_change_30d", 15.0),
]


def crossings(rules):
    """Each rule as (horizon, column, condition), once for rises and once for falls."""
    ups = [(n, c, F.col(c) > F.lit(t)) for n, c, t in rules]
    downs = [(n, c, F.col(c) < F.lit(-t)) for n, c, t in rules]
    return ups, downs


def price_alerts(movement: DataFrame, rules: Sequence[tuple[int, str, float]] = DEFAULT_RULES, stock: str = "stock_name") -> DataFrame:
    """Movement rows crossing any threshold; NULL crosses nothing."""
    ups, downs = crossings(rules)
    crossed = None
    for _, _, cond in ups + downs:
        cond = F.coalesce(cond, F.lit(False))
        crossed = cond if crossed is None else crossed | cond
    return movement.where(crossed).select(stock, *[c for _, c, _ in rules])


def alert_messages(alerts: DataFrame, rules: Sequence[tuple[int, str, float]] = DEFAULT_RULES, stock: str = "stock_name") -> DataFrame:
    """Add the crossed thresholds, positives first then negatives, and one message."""
    ups, downs = crossings(rules)
    labels = [
        F.when(cond, F.concat(F.lit(f"{n}-day {side} ("), short_decimal(c), F.lit(")")))
        for side, group in (("positive", ups), ("negative", downs))
        for n, c, cond in group
    ]
    triggered = F.array_compact(F.array(*labels))
    return alerts.withColumn("triggered", triggered).withColumn(
        "message",
        F.concat(F.lit("Stock: "), F.col(stock), F.lit(", Triggered Thresholds: "), F.array_join("triggered", ", ")),
    )
