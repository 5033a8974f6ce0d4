"""What prices did after each alert that the thresholds would have raised in the past."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_half_away
from pricelake.operators.alerts import DEFAULT_RULES, crossings
from pricelake.operators.indicators import RETURN
from pricelake.operators.movement import STOCK, TIEBREAK
from pricelake.operators.segments import POSITION, windowed_by_rows


def replayed_changes(silver: DataFrame, horizons: Sequence[int] = (10, 30), follow: int = 10, **split) -> DataFrame:
    """Each bar with the changes that movement would show if it were its stock's latest,
    and ``later_close``, the close ``follow`` rows later.

    Bars without the history that movement asks for are left out. ``split`` is passed to
    ``windowed_by_rows``, which cuts very long histories into chunks.
    """
    rows = silver.select(F.col("source_table").alias(STOCK), "date", TIEBREAK, "lakehouse_pk", "close", RETURN)

    def around(w):
        earlier = [F.lag("close", h).over(w).alias(f"_close_{h}") for h in horizons]
        return [*earlier, F.lead("close", follow).over(w).alias("later_close")]

    placed = windowed_by_rows(rows, [STOCK], ["date", TIEBREAK, "lakehouse_pk"], max(horizons), around, lookahead=follow, **split)
    changes = [
        round_half_away(F.try_divide(F.col("close") - F.col(f"_close_{h}"), F.col(f"_close_{h}")) * 100, 2).alias(f"percentage_change_{h}d")
        for h in horizons
    ]
    return placed.where(F.col(POSITION) > sum(horizons)).select(STOCK, "date", "close", RETURN, *changes, "later_close")


def alert_backtest(replayed: DataFrame, rules: Sequence[tuple[int, str, float]] = DEFAULT_RULES, follow: int = 10) -> DataFrame:
    """Per rule and year: how many bars alerted, and how many prices went on the same way.

    ``followed`` counts the alerts with a close ``follow`` rows later, which the two last
    columns are about. A bar counts under every rule that it meets.
    """
    ups, downs = crossings(rules)
    met = F.array_compact(F.array(*[
        F.when(condition, F.struct(F.lit(f"{n}-day {side}").alias("rule"), F.lit(sign).alias("sign")))
        for side, sign, group in (("positive", 1, ups), ("negative", -1, downs))
        for n, _, condition in group
    ]))
    change = (F.col("later_close") - F.col("close")) / F.col("close") * 100
    alerts = replayed.select(STOCK, F.year("date").alias("year"), change.alias("_change"), F.inline(met))
    return alerts.groupBy("rule", "year").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct(STOCK).alias("stocks"),
        F.count("_change").alias("followed"),
        F.count(F.when(F.col("_change") * F.col("sign") > 0, 1)).alias("continued"),
        round_half_away(F.avg("_change"), 4).alias(f"avg_change_next_{follow}d"),
    )
