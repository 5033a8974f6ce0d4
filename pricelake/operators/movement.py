"""Stock-level views of silver: conformed rows, horizon changes, latest bars.

Gold keys on the stock name alone, so a code carried by two feeds is pooled; the
feed name only breaks date ties, greatest feed last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_half_away
from pricelake.operators.segments import DEFAULT_HOT_ROWS, POSITION, windowed_by_rows
from pricelake.sources.schemas import CONFORMED_COLUMNS

STOCK = "stock_name"
TIEBREAK = "source_system"


def conform(silver: DataFrame, keep_feed: bool = True) -> DataFrame:
    """The ten gold input columns, ``source_table`` renamed ``stock_name``.

    With ``keep_feed`` the feed column rides along for ordering and per-feed views.
    """
    cols = [F.col("source_table").alias(STOCK)] + [F.col(f"`{c}`") for c in CONFORMED_COLUMNS[1:]]
    if keep_feed:
        cols.append(F.col(TIEBREAK))
    return silver.select(*cols)


def stack_frames(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from one frame is NULL there."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _ascending(stock: str = STOCK):
    return Window.partitionBy(stock).orderBy(F.col("date"), F.col(TIEBREAK))


def _descending(stock: str = STOCK):
    return Window.partitionBy(stock).orderBy(F.col("date").desc(), F.col(TIEBREAK).desc())


def horizon_change(
    conformed: DataFrame, n: int = 10, stock: str = STOCK, hot: list[tuple] | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS, **split,
) -> DataFrame:
    """Per row: the close ``n`` rows earlier in its stock, and the change since.

    Stocks with more than ``hot_rows`` rows (or listed in ``hot``) are split into
    chunks with an ``n``-row halo rather than held by one task.
    """
    rows = conformed.select(stock, "date", TIEBREAK, "close")
    out = windowed_by_rows(
        rows, [stock], ["date", TIEBREAK], n, lambda w: [F.lag("close", n).over(w).alias("prev_close")],
        hot=hot, hot_rows=hot_rows, **split,
    )
    return (
        out.drop(POSITION)
        .withColumn("price_change", F.col("close") - F.col("prev_close"))
        .withColumn("percentage_change", round_half_away(F.try_divide(F.col("price_change"), F.col("prev_close")) * 100, 2))
    )


def min_history(
    conformed: DataFrame, horizons: Sequence[int] = (10, 30), stock: str = STOCK, hot: list[tuple] | None = None,
    hot_rows: int = DEFAULT_HOT_ROWS, **split,
) -> DataFrame:
    """Rows at position ``1 + sum(horizons)`` or later of their stock, with the position."""
    need = 1 + sum(horizons)
    rows = conformed.select(stock, "date", TIEBREAK)
    out = windowed_by_rows(rows, [stock], ["date", TIEBREAK], 0, lambda w: [], hot=hot, hot_rows=hot_rows, **split)
    return out.select(stock, "date", TIEBREAK, F.col(POSITION).alias("position")).where(F.col("position") >= need)


def latest_rows(conformed: DataFrame, k: int, stock: str = STOCK) -> DataFrame:
    """The last ``k`` rows of each stock, ``_rank`` 1 being the latest.

    A ``row_number() <= k`` filter lets Spark cut each stock to ``k`` rows inside
    every map task before the shuffle, so a stock with a huge history ships at most
    ``k`` rows per task.
    """
    return conformed.withColumn("_rank", F.row_number().over(_descending(stock))).where(F.col("_rank") <= k)


def latest_bar(conformed: DataFrame, stock: str = STOCK) -> DataFrame:
    """Each stock's most recent row, however old; the greatest feed wins a date tie."""
    return latest_rows(conformed, 1, stock).select(*[F.col(f"`{c}`") for c in CONFORMED_COLUMNS])


def movement(conformed: DataFrame, horizons: Sequence[int] = (10, 30), stock: str = STOCK) -> DataFrame:
    """Each stock's latest row with its change over each horizon, in order.

    Horizons apply one after another: for each ``h`` the rows without a close ``h``
    rows earlier are dropped before the next. The latest row survives only if the
    stock has ``1 + sum(horizons)`` rows, and its earlier close for ``h`` is the one
    ``h`` rows back. Only those last rows are ever needed, so the work per stock is
    bounded however long its history.
    """
    horizons = list(horizons)
    need = 1 + sum(horizons)
    w = _descending(stock)
    tail = latest_rows(conformed, need, stock)
    prevs = [F.lead("close", h).over(w).alias(f"prev_close_{h}d") for h in horizons]
    count = F.count(F.lit(1)).over(Window.partitionBy(stock)).alias("_rows")
    last = tail.select("*", *prevs, count).where((F.col("_rank") == 1) & (F.col("_rows") >= need))
    cols = [F.col(f"`{c}`") for c in CONFORMED_COLUMNS]
    for h in horizons:
        prev = F.col(f"prev_close_{h}d")
        change = F.col("close") - prev
        cols += [
            prev,
            change.alias(f"price_change_{h}d"),
            round_half_away(F.try_divide(change, prev) * 100, 2).alias(f"percentage_change_{h}d"),
        ]
    return last.select(*cols)
