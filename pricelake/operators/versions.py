"""Bar versions in bronze.

Bronze keeps every loaded version of a bar. A later load may restate a bar, and a
load may even write one key twice. The current version of a key is the one with
the latest load instant; ties go to the greater open, high, low, close and volume,
NULLs last, so the choice never depends on file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import is_missing

VERSION_KEY = ["source_system", "lakehouse_pk"]
VERSION_ORDER = ["lakehouse_load_ts", "open", "high", "low", "close", "volume"]
# Compared after the order columns: identity of the bar first, then feed extras.
# With this order a caller may drop the extras before versioning and keep exactly
# the values it would have kept.
PAYLOAD_FIRST = ["date", "source_table"]


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def latest_version(
    bars: DataFrame,
    key: Sequence[str] = VERSION_KEY,
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """One row per ``key``: the version greatest in ``order``, NULLs lowest.

    Written as an aggregate of ``max(struct(order..., rest...))`` rather than a
    ranking window, so Spark combines the versions of a key inside each map task
    before the shuffle. A series reloaded many times therefore ships one row per
    key per task, not one per version, and no key can overload a reducer. Struct
    comparison puts NULL below any value, which is the required "NULLs last" of a
    descending sort.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in bars.columns if c not in key and c not in order]
    rest = [c for c in PAYLOAD_FIRST if c in rest] + [c for c in rest if c not in PAYLOAD_FIRST]
    packed = F.struct(*[_quoted(c).alias(f"o{i}") for i, c in enumerate(order)], *[_quoted(c) for c in rest])
    best = bars.groupBy(*[_quoted(k) for k in key]).agg(F.max(packed).alias("_v"))

    def pick(c: str) -> Column:
        if c in key:
            return _quoted(c)
        if c in order:
            return F.col("_v")[f"o{order.index(c)}"].alias(c)
        return F.col("_v")[c].alias(c)

    return best.select(*[pick(c) for c in bars.columns])


def as_of(bars: DataFrame, instant, load_ts: str = "lakehouse_load_ts") -> DataFrame:
    """Bronze as it stood at ``instant``: rows loaded at or before it."""
    return bars.where(F.col(load_ts) <= F.lit(instant).cast("timestamp"))


def in_force_since(bars: DataFrame, cutoff, load_ts: str = "lakehouse_load_ts") -> DataFrame:
    """The versions that were current at ``cutoff`` or at any instant since.

    Per key: the version in force at the cutoff and one of each later load. What those
    replaced before the cutoff is dropped, so a rerun drops nothing more.
    """
    period = F.greatest(F.col(load_ts), F.lit(cutoff).cast("timestamp"))
    return latest_version(bars.withColumn("_period", period), [*VERSION_KEY, "_period"]).drop("_period")


def valid_price_condition(open_col: str = "open", close_col: str = "close") -> Column:
    """A bar is usable when open and close are present (not NULL, not NaN) and non-zero."""
    o, c = F.col(open_col), F.col(close_col)
    return ~is_missing(o) & ~is_missing(c) & (o != 0) & (c != 0)


def valid_prices(bars: DataFrame) -> DataFrame:
    """Keep bars with usable open and close; negative prices and bad high/low/volume pass."""
    return bars.where(valid_price_condition())


def invalid_price_reasons() -> Column:
    """Why a bar fails the price check, in a fixed order; empty when it passes."""
    o, c = F.col("open"), F.col("close")
    return F.array_compact(
        F.array(
            F.when(is_missing(o), F.lit("open_missing")),
            F.when(o == 0, F.lit("open_zero")),
            F.when(is_missing(c), F.lit("close_missing")),
            F.when(c == 0, F.lit("close_zero")),
        )
    )


def quarantine_invalid(latest: DataFrame) -> DataFrame:
    """Current versions that silver drops, each with the reasons it is dropped."""
    return latest.where(~valid_price_condition()).withColumn("reasons", invalid_price_reasons())
