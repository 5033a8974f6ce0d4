"""Numeric column helpers shared by every layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Magnitude below which rounding goes through DECIMAL(38, 9). Beyond it two or four
# decimals carry no meaning for prices, and the decimal cast could overflow.
_DECIMAL_SAFE = 1e15


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round half away from zero to ``scale`` decimals.

    A double is first taken to nine decimals, so a value printed as ``1.005`` rounds
    to ``1.01`` whatever its binary expansion; this keeps results stable across
    engines. NaN, infinities and huge values fall back to plain ``round``.
    """
    col = F.col(c) if isinstance(c, str) else c
    via_decimal = F.round(col.cast("decimal(38,9)"), scale).cast("double")
    return F.when(F.abs(col) < F.lit(_DECIMAL_SAFE), via_decimal).otherwise(F.round(col, scale))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, zeros and negatives included, stays."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def is_missing(c: Column | str) -> Column:
    """True when a value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)
