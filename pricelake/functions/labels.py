"""Text rendering of numbers in alert labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_decimal(c: Column | str) -> Column:
    """Render a value already rounded to two decimals as its shortest exact decimal.

    ``10.0`` stays ``10.0``, ``10.50`` becomes ``10.5`` and ``-1.51`` stays ``-1.51``:
    print two decimals, then drop one trailing zero unless it follows the point.
    Values that are not on a two-decimal grid, or too large for fixed notation,
    fall back to Spark's own double-to-text cast.
    """
    col = F.col(c) if isinstance(c, str) else c
    fixed = F.regexp_replace(F.format_string("%.2f", col), r"(\.\d)0$", "$1")
    on_grid = (F.abs(col) < F.lit(1e15)) & (F.round(col, 2) == col)
    return F.when(on_grid, fixed).otherwise(col.cast("string"))
