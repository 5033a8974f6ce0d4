"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a side whose size is proven bounded is broadcast explicitly.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_bounded(side: DataFrame, bound_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``side`` for broadcast when ``bound_rows``, a proven upper bound on its
    row count (for example the number of configured objects it derives from), is
    within ``limit``. Otherwise leave the choice to the planner and adaptive
    execution, which measure sizes at run time and split skewed partitions."""
    return F.broadcast(side) if bound_rows <= limit else side
