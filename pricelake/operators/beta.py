"""How strongly each series moves with a benchmark series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.numeric import round_half_away
from pricelake.operators.indicators import RETURN, SERIES_KEY
from pricelake.operators.joins import broadcast_if_bounded


def benchmark_beta(returns: DataFrame, feed: str, ticker: str, benchmark_rows: int) -> DataFrame:
    """Per series and year: beta and correlation with the benchmark, over dates that both have.

    ``returns`` holds a row per bar with its daily return; ``benchmark_rows`` bounds the
    benchmark's rows. Covariance and variance are merged from centred parts, so a large mean
    costs no digits. Both results are NULL where the benchmark's returns are all equal,
    correlation also where the series' are.
    """
    bars = returns.select(*SERIES_KEY, "date", F.col(RETURN).alias("_own"))
    of_benchmark = (F.col("source_system") == feed) & (F.col("source_table") == ticker)
    market = bars.where(of_benchmark).select("date", F.col("_own").alias("_market"))
    pairs = bars.join(broadcast_if_bounded(market, benchmark_rows), "date")
    varies = {c: F.min(c) < F.max(c) for c in ("_own", "_market")}
    together = F.covar_pop("_own", "_market")
    beta = F.try_divide(together, F.var_pop("_market"))
    correlation = F.try_divide(together, F.stddev_pop("_own") * F.stddev_pop("_market"))
    return pairs.groupBy(*SERIES_KEY, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies["_market"], round_half_away(beta, 4)).alias("beta"),
        F.when(varies["_market"] & varies["_own"], round_half_away(correlation, 4)).alias("correlation"),
    )
