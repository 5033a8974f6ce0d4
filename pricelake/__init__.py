"""Daily market-price analytics on Spark.

Bars from several feeds flow through three layers kept as long tables:

* bronze: every loaded version of every bar, with lineage columns;
* silver: the latest valid version of each bar with its return, 7-row mean close
  and 30-row return volatility, computed per series;
* gold: a monthly summary per stock and each stock's latest multi-horizon move,
  from which price alerts are raised.

Every operator is a ``DataFrame -> DataFrame`` function parameterised by column
names, lengths, thresholds and clock, so the same code runs on a laptop and on a
cluster. Folder-level jobs in :mod:`pricelake.jobs` read the input tables, run the
operators and write the layers.
"""

__version__ = "0.1.0"
