"""Which stocks alerted in each daily run, as the runs saw the data.

A run at midnight sees the bars loaded until then. A stock's alerts can only change in a run
that follows a load of its bars, so they are computed for those runs alone and hold until the
next one. All runs are answered in one pass:

1. Each bar version is in force from the first run that sees it until the run that sees the
   next version.
2. Movement reads a stock's last few bars. Of bars in force over the same runs only the
   latest can be among them in any run, so all others are dropped, inside each task first.
3. What is left is joined with the runs in which something changes for its stock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.alerts import DEFAULT_RULES, alert_messages
from pricelake.operators.indicators import with_daily_return
from pricelake.operators.movement import STOCK, TIEBREAK, movement
from pricelake.operators.versions import VERSION_KEY, latest_version, valid_prices
from pricelake.sources.schemas import CONFORMED_COLUMNS

DAY_MICROS = 86_400_000_000
HISTORY_SCHEMA = T.StructType([
    T.StructField("run_at", T.TimestampType()),
    T.StructField(STOCK, T.StringType()),
    T.StructField("status", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for _, c, _ in DEFAULT_RULES],
    T.StructField("triggered", T.ArrayType(T.StringType())),
])


def first_run_after(load_ts: Column) -> Column:
    """The day number of the first midnight (UTC) at or after an instant."""
    micros = F.unix_micros(load_ts)
    return ((micros + F.pmod(-micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("long")


def bars_in_force(bronze: DataFrame, first: int, last: int) -> DataFrame:
    """Valid bars with the runs, ``since`` up to before ``until``, that take them as current."""
    seen = bronze.withColumn("since", F.greatest(first_run_after(F.col("lakehouse_load_ts")), F.lit(first))).where(F.col("since") <= last)
    versions = latest_version(seen, [*VERSION_KEY, "since"])
    following = F.lead("since", 1, last + 1).over(Window.partitionBy(*VERSION_KEY).orderBy("since"))
    return valid_prices(versions.withColumn("until", following))


def alert_states(bronze: DataFrame, first: int, last: int, alerting: DataFrame | None = None, horizons: Sequence[int] = (10, 30)) -> DataFrame:
    """``stock_name``, ``run``, changes and triggered labels, for each run in which they may differ from the run before.

    Stocks ``alerting`` before have a state in the first run even if no valid bar is left.
    """
    bars = with_daily_return(bars_in_force(bronze, first, last)).withColumnRenamed("source_table", STOCK)
    same_runs = Window.partitionBy(STOCK, "since", "until").orderBy(F.col("date").desc(), F.col(TIEBREAK).desc())
    bars = bars.withColumn("_place", F.row_number().over(same_runs)).where(F.col("_place") <= 1 + sum(horizons)).drop("_place")
    changes = bars.select(STOCK, F.explode(F.array("since", "until")).alias("run")).where(F.col("run") <= last)
    if alerting is not None:
        changes = changes.unionByName(alerting.select(STOCK, F.lit(first).cast("long").alias("run")))
    changes = changes.distinct()
    current = bars.join(changes, STOCK).where("since <= run AND run < until")
    # Movement treats each stock in each of its runs as a stock of its own.
    own = [F.struct(STOCK, "run").alias(STOCK), *[F.col(c) if c in current.columns else F.lit(None).cast("double").alias(c) for c in CONFORMED_COLUMNS[1:]]]
    moved = movement(current.select(*own, TIEBREAK), horizons).withColumns({"run": F.col(STOCK)["run"], STOCK: F.col(STOCK)[STOCK]})
    triggered = alert_messages(moved.select(STOCK, "run", *[c for _, c, _ in DEFAULT_RULES])).drop("message")
    return changes.join(triggered, [STOCK, "run"], "left").withColumn("triggered", F.coalesce("triggered", F.array().cast("array<string>")))


def alert_history(bronze: DataFrame, first: int, last: int, before: DataFrame | None = None) -> DataFrame:
    """One row per run (day numbers ``first`` to ``last``) and stock that alerts then or did in the run before.

    ``before`` holds the history rows of the run before ``first``, if there was one. Stocks without
    a bar loaded since that run keep its alerts; only the others are computed.
    """
    changes = [c for _, c, _ in DEFAULT_RULES]
    if before is None:
        states = alert_states(bronze, first, last).withColumn("_was", F.lit(False))
    else:
        alerting = before.where("status <> 'stopped'").select(STOCK, *changes, "triggered")
        touched = bronze.where(first_run_after(F.col("lakehouse_load_ts")) >= first).select(F.col("source_table").alias(STOCK)).distinct()
        own = bronze.join(touched.withColumnRenamed(STOCK, "source_table"), "source_table", "left_semi")
        states = alert_states(own, first, last, alerting.join(touched, STOCK, "left_semi")).join(alerting.select(STOCK, F.lit(True).alias("_was")), STOCK, "left")
        kept = alerting.join(touched, STOCK, "left_anti").withColumns({"run": F.lit(first).cast("long"), "_was": F.lit(True)})
        states = states.unionByName(kept)
    by_run = Window.partitionBy(STOCK).orderBy("run")
    alerts = F.size("triggered") > 0
    states = states.withColumns({
        "_next": F.lead("run", 1, last + 1).over(by_run),
        "_was": F.coalesce(F.lag(alerts).over(by_run), F.col("_was"), F.lit(False)),
    })
    runs = F.when(alerts, F.sequence("run", F.col("_next") - 1)).when(F.col("_was"), F.array("run"))
    status = F.when(~alerts, "stopped").when((F.col("_day") == F.col("run")) & ~F.col("_was"), "started").otherwise("continued")
    daily = states.withColumn("_day", F.explode(runs))
    return daily.withColumns({"run_at": F.timestamp_micros(F.col("_day") * DAY_MICROS), "status": status}).select(*HISTORY_SCHEMA.names)
