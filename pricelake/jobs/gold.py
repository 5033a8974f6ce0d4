"""Gold jobs: conformed rows, monthly summaries, movement, alerts and refreshes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs.bronze import fetch_run, load_run
from pricelake.jobs.clock import as_instant, resolve_run_instant
from pricelake.jobs.silver import bronze, silver
from pricelake.plans.silver import GOLD_INPUT_COLUMNS, build_silver
from pricelake.operators import movement as mv
from pricelake.operators.joins import broadcast_if_bounded
from pricelake.operators.alert_history import HISTORY_SCHEMA, alert_history as alerts_by_run
from pricelake.operators.alerts import price_alerts as crossing_thresholds
from pricelake.operators.backtest import alert_backtest as judge_alerts, replayed_changes
from pricelake.operators.beta import benchmark_beta as beta_by_year
from pricelake.operators.indicators import with_daily_return
from pricelake.operators.segments import DEFAULT_HOT_ROWS, hot_groups
from pricelake.operators.summaries import monthly_changes, monthly_returns, monthly_summary as summarize, report_order, trailing_years as since
from pricelake.operators.versions import latest_version, valid_prices
from pricelake.plans.gold import MONTHLY_TABLE, MOVEMENT_TABLE, alert_rows, monthly_gold, movement_gold
from pricelake.sources.batches import BATCH, Batches, batch_instant, batch_name
from pricelake.sources.catalog import quote, register_table
from pricelake.sources.tables import fresh_dir


def _gold_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with only the columns gold reads, so the scan skips feed extras."""
    return silver(spark, data_dir, GOLD_INPUT_COLUMNS)


def _conformed(spark: SparkSession, data_dir: str, keep_feed: bool = True) -> DataFrame:
    return mv.conform(_gold_silver(spark, data_dir), keep_feed)


def _run_year(spark: SparkSession, data_dir: str, as_of_year: int | None, run_at=None) -> int:
    if as_of_year is not None:
        return as_of_year
    return resolve_run_instant(bronze(spark, data_dir), run_at).year


def conformed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of every feed in the ten gold input columns."""
    return _conformed(spark, data_dir, keep_feed=False)


def horizon_change(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per conformed row: the close ``n`` rows earlier and the change since."""
    return mv.horizon_change(_conformed(spark, data_dir), n, hot=[])


def min_history(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (10, 30)) -> DataFrame:
    """Conformed rows with enough earlier rows for every horizon."""
    return mv.min_history(_conformed(spark, data_dir), horizons, hot=[])


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's most recent conformed row."""
    return mv.latest_bar(_conformed(spark, data_dir))


def trailing_years(spark: SparkSession, data_dir: str, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """Conformed rows of a year, by default the current one in UTC, and the ``years`` before it."""
    year = as_of_year if as_of_year is not None else dt.datetime.now(dt.timezone.utc).year
    return since(_conformed(spark, data_dir, keep_feed=False), year, years)


def monthly_summary(spark: SparkSession, data_dir: str, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """Per stock and month of the trailing years: rounded means and extremes."""
    return summarize(trailing_years(spark, data_dir, _run_year(spark, data_dir, as_of_year), years))


def monthly_summary_sorted(spark: SparkSession, data_dir: str, as_of_year: int | None = None) -> DataFrame:
    """The monthly summary in report order: stock ascending, newest month first."""
    return report_order(monthly_summary(spark, data_dir, as_of_year))


def monthly_summary_per_feed(spark: SparkSession, data_dir: str, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """The monthly summary keyed by feed and stock, so feeds are never pooled."""
    year = _run_year(spark, data_dir, as_of_year)
    rows = since(_conformed(spark, data_dir, keep_feed=True), year, years)
    return summarize(rows, keys=("source_system", "stock_name"))


def gold_monthly_refresh(spark: SparkSession, data_dir: str, run_at=None, gold_dir: str | None = None, as_of_year: int | None = None) -> DataFrame:
    """Replace the monthly gold table and return it; it ends with ``as_of_year``, by default the run's year."""
    t = resolve_run_instant(bronze(spark, data_dir), run_at)
    path = f"{gold_dir or fresh_dir(spark, 'gold')}/{MONTHLY_TABLE}"
    monthly_gold(_gold_silver(spark, data_dir), t, as_of_year).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gold_movement_refresh(spark: SparkSession, data_dir: str, run_at=None, gold_dir: str | None = None) -> DataFrame:
    """Replace the movement gold table and return it."""
    t = resolve_run_instant(bronze(spark, data_dir), run_at)
    path = f"{gold_dir or fresh_dir(spark, 'gold')}/{MOVEMENT_TABLE}"
    movement_gold(_gold_silver(spark, data_dir), t).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gold_movement_horizons(spark: SparkSession, data_dir: str, horizons: Sequence[int] = (5, 20), run_at=None) -> DataFrame:
    """The movement table over caller-chosen horizons."""
    t = resolve_run_instant(bronze(spark, data_dir), run_at)
    return movement_gold(_gold_silver(spark, data_dir), t, horizons)


def gold_refresh(
    spark: SparkSession, data_dir: str, run_at=None, gold_dir: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Refresh both gold tables from one silver with one instant; report rows written.

    With ``namespace`` both can then be read by name, as ``<namespace>.<table>``.
    """
    t = resolve_run_instant(bronze(spark, data_dir), run_at)
    root = gold_dir or fresh_dir(spark, "gold")
    # Write silver once; each table reads only its columns and dates of it.
    silver_path = fresh_dir(spark, "gold-silver")
    _gold_silver(spark, data_dir).write.parquet(silver_path)
    s = spark.read.parquet(silver_path)
    written = []
    for name, table in ((MONTHLY_TABLE, monthly_gold(s, t)), (MOVEMENT_TABLE, movement_gold(s, t))):
        table.write.mode("overwrite").parquet(f"{root}/{name}")
        if namespace is not None:
            register_table(spark, namespace, name, f"{root}/{name}")
        written.append(spark.read.parquet(f"{root}/{name}").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), F.max("last_updated_UTC").alias("last_updated_UTC")
        ))
    return written[0].unionByName(written[1]).withColumn("last_updated_UTC", F.lit(t).cast("timestamp"))


def _movement(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    t = resolve_run_instant(bronze(spark, data_dir), run_at)
    return movement_gold(_gold_silver(spark, data_dir), t)


def price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movement rows whose 1-, 10- or 30-row change crosses its threshold."""
    return crossing_thresholds(_movement(spark, data_dir))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each alerting stock, the crossed thresholds and one message."""
    return alert_rows(_movement(spark, data_dir)).select("stock_name", "triggered", "message")


def published_alerts(spark: SparkSession, namespace: str) -> DataFrame:
    """Alert rows from the movement table that the last gold refresh published in ``namespace``."""
    return alert_rows(spark.table(f"{quote(namespace)}.{quote(MOVEMENT_TABLE)}"))


def price_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From bronze through silver and movement gold to alert rows with labels."""
    return alert_rows(_movement(spark, data_dir))


def alert_history(
    spark: SparkSession, data_dir: str, first_run="2025-07-02T00:00:00+00:00", last_run="2026-07-01T00:00:00+00:00", history_dir: str | None = None
) -> DataFrame:
    """Alerts of every daily run up to ``last_run``, each with when it started and stopped.

    ``history_dir`` keeps the history. Runs that it holds stay as they are, whatever is loaded
    later; the runs since then are added.
    """
    history = Batches(spark, history_dir or fresh_dir(spark, "alert-history"))
    day = lambda instant: int(as_instant(instant).timestamp()) // 86_400
    first, last, before, kept = day(first_run), day(last_run), None, list(history.finished())
    if kept:
        recorded = batch_instant(kept[-1])
        first = day(recorded) + 1
        before = history.read(HISTORY_SCHEMA).where(F.col("run_at") == F.lit(recorded).cast("timestamp"))
    if first <= last:
        history.add(batch_name(as_instant(last * 86_400_000_000)), alerts_by_run(bronze(spark, data_dir), first, last, before))
    return history.read(HISTORY_SCHEMA).drop(BATCH)


def _daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, valid bars with their return, without the indicators that need windows."""
    return with_daily_return(valid_prices(latest_version(bronze(spark, data_dir).select(*GOLD_INPUT_COLUMNS))))


def alert_backtest(spark: SparkSession, data_dir: str, follow: int = 10) -> DataFrame:
    """Replay the alert thresholds over all history: per rule and year, the alerts and what prices did next."""
    # Raw bars bound a stock's current ones, and counting them reads one column.
    hot = hot_groups(bronze(spark, data_dir), ["source_table"], DEFAULT_HOT_ROWS)
    return judge_alerts(replayed_changes(_daily_returns(spark, data_dir), follow=follow, hot=hot), follow=follow)


def monthly_returns_compounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' return from month end to month end, next to the mean of its daily returns."""
    return monthly_returns(_daily_returns(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str, feed: str = "feed_a", ticker: str = "ZXI") -> DataFrame:
    """Beta and correlation of every series with the benchmark series, per year."""
    own = bronze(spark, data_dir).where((F.col("source_system") == feed) & (F.col("source_table") == ticker))
    return beta_by_year(_daily_returns(spark, data_dir), feed, ticker, own.select("lakehouse_pk").distinct().count())


def monthly_gold_changes(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """Load the fetch run into bronze and show which published monthly figures that changes.

    Only stocks that the load brought bars of are computed, from all feeds that carry them.
    Row keys are taken to belong to one ticker, as the incremental silver refresh does.
    """
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    store = load_run(spark, run, t, fresh_dir(spark, "bronze"))
    loaded = broadcast_if_bounded(store.objects(batch_name(t)).select("source_table").distinct(), run.config_rows)

    def monthly(bars: DataFrame) -> DataFrame:
        return monthly_gold(build_silver(bars.select(*GOLD_INPUT_COLUMNS).join(loaded, "source_table", "left_semi")), t)

    return monthly_changes(monthly(run.bronze), monthly(store.read()))
