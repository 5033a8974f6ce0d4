"""Bronze jobs: manifest, ingest of the landed run, load outcome and bronze loads."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs.clock import as_instant, resolve_run_instant
from pricelake.operators.versions import in_force_since
from pricelake.plans import bronze as plan
from pricelake.plans.stored_bronze import StoredBronze
from pricelake.sources import landing, manifest as mf, remote
from pricelake.sources.batches import BATCH, batch_name
from pricelake.sources.schemas import LOADED_BRONZE_SCHEMA
from pricelake.sources.tables import fresh_dir, read_input, saved_report


class LoadFailed(RuntimeError):
    """Raised after every object was tried, when a fetch of a raising feed failed."""


@dataclass
class FetchRun:
    """Inputs of one fetch run, read once and shared by the load steps."""

    feeds: DataFrame
    objects: DataFrame
    bronze: DataFrame
    history: DataFrame
    datasets: DataFrame
    failures: DataFrame

    _config_rows: int | None = None
    _manifest: DataFrame | None = None

    @property
    def config_rows(self) -> int:
        """Listed objects: an upper bound on any per-object table of this run."""
        if self._config_rows is None:
            self._config_rows = self.objects.count()
        return self._config_rows

    def manifest(self, validate: bool = True) -> DataFrame:
        """The validated manifest, computed once per run."""
        if not validate:
            return mf.build_manifest(self.feeds, self.objects, validate=False)
        if self._manifest is None:
            self._manifest, _ = saved_report(mf.build_manifest(self.feeds, self.objects, validate=True), "manifest")
        return self._manifest

    def status(self) -> DataFrame:
        return landing.load_status(self.objects, landing.landed_counts(self.history, self.datasets), self.failures)


def fetch_run(spark: SparkSession, data_dir: str) -> FetchRun:
    feeds = read_input(spark, data_dir, "integrations")
    objects = read_input(spark, data_dir, "feed_objects")
    failures = read_input(spark, data_dir, "fetch_failures")
    return FetchRun(
        feeds=feeds,
        objects=objects,
        bronze=read_input(spark, data_dir, "bronze_bars"),
        history=landing.ingest_history(read_input(spark, data_dir, "landed_history_a"), objects),
        datasets=landing.ingest_datasets(read_input(spark, data_dir, "landed_history_b"), feeds, objects, failures),
        failures=failures,
    )


def manifest_build(spark: SparkSession, data_dir: str, manifest_dir: str | None = None) -> DataFrame:
    """Validate the configuration, then replace the manifest table and return it."""
    run = fetch_run(spark, data_dir)
    path = manifest_dir or fresh_dir(spark, "manifest")
    run.manifest().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def manifest_read(spark: SparkSession, data_dir: str, feed: str = "feed_a") -> DataFrame:
    """One feed's manifest rows with their key lists."""
    return mf.read_manifest(fetch_run(spark, data_dir).manifest(), feed)


def feed_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured feed's settings, once."""
    return mf.feed_settings(fetch_run(spark, data_dir).manifest())


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_a's landed histories of configured tickers as bronze-shaped rows."""
    return fetch_run(spark, data_dir).history


def ingest_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_b and feed_c landed pages of configured, non-failed objects, repeats dropped."""
    return fetch_run(spark, data_dir).datasets


def load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured object: loaded, empty or failed."""
    return fetch_run(spark, data_dir).status()


def bronze_lineage(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """Every ingested row with its feed, ticker, date, load instant and row key."""
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    rows = run.history.unionByName(run.datasets, allowMissingColumns=True)
    stamped = plan.stamp_lineage(rows, run.manifest(), t, run.config_rows)
    return stamped.select("source_system", "source_table", "date", "lakehouse_load_ts", "lakehouse_pk")


def load_run(
    spark: SparkSession, run: FetchRun, t: dt.datetime, root: str, overlap_days: int | None = None
) -> StoredBronze:
    """Add the run's new rows and the outcome of every object to the bronze kept in ``root``.

    With ``overlap_days``, objects declared incremental append only recent bars.
    """
    store, name = StoredBronze(run.bronze, root, run.config_rows), batch_name(t)
    fresh, appending = plan.new_rows(run.history, run.datasets, run.failures, run.manifest(), t, run.config_rows), None
    if overlap_days is not None:
        fresh, appending = plan.incremental_rows(store.read(), fresh, run.manifest(), overlap_days, run.config_rows)
    store.load(name, fresh, appending)
    store.outcomes.add(name, run.status())
    return store


def _raise_on_failed_feeds(outcomes: DataFrame, raising_feeds, kept_in: str = "load_status") -> None:
    """Fail if an object of a raising feed failed in the run."""
    failed = outcomes.where((F.col("status") == "failed") & F.col("source_system").isin(list(raising_feeds)))
    first = failed.orderBy("source_system", "source_table").first()
    if first:
        raise LoadFailed(f"fetch failed for {failed.count()} object(s), first {first.source_system}/{first.source_table}; every outcome is in {kept_in}")


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    run_at=None,
    bronze_dir: str | None = None,
    on_failure: str = "report",
    raising_feeds=("feed_a",),
) -> DataFrame:
    """Load the fetch run into bronze; return the new bronze.

    Loaded objects' rows are replaced, empty and failed objects keep theirs. ``bronze_dir``
    keeps this and later loads on top of the folder's bronze, and the outcome of every
    object; a load writes only its own rows, partitioned by feed. With ``on_failure="raise"``
    the job fails after writing when an object of a feed in ``raising_feeds`` failed; other
    feeds' failures are only reported.
    """
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    store = load_run(spark, run, t, bronze_dir or fresh_dir(spark, "bronze"))
    if on_failure == "raise":
        outcomes = store.outcomes.read(run.status().schema, [batch_name(t)])
        _raise_on_failed_feeds(outcomes, raising_feeds, store.outcomes.root)
    return store.read()


def fetch_to_bronze(
    spark: SparkSession,
    data_dir: str,
    fetch_history,
    fetch_dataset,
    run_at=None,
    bronze_dir: str | None = None,
    on_failure: str = "report",
    raising_feeds=("feed_a",),
    new_only: bool = False,
    **fetching,
) -> DataFrame:
    """Fetch every configured object from its vendor and load what came into bronze.

    Feeds with a database code are fetched page by page with ``fetch_dataset``, the
    others whole with ``fetch_history``; ``fetching`` goes to both fetches. Replies are kept
    in ``bronze_dir`` as they come, so a stopped run that is repeated with the same folder and
    instant asks only for what it lacks. They are then loaded, with the outcome of every
    object, and failures raised, as ``bronze_load`` does. Returns the new bronze, or with
    ``new_only`` the rows that this run wrote.
    """
    objects, old = read_input(spark, data_dir, "feed_objects"), read_input(spark, data_dir, "bronze_bars")
    manifest, _ = saved_report(mf.build_manifest(read_input(spark, data_dir, "integrations"), objects), "manifest")
    t, config_rows = resolve_run_instant(old, run_at), objects.count()
    root, name = bronze_dir or fresh_dir(spark, "bronze"), batch_name(t)

    def replies(fetch_all, wanted: DataFrame, fetch, schema, **how) -> DataFrame:
        ask = lambda left, tasks: fetch_all(left, fetch, **{"concurrency": tasks, **how, **fetching})
        return remote.fetch_remaining(wanted, ask, schema, f"{root}/replies/{name}/{fetch_all.__name__}")

    paged = F.col("source_database").isNotNull()
    history = replies(remote.fetch_histories, manifest.where(~paged), fetch_history, remote.HISTORY_OUTCOME)
    datasets = replies(remote.fetch_datasets, manifest.where(paged), fetch_dataset, remote.DATASET_OUTCOME, keep_repeats=False)
    # Few rows among many bars, so they are set apart once.
    failures, _ = saved_report(remote.errors_of(history).unionByName(remote.errors_of(datasets)), "fetch-failures")
    bars, pages = remote.bars_of(history), remote.bars_of(datasets)
    store = StoredBronze(old, root, config_rows)
    store.load(name, plan.new_rows(bars, pages, failures, manifest, t, config_rows))
    written = store.rows.read(LOADED_BRONZE_SCHEMA, [name]).drop(BATCH)
    outcomes = landing.load_status(objects, landing.row_counts(written), failures)
    store.outcomes.add(name, outcomes)
    if on_failure == "raise":
        _raise_on_failed_feeds(store.outcomes.read(outcomes.schema, [name]), raising_feeds, store.outcomes.root)
    return written if new_only else store.read()


def incremental_bronze_load(
    spark: SparkSession, data_dir: str, run_at=None, overlap_days: int = 7, bronze_dir: str | None = None
) -> DataFrame:
    """Like ``bronze_load``, but incremental objects append only recent bars."""
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    return load_run(spark, run, t, bronze_dir or fresh_dir(spark, "bronze"), overlap_days).read()


def bronze_retention(
    spark: SparkSession, data_dir: str, run_at="2026-07-01T00:00:00+00:00", keep_days: int = 30, bronze_dir: str | None = None
) -> DataFrame:
    """Thin out bronze: drop versions that were replaced more than ``keep_days`` before the run.

    Every key keeps its latest version, so silver stays the same. ``bronze_dir`` is where
    ``bronze_load`` keeps its loads, if any.
    """
    bars, t = read_input(spark, data_dir, "bronze_bars"), as_instant(run_at)
    store = StoredBronze(bars, bronze_dir or fresh_dir(spark, "bronze"), read_input(spark, data_dir, "feed_objects").count())
    store.rebase(batch_name(t), in_force_since(store.read(), t - dt.timedelta(days=keep_days)))
    return store.read().select(*[f"`{c}`" for c in bars.columns])


def landing_vs_bronze_diff(spark: SparkSession, data_dir: str, run_at=None) -> DataFrame:
    """Per loaded object: how its new rows compare with its current bronze."""
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    status = run.status()
    fresh = plan.new_rows(run.history, run.datasets, run.failures, run.manifest(), t, run.config_rows)
    return plan.landing_diff(run.bronze, fresh, status, run.config_rows)
