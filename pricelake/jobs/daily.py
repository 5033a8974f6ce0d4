"""The scheduled daily run: manifest, bronze load, validation, silver, gold, alerts.

Each step reads what the step before wrote and writes its own output under one
run folder named by the run instant ``T`` (and the input folder). A step whose
output is already committed is skipped, so a restart with the same ``T`` resumes
at the first unfinished step. Validation never gates silver or gold; a failed
validation or a failed object of a raising feed fails the run once every step
has finished.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.jobs.bronze import fetch_run
from pricelake.jobs.clock import resolve_run_instant
from pricelake.operators import quality as q
from pricelake.plans import bronze as bronze_plan
from pricelake.plans.gold import MONTHLY_TABLE, MOVEMENT_TABLE, alert_rows, monthly_gold, movement_gold
from pricelake.plans.silver import SILVER_SCHEMA, build_silver_bucketed, default_buckets, read_silver, write_silver
from pricelake.plans.stored_bronze import StoredBronze
from pricelake.sources.batches import batch_name
from pricelake.sources.schemas import BRONZE_COLUMNS
from pricelake.sources.tables import committed, lake_root


class RunFailed(RuntimeError):
    """The run finished every step but validation or a raising feed's load failed."""


def run_folder(spark: SparkSession, data_dir: str, t, lake_dir: str | None = None) -> str:
    root = lake_dir or f"{lake_root(spark).rstrip('/')}/daily-refresh"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{root}/run={t.strftime('%Y%m%dT%H%M%S')}-{tag}"


def _together(*steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def _step(spark: SparkSession, path: str, build: Callable[[str], None], schema: T.StructType | None = None) -> DataFrame:
    """Build what isn't there yet, and read it; partitioned tables, which may have no files, need a ``schema``."""
    if not committed(spark, path):
        build(path)
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    run_at=None,
    lake_dir: str | None = None,
    on_failure: str = "report",
    raising_feeds=("feed_a",),
) -> DataFrame:
    """Run every step with one instant ``T`` and return the price alerts.

    With ``on_failure="raise"`` the run ends with :class:`RunFailed` after all
    steps when validation failed or an object of ``raising_feeds`` failed to load.
    """
    run = fetch_run(spark, data_dir)
    t = resolve_run_instant(run.bronze, run_at)
    folder = run_folder(spark, data_dir, t, lake_dir)

    manifest = _step(spark, f"{folder}/manifest", lambda p: run.manifest().write.mode("overwrite").parquet(p))
    status = _step(spark, f"{folder}/load_status", lambda p: run.status().write.mode("overwrite").parquet(p))

    store = StoredBronze(run.bronze, f"{folder}/bronze", run.config_rows)
    store.load(batch_name(t), bronze_plan.new_rows(run.history, run.datasets, run.failures, manifest, t, run.config_rows))
    bronze = store.read()
    buckets = default_buckets(spark)
    # Validation and silver both read only bronze, and the two gold tables only
    # silver: each pair runs as concurrent Spark jobs from two driver threads.
    validation, _ = _together(
        lambda: _step(
            spark,
            f"{folder}/validation",
            lambda p: q.failing_cells(q.profile(q.with_configured_series(q.defect_counts(bronze), run.objects)))
            .write.mode("overwrite").parquet(p),
        ),
        lambda: _step(
            spark,
            f"{folder}/silver",
            lambda p: write_silver(build_silver_bucketed(bronze.select(*BRONZE_COLUMNS), buckets), p, buckets),
            SILVER_SCHEMA,
        ),
    )
    silver = read_silver(spark, f"{folder}/silver")
    _, movement = _together(
        lambda: _step(
            spark, f"{folder}/gold/{MONTHLY_TABLE}", lambda p: monthly_gold(silver, t).write.mode("overwrite").parquet(p)
        ),
        lambda: _step(
            spark, f"{folder}/gold/{MOVEMENT_TABLE}", lambda p: movement_gold(silver, t).write.mode("overwrite").parquet(p)
        ),
    )
    alerts = _step(spark, f"{folder}/alerts", lambda p: alert_rows(movement).write.mode("overwrite").parquet(p))

    if on_failure == "raise":
        problems = []
        if validation.limit(1).count() > 0:
            problems.append("bronze validation failed")
        failed = status.where((F.col("status") == "failed") & F.col("source_system").isin(list(raising_feeds)))
        first = failed.orderBy("source_system", "source_table").first()
        if first:
            problems.append(f"fetch failed for {failed.count()} object(s), first {first.source_system}/{first.source_table}")
        if problems:
            raise RunFailed("; ".join(problems) + f" (outputs in {folder})")
    return alerts
