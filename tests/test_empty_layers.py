"""Jobs over a bronze table without rows, and over one without a valid bar."""

import pytest

from pricelake.jobs import bronze, daily, gold, publish, quality, silver, tables
from pricelake.sources.schemas import TABLE_SCHEMAS
from pricelake.sources.tables import read_input

#: Each job, and whether it returns no rows on both kinds of bronze.
JOBS = [
    (daily.daily_refresh, True), (gold.price_alert_job, True), (gold.gold_monthly_refresh, True), (gold.gold_movement_refresh, True), (silver.silver_refresh, True),
    (silver.silver_incremental_refresh, True), (silver.feed_routing, True), (gold.gold_refresh, False), (bronze.bronze_load, False), (bronze.incremental_bronze_load, False),
    (tables.namespace_scan, False), (quality.quality_verdict, False), (publish.publish_layers, False), (gold.alert_backtest, True), (gold.monthly_returns_compounded, True),
    (gold.benchmark_beta, True), (gold.monthly_gold_changes, True),
]


@pytest.fixture(scope="module", params=["no bars", "no valid bar"])
def folder(request, spark, small_dir, tmp_path_factory):
    """Configured objects with nothing landed; stored bars, if any, have no price."""
    path = str(tmp_path_factory.mktemp("inputs"))
    for name in TABLE_SCHEMAS:
        table = read_input(spark, small_dir, name)
        if name == "bronze_bars" and request.param == "no valid bar":
            table = table.selectExpr(*["CAST(0 AS double) AS close" if c == "close" else f"`{c}`" for c in table.columns])
        elif name not in ("integrations", "feed_objects"):
            table = table.limit(0)
        table.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize(("job", "always_empty"), JOBS, ids=lambda v: getattr(v, "__name__", ""))
def test_job_accepts_empty_layers(spark, folder, job, always_empty):
    rows = job(spark, folder).collect()
    assert not (rows and always_empty)
