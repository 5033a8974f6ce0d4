"""Silver and gold published under the names that other jobs read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.jobs.clock import resolve_run_instant
from pricelake.jobs.silver import bronze
from pricelake.operators.alerts import price_alerts
from pricelake.operators.indicators import with_indicators
from pricelake.operators.movement import STOCK
from pricelake.operators.reports import rows_per_layer
from pricelake.operators.versions import latest_version, valid_prices
from pricelake.plans.gold import MONTHLY_TABLE, MOVEMENT_TABLE, monthly_gold, movement_gold
from pricelake.plans.silver import silver_columns
from pricelake.sources.catalog import quote
from pricelake.sources.publication import Publication
from pricelake.sources.tables import fresh_dir

SILVER_TABLE = "silver_bars"


def publish_layers(spark: SparkSession, data_dir: str, run_at=None, lake: str | None = None) -> DataFrame:
    """Publish silver and both gold tables together, and return each stock's rows in every layer.

    They can then be read as ``<lake>_silver.silver_bars``, ``<lake>_gold.monthly_agg_10yrs`` and
    ``<lake>_gold.price_movement_by_timeframe``. Without ``lake`` they get names of their own.
    A stock has a row even if none of its bars gets past bronze.
    """
    lake = lake or f"lake_{uuid.uuid4().hex[:8]}"
    rows = bronze(spark, data_dir)
    t = resolve_run_instant(rows, run_at)
    # Current bars are counted and built upon, so their versions are resolved once.
    current_path = fresh_dir(spark, "current-bars")
    current = latest_version(rows)
    current.write.parquet(current_path)
    current = spark.read.schema(current.schema).parquet(current_path)

    publication = Publication(spark, f"{lake}_silver")
    bars = with_indicators(valid_prices(current).repartition("source_table"), hot=[])
    silver = publication.stage(f"{lake}_silver", SILVER_TABLE, silver_columns(bars))
    publication.stage(f"{lake}_gold", MONTHLY_TABLE, monthly_gold(silver, t))
    publication.stage(f"{lake}_gold", MOVEMENT_TABLE, movement_gold(silver, t))
    publication.switch()

    published = lambda layer, table: spark.table(f"{quote(f'{lake}_{layer}')}.{quote(table)}")
    movement = published("gold", MOVEMENT_TABLE)
    by_ticker = {"bronze_rows": rows, "latest_rows": current, "silver_rows": published("silver", SILVER_TABLE)}
    layers = {name: layer.select(F.col("source_table").alias(STOCK)) for name, layer in by_ticker.items()}
    layers |= {"monthly_rows": published("gold", MONTHLY_TABLE), "movement_rows": movement, "alerts": price_alerts(movement)}
    return rows_per_layer(layers, STOCK).withColumn("alerting", F.col("alerts") > 0).drop("alerts")
