"""Running counts over streams: bronze quality and per-object load outcome.

Both are streaming aggregations whose state lives in the checkpoint; each
micro-batch emits the updated totals, which are upserted into a small snapshot
table. A replayed batch emits the same totals, so upserting it again is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.quality import defect_counts
from pricelake.sources.landing import configured
from pricelake.streaming.store import Snapshots, stream_partitions

KEYS = ["source_system", "source_table"]


def run_upserting(aggregated: DataFrame, table: Snapshots, keys: list[str], checkpoint: str) -> None:
    """Run an aggregation in update mode, upserting each batch's totals into ``table``."""
    with stream_partitions(aggregated.sparkSession):
        query = (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(lambda batch, epoch: table.upsert(batch, keys, epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def quality_counts_stream(bronze: DataFrame) -> DataFrame:
    """Running NULL/NaN and zero counts per series and price column."""
    return defect_counts(bronze)


def fetch_outcome_events(history: DataFrame, datasets: DataFrame, failures: DataFrame,
                         feeds: DataFrame, objects: DataFrame) -> DataFrame:
    """One event per landed row or failed attempt of a configured object.

    Dataset rows repeated on two pages count once, as in the batch ingest.
    """
    none_final = F.lit(None).cast("struct<attempt:int,error_type:string>")
    landed_a = history.join(configured(objects, "feed_a").select(F.col("source_table").alias("symbol")), "symbol", "left_semi")
    a = landed_a.select(F.lit("feed_a").alias("source_system"), F.col("symbol").alias("source_table"))
    databases = feeds.where(F.col("source_database").isNotNull()).select(
        "source_system", F.col("source_database").alias("database_code")
    )
    pages = datasets.join(databases, "database_code").withColumnRenamed("dataset_code", "source_table")
    pages = pages.join(configured(objects), KEYS, "left_semi").drop("page_no", "database_code").dropDuplicates()
    b = pages.select(*KEYS)
    landed = a.unionByName(b).select(*KEYS, F.lit(1).alias("landed"), F.lit(0).alias("failed_attempt"), none_final.alias("final_failure"))
    tried = failures.select(
        *KEYS,
        F.lit(0).alias("landed"),
        F.lit(1).alias("failed_attempt"),
        F.when(F.col("final"), F.struct("attempt", "error_type")).alias("final_failure"),
    )
    return landed.unionByName(tried)


def outcome_totals(events: DataFrame) -> DataFrame:
    """Per object: rows landed, failed attempts and the last final failure."""
    return events.groupBy(*KEYS).agg(
        F.sum("landed").alias("rows_landed"),
        F.sum("failed_attempt").cast("int").alias("attempts"),
        F.max("final_failure").alias("_final"),
    )
