"""Landed exports streamed into bronze with lineage, exactly once.

The two landed folders are read as file streams with declared schemas, turned
into bronze-shaped rows by the same operators as the batch ingest, stamped with
the micro-batch's instant and appended to bronze by the file sink. The sink's
commit log and the source's offsets live in the checkpoint, so a restarted query
neither loses nor repeats a file, and a file's rows are committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.plans.bronze import stamp_lineage
from pricelake.sources.landing import ingest_datasets, ingest_history
from pricelake.streaming.store import stream_partitions

INGEST_COLUMNS = [
    "date", "open", "high", "low", "close", "volume",
    "source_table", "source_system", "lakehouse_pk", "lakehouse_load_ts",
]


def ingested_rows(history: DataFrame, datasets: DataFrame, feeds: DataFrame, objects: DataFrame,
                  failures: DataFrame, manifest: DataFrame) -> DataFrame:
    """Streaming bronze rows: both ingests, stamped with the batch instant and row key."""
    rows = ingest_history(history, objects).unionByName(
        ingest_datasets(datasets, feeds, objects, failures), allowMissingColumns=True
    )
    stamped = stamp_lineage(rows, manifest, F.current_timestamp())
    return stamped.select(*INGEST_COLUMNS)


def append_to_bronze(rows: DataFrame, bronze_path: str, checkpoint: str, available_now: bool = True):
    """Append streaming rows to bronze, partitioned by feed; returns the started query."""
    writer = (
        rows.writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source_system")
        .outputMode("append")
    )
    with stream_partitions(rows.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()
