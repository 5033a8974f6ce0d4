"""Catalog jobs: named tables, per-object bronze tables, namespace scans, column names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.functions.names import column_name_mapping
from pricelake.jobs.bronze import fetch_run
from pricelake.operators.joins import broadcast_if_bounded
from pricelake.sources import catalog
from pricelake.sources.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from pricelake.sources.tables import fresh_dir, read_input


def table_roundtrip(spark: SparkSession, data_dir: str, namespace: str | None = None, table: str = "bronze_bars") -> DataFrame:
    """Write bronze as ``namespace.table``, replacing data and schema, and read it back."""
    namespace = namespace or f"roundtrip_{uuid.uuid4().hex[:8]}"
    bronze = read_input(spark, data_dir, "bronze_bars")
    return catalog.write_table(bronze, namespace, table, fresh_dir(spark, "table"))


def namespace_scan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write one bronze table per configured object under its feed's namespace, then
    read every table of those namespaces back into one frame."""
    run = fetch_run(spark, data_dir)
    targets = run.manifest().select("source_system", "source_table", "target_schema", "target_table")
    rows = run.bronze.join(broadcast_if_bounded(targets, run.config_rows), ["source_system", "source_table"], "inner")
    catalog.write_tables_by_key(rows, "target_schema", "target_table", root or fresh_dir(spark, "objects"), spread_by="date")
    namespaces = [r.target_schema for r in targets.select("target_schema").distinct().collect()]
    scanned = catalog.scan_namespaces(spark, namespaces)
    if scanned is None:
        empty = spark.createDataFrame([], BRONZE_SCHEMA)
        return empty.select("*", F.lit(None).cast("string").alias("namespace"), F.lit(None).cast("string").alias("table_name"))
    return scanned.select(*[F.col(f"`{c}`") for c in BRONZE_COLUMNS], "namespace", "table_name")


def normalize_columns(spark: SparkSession, data_dir: str, tables=("landed_history_a", "landed_history_b")) -> DataFrame:
    """Raw and clean column names of each landed table, in table order.

    Fails when two columns of one table clean to the same name. Only the tables'
    schemas are read.
    """
    rows = []
    for name in tables:
        raw = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").columns
        rows += [(name, source, clean) for source, clean in column_name_mapping(raw)]
    return spark.createDataFrame(rows, "table_name string, source_name string, clean_name string")
