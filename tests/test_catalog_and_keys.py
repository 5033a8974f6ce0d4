"""Row keys per object, namespace scans, and exactly-once streaming ingest."""

import datetime as dt

from pyspark.sql import functions as F

from pricelake.jobs import bronze, streaming
from pricelake.sources import catalog
from pricelake.sources.tables import read_input

RUN = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_namespace_scan_skips_temporary_views(spark, scratch_dir):
    ns = "scan_case"
    catalog.write_table(spark.range(3).withColumnRenamed("id", "x"), ns, "t1", f"{scratch_dir}/t1")
    catalog.write_table(spark.range(2).withColumnRenamed("id", "x"), ns, "t2", f"{scratch_dir}/t2")
    spark.range(100).withColumnRenamed("id", "x").createOrReplaceTempView("not_a_table")
    out = catalog.scan_namespaces(spark, [ns])
    counts = {r.table_name: r["count"] for r in out.groupBy("table_name").count().collect()}
    assert counts == {"t1": 3, "t2": 2}


def test_tables_with_the_same_columns_are_read_in_one_scan(spark, scratch_dir):
    rows = spark.createDataFrame([("many_ns", f"t{i}", i) for i in range(6)] * 2, "ns string, tab string, x int")
    catalog.write_tables_by_key(rows, "ns", "tab", f"{scratch_dir}/many tables")
    out = catalog.scan_namespaces(spark, ["many_ns"])
    assert sorted((r.table_name, r.x) for r in out.collect()) == sorted((r.tab, r.x) for r in rows.collect())
    assert out._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_streaming_ingest_appends_each_file_once(spark, small_dir, scratch_dir):
    history, datasets = f"{scratch_dir}/a", f"{scratch_dir}/b"
    landed_a = read_input(spark, small_dir, "landed_history_a")
    landed_b = read_input(spark, small_dir, "landed_history_b")
    symbols = sorted(r[0] for r in landed_a.select("symbol").distinct().collect())
    half = symbols[: len(symbols) // 2]
    landed_a.where(F.col("symbol").isin(half)).write.mode("append").parquet(history)
    landed_b.write.mode("append").parquet(datasets)
    out = f"{scratch_dir}/bronze"
    first = streaming.streaming_bronze_ingest(spark, small_dir, history, datasets, bronze_dir=out).count()
    landed_a.where(~F.col("symbol").isin(half)).write.mode("append").parquet(history)
    again = streaming.streaming_bronze_ingest(spark, small_dir, history, datasets, bronze_dir=out)
    keyed = again.groupBy("source_system", "lakehouse_pk").count()
    expected = bronze.bronze_lineage(spark, small_dir)
    assert again.count() == expected.count() > first
    assert keyed.count() == expected.select("source_system", "lakehouse_pk").distinct().count()
