"""Named tables in the session catalog.

Tables are external: their files live in a folder this library writes, and the
catalog only points at them. Replacing a table therefore swaps metadata and never
deletes files. A managed table (files owned by the warehouse) makes room by taking a
new name with `REPLACED` in it, so its files stay too; scans skip such tables.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.joins import broadcast_if_bounded
from pricelake.operators.movement import stack_frames


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing; a new one is placed at ``location`` when given
    (by default under the shared lake folder, not the process's working directory)."""
    if location is None:
        from pricelake.sources.tables import lake_root

        location = f"{lake_root(spark).rstrip('/')}/catalog/{namespace}.db"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)} LOCATION '{location}'")


#: Part of the name that a replaced managed table gets.
REPLACED = "__replaced_"
#: Tables that are registered at the same time.
REGISTERED_AT_ONCE = 8


def _make_room(spark: SparkSession, namespace: str, table: str) -> None:
    full = f"{quote(namespace)}.{quote(table)}"
    if not spark.catalog.tableExists(full):
        return
    kind = spark.catalog.getTable(f"{namespace}.{table}").tableType
    if kind == "MANAGED":
        spark.sql(f"ALTER TABLE {full} RENAME TO {quote(namespace)}.{quote(f'{table}{REPLACED}{uuid.uuid4().hex[:12]}')}")
    else:
        spark.sql(f"DROP {'VIEW' if kind == 'VIEW' else 'TABLE'} {full}")


def register_table(spark: SparkSession, namespace: str, table: str, location: str, fmt: str = "parquet") -> None:
    """Point ``namespace.table`` at files already written at ``location``."""
    create_namespace(spark, namespace)
    _make_room(spark, namespace, table)
    spark.sql(f"CREATE TABLE {quote(namespace)}.{quote(table)} USING {fmt} LOCATION '{location}'")


def set_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Make ``namespace.name`` a view of ``query``. An existing view changes in one step, so
    that readers find the old query or the new one."""
    full = f"{quote(namespace)}.{quote(name)}"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType == "VIEW":
        spark.sql(f"ALTER VIEW {full} AS {query}")
        return
    create_namespace(spark, namespace)
    _make_room(spark, namespace, name)
    spark.sql(f"CREATE VIEW {full} AS {query}")


def write_table(
    df: DataFrame, namespace: str, table: str, location: str, fmt: str = "parquet", mode: str = "overwrite"
) -> DataFrame:
    """Write ``df`` to ``location`` and make ``namespace.table`` that data and schema.

    Creates the namespace if missing. A previous table of that name, with whatever
    schema, is replaced. With ``mode="append"`` the rows are added to it instead, where
    it lies and matched by column name; a missing table is created.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    full = f"{quote(namespace)}.{quote(table)}"
    if mode == "append" and spark.catalog.tableExists(full):
        df.write.format(fmt).mode("append").saveAsTable(full)
    else:
        df.write.format(fmt).mode("overwrite").save(location)
        register_table(spark, namespace, table, location, fmt)
    return spark.table(full)


def write_tables_by_key(
    df: DataFrame,
    namespace_col: str,
    table_col: str,
    root: str,
    prune: bool = True,
    fmt: str = "parquet",
    spread_by: str | None = None,
) -> list[tuple[str, str]]:
    """Write one table per (namespace, table) value pair in a single distributed write.

    The rows are written once, partitioned by the two columns; each partition folder
    is then registered as its own external table, which is metadata only. With
    ``spread_by`` the rows are first range-partitioned by (namespace, table,
    spread_by): Spark samples the keys, so a large table is split over several
    tasks while small tables share one, and each task writes few files. With
    ``prune`` a namespace mirrors exactly the tables written now: other external
    tables in it are unregistered (their files stay).
    """
    spark = df.sparkSession
    if spread_by is not None:
        df = df.repartitionByRange(namespace_col, table_col, spread_by)
    df.write.format(fmt).mode("overwrite").partitionBy(namespace_col, table_col).save(root)
    folders: dict[tuple[str, str], str] = {}
    prefix_ns, prefix_t = f"/{namespace_col}=", f"/{table_col}="
    for path in spark.read.format(fmt).schema(df.schema).load(root).inputFiles():
        folder = unquote(path.rsplit("/", 1)[0])
        ns_part = folder.rsplit(prefix_t, 1)
        namespace = unquote(ns_part[0].rsplit(prefix_ns, 1)[1])
        table = unquote(ns_part[1])
        folders[(namespace, table)] = folder
    # The catalog keeps names in lower case.
    listed = Counter((namespace.lower(), table.lower()) for namespace, table in folders)
    if alike := sorted(name for name, times in listed.items() if times > 1):
        raise ValueError(f"table names that differ only in case: {alike}")
    for namespace in sorted({ns for ns, _ in folders}):
        create_namespace(spark, namespace)
        for name, details in _stored_tables(spark, namespace):
            if (namespace.lower(), name.lower()) in listed:
                _make_room(spark, namespace, name)
            elif prune and details["Type"] == "EXTERNAL":
                spark.sql(f"DROP TABLE {quote(namespace)}.{quote(name)}")
    # With its columns given, a table is registered without reading its files.
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in df.schema if f.name not in (namespace_col, table_col))

    def register(place: tuple[str, str]) -> None:
        spark.sql(f"CREATE TABLE {quote(place[0])}.{quote(place[1])} ({columns}) USING {fmt} LOCATION '{folders[place]}'")

    with ThreadPoolExecutor(REGISTERED_AT_ONCE) as pool:
        list(pool.map(register, sorted(folders)))
    return sorted(folders)


def _stored_tables(spark: SparkSession, namespace: str) -> list[tuple[str, dict[str, str]]]:
    """Name and details of everything in the namespace but temporary views, from one statement."""
    found = []
    for r in spark.sql(f"SHOW TABLE EXTENDED IN {quote(namespace)} LIKE '*'").where("NOT isTemporary").collect():
        head, _, schema = r.information.partition("\nSchema: ")
        found.append((r.tableName, dict(line.split(": ", 1) for line in head.splitlines() if ": " in line) | {"Schema": schema}))
    return found


def _scan_together(spark: SparkSession, tables: list[tuple[str, str, str]]) -> DataFrame:
    """One scan of (namespace, table, folder) tables with the same columns, each row tagged by its file."""
    columns = spark.table(f"{quote(tables[0][0])}.{quote(tables[0][1])}").schema
    stored = spark.read.schema(columns).parquet(*sorted({folder for *_, folder in tables}))
    owners = defaultdict(list)
    for namespace, table, folder in tables:
        owners[folder.split(":", 1)[1].lstrip("/")].append((namespace, table))
    tags = []
    for file in stored.inputFiles():
        folder = unquote(file.rsplit("/", 1)[0]).split(":", 1)[1].lstrip("/")
        # Local files are listed as file:///x, while their rows name file:/x.
        tags += [(name, *owner) for owner in owners[folder] for name in {file, file.replace("file:///", "file:/", 1)}]
    tagged = spark.createDataFrame(tags, "_file string, namespace string, table_name string")
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"))
    return rows.join(broadcast_if_bounded(tagged, len(tags)), "_file").drop("_file")


def scan_namespaces(spark: SparkSession, namespaces: Iterable[str]) -> DataFrame | None:
    """Every row of every table in the namespaces, tagged with ``namespace`` and
    ``table_name``; temporary views are skipped. ``None`` when no table exists.

    Parquet tables with the same columns are read in one scan, so the plan doesn't grow with their number."""
    frames, alike = [], defaultdict(list)
    for namespace in sorted(set(namespaces)):
        if not spark.catalog.databaseExists(namespace):
            continue
        for name, details in _stored_tables(spark, namespace):
            if details["Type"] == "VIEW" or REPLACED in name:
                continue
            folder = details.get("Location", "")
            plain = details.get("Provider") == "parquet" and "Partition Columns" not in details and not set(folder) & set("[]{}*?\\")
            if plain and ":" in folder:
                alike[details["Schema"], details.get("Storage Properties")].append((namespace, name, folder))
            else:
                alike[namespace, name].append((namespace, name, ""))
    for tables in alike.values():
        if len(tables) > 1:
            frames.append(_scan_together(spark, tables))
            continue
        namespace, name, _ = tables[0]
        tags = F.lit(namespace).alias("namespace"), F.lit(name).alias("table_name")
        frames.append(spark.table(f"{quote(namespace)}.{quote(name)}").select("*", *tags))
    return stack_frames(frames) if frames else None
