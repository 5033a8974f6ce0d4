"""Several named tables that change together.

Each table is written to a new folder first, where nobody reads it by name. One view, the
switch, then points at the new folders of all tables. The names that others read are views of
the switch and don't change themselves, so readers see all tables of one publication or all of
the one before, wherever a run stops.

The switch has one column per table, a struct of that table's columns, and one branch per
table. A named table picks its branch and unpacks its struct; Spark removes the other branches
when it plans the query, and filters and column choices reach the files as usual.

Folders of earlier publications stay, for queries that still read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.sources.catalog import quote, set_view
from pricelake.sources.tables import fresh_dir

SWITCH = "current_tables"


class Publication:
    """The next version of a group of tables; ``switch_namespace`` is where the group's switch lives.

    One run at a time may publish a group.
    """

    def __init__(self, spark: SparkSession, switch_namespace: str, root: str | None = None) -> None:
        self.spark, self.namespace = spark, switch_namespace
        self.root = root or fresh_dir(spark, "publication")
        self.staged: dict[tuple[str, str], DataFrame] = {}

    def stage(self, namespace: str, table: str, rows: DataFrame) -> DataFrame:
        """Write the next ``namespace.table`` and return it as written; its name still gives the old one."""
        path = f"{self.root}/{namespace}/{table}"
        rows.write.parquet(path)
        self.staged[namespace, table] = self.spark.read.schema(rows.schema).parquet(path)
        return self.staged[namespace, table]

    def switch(self) -> None:
        """Show all staged tables under their names at once.

        A group keeps its tables: leaving one out is an error. Where a table's columns changed,
        its own view follows after the switch; until then a dropped column makes readers fail.
        """
        slots = {name: ".".join(name) for name in self.staged}
        switch = f"{quote(self.namespace)}.{quote(SWITCH)}"
        if self.spark.catalog.tableExists(switch):
            if missing := sorted(set(self.spark.table(switch).columns) - {"table_name", *slots.values()}):
                raise ValueError(f"tables of this group that were not staged: {missing}")
        branches = []
        for (namespace, table), rows in self.staged.items():
            fields = ", ".join(f"{quote(c)}" for c in rows.columns)
            columns = [f"struct({fields})" if s == slots[namespace, table] else "NULL" for s in slots.values()]
            named = ", ".join(f"{c} AS {quote(s)}" for c, s in zip(columns, slots.values()))
            branches.append(f"SELECT '{slots[namespace, table]}' AS table_name, {named} FROM parquet.{quote(f'{self.root}/{namespace}/{table}')}")
        set_view(self.spark, self.namespace, SWITCH, " UNION ALL ".join(branches))
        for (namespace, table), rows in self.staged.items():
            name = f"{quote(namespace)}.{quote(table)}"
            if self.spark.catalog.tableExists(name) and self.spark.catalog.getTable(name).tableType == "VIEW":
                if self.spark.table(name).dtypes == rows.dtypes:
                    continue
            slot = quote(slots[namespace, table])
            fields = ", ".join(f"{slot}.{quote(c)} AS {quote(c)}" for c in rows.columns)
            set_view(self.spark, namespace, table, f"SELECT {fields} FROM {switch} WHERE table_name = '{slots[namespace, table]}'")
