"""Small building blocks for tables maintained by streaming micro-batches."""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.sources.tables import exists, one_row


def default_state_partitions(spark: SparkSession) -> int:
    """Shuffle and state partitions for a new stream: the session's setting, but
    not more than the cores that run one micro-batch (at least 8)."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200") or 200)
    return min(configured, max(8, spark.sparkContext.defaultParallelism))


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streams inside this block to give them ``partitions`` shuffle and state
    partitions. A stream copies the session's settings when it starts (and keeps
    its state partitioning in its checkpoint), so the session is restored after."""
    n = partitions or default_state_partitions(spark)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def staged(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as written to ``folder``, which a replayed batch writes anew."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Rewrite the partitions present in ``df`` and keep every other partition.

    ``df`` must not read the table itself, which can't be overwritten meanwhile.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_cols).parquet(path)


def read_partitions(spark: SparkSession, path: str, partitions: list[dict]) -> DataFrame | None:
    """Rows of the listed partitions of a partitioned table; ``None`` if it does not exist."""
    if not exists(spark, path):
        return None
    columns = list(partitions[0])
    listed = [F.struct(*[F.lit(p[c]) for c in columns]) for p in partitions]
    return spark.read.parquet(path).where(F.struct(*columns).isin(*listed))


class Snapshots:
    """A small table rewritten whole by each micro-batch, as numbered snapshots.

    Each write goes to a folder of its own, and one more row in the `_written` table
    then names it; nothing is overwritten. Batch ``n`` builds on the last snapshot
    before ``n``, so a replayed batch gives the same table, and a stop at any point
    leaves the previous one readable.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.written = f"{self.path}/_written"

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest snapshot, or the newest of an earlier batch than ``before``."""
        if not exists(spark, self.written):
            return None
        rows = spark.read.parquet(self.written)
        rows = rows if before is None else rows.where(F.col("snapshot") < before)
        last = rows.orderBy(F.desc("snapshot"), F.desc("at")).first()
        return None if last is None else spark.read.parquet(last["folder"])

    def write(self, df: DataFrame, snapshot: int) -> None:
        folder = f"{self.path}/snapshot={snapshot}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        row = {"snapshot": F.lit(snapshot).cast("long"), "at": F.lit(time.time_ns()), "folder": F.lit(folder)}
        one_row(df.sparkSession, row).write.mode("append").parquet(self.written)

    def upsert(self, updates: DataFrame, keys: list[str], snapshot: int) -> None:
        """Replace rows whose ``keys`` appear in ``updates``; keep the rest."""
        old = self.current(updates.sparkSession, snapshot)
        merged = updates if old is None else old.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates)
        self.write(merged, snapshot)

    def replace_groups(self, groups: DataFrame, fresh: DataFrame, keys: list[str], snapshot: int) -> None:
        """Drop every row of the ``groups`` (by ``keys``) and add ``fresh`` rows."""
        old = self.current(fresh.sparkSession, snapshot)
        merged = fresh if old is None else old.join(groups.select(*keys).distinct(), keys, "left_anti").unionByName(fresh)
        self.write(merged, snapshot)
