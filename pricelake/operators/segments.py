"""Row-count windows that split very large groups across tasks.

A window partitioned by a group puts the whole group in one task. Groups above
``hot_rows`` rows take another path, so no task holds more than about
``chunk_rows + lookback + lookahead`` rows of one group:

1. range-partition their rows by (group, order); Spark samples the keys, so a hot
   group spans many partitions, each a contiguous run of its rows;
2. number rows within each (group, partition) and add the row counts of the
   group's earlier partitions (a table of groups x partitions, small), giving
   every row its exact position in the group;
   (the range-partitioned rows are checkpointed, so those partitions are fixed);
3. cut positions into chunks of ``chunk_rows``; the last ``lookback`` rows of
   each chunk are copied into the next chunk as a halo, and its first ``lookahead``
   rows into the chunk before;
4. evaluate the window per (group, chunk) in position order and drop the halo
   copies.

Window functions that look back at most ``lookback`` rows and ahead at most
``lookahead`` (row frames, ``lag``, ``lead``) give exactly what they give over the whole group. The group's position is exposed
as a column, for functions like ``row_number`` that need it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pricelake.operators.joins import broadcast_if_bounded
from pricelake.sources.tables import lake_root

POSITION = "_position"
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_CHUNK_ROWS = 500_000
MAX_HOT_GROUPS = 10_000


def hot_groups(df: DataFrame, group: Sequence[str], hot_rows: int, max_groups: int = MAX_HOT_GROUPS) -> list[tuple]:
    """Groups with more than ``hot_rows`` rows (at most ``max_groups``, which the
    row total divided by ``hot_rows`` bounds in practice)."""
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
    rows = counts.select(*group).limit(max_groups + 1).collect()
    if len(rows) > max_groups:
        raise ValueError(f"more than {max_groups} groups exceed {hot_rows} rows; raise hot_rows")
    return [tuple(r) for r in rows]


def _positioned(hot: DataFrame, group: Sequence[str], order: Sequence[Column], segments: int, groups: int) -> DataFrame:
    """Exact position of each row in its group, without a task holding a whole group.

    The range-partitioned rows are checkpointed once, so the partition each row
    landed in is fixed before rows are numbered and segment sizes are counted.
    """
    spark = hot.sparkSession
    lake_root(spark)
    ranged = (
        hot.repartitionByRange(segments, *[F.col(g) for g in group], *order)
        .withColumn("_segment", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(*group, "_segment").agg(F.count(F.lit(1)).alias("_size"))
    rows = sorted(sizes.collect(), key=lambda r: (tuple(r[g] for g in group), r["_segment"]))
    offsets, running, current = [], 0, None
    for r in rows:
        key = tuple(r[g] for g in group)
        if key != current:
            current, running = key, 0
        offsets.append((*key, r["_segment"], running))
        running += r["_size"]
    schema = ranged.select(*group, "_segment").schema.add("_offset", "long")
    offset_df = broadcast_if_bounded(spark.createDataFrame(offsets, schema), groups * segments)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_segment").orderBy(*order)))
    joined = local.join(offset_df, [*group, "_segment"])
    return joined.select(*hot.columns, (F.col("_offset") + F.col("_local")).alias(POSITION))


def windowed_by_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    lookback: int,
    columns: Callable[[WindowSpec], list[Column]],
    hot_rows: int = DEFAULT_HOT_ROWS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    segments: int | None = None,
    hot: list[tuple] | None = None,
    lookahead: int = 0,
) -> DataFrame:
    """``df`` with ``columns(window)`` added, where ``window`` is partitioned by
    ``group`` and ordered by position; each column may look back ``lookback`` rows
    and ahead ``lookahead`` rows.

    The result also carries ``_position``, the row's 1-based place in its group.
    ``hot`` lists the groups to split; by default those of ``df`` above
    ``hot_rows`` rows (one extra aggregate). A caller may pass a cheaper superset,
    such as groups with many raw rows before de-duplication.
    """
    group = list(group)
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    if chunk_rows <= max(lookback, lookahead):
        raise ValueError("chunk_rows must exceed lookback and lookahead")
    if hot is None:
        hot = hot_groups(df, group, hot_rows)

    plain_w = Window.partitionBy(*group).orderBy(*order)

    def plain(rows: DataFrame) -> DataFrame:
        # One window operator: position and columns share the group's ordering.
        return rows.select("*", F.row_number().over(plain_w).cast("long").alias(POSITION), *columns(plain_w))

    if not hot:
        return plain(df)

    spark = df.sparkSession
    keys = broadcast_if_bounded(spark.createDataFrame(hot, df.select(*group).schema), len(hot))
    cold_rows = df.join(keys, group, "left_anti").select(*df.columns)
    hot_rows_df = df.join(keys, group, "left_semi").select(*df.columns)
    segments = segments or max(int(spark.conf.get("spark.sql.shuffle.partitions", "200") or 200), 2)
    positioned = _positioned(hot_rows_df, group, order, segments, len(hot))

    chunk = F.floor((F.col(POSITION) - 1) / F.lit(chunk_rows)).cast("long")
    place = (F.col(POSITION) - 1) % F.lit(chunk_rows)
    # Each row goes to its own chunk and, near a border, to the neighbour that looks at it.
    shifts = F.array_compact(F.array(
        F.lit(0), F.when(place >= chunk_rows - lookback, F.lit(1)), F.when((place < lookahead) & (chunk > 0), F.lit(-1))
    ))
    spread = positioned.withColumn("_halo", F.explode(shifts)).withColumn("_chunk", chunk + F.col("_halo"))
    w = Window.partitionBy(*group, "_chunk").orderBy(POSITION)
    done = spread.select("*", *columns(w)).where(F.col("_halo") == 0).drop("_halo", "_chunk")
    return plain(cold_rows).unionByName(done.select(*plain(cold_rows).columns))
