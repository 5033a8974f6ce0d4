"""Mixing sources to target shares of words by pivotal dependent rounding.

Each source gets a target, and each of its documents the expected number of copies target / size.
The whole part is certain. The fractional parts are settled by pivotal rounding: two open documents
trade expected words, in a random direction that keeps every expectation, until one of them is in or
out for good. The source's expected words never change, so the mix meets the target up to the single
document that stays open, which is a short one: long documents are settled first, against all shorter ones. Sources are dealt in parts over the cluster; what stays open in each part
moves up a reduction tree until one document per source is left, which is then rounded.

Randomness comes from document ids and texts alone, so a rerun takes the same documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.texts import WORD, fresh_name, read_table, saved

#: Documents that one task rounds at a time.
PART_ROWS = 10_000
_EPS = 1e-9


def settle(sizes: Sequence[float], chances: Sequence[float], rng: np.random.Generator) -> np.ndarray:
    """Chances after trades that keep sum(sizes * chances): all 0 or 1 but for one at most. Sizes descend.

    No single partner can take what settling a long document moves, so those above the average trade with
    all shorter ones at once, in proportion to the room these have. Then pairs trade, and a short one stays open.
    """
    out, open_at = np.array(chances, float), -1
    sizes, draws = np.asarray(sizes, float), rng.random(len(out))
    fractional = (out > _EPS) & (out < 1 - _EPS)
    for i in np.flatnonzero(fractional & (sizes > sizes[fractional].mean())) if fractional.any() else ():
        others = out[i + 1 :]
        room = others * (1 - others)
        whole = sizes[i + 1 :] @ room
        room *= sizes[i] / max(whole, _EPS)
        if whole < _EPS or np.any((1 - out[i]) * room > others) or np.any(out[i] * room > 1 - others):
            continue  # longer than the others can make up for
        taken = draws[i] < out[i]
        others += (out[i] - taken) * room
        out[i] = taken
    for i, draw in enumerate(draws):
        if not _EPS < out[i] < 1 - _EPS:
            out[i] = round(out[i])
            continue
        if open_at < 0:
            open_at = i
            continue
        a, b = open_at, i
        up = min(sizes[a] * (1 - out[a]), sizes[b] * out[b])  # words that a can win from b
        down = min(sizes[a] * out[a], sizes[b] * (1 - out[b]))  # and lose to it
        moved = up if draw * (up + down) < down else -down
        out[a] += moved / sizes[a]
        out[b] -= moved / sizes[b]
        open_at = -1
        for k in (a, b):
            if _EPS < out[k] < 1 - _EPS:
                open_at = k
            else:
                out[k] = round(out[k])
    return out


def source_targets(sizes: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, source_size, source_rows, target) from rows of (source, size).

    Sources in code-point order, null last, weigh `weights`, repeating, and share `share` times all
    words. A target stops at `most` times its source's size; the excess is shared again by weight.
    The windows run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    everything = Window.partitionBy()
    ranked = by_source.withColumn("rank", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double")
    filled = ranked.withColumns({"weight": weight, "cap": F.col("source_size") * most})
    first_capped = everything.orderBy(F.col("cap") / F.col("weight"), "rank")
    capped_before = F.coalesce(F.sum("cap").over(first_capped.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left_weight = F.sum("weight").over(first_capped.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - capped_before) / left_weight
    filled = filled.withColumn("level", level)
    final = F.max(F.when(F.col("level") < F.col("cap") / F.col("weight"), F.col("level"))).over(everything)
    return filled.select("source", "source_size", "source_rows", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap"))).alias("target"))


def plan_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **sharing: object) -> DataFrame:
    """One row per document: doc_id, text_key, size, source_size, target, copies.

    Size is the number of words; documents without words get the whole part of the ratio only.
    Null ids, texts and sources are ordinary values. `sharing` goes to `source_targets`.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = saved(docs.select(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(source_column).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size")))
    targets = source_targets(rows, **sharing)
    # One row per source, so the join moves the documents only where that table is too large to send.
    rated = rows.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    parts = F.ceil(F.col("source_rows") / PART_ROWS)
    rated = rated.withColumn("whole", F.floor(ratio + _EPS))
    chance = F.when(F.col("size") > 0, F.greatest(ratio - F.col("whole"), F.lit(0.0))).otherwise(0.0)
    rated = rated.withColumns({"chance": chance, "part": F.pmod(F.xxhash64("doc_id", "text_key"), parts)})

    def settled(rows: pa.Table) -> pa.Table:
        # Largest first, so that the document left open at the end is a small one. Rows equal in this order are interchangeable.
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending"), ("text_key", "ascending")])
        size, chance = (rows[c].to_numpy() for c in ("size", "chance"))
        rng = np.random.default_rng(zlib.crc32(rows["text_key"].to_numpy().tobytes()))
        return rows.set_column(rows.column_names.index("chance"), "chance", pa.array(settle(size, chance, rng)))

    done: list[DataFrame] = []
    level, widest = rated, rated.agg(F.max(parts)).first()[0] or 1
    while True:
        level = saved(level.groupBy("source", "part").applyInArrow(settled, level.schema))
        if widest <= 1:
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(level.where(~is_open))
        widest = -(-widest // PART_ROWS)
        level = level.where(is_open).withColumn("part", F.pmod("part", F.lit(widest)))
    for rows in done:
        level = level.unionByName(rows)
    return level.select("doc_id", "text_key", "size", "source_size", "target", (F.col("whole") + F.round("chance")).cast("long").alias("copies"))


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", **sharing: object) -> DataFrame:
    """The mix itself: documents with all their columns, each as often as `plan_copies` takes it.

    Rows that repeat an id and its text are interchangeable: one of them stands for all their copies.
    """
    own_id, own_text, copies, rows, text_key = (fresh_name(docs, f"mix_{c}") for c in ("id", "text", "copies", "rows", "key"))
    taken = plan_copies(docs, id_column, text_column, source_column, **sharing).groupBy(F.col("doc_id").alias(own_id), F.col("text_key").alias(own_text))
    taken = saved(taken.agg(F.sum("copies").alias(copies), F.count("*").alias(rows)).where(F.col(copies) > 0))
    keyed = docs.withColumn(text_key, F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    of = F.col(id_column).cast("long").eqNullSafe(F.col(own_id)) & (F.col(text_key) == F.col(own_text))
    mixed = keyed.join(taken.where(F.col(rows) == 1), of)
    mixed = mixed.unionByName(keyed.join(taken.where(F.col(rows) > 1), of).dropDuplicates([own_id, own_text]))
    return mixed.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of weighted sources takes."""
    return plan_copies(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
