"""Exact de-duplication with a heavy-hitter split.

A frequent-items sketch (the Misra-Gries family, Spark's `approx_top_k`) proposes digests that many
rows share. Their exact size and winner come from one map-side-combined aggregate and are broadcast,
a table of at most `HEAVY_SLOTS` rows, so rows of hot groups never meet in one task. Every other
digest has few rows and takes an ordinary shuffle.

Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. Of equal
texts the row with the largest id stays (null ids lose); among repeated rows with that id, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.texts import ascii_lower, fresh_name, read_table, saved

#: Digests that can be split off as heavy, and the counters behind them: a digest with more than
#: about 1 / HEAVY_COUNTERS of all rows is always found.
HEAVY_SLOTS, HEAVY_COUNTERS = 1_000, 20_000


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the normalised text."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))).cast("binary"), 256)


def heavy_winners(rows: DataFrame, digest: str, winner: Column) -> DataFrame:
    """(digest, winner, group_size) of the most frequent digests: proposed by the sketch, verified by counting."""
    proposed = rows.agg(F.expr(f"approx_top_k({digest}, {HEAVY_SLOTS}, {HEAVY_COUNTERS})").alias("top")).select(F.explode("top").alias("top"))
    proposed = proposed.where("top.count > 1").select(F.col("top.item").alias(digest))
    return rows.join(F.broadcast(proposed), digest, "left_semi").groupBy(digest).agg(F.max(winner).alias("winner"), F.count("*").alias("group_size"))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256. An empty table gives no rows."""
    rows = saved(docs.select(F.col(id_column).alias("doc_id"), text_digest(F.col(text_column)).alias("text_sha256"), F.monotonically_increasing_id().alias("row")))
    order = F.struct("doc_id", "row")
    split = rows.join(F.broadcast(heavy_winners(rows, "text_sha256", order)), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    light = split.where("group_size IS NULL").withColumns({"winner": F.max(order).over(same), "group_size": F.count("*").over(same)})
    return split.where("group_size IS NOT NULL").unionByName(light).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Losers of heavy groups go on the map side. The rest is ranked by digest; each map task sends at
    most one row per digest, so repeated rows don't pile up either.
    """
    digest, rank = fresh_name(docs, "text_sha256"), fresh_name(docs, "copy_rank")
    rows = docs.withColumn(digest, text_digest(F.col(text_column)))
    keep, size = fresh_name(docs, "winner"), fresh_name(docs, "group_size")
    heavy = heavy_winners(rows.select(digest, id_column), digest, F.col(id_column)).toDF(digest, keep, size)
    left = rows.join(F.broadcast(heavy), digest, "left").where(F.col(size).isNull() | F.col(id_column).eqNullSafe(F.col(keep)))
    newest = Window.partitionBy(digest).orderBy(F.col(id_column).desc_nulls_last())
    return left.withColumn(rank, F.row_number().over(newest)).where(F.col(rank) == 1).select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of each group stays."""
    return copy_groups(read_table(spark, data_dir, "documents"))
