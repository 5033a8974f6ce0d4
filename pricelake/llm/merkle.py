"""A Merkle manifest of a dataset: one digest that pins every row, and a short proof for each.

Rows are leaves of one tree per group (such as a language), in the order of their ids; the trees' roots
are the leaves of a last tree, whose root stands for the dataset. Whoever holds that root can check a row
from the row itself and its proof, without the other rows.

Levels are built by a slot pivot. Conditional aggregates spread the children of each parent into one
column per slot; all columns together hash to the parent, and all but a node's own are its siblings, which
make its proof. Consecutive nodes form blocks of `BLOCK` at most, so one shuffle serves all levels inside a
block and then only one node per block goes on. A group of any size is thus spread over many tasks.

A node alone under its parent is hashed alone. A tree with one leaf has that leaf as its root. Null fields
count as `-`, so they differ from empty ones. Rows with the same or a null id are ordered by their digests
(null ids first), so repeated rows change the root. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.texts import saved, sent_if_small

#: Leaves below one block node, at most. Their rows and proofs meet in one task.
BLOCK = 4_096
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 (lower-case hex) of the strings, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*fields: Column) -> Column:
    """A row's leaf: each field as its length in bytes, a colon and its value, or `-` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step.left, node, step.right))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """`rows` with `position` (from 0) and `size`, both within their `tree`.

    Rows are sorted across all tasks. Each task's run of a tree then starts where the runs before it end;
    there are hardly more runs than tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = saved(ranged.withColumn("place", F.monotonically_increasing_id()).withColumn("task", F.shiftright("place", 33)))
    runs = ranged.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("length"))
    tree = Window.partitionBy("tree")
    before = F.sum("length").over(tree.orderBy("task")) - F.col("length")
    starts = saved(runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("length").over(tree).alias("size")))
    return ranged.join(sent_if_small(starts), ["tree", "task"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _blocks(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Each node with its `block`, the block's `top` node and the `proof` up to it."""
    rows = nodes.withColumn("block", F.expr(f"position div {fanout**levels}")).repartition("tree", "block").withColumn("top", F.col("node"))
    for level in range(levels):
        width = fanout**level
        slot = F.expr(f"position div {width} % {fanout}")
        parent = Window.partitionBy("tree", "block", F.expr(f"position div {width * fanout}"))
        slots = [f"slot_{s}" for s in range(fanout)]
        rows = rows.withColumns({c: F.coalesce(F.max(F.when(slot == s, F.col("top"))).over(parent), F.lit("")) for s, c in enumerate(slots)})
        left = F.concat(*[F.when(slot > s, F.col(c)).otherwise("") for s, c in enumerate(slots)])
        right = F.concat(*[F.when(slot < s, F.col(c)).otherwise("") for s, c in enumerate(slots)])
        unfinished = F.col("size") > width  # more than one node is left of the tree
        rows = rows.withColumns({
            f"step_{level}": F.when(unfinished, F.struct(left.alias("left"), right.alias("right"))),
            "top": F.when(unfinished, digest(*map(F.col, slots))).otherwise(F.col("top")),
        }).drop(*slots)
    steps = [f"step_{level}" for level in range(levels)]
    return rows.withColumn("proof", F.filter(F.array(*steps), lambda step: step.isNotNull())).drop(*steps)


def grown(nodes: DataFrame, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """Numbered nodes (`tree`, `position`, `size`, `node` and any others) with the `root` of their tree and the `proof` up to it."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    levels = 1
    while fanout ** (levels + 1) <= block and fanout**levels < largest:
        levels += 1
    width = fanout**levels
    rows = _blocks(nodes, fanout, levels)
    if largest <= width:
        return rows.withColumnRenamed("top", "root").drop("block")
    tops = rows.where(F.col("position") % width == 0).select("tree", F.col("block").alias("position"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("top").alias("node"))
    above = grown(saved(tops), fanout, block).select("tree", F.col("position").alias("block"), "root", F.col("proof").alias("rest"))
    return rows.join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "rest")).drop("block", "top", "rest")


def manifest(leaves: DataFrame, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """Rows of `id`, `group`, `leaf` (and any others) with `subroot`, `root` and `proof`, the steps from leaf to root.

    A step holds the siblings to the left and to the right; `fold` follows them. Groups are ordered by their
    bytes, a null group first.
    """
    rows = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("+"), F.col("group")), F.lit(""))).withColumn("node", F.col("leaf"))
    rows = grown(numbered(rows, ["id", "leaf"]), fanout, block).withColumnRenamed("root", "subroot")
    subroots = rows.where("position = 0").select(F.lit("").alias("tree"), F.col("tree").alias("own"), F.col("subroot").alias("node"))
    last = grown(numbered(subroots, ["own"]), fanout, block).select(F.col("own").alias("tree"), "root", F.col("proof").alias("rest"))
    return rows.join(sent_if_small(saved(last)), "tree").withColumn("proof", F.concat("proof", "rest")).drop("tree", "node", "position", "size", "rest")


def document_leaves(docs: DataFrame) -> DataFrame:
    """The documents' `id`, `group` (their language) and `leaf`."""
    return docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), row_digest(*map(F.col, FIELDS)).alias("leaf"))


def checked(leaves: DataFrame, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """The manifest of `leaves`, and whether each row still proves to belong to it.

    `received` is the digest of a row as it arrived, null where it is known to be the same as `leaf`.
    """
    siblings = F.aggregate("proof", F.lit(""), lambda text, step: F.concat(text, step.left, step.right))
    rows = manifest(saved(leaves), fanout, block).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"), fold(F.coalesce("received", "leaf"), F.col("proof")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
