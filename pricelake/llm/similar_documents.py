"""Similarity join of documents on word shingles, reported as groups of linked documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Every reported
link is checked exactly, and no list of pairs is built:

1. Routing. Sets that share a signature go to one block. Signatures are made of the least shingles under
   random orders, and there are so many of them that a pair at the threshold fails to meet with a chance
   of 1e-10, and a more similar one with less. Documents that only have passages in common hardly ever
   meet; those that do are told apart in step 3.
2. Pivots. Each member of a block is compared with the block's pivot. Near copies of one text all link
   to it, so a block of any size shrinks to the few members that don't.
3. T-occurrence search. Those few query the whole block, in chunks, through inverted lists: the short
   lists of a query's shingles are merged, the long ones only probed by binary search for the
   candidates that could still reach the required overlap (DivideSkip).
4. Links join into components.

Equal sets count as one node, named by a 64-bit digest of the set.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.components import connected
from pricelake.llm.hashing import BYTES_LOWER, mix, shingles, span_hashes, words
from pricelake.llm.texts import fresh_name, read_table, saved, sent_if_small, text_blocks

#: Members of a block that one task indexes at a time, and bytes of signatures that one task sorts.
CHUNK_MEMBERS, PART_BYTES = 2_000, 8_000_000
#: Signatures that a map task sorts and sends at a time.
SENT_SIGNATURES = 250_000
#: Orders joined in one signature, and the chance that a pair just at the threshold shares none.
BAND_ROWS, MISSED = 7, 1e-10


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, A-Z lower-cased. A text with fewer words has one, of all its words."""
    starts, ends, text_of = words(data, offsets)
    hashes = span_hashes(data, starts, ends, BYTES_LOWER)
    runs = shingles(hashes, size)
    first = np.searchsorted(text_of, np.arange(len(offsets)))
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(mix(shingles(hashes[a:b], b - a) + np.uint64(b - a)) if b > a else hashes[:0])
    return out


def set_digest(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


@cache
def size_classes(percent: int) -> np.ndarray:
    """Least size of each class of sets. A set links only with sets of its own class and the neighbouring ones."""
    least = [1]
    while least[-1] < 2**40:
        least.append(least[-1] * 100 // percent + 1)
    return np.array(least)


@cache
def band_multipliers(percent: int) -> np.ndarray:
    """Odd multipliers that order shingles at random, one row per band of `BAND_ROWS`."""
    bands = int(np.ceil(np.log(MISSED) / np.log(1 - (percent / 100) ** BAND_ROWS))) if percent < 100 else 1
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (bands, BAND_ROWS), np.uint32) | np.uint32(1)


def band_signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, index of its set): sets that link share at least one signature.

    A band's signature joins the least shingles under `BAND_ROWS` random orders. Sets too small to link
    with any other set have none.
    """
    sizes = np.array([len(s) for s in sets])
    index = np.flatnonzero((100 - percent) * sizes >= percent)
    if not len(index):
        return np.zeros(0, np.uint64), index
    multipliers = band_multipliers(percent)
    out = np.empty((len(multipliers), len(index)), np.uint64)
    at = 0
    while at < len(index):  # blocks of shingles that stay in the processor's cache, or one long set
        to = max(at + 1, int(np.searchsorted(np.cumsum(sizes[index[at:]]), 50_000, "right")) + at)
        tokens = (np.concatenate([sets[i] for i in index[at:to]]) >> np.uint64(32)).astype(np.uint32)
        starts = np.append(0, np.cumsum(sizes[index[at:to]])[:-1])
        ordered = np.empty_like(tokens)
        for band, row in enumerate(multipliers):
            signature = np.full(to - at, band, np.uint64)
            for multiplier in row:
                np.multiply(tokens, multiplier, out=ordered)
                signature = mix(signature * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(ordered, starts))
            out[band, at:to] = signature
        at = to
    return out.ravel(), np.tile(index, len(multipliers))


def _meet(signatures: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct signatures in order, the least node of each, and (node, least node) pairs of the others."""
    order = np.lexsort((nodes, signatures))
    signatures, nodes = signatures[order], nodes[order]
    first = np.append(True, signatures[1:] != signatures[:-1])[: len(signatures)]
    hub = nodes[first][np.cumsum(first) - 1]
    return signatures[first], nodes[first], np.unique(np.stack([nodes, hub], 1)[nodes != hub], axis=0)


def candidate_blocks(docs: DataFrame, size: int, percent: int, parts: int) -> DataFrame:
    """(node, component): sets that may link, directly or through others, have one component.

    Map tasks pass each signature on once, with the pairs that already met in them.
    """

    def rows(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        signatures, nodes, pairs = _meet(*(np.concatenate(c) for c in zip(*found, strict=True)))
        cuts = np.searchsorted(signatures >> np.uint64(32), np.arange(parts, dtype=np.uint64) * np.uint64(2**32 // parts))
        for k, (own, met) in enumerate(zip(np.split(np.arange(len(nodes)), cuts[1:]), np.array_split(pairs, parts), strict=True)):
            if len(own) or len(met):
                columns = [pa.array([c.tobytes()], pa.binary()) for c in (signatures[own], nodes[own], met)]
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), *columns], names=["part", "signatures", "nodes", "pairs"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for _, data, offsets in text_blocks(batches, "text"):
            sets = {k: s for s in shingle_sets(data, offsets, size) if len(s) and (k := set_digest(s)) not in seen}
            if not sets:
                continue
            seen |= sets.keys()
            signatures, of = band_signatures(list(sets.values()), percent)
            found.append((signatures, np.array(list(sets), np.int64)[of]))
            if sum(len(s) for s, _ in found) > SENT_SIGNATURES:
                yield from rows(found)
                found = []
        if found:
            yield from rows(found)

    def meet(table: pa.Table) -> pa.Table:
        signatures, nodes, pairs = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("signatures", np.uint64), ("nodes", np.int64), ("pairs", np.int64)))
        pairs = np.unique(np.concatenate([pairs.reshape(-1, 2), _meet(signatures, nodes)[2]]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    signed = docs.select("text").mapInArrow(sign, "part long, signatures binary, nodes binary, pairs binary")
    return connected(signed.groupBy("part").applyInArrow(meet, "a long, b long"))


class InvertedIndex:
    """T-occurrence search over the sets of one chunk."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(tokens, kind="stable")  # owners ascend within a list
        self.tokens, self.owner = tokens[order], owner[order]

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with the query reaches the threshold."""
        low, high = np.searchsorted(self.tokens, query), np.searchsorted(self.tokens, query, "right")
        length = high - low
        order = np.argsort(length)
        low, high, length = low[order], high[order], length[order]
        needed = -(-percent * len(query) // 100)  # the least overlap with any similar set
        longest = max(2, int(length[-1]))
        long = min(needed - 1, int(needed / (0.01 * np.log2(longest) + 1)) if longest > 50 else 0)
        short = len(query) - long
        hits = np.repeat(low[:short] - np.append(0, np.cumsum(length[:short])[:-1]), length[:short]) + np.arange(length[:short].sum())
        common = np.bincount(self.owner[hits], minlength=len(self.sizes))
        found = np.flatnonzero(common >= needed - long)
        total = common[found]
        for k in range(short, len(query)):
            owners = self.owner[low[k] : high[k]]
            at = np.searchsorted(owners, found)
            total = total + ((at < len(owners)) & (owners[np.minimum(at, len(owners) - 1)] == found))
        return found[100 * total >= percent * (len(query) + self.sizes[found] - total)]


def chunk_links(rows: list[tuple[int, bytes, bool, bool]], percent: int) -> list[tuple[int, int]]:
    """Links between a chunk's queries and its members, without those that others imply.

    Rows are (node, set, links to the pivot, is a query). Members that link to the pivot are one group
    from the start.
    """
    members = [(node, core) for node, _, core, query in rows if not query]
    if not members:
        return []
    index = InvertedIndex([np.frombuffer(tokens, np.uint64) for _, tokens, _, query in rows if not query])
    leader: dict[object, object] = {node: "pivot" for node, core in members if core}

    def group(node: object) -> object:
        while node in leader:
            node = leader[node]
        return node

    links = []
    for node, tokens, _, query in rows:
        for i in index.search(np.frombuffer(tokens, np.uint64), percent) if query else ():
            other = members[i][0]
            if group(node) != group(other):
                leader[group(node)] = group(other)
                links.append((node, other))
    return links


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, node) of each document; node is null without words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches, "text"):
            sets = shingle_sets(data, offsets, size)
            nodes = pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("text_key"), pa.array([len(s) for s in sets]), nodes], names=["doc_id", "text_key", "n_shingles", "node"])

    return docs.mapInArrow(measure, "doc_id long, text_key long, n_shingles long, node long")


def similarity_links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) pairs of linked nodes that connect each group of similar sets."""
    parts = 1 + sets.count() * len(band_multipliers(percent)) * 16 // PART_BYTES
    blocks = candidate_blocks(docs, size, percent, parts).withColumnRenamed("component", "block")
    first = saved(sets.join(blocks, "node").groupBy("node").agg(F.min("doc_id").alias("wanted")).select("wanted").distinct())

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, data, offsets in text_blocks(batches, "text"):
            own = {k: s.tobytes() for s in shingle_sets(data, offsets, size) if len(s) and (k := set_digest(s)) not in seen}
            seen |= own.keys()
            level = np.searchsorted(size_classes(percent), [len(t) // 8 for t in own.values()], "right")
            yield pa.RecordBatch.from_arrays([pa.array(list(own), pa.int64()), pa.array(list(own.values()), pa.binary()), pa.array(level, pa.int64())], names=["node", "tokens", "level"])

    near = docs.join(sent_if_small(first), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    members = saved(near.mapInArrow(tokens, "node long, tokens binary, level long").join(sent_if_small(blocks), "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("tokens"), batch.column("pivot"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("block", "node", "level")), pa.array(linked, pa.bool_())], names=["block", "node", "level", "core"])

    pivots = members.where("node = block").select("block", F.col("tokens").alias("pivot")).dropDuplicates(["block"])
    checked = saved(members.join(pivots, "block").select("block", "node", "level", "tokens", "pivot").mapInArrow(compare, "block long, node long, level long, core boolean"))

    # Blocks whose members all link to the pivot are done. The others are dealt by size class and chunk,
    # and a query goes to the chunks of the classes that it can link with.
    left = checked.join(checked.where("NOT core").select("block").distinct(), "block", "left_semi").distinct()
    left = saved(left.select("block", "node", "core", "level"))
    chunks = saved(left.groupBy("block", F.col("level").alias("class")).agg(F.ceil(F.count("*") / CHUNK_MEMBERS).alias("chunks")))
    opened = members.join(sent_if_small(left.drop("level")), ["block", "node"])
    asked = opened.where("NOT core").withColumn("class", F.explode(F.array(*(F.col("level") + k for k in (-1, 0, 1)))))
    asked = asked.join(sent_if_small(chunks), ["block", "class"]).withColumns({"chunk": F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)), "query": F.lit(True)})
    dealt = opened.withColumn("class", F.col("level")).join(sent_if_small(chunks), ["block", "class"])
    dealt = dealt.withColumns({"chunk": F.pmod(F.xxhash64("node"), "chunks"), "query": F.lit(False)}).unionByName(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def answer() -> pa.RecordBatch:
            found = np.array(chunk_links(rows, percent), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

        for batch in batches:
            for *place, node, tokens, core, query in zip(*(batch.column(c).to_pylist() for c in ("block", "class", "chunk", "node", "tokens", "core", "query")), strict=True):
                if place != key:
                    if rows:
                        yield answer()
                    key, rows = place, []
                rows.append((node, tokens, core, query))
        if rows:
            yield answer()

    links = dealt.repartition("block", "class", "chunk").sortWithinPartitions("block", "class", "chunk").mapInArrow(search, "a long, b long")
    return links.unionByName(checked.where("core AND node <> block").select(F.col("node").alias("a"), F.col("block").alias("b")))


def group_documents(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id, first.

    `component_id` is the smallest id that links reach, its own included; `first` marks the one document
    of each group that has it. Documents without words link with nothing. Null ids come after all
    others. Rows that repeat an id and its text are alike in every column.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    sets = saved(document_sets(docs, size))
    groups = connected(similarity_links(docs, sets, size, percent))
    rows = sets.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    order = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("least"))
    joined = rows.join(least, "group", "left")
    alone = F.isnull("least")
    return joined.select("doc_id", "text_key", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("least.doc_id")).alias("component_id"),
                         (alone | (F.col("least.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("least.text_key") == F.col("text_key")))).alias("first"))


def drop_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, one of each group of linked ones."""
    key, other, text_key = (fresh_name(docs, c) for c in ("similar_id", "similar_text", "text_key"))
    dropped = group_documents(docs, size, percent, id_column, text_column).where("NOT first")
    dropped = saved(dropped.select(F.col("doc_id").alias(key), F.col("text_key").alias(other)).distinct())
    keyed = docs.withColumn(text_key, F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))))
    same = F.col(id_column).cast("long").eqNullSafe(F.col(key)) & (F.col(text_key) == F.col(other))
    return keyed.join(sent_if_small(dropped), same, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 % or more."""
    return group_documents(read_table(spark, data_dir, "documents"), 4, 85).select("doc_id", "n_shingles", "component_id")
