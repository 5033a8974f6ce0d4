"""Ranked lexical search: the documents that match each query best, by BM25-like integer scores.

A term's weight falls with the number of documents that hold it; its impact on a document grows with its
occurrences and falls with the document's length, through a normaliser `m`. The index is stratified by it:

* Documents with the same `m` form a stratum, and its postings are grouped by term and occurrences. All
  documents of a group gain the same score, which is computed once.
* The highest gains of a query's terms bound the scores of a stratum. Each query visits the strata by
  falling bounds, and leaves out those that can't reach its results so far.

Every task indexes and searches its own documents, so no posting crosses the network; only each task's best
results meet in the end. Queries are taken in blocks of bounded size, with one index for each block's terms.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Null and empty texts have
none; such documents don't count, and such queries find nothing. Equal scores are ordered by id, null ids
first; repeated documents and queries are ranked each. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelake.llm.hashing import BYTES_LOWER, span_hashes, words
from pricelake.llm.texts import read_table, saved, text_blocks

#: Queries, and bytes of their texts, that are searched together.
BLOCK_QUERIES, BLOCK_BYTES = 20_000, 16_000_000
#: Documents and postings that one task indexes at a time.
INDEX_DOCS, INDEX_POSTINGS = 20_000, 4_000_000
#: Strata of a query's first visit; each further visit takes twice as many.
FIRST_STRATA = 16
_NOT_A_TERM = np.array([c < 0x80 and not chr(c).isalnum() for c in range(256)])
_NO_ID = -(2**63)
_STRATA = "m long, doc_ids array<long>, terms array<long>, tfs array<long>, sizes array<long>, members array<long>"
_LONGS = pa.list_(pa.int64())


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text number) of each term of texts that lie one after another."""
    starts, ends, owner = words(data, offsets, _NOT_A_TERM)
    return span_hashes(data, starts, ends, BYTES_LOWER).view(np.int64), owner


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and all terms with repeats."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_blocks(batches, "text"):
            own = words(data, offsets, _NOT_A_TERM)[2]
            yield pa.record_batch({"documents": [len(np.unique(own))], "terms": [len(own)]})

    row = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """`values` as one list per row; `row` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values, pa.int64()))


def stratified(doc_ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray) -> pa.RecordBatch:
    """One row per stratum: its documents, and its groups of (term, occurrences) with their members' places among them.

    `doc`, `term` and `tf` are postings; `doc` is a place in `doc_ids` and `m`.
    """
    order = np.argsort(m, kind="stable")
    values, own = np.unique(m[order], return_inverse=True)
    first = np.searchsorted(own, np.arange(len(values)))
    place = np.empty(len(m), np.int64)
    place[order] = np.arange(len(m)) - first[own]
    stratum = np.empty(len(m), np.int64)
    stratum[order] = own
    by = np.lexsort((tf, term, stratum[doc]))
    doc, term, tf = doc[by], term[by], tf[by]
    level = stratum[doc]
    new = np.ones(len(doc), bool)
    new[1:] = (np.diff(level) != 0) | (term[1:] != term[:-1]) | (np.diff(tf) != 0)
    groups, rows = np.flatnonzero(new), len(values)
    columns = [pa.array(values, pa.int64()), _lists(doc_ids[order], own, rows), _lists(term[groups], level[groups], rows), _lists(tf[groups], level[groups], rows),
               _lists(np.diff(np.append(groups, len(doc))), level[groups], rows), _lists(place[doc], level, rows)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _STRATA.split(", ")])


def index(docs: DataFrame, vocabulary: np.ndarray, documents: int, terms: int) -> DataFrame:
    """The strata of `docs` (`doc_id`, `text`), with postings of the `vocabulary`, a sorted array of term hashes."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[np.ndarray, ...]] = []
        docs_open = postings_open = 0
        for block, data, offsets in text_blocks(batches, "text"):
            hashes, owner = term_hashes(data, offsets)
            lengths = np.bincount(owner, minlength=len(block))
            place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[place] == hashes
            posting, tf = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
            ids = block.column("doc_id").fill_null(_NO_ID).to_numpy()
            kept.append((ids, 25 + 75 * lengths * documents // terms, posting // len(vocabulary) + docs_open, vocabulary[posting % len(vocabulary)], tf))
            docs_open, postings_open = docs_open + len(block), postings_open + len(posting)
            if docs_open >= INDEX_DOCS or postings_open >= INDEX_POSTINGS:
                yield stratified(*map(np.concatenate, zip(*kept, strict=True)))
                kept, docs_open, postings_open = [], 0, 0
        if kept:
            yield stratified(*map(np.concatenate, zip(*kept, strict=True)))

    return docs.mapInArrow(build, _STRATA)


def document_counts(strata: DataFrame) -> DataFrame:
    """`term`, and `documents` that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, own = np.unique(batch.column("terms").flatten().to_numpy(), return_inverse=True)
            counts = np.zeros(len(terms), np.int64)
            np.add.at(counts, own, batch.column("sizes").flatten().to_numpy())
            yield pa.record_batch({"term": terms, "documents": counts})

    return strata.select("terms", "sizes").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for `sizes[0]` numbers, then the same for the others."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Strata:
    """Strata in memory, their groups sorted by term."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: np.ndarray, weights: np.ndarray) -> None:
        flat = lambda name: batch.column(name).flatten().to_numpy()
        count = lambda name: np.diff(batch.column(name).offsets.to_numpy())
        self.rows, self.doc_ids, members = len(batch), flat("doc_ids"), flat("members")
        sizes, stratum = flat("sizes"), np.repeat(np.arange(len(batch)), count("terms"))
        docs = members + np.repeat(np.cumsum(count("doc_ids")) - count("doc_ids"), count("members"))
        place, tf, m = np.searchsorted(vocabulary, flat("terms")), flat("tfs"), batch.column("m").to_numpy()[stratum]
        order = np.lexsort((tf, stratum, place))
        self.stratum, self.sizes, self.starts = stratum[order], sizes[order], (np.cumsum(sizes) - sizes)[order]
        self.gains = (weights[place] * (1_000_000_000 * tf // (1000 * tf + 8 * m)))[order]
        self.docs = docs
        self.first = np.searchsorted(place[order], np.arange(len(vocabulary) + 1))
        last = np.ones(len(order), bool)  # the group with the most occurrences gains most
        last[:-1] = (np.diff(self.stratum) != 0) | (np.diff(place[order]) != 0)
        self.highest = last

    def search(self, terms: np.ndarray, times: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the `k` best documents, of these strata and `best`."""
        counts = self.first[terms + 1] - self.first[terms]
        groups = _ranges(self.first[terms], counts)
        gains, stratum = self.gains[groups] * np.repeat(times, counts), self.stratum[groups]
        bounds, top = np.zeros(self.rows, np.int64), self.highest[groups]
        np.add.at(bounds, stratum[top], gains[top])
        order = np.argsort(-bounds, kind="stable")
        rank = np.empty(self.rows, np.int64)
        rank[order] = np.arange(self.rows)
        by = np.argsort(rank[stratum], kind="stable")
        groups, gains, visit = groups[by], gains[by], rank[stratum][by]
        at, scores = 0, np.zeros(len(self.doc_ids), np.int64)
        width = FIRST_STRATA
        while at < self.rows:
            least = max(1, int(best[0][-1])) if len(best[0]) == k else 1
            stop = min(at + width, int(np.searchsorted(-bounds[order], -least, "right")))
            if stop <= at:
                break
            own = slice(*np.searchsorted(visit, [at, stop]))
            sizes = self.sizes[groups[own]]
            docs = self.docs[_ranges(self.starts[groups[own]], sizes)]
            np.add.at(scores, docs, np.repeat(gains[own], sizes))
            found = np.unique(docs[scores[docs] >= least])
            merged, ids = np.append(best[0], scores[found]), np.append(best[1], self.doc_ids[found])
            chosen = np.lexsort((ids, -merged))[:k]
            best = merged[chosen], ids[chosen]
            at, width = stop, 2 * width
        return best


def _search_block(docs: DataFrame, queries: list, documents: int, terms: int, k: int) -> DataFrame | None:
    """Results for one block of (id, text) queries; None if they hold no term."""
    texts = [(q[1] or "").encode() for q in queries]
    hashes, owner = term_hashes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return None
    strata = saved(index(docs, vocabulary, documents, terms))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in document_counts(strata).collect():  # no more rows than the queries have terms
        weights[np.searchsorted(vocabulary, term)] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    pairs, times = np.unique(owner * len(vocabulary) + np.searchsorted(vocabulary, hashes), return_counts=True)
    edges = np.searchsorted(pairs // len(vocabulary), np.arange(len(queries) + 1))
    places, ids = pairs % len(vocabulary), [q[0] for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(ids)
        for batch in batches:
            part = Strata(batch, vocabulary, weights)
            best = [part.search(places[a:b], times[a:b], k, found) for a, b, found in zip(edges[:-1], edges[1:], best, strict=True)]
        for number, (scores, doc_ids) in enumerate(best):
            if len(scores):
                yield pa.record_batch({"query": pa.array([number] * len(scores), pa.int64()), "item_id": pa.array([ids[number]] * len(scores), pa.int64()), "doc_id": doc_ids, "score": scores})

    found = strata.mapInArrow(search, "query long, item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The `k` documents with the highest scores above 0 for each query (`item_id`, `text`), ranked from 1."""
    docs = docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text")
    documents, terms = corpus_size(docs)
    rows, size = queries.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = 1 + max(rows // BLOCK_QUERIES, (size or 0) // BLOCK_BYTES)
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for number in range(blocks if documents else 0):
        chosen = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).selectExpr("CAST(item_id AS long)", "text").collect()
        if chosen and (part := _search_block(docs, chosen, documents, terms, k)) is not None:
            found = found.unionByName(part)
    return found


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, which may have leaked into the corpus."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
