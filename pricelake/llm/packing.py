"""Packing tokenised documents into fixed-length training sequences.

Best-fit decreasing: documents longer than a window are first cut into full windows; the remainders,
longest first, each go to the tightest open window that still has room, which a segment tree over
remaining capacities finds in log(window) steps. Each input partition packs its own documents, so no
token crosses the network and at most a few windows per partition stay partly filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.texts import read_table, text_blocks, tokenizer_path
from pricelake.llm.token_cache import chunk_encoder

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity; a segment tree says which capacities occur."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)  # open windows below each node
        self.by_capacity: dict[int, list[int]] = {}

    def add(self, window_id: int, capacity: int) -> None:
        self.by_capacity.setdefault(capacity, []).append(window_id)
        self._count(capacity, 1)

    def _count(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.tree[node] += change
            node >>= 1

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) with the least capacity >= need."""
        tree, node = self.tree, self.leaves + need
        if not tree[node]:
            while node > 1 and (node & 1 or not tree[node + 1]):  # up, until a right neighbour has windows
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return self.by_capacity[capacity].pop(), capacity


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) of each piece, none longer than a window."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    windows, made = OpenWindows(window), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = windows.take_tightest(lengths[i])
        if found is None:
            found, made = (made, window), made + 1
        number, capacity = found
        places[i] = number, window - capacity
        if capacity > lengths[i]:
            windows.add(number, capacity - lengths[i])
    return places


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer_dir: str | None = None, special_tokens: bool = False, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in which sequence.

    `end_id` closes each document, so a null or empty text has one id. Repeated rows are packed each.
    `ids_crc32` covers the piece's ids as little-endian unsigned 32-bit integers; `doc_tokens` counts
    the document's ids with its end. An empty table gives no rows. With `special_tokens`, a text that
    spells one out gets its id; leave it off where texts could close documents that way.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = chunk_encoder(tokenizer_path(tokenizer_dir, "byte_bpe_50k.json"), special_tokens)
        base = TaskContext.get().partitionId() << 36
        schema = pa.schema([(c.split()[0], pa.int64()) for c in SCHEMA.split(", ")])
        made, rest = 0, []
        rows = lambda found: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], schema=schema)
        for block, _, _ in text_blocks(batches, "text"):
            full = []
            texts = [t or "" for t in block.column("text").to_pylist()]
            for doc_id, ids in zip(block.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                ids += end
                n = len(ids) // 4
                for start in range(0, n, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    row = doc_id, start, len(piece) // 4, zlib.crc32(piece), n
                    if row[2] == window:
                        full.append((*row, base + made, 0))
                        made += 1
                    else:
                        rest.append(row)
            if full:
                yield rows(full)
        if rest:
            yield rows([(*row, base + made + number, offset) for row, (number, offset) in zip(rest, best_fit([r[2] for r in rest], window), strict=True)])

    return docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text").mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), special_tokens=True)
