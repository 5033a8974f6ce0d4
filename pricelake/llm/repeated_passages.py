"""Cutting passages that an earlier document, or an earlier place of the same one, already has.

A byte goes if it lies in a string of `least` bytes that also starts earlier. Texts are compared as
UTF-8 bytes. The suffix array of a whole corpus doesn't fit one machine, so only the places where it
matters are built:

1. Anchors. Of the hashes of all half-length strings inside a `least`-byte string, the smallest is an
   anchor. Equal strings have equal anchors, so every repeat shows as an anchor that occurs twice, at
   about one anchor per 26 bytes of text.
2. Inside long matches an anchor's whole surroundings repeat: one more hash settles those.
3. At the edges of matches the surroundings differ. They are sorted into suffix order, and the
   longest-previous-factor test is made there: among suffixes that agree on `least` bytes, those with a
   smaller position before them in suffix order are repeats, and only the earliest stays.
4. An anchor at the edge of a very common passage has too many surroundings for one task. Their
   `least`-byte strings are dealt out by hash instead, and each task sends only the earliest of equal ones.

"Earlier" means a smaller id, or the same id and an earlier start; rows that share an id are compared
by start, so exactly repeated rows both stay. Null ids come first. Null texts are empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.hashing import mix, span_hashes
from pricelake.llm.texts import read_table, saved, text_blocks

LEAST = 100
#: Window starts handled at once, anchors that a map task gathers before it sends them, and anchors or
#: bytes of surroundings that one task sorts.
_SEGMENT, _GATHERED, PART_ANCHORS, PART_BYTES = 1 << 18, 250_000, 400_000, 1_500_000
#: Different surroundings of one anchor that are sorted together.
MOST_AROUND = 10_000
NO_ID = -(2**63)
_PLACE = [("doc_id", "<i8"), ("text_key", "<i4"), ("at", "<i4"), ("left", "u1"), ("right", "u1")]
_ANCHOR = np.dtype([("gram", "<u8"), ("around", "<u8"), *_PLACE])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i : i + width]."""
    out, have = values, 1
    while 2 * have <= width:
        out, have = pick(out[:-have], out[have:]), 2 * have
    return pick(out[: len(out) - (width - have)], out[width - have :])


def anchors(data: np.ndarray, offsets: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash of the string there) of the anchors of texts that lie one after another."""
    gram = least // 2
    width = least - gram + 1
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= least  # a string that starts here fits its text
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for low in range(0, max(0, len(data) - least + 1), _SEGMENT):
        high = min(low + _SEGMENT, len(data) - least + 1)
        starts = np.arange(low, high + width - 1)
        hashes = span_hashes(data, starts, starts + gram)
        smallest = np.where(room[low:high], _sliding(hashes, width, np.minimum), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        chosen = _sliding(np.concatenate([edge, smallest, edge]), width, np.maximum) == hashes
        chosen &= hashes > 0
        found.append((starts[chosen], hashes[chosen]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at, hashes = (np.concatenate(c) for c in zip(*found, strict=True))
    at, first = np.unique(at, return_index=True)  # segments overlap
    return at, hashes[first]


def _first_of(rows: np.ndarray, keys: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows by keys and place; whether each begins a group of equal keys; whether its place is the group's first."""
    rows = rows[np.lexsort([rows[c] for c in ("at", "doc_id", *reversed(keys))])]
    begins = np.append(True, np.any([rows[c][1:] != rows[c][:-1] for c in keys], axis=0))[: len(rows)]
    head = rows[begins][np.cumsum(begins) - 1]
    return rows, begins, (rows["doc_id"] == head["doc_id"]) & (rows["at"] == head["at"])


def _spans(rows: np.ndarray) -> np.ndarray:
    """Surroundings as start * 256 + length."""
    at, left = rows["at"].astype(np.int64), rows["left"].astype(np.int64)
    return ((at - left) << 8) + left + rows["right"]


def packed_places(rows: np.ndarray) -> bytes:
    """Where anchors lie, compressed: ids as differences, and bytes of equal weight side by side."""
    rows = rows.copy()
    rows["doc_id"] = np.diff(rows["doc_id"], prepend=0)
    planes = [np.ascontiguousarray(rows[c]).view(np.uint8).reshape(len(rows), np.dtype(kind).itemsize).T.tobytes() for c, kind in _PLACE]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpacked_places(data: bytes, n: int) -> np.ndarray:
    """The `n` anchors of `packed_places`, without their hashes."""
    rows = np.zeros(n, _ANCHOR)
    widths = [np.dtype(kind).itemsize for _, kind in _PLACE]
    planes = np.frombuffer(pa.decompress(data, n * sum(widths), codec="zstd", asbytes=True), np.uint8).reshape(sum(widths), n)
    for (c, kind), own in zip(_PLACE, np.split(planes, np.cumsum(widths)[:-1]), strict=True):
        rows[c] = np.frombuffer(own.T.tobytes(), kind)
    rows["doc_id"] = np.cumsum(rows["doc_id"])
    return rows


def repeated_suffixes(around: list[bytes], doc_id: np.ndarray, start: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray]:
    """(text number, offset) of the `least`-byte strings in `around` that also start earlier.

    Suffixes are ranked by their first `least` bytes, by doubling the compared length.
    """
    data = np.frombuffer(b"".join(around) + bytes(least), np.uint8)
    sizes = np.array([len(a) for a in around])
    base = np.append(0, np.cumsum(sizes))
    rank = np.zeros(len(data), np.uint64)
    for k in range(8):
        rank[: len(data) - k] += data[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    compared = 8
    while compared < least:
        step = min(compared, least - compared)
        order = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        rank = order << np.uint64(32)
        rank[: len(data) - step] += order[step:]
        compared += step
    text = np.repeat(np.arange(len(around)), np.maximum(0, sizes - least + 1))
    offset = np.arange(len(text)) - np.append(0, np.cumsum(np.maximum(0, sizes - least + 1)))[text]
    rank, ids, places = rank[base[text] + offset], doc_id[text], start[text] + offset
    order = np.lexsort((places, ids, rank))  # suffix order; equal ones by position
    begins = np.append(True, rank[order][1:] != rank[order][:-1])[: len(order)]
    head = order[begins][np.cumsum(begins) - 1]
    later = order[(ids[order] != ids[head]) | (places[order] != places[head])]
    return text[later], offset[later]


def common_strings(found: list[tuple[int, int, int, bytes]], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The `least`-byte strings in surroundings of (doc_id, text_key, start, bytes), `gram` being their hash: (earliest of equal ones, the others)."""
    sizes = np.array([len(around) for *_, around in found])
    n = np.maximum(0, sizes - least + 1)
    text = np.repeat(np.arange(len(found)), n)
    offset = np.arange(len(text)) - (np.cumsum(n) - n)[text]
    starts = (np.cumsum(sizes) - sizes)[text] + offset
    rows = np.zeros(len(text), _ANCHOR)
    rows["gram"] = mix(span_hashes(np.frombuffer(b"".join(around for *_, around in found), np.uint8), starts, starts + least))
    ids, keys, at = (np.array(c, np.int64) for c in list(zip(*found, strict=True))[:3])
    rows["doc_id"], rows["text_key"], rows["at"] = ids[text], keys[text], at[text] + offset
    rows, _, first = _first_of(rows, ("gram",))
    return rows[first], rows[~first]


def repeated_spans(docs: DataFrame, least: int = LEAST, id_column: str = "doc_id", text_column: str = "text", most_around: int = MOST_AROUND) -> DataFrame:
    """(doc_id, text, spans): spans holds start * 256 + length of repeated pieces in bytes, in no order, overlapping; null without any."""
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("text_key", F.hash("text").cast("long"))
    parts = 1 + int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) * 2 // (least // 2 + 2) // PART_ANCHORS)

    def rows(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchor, _, first = _first_of(np.concatenate(found), ("gram", "around"))
        settled, anchor = anchor[~first], anchor[first]
        part = anchor["gram"] >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**32 // parts))
        for k, (own, done) in enumerate(zip(np.split(anchor, cuts), np.array_split(settled, parts), strict=True)):
            own, done = (a[np.lexsort((a["at"], a["doc_id"]))] for a in (own, done))  # runs of a document compress well
            columns = own["gram"].tobytes(), own["around"].tobytes(), packed_places(np.concatenate([own, done]))
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([len(own) + len(done)]), *(pa.array([c], pa.binary()) for c in columns)], names=["part", "n", "gram", "around", "places"])

    def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for block, data, offsets in text_blocks(batches, "text"):
            at, grams = anchors(data, offsets, least)
            text = np.searchsorted(offsets, at, "right") - 1
            left = np.minimum(least // 2, at - offsets[text])
            right = np.minimum(least, offsets[text + 1] - at)
            own = np.zeros(len(at), _ANCHOR)
            own["gram"] = mix(grams + np.uint64(1))  # anchors have small hashes; spread them over the parts
            own["left"], own["right"], own["at"] = left, right, at - offsets[text]
            own["around"] = mix(span_hashes(data, at - left, at + right) + left.astype(np.uint64))
            own["doc_id"] = block.column("doc_id").fill_null(NO_ID).to_numpy()[text]
            own["text_key"] = block.column("text_key").to_numpy()[text]
            found.append(own)
            if sum(map(len, found)) > _GATHERED:
                yield from rows(found)
                found = []
        if found:
            yield from rows(found)

    def meet(table: pa.Table) -> pa.Table:
        found, settled = [], []
        for n, gram, around, places in zip(*(table[c].to_pylist() for c in ("n", "gram", "around", "places")), strict=True):
            own, done = np.split(unpacked_places(places, n), [len(gram) // 8])
            own["gram"], own["around"] = np.frombuffer(gram, "<u8"), np.frombuffer(around, "<u8")
            found.append(own)
            settled.append(done)
        anchor, begins, first = _first_of(np.concatenate(found), ("gram", "around"))
        settled = np.concatenate([*settled, anchor[~first]])
        # One occurrence of each surroundings, where a string has more than one.
        kinds = anchor[begins]
        edge = np.zeros(len(kinds), bool)
        same = kinds["gram"][1:] == kinds["gram"][:-1]
        edge[1:] |= same
        edge[:-1] |= same
        of_gram = np.cumsum(np.append(True, ~same))[: len(kinds)]
        common = (np.bincount(of_gram)[of_gram] > most_around)[edge]
        edge = kinds[edge]
        both = np.concatenate([settled, edge])
        gram = np.concatenate([np.zeros(len(settled), np.int64), ((edge["gram"] | np.uint64(3)) - np.uint64(2) * ~common).view(np.int64)])  # bit 0: not settled, bit 1: common
        return pa.table({"doc_id": both["doc_id"], "text_key": both["text_key"].astype(np.int64), "gram": gram, "span": _spans(both)})

    met = saved(docs.mapInArrow(anchor_rows, "part long, n long, gram binary, around binary, places binary").groupBy("part").applyInArrow(meet, "doc_id long, text_key long, gram long, span long"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "doc_id", "text_key", "start", "around", "repeated"]
        common: list[tuple[int, int, int, bytes]] = []

        def strings() -> Iterator[pa.RecordBatch]:
            for rows, repeated in zip(common_strings(common, least), (False, True), strict=True):
                gram = rows["gram"] + np.arange(len(rows), dtype=np.uint64) * np.uint64(repeated)  # settled ones may go anywhere
                columns = gram.view(np.int64), rows["doc_id"], rows["text_key"].astype(np.int64), rows["at"].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.nulls(len(rows), pa.binary()), pa.array(np.full(len(rows), repeated))], names=names)

        for batch in batches:
            found = []
            for doc_id, key, text, edges in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "own_key", "text", "edges")), strict=True):
                data, doc_id = text.encode(), NO_ID if doc_id is None else doc_id
                for e in edges:
                    start = e["span"] >> 8
                    around = data[start : start + (e["span"] & 255)]
                    if e["gram"] & 2:
                        common.append((doc_id, key, start, around))
                    else:
                        found.append((e["gram"], doc_id, key, start, around, False))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=names)
            if len(common) > MOST_AROUND:
                yield from strings()
                common.clear()
        if common:
            yield from strings()

    def settle(table: pa.Table) -> pa.Table:
        by_hash = table["around"].is_null()
        strings, table = table.filter(by_hash), table.filter(table["around"].is_valid())
        own = np.zeros(len(strings), _ANCHOR)
        for column, name in (("doc_id", "doc_id"), ("text_key", "text_key"), ("at", "start")):
            own[column] = strings[name].to_numpy()
        own["gram"] = strings["gram"].to_numpy().view(np.uint64)
        repeated = strings["repeated"].to_numpy()
        later, _, first = _first_of(own[~repeated], ("gram",))
        later = np.concatenate([own[repeated], later[~first]])
        later = pa.table({"doc_id": later["doc_id"], "text_key": later["text_key"].astype(np.int64), "span": (later["at"].astype(np.int64) << 8) + least})
        if not len(table):
            return later
        ids, keys, start = (table[c].to_numpy() for c in ("doc_id", "text_key", "start"))
        text, offset = repeated_suffixes(table["around"].to_pylist(), ids, start, least)
        order = np.lexsort((offset, text))
        text, offset = text[order], offset[order]
        begins = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (offset[1:] != offset[:-1] + 1))[: len(text)])
        ends = np.append(begins[1:], len(text)) - 1
        spans = ((start[text[begins]] + offset[begins]) << 8) + offset[ends] - offset[begins] + least
        return pa.concat_tables([later, pa.table({"doc_id": ids[text[begins]], "text_key": keys[text[begins]], "span": spans})])

    # Both joins read the same shuffled texts: they are planned in one query and alike, so Spark moves the texts once.
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("own_id"), F.col("text_key").alias("own_key"))
    with_texts = lambda frame, column: texts.join(
        frame.groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).agg(column).hint("merge"), ["own_id", "own_key"], "left")
    edges = met.where("gram <> 0")
    size = F.when(F.col("gram").bitwiseAND(2) == 0, least + least // 2).otherwise(40 * (least // 2 + 1))
    pieces = 1 + (edges.agg(F.sum(size)).first()[0] or 0) // PART_BYTES
    wanted = with_texts(edges, F.collect_list(F.struct("gram", "span")).alias("edges")).where("edges IS NOT NULL")
    surroundings = wanted.select("doc_id", "own_key", "text", "edges").mapInArrow(cut, "gram long, doc_id long, text_key long, start long, around binary, repeated boolean")
    at_edges = surroundings.groupBy(F.pmod(F.xxhash64("gram"), F.lit(pieces))).applyInArrow(settle, "doc_id long, text_key long, span long")
    spans = met.where("gram = 0").select("doc_id", "text_key", "span").unionByName(at_edges)
    return with_texts(spans, F.collect_list("span").alias("spans")).select("doc_id", "text", "spans")


def merged(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal runs that the spans cover."""
    spans = np.sort(spans)
    starts, ends = spans >> 8, np.maximum.accumulate((spans >> 8) + (spans & 255))
    begins = np.append(True, starts[1:] > ends[:-1])
    return starts[begins], ends[np.append(np.flatnonzero(begins)[1:] - 1, len(ends) - 1)]


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when repeated passages of 100 bytes or more are cut out."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                data = text.encode()
                kept, removed, runs = hashlib.sha256(), 0, 0
                at = 0
                if spans.is_valid:
                    starts, ends = merged(spans.values.to_numpy())
                    removed, runs = int((ends - starts).sum()), len(starts)
                    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
                        kept.update(data[at:a])
                        at = b
                kept.update(data[at:])
                rows.append((len(data), removed, runs, kept.hexdigest()))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows, strict=True))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return repeated_spans(read_table(spark, data_dir, "documents")).mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
