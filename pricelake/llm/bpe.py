"""Exact BPE encoding that reuses the ids of text which documents share.

A rolling hash over the last bytes cuts every text where its content says so. Copies and shared passages
are thus cut alike wherever they lie, and each worker encodes such a chunk once. Encoded alone, a chunk may
get other ids at its ends than inside its text, so joins are repaired: the text around a join is encoded
again, from the last white space before it to the first one after it. There both sides agree exactly with
the whole text, since no token, special token or composed character goes across a space or newline. Where a
chunk has no white space, the repair goes on into the next one, up to the whole text if need be.

A null text counts as empty and has no ids. Repeated rows are encoded each; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.hashing import BYTES
from pricelake.llm.texts import read_table, text_blocks, tokenizer_path

#: Chunks have about 2**CHUNK_BITS bytes on average, and no fewer than LEAST_CHUNK except at a text's ends.
CHUNK_BITS, LEAST_CHUNK = 8, 64
#: Chunks a worker remembers since it last made room, beside those used again before: about 100 MB in all.
MOST_CHUNKS = 50_000
#: Words a worker remembers before it starts anew: about 100 MB.
MOST_WORDS = 500_000
_WINDOW = 32
_SPACES = (b" ", b"\n")
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


def content_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Ascending places where the texts in `data` are cut, their own starts and ends included.

    A place depends on the `_WINDOW` bytes before it alone, and never lies inside a character.
    """
    rolling = (BYTES >> np.uint64(32)).astype(np.uint32)[data]
    width = 1
    while width < _WINDOW:  # each pass doubles the bytes that a hash covers
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    places = np.flatnonzero(rolling[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) + 1
    places = places[(data[places] & 0xC0) != 0x80]
    places = places[np.diff(places, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    own = np.searchsorted(offsets, places, "right") - 1
    return np.union1d(places[places - offsets[own] >= _WINDOW], offsets)


class ReusingEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on each whole text."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.names = {number: name for name, number in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        #: Text to (its ids, bytes of them before its first white space, bytes of them up to its last one).
        self.recent: dict[bytes, tuple[bytes, int, int]] = {}
        self.earlier: dict[bytes, tuple[bytes, int, int]] = {}
        #: What new chunks are put together from.
        self.words: dict[bytes, bytes] = {}

    def _encode(self, texts: set[bytes]) -> dict[bytes, tuple[bytes, int, int]]:
        """All the texts' entries, remembered ones first."""
        found = {}
        for text in texts:
            entry = self.recent.get(text) or self.earlier.get(text)
            if entry:
                found[text] = entry
        new = {text: text.replace(b"\n", b" ").split(b" ") for text in texts - found.keys()}
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        self._learn(list(set().union(*new.values()).difference(self.words)))
        for text, own in new.items():
            parts = [*map(self.words.__getitem__, own)]
            ids = b"".join(parts)
            found[text] = ids, len(parts[0]), len(ids) - len(parts[-1])
        if len(self.recent) > MOST_CHUNKS:
            self.recent, self.earlier = {}, self.recent
        self.recent.update(found)
        return found

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words, the text between spaces and newlines."""
        encodings = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.words.update(zip(words, [np.array(e.ids, "<u4").tobytes() for e in encodings], strict=True))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Ids of the texts that lie one after another in UTF-8 `data`."""
        blob, cuts = data.tobytes(), content_cuts(data, offsets)
        spaces = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))
        firsts = spaces[np.searchsorted(spaces, cuts[:-1])].tolist() if len(cuts) > 1 else []
        lasts = np.append(spaces[-1:], spaces)[np.searchsorted(spaces, cuts[1:])].tolist()
        starts, chunk, plans = cuts.tolist(), 0, []
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            parts: list[tuple[bytes, bool, bool]] = []  # text, and whether its ids count before its first and after its last white space
            loose = begin  # from here on, ids are still open
            while begin < end and starts[chunk] < end:
                start, stop = starts[chunk], starts[chunk + 1]
                if firsts[chunk] < stop:  # it has white space
                    alone = loose == start == begin
                    if not alone:
                        parts.append((blob[loose : firsts[chunk]], True, True))
                    parts.append((blob[start:stop], alone, stop == end))
                    loose = end if stop == end else lasts[chunk]
                chunk += 1
            if loose < end:
                parts.append((blob[loose:end], True, True))
            plans.append(parts)
        entries = self._encode({part[0] for parts in plans for part in parts})
        return [b"".join([entries[t][0][None if head else entries[t][1] : None if tail else entries[t][2]] for t, head, tail in parts]) for parts in plans]

    def decode(self, ids: bytes) -> str:
        """As the tokenizer decodes, special tokens included; this vocabulary's tokens are set apart by spaces."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def reusing_encoder(path: str) -> ReusingEncoder:
    return ReusingEncoder(path)


def encode_documents(docs: DataFrame, file: str = "word_bpe_49k.json", tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids (little-endian unsigned 32-bit integers) and the text they decode to."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = reusing_encoder(tokenizer_path(tokenizer_dir, file))
        for block, data, offsets in text_blocks(batches, "text"):
            ids = encoder.encode(data, offsets)
            columns = [block.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text").mapInArrow(encode, SCHEMA)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text they decode to."""
    rows = encode_documents(read_table(spark, data_dir, "documents"))
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
