"""Encoding through shared chunks against the tokenizer on whole texts."""

import os
import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricelake.llm import bpe
from pricelake.llm.texts import text_blocks, tokenizer_path

PATH = tokenizer_path(None, "word_bpe_49k.json")
#: Pieces that tokenise differently next to one another.
PIECES = ["a", "B", "'s", "'", "ll", " ", " ", "\n", "\t", "  ", "é", "́", "<|endoftext|>", "<|endo", "ftext|>", "1", "½", "ΟΔΟΣ", "中文", "　", "\x00", "😀", "‍", "İ", "the", "ing", "#"]


@pytest.mark.parametrize(("bits", "least", "window"), [(3, 1, 4), (8, 64, 32)])
def test_equals_the_tokenizer_on_whole_texts(monkeypatch, bits, least, window):
    for name, value in (("CHUNK_BITS", bits), ("LEAST_CHUNK", least), ("_WINDOW", window), ("MOST_CHUNKS", 500), ("MOST_WORDS", 900)):
        monkeypatch.setattr(bpe, name, value)
    rng, plain, encoder = random.Random(7), Tokenizer.from_file(PATH), bpe.ReusingEncoder(PATH)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(300))) for _ in range(800)] + ["", None, "x" * 20_000, "no-space" * 900, " ", "ab " * 9_000]
    got = [ids for _, data, offsets in text_blocks([pa.record_batch({"text": pa.array(texts, pa.string())})], "text", 50_000) for ids in encoder.encode(data, offsets)]
    for text, ids in zip(texts, got, strict=True):
        expected = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == plain.decode(expected, skip_special_tokens=False)


def test_shared_passages_are_cut_alike_and_encoded_once():
    rng = random.Random(3)
    passage = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(2_000))
    encoder = bpe.ReusingEncoder(PATH)
    sizes = []
    for start in ("one", "another beginning", "third"):
        data = np.frombuffer(f"{start} {passage}".encode(), np.uint8)
        encoder.encode(data, np.array([0, len(data)]))
        sizes.append(len(encoder.recent))
    assert sizes[0] > 50 and sizes[2] - sizes[0] <= 8


def test_documents(spark):
    docs = spark.createDataFrame([(1, "Hello  world", "x"), (2, None, "y"), (None, "Hello  world", "z"), (1, "Hello  world", "x")], "doc_id long, text string, ids string")
    rows = bpe.encode_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in rows) == [(0, 2, "hello</w> world</w>"), (1, 2, "hello</w> world</w>"), (1, 2, "hello</w> world</w>"), (2, 0, "")]
    assert bpe.encode_documents(docs.limit(0)).collect() == []


def test_digests_of_a_folder(spark, odd_dir):
    plain = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect()}
    rows = bpe.document_tokens(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for row in random.Random(1).sample(rows, 150):
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = plain.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest())
