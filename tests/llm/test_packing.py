"""Packed pieces against the tokenizer on whole texts."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelake.llm import packing
from pricelake.llm.texts import tokenizer_path


@pytest.mark.parametrize("special", [True, False])
def test_every_id_lies_in_one_piece(spark, special):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y\n", None, "", "some words, again. " * 40, "two  spaces", "é 中文\ttab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    plain = Tokenizer.from_file(tokenizer_path(None, "byte_bpe_50k.json"))
    plain.encode_special_tokens = not special
    pieces, places = {}, {}
    for r in packing.pack_documents(docs, window=32, special_tokens=special).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for number, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected = [(s, len(ids[s : s + 32]), zlib.crc32(ids[s : s + 32].tobytes()), len(ids)) for s in range(0, len(ids), 32)]
        assert sorted(pieces[number]) == expected
    for sequence in places.values():  # gapless from 0, and no longer than the window
        ends = [0, *np.cumsum([length for _, length in sorted(sequence)]).tolist()]
        assert [offset for offset, _ in sorted(sequence)] == ends[:-1] and ends[-1] <= 32
