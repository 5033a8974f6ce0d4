"""Document quality by rules on words and by tokeniser fertility.

A public vocabulary was fitted to ordinary text, so its behaviour measures how ordinary a text is:
letters per token fall on symbol-laden, shouted or random text, the byte-fallback share rises on
broken encodings, and the entropy of the tokens falls on repetition. Each language or script has its
own band of accepted values, since vocabularies serve them differently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.hashing import shingles, span_hashes, words
from pricelake.llm.texts import read_table, text_blocks, tokenizer_path

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
          "written_in string, letters_per_token double, byte_share double, token_entropy double")


class Band(NamedTuple):
    """Accepted values; entropy is relative to the most that the number of tokens allows."""

    letters_per_token: float
    byte_share: float
    entropy: float


#: By language where its function words tell it, else by script. Least letters per token lie about a
#: sixth below those of ordinary text. Scripts that the vocabulary spells mostly in bytes have hardly any
#: letters per token by nature, so only entropy judges them.
BANDS: Mapping[str, Band] = {
    "english": Band(1.85, 0.05, 0.45),
    "german": Band(1.75, 0.05, 0.45),
    "french": Band(1.62, 0.05, 0.45),
    "spanish": Band(1.62, 0.05, 0.45),
    "vietnamese": Band(0.95, 0.05, 0.45),
    "yoruba": Band(0.68, 0.25, 0.45),
    "azerbaijani": Band(1.33, 0.05, 0.45),
    "latin": Band(1.45, 0.05, 0.45),
    "cyrillic": Band(1.03, 0.05, 0.45),
    "greek": Band(0.7, 0.3, 0.4),
    "other": Band(0.2, 1.0, 0.3),
    "bytes": Band(0.0, 1.0, 0.3),
}
#: Frequent words that only one of the languages has.
FUNCTION_WORDS = {
    "english": frozenset("the and of to is that with for was are this by be it".split()),
    "german": frozenset("der die und das ist nicht den dem von zu mit auf eine auch".split()),
    "french": frozenset("le les des et une est dans pour du au qui sur avec".split()),
    "spanish": frozenset("el los y una del las por con para como se".split()),
    "vietnamese": frozenset("và của là những được người không một các với trong đã này cho có".split()),
    "yoruba": frozenset("ní àti ó sì tí kí wọ́n àwọn fún láti jẹ́ kò".split()),
    "azerbaijani": frozenset("və üçün ilə həm çox olaraq lakin".split()),
}
_SCRIPTS = {"latin": re.compile("[A-Za-zÀ-ɏ]+"), "cyrillic": re.compile("[Ѐ-ԯ]+"), "greek": re.compile("[Ͱ-Ͽ]+")}
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 8
MOST_WORDS = 600_000


def repeated_words(word_hashes: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside 8-word windows that the text has twice or more."""
    runs = shingles(word_hashes, REPEAT_WINDOW)
    inside = np.flatnonzero(text_of[: len(runs)] == text_of[REPEAT_WINDOW - 1 :][: len(runs)]) if len(runs) else np.zeros(0, int)
    order = inside[np.lexsort((runs[inside], text_of[inside]))]
    same = (runs[order][1:] == runs[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    again = np.zeros(len(order), bool)
    again[1:] |= same
    again[:-1] |= same
    edges = np.zeros(len(word_hashes) + 1, np.int64)
    np.add.at(edges, order[again], 1)
    np.add.at(edges, order[again] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.bincount(text_of[covered], minlength=n_texts)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip("\x20\t\n\v\f\r")]
    return len(lines) - len(set(lines))


class Fertility:
    """Token statistics of texts, through a cache of words."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        self.is_byte = np.array([self.model.is_byte(i) for i in range(size)])
        self.letters = np.array([sum(map(str.isalpha, self.model.id_to_piece(i))) * (not self.is_byte[i]) for i in range(size)])
        self.pieces: dict[str, bytes] = {}

    def measure(self, texts: list[str]) -> Iterator[tuple[str, float, float, float]]:
        """(language or script, letters per token, byte-fallback share, relative entropy); zeros without words.

        A letter spelled in bytes is no letter here: it shows in the byte-fallback share.
        """
        if len(self.pieces) > MOST_WORDS:
            self.pieces.clear()
        split = [t.split() for t in texts]
        distinct = [set(own) for own in split]
        new = list(set().union(*distinct).difference(self.pieces))
        self.pieces.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self.model.encode(new, num_threads=1)), strict=True))
        for text, own, some in zip(texts, split, distinct, strict=True):
            ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, own)), "<u4")
            if not len(ids):
                yield "other", 0.0, 0.0, 0.0
                continue
            counts = np.bincount(ids)
            share = counts[counts > 0] / len(ids)
            entropy = -(share * np.log2(share)).sum() / max(1.0, np.log2(min(len(ids), len(self.is_byte))))
            kind, byte_share = written_in(text, some), float(self.is_byte[ids].mean())
            if kind == "other" and byte_share > 0.5 and 3 * sum(map(str.isalpha, text)) >= sum(map(len, own)):
                kind = "bytes"  # letters, not emoji or broken characters
            yield kind, float(self.letters[ids].mean()), byte_share, float(entropy)


@cache
def fertility(path: str) -> Fertility:
    return Fertility(path)


def written_in(text: str, distinct_words: set[str]) -> str:
    """The language with most function words, else the script of at least half of the letters, else `other`."""
    votes = {name: len(known & distinct_words) for name, known in FUNCTION_WORDS.items()}
    most = max(votes, key=votes.__getitem__)
    if votes[most]:
        return most
    letters = {name: sum(map(len, pattern.findall(text))) for name, pattern in _SCRIPTS.items()}
    most = max(letters, key=letters.__getitem__)
    return most if letters[most] and 2 * letters[most] >= sum(map(str.isalpha, text)) else "other"


def accepted(kind: str, per_token: float, byte_share: float, entropy: float, bands: Mapping[str, Band] = BANDS) -> bool:
    band = bands.get(kind, bands["other"])
    return per_token >= band.letters_per_token and byte_share <= band.byte_share and entropy >= band.entropy


def judge_documents(docs: DataFrame, bands: Mapping[str, Band] = BANDS, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: word and line counts, the base rules, the fertility measures and the verdict.

    The base rules fail texts under 20 words (null and empty ones too) and texts with more than 30 % of
    their words in repeated 8-word windows. `kept` needs them passed and the fertility in its band.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = fertility(tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")).measure
        for block, data, offsets in text_blocks(batches, "text"):
            n = block.num_rows
            starts, ends, text_of = words(data, offsets)
            n_words = np.bincount(text_of, minlength=n)
            code_points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            word_chars = np.bincount(text_of, code_points[ends] - code_points[starts], n).astype(np.int64)
            symbols = np.append(0, np.cumsum(SYMBOLS[data]))
            repeats = repeated_words(span_hashes(data, starts, ends), text_of, n)
            failed = (n_words < 20) | (100 * repeats > 30 * n_words)
            texts = [t or "" for t in block.column("text").to_pylist()]
            measured = list(measure(texts))
            kept = [not f and accepted(*m, bands) for f, m in zip(failed, measured, strict=True)]
            columns = [n_words, word_chars, symbols[offsets[1:]] - symbols[offsets[:-1]], [repeated_lines(t) for t in texts], repeats, failed, kept, *zip(*measured, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, columns)], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text").mapInArrow(judge, SCHEMA)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like ordinary text."""
    return judge_documents(read_table(spark, data_dir, "documents"))
