"""Toxicity scores for texts that hide their insults.

Writers dodge word lists with look-alike characters, spacing and repetition. The filter treats this as
a noisy channel: each disguised word is a lattice of the letters that each character may stand for, and
Viterbi decoding under a character model of the corpus picks the likeliest plain word. The restored
words are then scored by how often they mark toxic texts among labelled ones.

The character model counts letter triples over all texts. The classifier is fitted to a bounded sample
of labelled texts (`MOST_LABELLED`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.hashing import shingles, span_hashes, words
from pricelake.llm.texts import read_table, saved, text_blocks

#: Labelled texts that the classifier is fitted to.
MOST_LABELLED = 10_000
#: Words whose readings a task remembers, the latest ones.
REMEMBERED = 50_000
#: What a character may stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Log-probability of a writer doubling or repeating a letter that the plain word has once.
REPEAT_COST = -1.0
#: Log-probabilities of a word ending between letters that are set apart. Each gives its own likeliest
#: reading, from all words to one, since letter triples alone cut too often.
EDGE_COSTS = (0.0, -1.5, -3.0, -4.5, -6.0, -1e9)
_EDGE = ".,;:?\"()[]{}'<>*#%&/\\~`^=-_"
#: Look-alikes that may also end a sentence, a price or a table cell; a word is read with and without them.
_ENDS = ("!", "!|+", "!$|+")
_JOINTS = re.compile(r"[\W_]+"), re.compile(r"(?:[^\w@$!|+€]|_)+")
_SIGN = rf"[^\s{re.escape(_EDGE)}]"
_SPACED = re.compile(rf"(?<![^\W_])(?:{_SIGN}[ .\-_*]){{2,}}{_SIGN}(?![^\W_])")
_REPEATED = re.compile(r"(.)\1+", re.DOTALL)
_STRETCHED = re.compile(r"(.)\1{2,}", re.DOTALL)
_NUMBER = re.compile(r"[\d.,:/\-]+")
_NONE: frozenset[str] = frozenset()
_LETTER = np.zeros(256, np.int64)
_LETTER[97:123] = _LETTER[65:91] = range(1, 27)


class Model(NamedTuple):
    letters: np.ndarray  # log-probability of a letter (0: a word's edge) after two others
    terms: dict[str, float]  # share of toxic texts among those with the word
    base_rate: float  # and among texts without any of them


def letter_model(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Log-probabilities of letters after two others, counted over all texts (27 x 27 x 27)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for _, data, _ in text_blocks(batches, "text"):
            code = _LETTER[data]
            code = code[(code > 0) | (np.append(1, code[:-1]) > 0)]  # one edge between words
            total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3) if len(code) > 2 else 0
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["code", "n"])

    counts = np.full(27**3, 0.1)
    for code, n in docs.select(F.col(text_column).alias("text")).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n")).collect():  # at most 19,683 rows
        counts[code] += n
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def decode(word: str, letters: list[float], repeats: bool = True, edge: float = 0.0) -> str:
    """The likeliest plain word behind a disguised one in lower case; with `repeats`, writers may say a letter again.

    A space may be a word's edge or nothing, so letters set apart can give several words. `letters` is
    the flat table of `letter_model`.
    """
    paths: dict[tuple[int, bool], tuple[float, tuple | None]] = {(0, False): (0.0, None)}  # by the last two letters, and whether the last one is repeated
    for char in word:
        plain = " " if char == " " else LOOK_ALIKES.get(char, char if char.isalpha() else "")
        if not plain:
            continue
        reached = dict(paths) if char == " " else {}
        for (last, again), (cost, said) in paths.items():
            for letter in plain:
                code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                state, total = (last % 27 * 27 + code, False), cost + letters[last * 27 + code] + (edge if letter == " " else 0.0)
                if state not in reached or total > reached[state][0]:
                    reached[state] = total, (said, letter)
                if repeats and said and said[1] == letter:
                    state, total = (last, True), cost + REPEAT_COST * (not again)
                    if state not in reached or total > reached[state][0]:
                        reached[state] = total, said
        paths = reached
    said = max(((cost + letters[last * 27], said) for (last, _), (cost, said) in paths.items()), key=lambda path: path[0])[1]
    found = []
    while said:
        said, letter = said
        found.append(letter)
    return "".join(reversed(found))


def readings(word: str, letters: list[float]) -> set[str]:
    """Plain words that a disguised one may stand for: the likeliest, and those with repeated letters kept or said once."""
    kept = _STRETCHED.sub(r"\1\1", word)
    kept = kept if kept.isalpha() else decode(kept, letters, repeats=False)
    once = _REPEATED.sub(r"\1", kept)
    if once == kept or (word.isalpha() and len(kept) == len(once) + 1):
        return {kept, once}  # one doubled letter leaves nothing in between
    return {kept, once, decode(word, letters)}


def with_stems(found: set[str]) -> set[str]:
    """The words, and the first four and five letters of longer ones, marked `-`: inflected insults share them."""
    stems = {w[:5] for w in found if len(w) > 5}
    return found | {f"{s}-" for s in stems} | {f"{s[:4]}-" for s in stems}


def chosen(found: set[str], wanted: Mapping[str, float] | None) -> frozenset[str]:
    """The words and their stems; `wanted` ones only, if given."""
    found = with_stems({w for w in found if w.isalpha()})
    return frozenset(found if wanted is None else found & wanted.keys()) or _NONE


def words_of(letters: list[float], wanted: Mapping[str, float] | None, word: str) -> frozenset[str]:
    """What one written word may stand for. A number stands for itself."""
    word = word.strip(_EDGE)
    if word.isalpha():
        return chosen(readings(word, letters) if _REPEATED.search(word) else {word}, wanted)
    forms = {word, *map(word.rstrip, _ENDS)}
    forms.update(*(joint.split(word) for joint in _JOINTS))
    forms = {w for w in forms if not _NUMBER.fullmatch(w)}
    return chosen(forms.union(*(readings(w, letters) for w in forms if not w.isalpha() or _REPEATED.search(w))), wanted)


class Restorer:
    """Distinct plain words of a text and their stems, with disguised ones decoded; of `wanted` words only, if given."""

    def __init__(self, letters: np.ndarray, wanted: Mapping[str, float] | None = None) -> None:
        self.letters = letters.ravel().tolist()
        self.wanted = wanted
        # Holds no reference to this object, so that the memory is free as soon as a task ends.
        self.of_word = lru_cache(REMEMBERED)(partial(words_of, self.letters, wanted))

    def words(self, text: str) -> set[str]:
        text = text.lower()
        apart = {_JOINTS[1].sub(" ", m[0]) for m in _SPACED.finditer(text)}
        spaced = (decode(run, self.letters, edge=edge).split() for run in apart for edge in EDGE_COSTS)
        return set().union(*map(self.of_word, set(text.split())), *(chosen(set(run), self.wanted) for run in spaced))


def is_held_out(id_column: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(F.coalesce(id_column.cast("string"), F.lit(""))) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Model:
    """Learn from the labelled texts that are not held out.

    A word's evidence is the number of toxic and of clean texts with it, where texts with the same
    least word-pair hash count once, so copies of one toxic text don't make its ordinary words
    suspicious. A word counts if at least half of its texts are toxic and chance would hardly give any
    such word. Without labels every text gets the base rate.
    """
    letters = letter_model(docs)
    marked = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~is_held_out(F.col("doc_id")))
    share = min(1.0, most_labelled / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    toxic_share = min(0.5, max(1e-3, marked.agg(F.avg("toxic")).first()[0] or 0.5))

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for block, data, offsets in text_blocks(batches, "text"):
            starts, ends, text_of = words(data, offsets)
            least = np.full(block.num_rows, 2**64 - 1, np.uint64)
            pairs = shingles(span_hashes(data, starts, ends), 2)
            np.minimum.at(least, text_of[: len(pairs)], pairs)
            columns = (block.column("text").to_pylist(), least.view(np.int64).tolist(), block.column("toxic").to_pylist())
            rows = [(w, like, int(toxic)) for text, like, toxic in zip(*columns, strict=True) for w in restorer.words(text or "")]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["word", "like", "toxic"])

    learned = docs.select("doc_id", "text").join(marked, "doc_id").select("text", "toxic").mapInArrow(evidence, "word string, like long, toxic long")
    texts = learned.groupBy("word", "like").agg(F.max("toxic").alias("toxic"))
    terms = saved(texts.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n >= 3"))
    # Chernoff's bound on the chance of so many toxic texts, over all words: below one expected word.
    share, other = F.col("bad") / F.col("n"), 1 - F.col("bad") / F.col("n")
    surprise = F.col("n") * (share * F.log(share / toxic_share) + F.when(other > 0, other * F.log(other / (1 - toxic_share))).otherwise(0.0))
    telling = terms.where((2 * F.col("bad") >= F.col("n")) & (share > toxic_share)).where(surprise > float(np.log(max(2, terms.count()))))
    kept = {word: (bad + 1) / (n + 2) for word, bad, n in telling.collect()}  # at most the words of `most_labelled` texts
    return Model(letters, kept, 0.02)


def _scores(texts: list[str | None], model: Model, restorer: Restorer) -> np.ndarray:
    """Chance that at least one of a text's marked words is meant badly."""
    clean = np.full(len(texts), 1 - model.base_rate)
    for i, text in enumerate(texts):
        for word in restorer.words(text or ""):
            clean[i] *= 1 - model.terms[word]
    return 1 - clean


def score_documents(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score), one row per document; null and empty texts get the base rate."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters, model.terms)
        for block, _, _ in text_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(_scores(block.column("text").to_pylist(), model, restorer))], names=["doc_id", "score"])

    return docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters, model.terms)
        for block, _, _ in text_blocks(batches, text_column):
            yield block.filter(pa.array(_scores(block.column(text_column).to_pylist(), model, restorer) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_documents(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
