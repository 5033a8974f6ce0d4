"""Finding credentials in text.

Three patterns find assignments to password-like names, access keys and long hex strings. The
token-efficiency test adds what no pattern knows: a vocabulary learned from ordinary text spends few
characters per token on random strings. Digests of the usual lengths, UUIDs and plain identifiers
(words, dates and numbers joined by punctuation) are excluded from it. Letters count as words only where
the vocabulary is efficient on them, so random letters in groups are still found.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.texts import read_table, text_blocks, tokenizer_path

SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long"
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: The token-efficiency test looks at strings of this many characters with at most this many characters per token.
RANDOM_CHARS, RANDOM_RATIO = 16, 2.2
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{RANDOM_CHARS},}}")
#: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hex, UUIDs, and words or numbers joined by punctuation.
DIGEST = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
_NAME = "(?:[A-Za-z][a-z]*+(?:[A-Z][a-z]++)*+|[A-Z]++|[0-9]++)"
IDENTIFIER = re.compile(rf"[+/_=-]*+{_NAME}(?:[+/_=-]++{_NAME})*+[+/_=-]*+")
#: Letters of an identifier that must read as words. Single ones, as in a/b/c, tell nothing.
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: The vocabulary's rule for cutting text before merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points, by start, then kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def is_identifier(s: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a string is made of numbers and of letters that the vocabulary knows as words, in any case."""
    if not IDENTIFIER.fullmatch(s):
        return False
    parts = [p for p in PART.findall(s) if len(p) > 1]
    tokens = sum(min(len(encoding.encode_ordinary(p)), len(encoding.encode_ordinary(f" {p.lower()}"))) for p in parts)
    return not parts or sum(map(len, parts)) > RANDOM_RATIO * tokens


def random_spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """Strings on which the vocabulary is inefficient."""
    found = []
    for m in CANDIDATE.finditer(text):
        s = m[0]
        if not DIGEST.fullmatch(s) and len(s) <= RANDOM_RATIO * len(encoding.encode_ordinary(s)) and not is_identifier(s, encoding):
            found.append((m.start(), 3, m.end()))
    return found


def find_secrets(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its spans as `kind:start:end`, comma-joined; a null or empty text has none.

    `base_sha256` digests the spans that the three patterns find. Spans may overlap: a random string
    assigned to a password is reported by both kinds.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(tokenizer_path(tokenizer_dir, "byte_bpe_50k.tiktoken"))
        joined = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        for block, _, _ in text_blocks(batches, "text"):
            rows = []
            for text in block.column("text").to_pylist():
                base = pattern_spans(text or "")
                extra = random_spans(text or "", encoding)
                kinds = [kind for _, kind, _ in base]
                rows.append((*map(kinds.count, range(3)), hashlib.sha256(joined(base).encode()).hexdigest(), joined(sorted(base + extra)), len(extra)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], names=[c.split()[0] for c in SCHEMA.split(", ")])

    return docs.selectExpr(f"CAST(`{id_column}` AS long) AS doc_id", f"`{text_column}` AS text").mapInArrow(scan, SCHEMA)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return find_secrets(read_table(spark, data_dir, "documents"))
