"""Tokenising through a cache of chunks."""

from __future__ import annotations

from functools import cache
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

#: Chunks remembered by a worker before it starts anew: about 200 MB.
MOST_CHUNKS = 1_000_000
#: Byte-level BPE always cuts text before a space or newline that stands alone, so what lies between
#: them is encoded once and remembered, and so is a word apart from the mark behind its last letter.
_MARKS = ".,;:!?"
#: A text with white space of other kinds is encoded whole.
_OTHER_SPACE = ("  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the tokenizer does on the whole text.

    With `special_tokens`, their strings in a text become their ids; else they are ordinary text.
    """

    def __init__(self, path: str, special_tokens: bool = False) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        #: Texts with one of these are encoded whole.
        self.whole_only = (*_OTHER_SPACE, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values() if special_tokens))
        self.newline, *marks = self._whole(["\n", *_MARKS])
        self.marks = dict(zip(_MARKS, marks, strict=True))
        #: Chunks as they follow a space; those that follow a newline begin with it.
        self.chunks: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _lines(self, lines: list[str]) -> list[bytes]:
        """Ids of lines without white space inside, encoded as one text."""
        if not lines:
            return []
        (ids,) = self._whole(["\n".join(lines)])
        breaks = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.newline, "<u4")) * 4
        return [ids[a + 4 : b] for a, b in pairwise([-4, *breaks.tolist(), len(ids)])]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks.clear()
        # A leading newline makes every chunk follow a space or newline; its id is cut off again.
        split = [None if t[-1:] in ("", " ", "\n") or t[0] in " \n" or any(s in t for s in self.whole_only) else f"\n{t}".replace("\n", " \n").split(" ")[1:] for t in texts]
        new = set().union(*[s for s in split if s]).difference(self.chunks)
        marked = {c for c in new if c[-1] in self.marks and c[-2:-1].isalpha()}
        self._remember((new - marked) | {c[:-1] for c in marked}.difference(self.chunks))
        self.chunks.update((c, self.chunks[c[:-1]] + self.marks[c[-1]]) for c in marked)
        whole = iter(self._whole([t for t, s in zip(texts, split, strict=True) if s is None]))
        return [next(whole) if s is None else b"".join(map(self.chunks.__getitem__, s))[4:] for s in split]

    def _remember(self, new: set[str]) -> None:
        after_newline = [c for c in new if c[0] == "\n"]
        after_space = [c for c in new if c[0] != "\n"]
        self.chunks.update(zip(after_space, self._lines([f" {c}" for c in after_space]), strict=True))
        self.chunks.update((c, self.newline + ids) for c, ids in zip(after_newline, self._lines([c[1:] for c in after_newline]), strict=True))


@cache
def chunk_encoder(path: str, special_tokens: bool = False) -> ChunkEncoder:
    return ChunkEncoder(path, special_tokens)
