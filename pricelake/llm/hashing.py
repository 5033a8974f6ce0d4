"""Vectorised hashes of byte spans, words and word shingles over a block of texts.

A span's hash is a polynomial over random per-byte values, modulo 2**64, from running sums, then
mixed. Equal spans have equal hashes in every process; different ones collide by chance about once in
2**64 comparisons.
"""

from __future__ import annotations

from functools import cache

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607)).integers(0, 2**64, 257, np.uint64, endpoint=False)
BYTES = _RANDOM[:256]
#: The same with A-Z valued as a-z.
BYTES_LOWER = BYTES.copy()
BYTES_LOWER[65:91] = BYTES[97:123]
_BASE = int(_RANDOM[256]) | 1
_INVERSE = pow(_BASE, -1, 2**64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SEGMENT = 1 << 19


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = BYTES) -> np.ndarray:
    """Hashes of data[start:end], for starts in ascending order; memory follows the longest span, not the data."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(starts, low + _SEGMENT))
        high = int(ends[at:to].max())
        n = 1 << max(20, int(high - low).bit_length())  # few different lengths, so that the powers are kept
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * _powers(_BASE, n)[: high - low], out=sums[1:])
        s = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[s]) * _powers(_INVERSE, n)[s]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, text number) of the words of texts that lie one after another; none crosses texts.

    `between` marks the bytes that no word holds.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    first[offsets[full]] = inside[offsets[full]]
    last[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words, by its first word; the caller leaves out runs that cross texts."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_BASE) + word_hashes[k : k + n])
    return out
