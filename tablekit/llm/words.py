"""Words and word n-grams of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of ASCII letters, digits and non-ASCII characters of the lower-cased
text; everything else separates words.  Texts are hashed in slices of half a megabyte,
so memory follows the slice (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SLICE_BYTES = 500_000

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[:128] = [chr(b).isalnum() for b in range(128)]
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def slices(texts: Sequence[str | None], most: int | None = None) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive groups of lower-cased texts of about SLICE_BYTES, and of at most ``most``
    texts if given, with the position of each group's first text.  NULL counts as the empty
    text."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").lower().encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= SLICE_BYTES or len(held) == most:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in reading order, number of words of each text)."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.empty(0, dtype=np.uint64), counts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = _BYTE_CODES[data[inside]] * _powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(codes, first)), counts


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every n-gram, number of n-grams of each text).  A text of 1 to n - 1 words
    has one n-gram, all its words; a text without words has none."""
    padded = np.concatenate([words, np.zeros(n, dtype=np.uint64)])
    grams = np.zeros(len(words), dtype=np.uint64)
    last = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    for k in range(n):
        grams = grams * _MULTIPLIER + np.where(at + k < last, padded[k : k + len(words)], np.uint64(0))
    full = np.where(counts == 0, 0, np.maximum(counts - n + 1, 1))
    first = np.cumsum(counts) - counts
    keep = at - np.repeat(first, counts) < np.repeat(full, counts)
    return mix(grams[keep]), full
