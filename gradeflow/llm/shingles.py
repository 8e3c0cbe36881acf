"""Word shingles of whole texts as 64-bit hashes.

Words are runs of characters other than space and the ASCII controls tab to
carriage return; A-Z count as a-z.  A text's set holds its distinct runs of
``width`` words; a text with fewer words is one shingle, and a text without
words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, in text order, repeats included."""
    if not len(words):
        return words
    span = min(width, len(words))
    n = len(words) - span + 1
    h = np.full(n, span, np.uint64)
    for i in range(span):
        h = h * _ODD + words[i:i + n]
        h ^= h >> np.uint64(29)
    return mix(h)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(word_hashes(text), width))
