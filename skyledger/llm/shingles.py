"""Hashed word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

from skyledger.llm.columns import blank_separated_words

_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once until the table is full and starts anew."""

    LIMIT = 250_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scramble(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all ``size``-word shingles.

    A text of fewer words has one shingle, all of it; one without words has none.
    """
    words = hashes.of(blank_separated_words(text))
    if not len(words):
        return words
    width = min(size, len(words))
    value = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        value = scramble(value * _MIX + words[k : len(words) - width + 1 + k])
    return np.unique(value)
