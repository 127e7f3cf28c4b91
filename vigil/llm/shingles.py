"""Word shingles of whole texts as 64-bit hashes, for use inside Python tasks.

Words are runs of characters other than the ASCII space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. ``bytes.lower`` and ``bytes.split`` follow
exactly these two rules on UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIERS = np.random.default_rng(20).integers(1, 2**63, 64, dtype=np.uint64) * 2 + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Word -> 64-bit hash, computed on first use; emptied when it holds ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of ``text``, in order; none for a missing text."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.full(count, min(len(words), width), np.uint64)
    for i in range(min(width, len(words))):
        total = mix(total + words[i : i + count] * _MULTIPLIERS[i])
    return np.unique(total)
