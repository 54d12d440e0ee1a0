"""64-bit hashes of words and word sequences, computed a batch of texts at a time."""

from __future__ import annotations

import numpy as np
import xxhash

from tallyhouse.llm.common import ship_by_value

ship_by_value(__name__)

REMEMBERED = 300_000
FACTOR = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hash of each word seen so far; forgets all when there are too many."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, where that many are left."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(FACTOR) + words[i : i + count]
    return mixed(total)
