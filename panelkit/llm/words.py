"""Words as 64-bit codes, and codes of runs of words, as NumPy arrays."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

BASES = (0x9E3779B97F4A7C17, 0xD6E8FEB86659FD93)


class WordCodes(dict):
    """Codes of words (runs of bytes other than space, tab and line breaks), remembered per
    worker.  The memory is emptied when it holds ``limit`` words; codes never change."""

    def __init__(self, limit: int = 250_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=1)
def word_codes() -> WordCodes:
    """The memory of this worker process, kept from task to task."""
    return WordCodes()


def run_codes(codes: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """A code for each run of ``length`` consecutive words; empty if there are fewer."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for at in range(length):
        mixed = mixed * np.uint64(base) + codes[at : at + n]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
