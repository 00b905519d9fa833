"""64-bit hashing of words and word n-grams. All arithmetic is modulo 2**64."""

from collections.abc import Sequence

import numpy as np
import xxhash

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class RollingHash:
    """Karp-Rabin hashes of a sequence's n-grams, computed in one pass for any n-gram length."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes)), out=self._sums[1:])
        self._inverses = _powers(_INVERSE_BASE, len(hashes))

    def runs(self, length: int) -> np.ndarray:
        """Return the hash of every full window of ``length`` elements, by start position."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
