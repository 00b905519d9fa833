"""Word shingle sets and their MinHash and parity bitmap sketches for similarity joins."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash

from shopmill.llm.hashing import RollingHash, mix_bits, hash_words

MINWISE_TOKENS = 128

_PERMUTATIONS = (
    mix_bits(np.arange(1, MINWISE_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLES_PER_BATCH = 2048
_PARITY_BITS_PER_SHINGLE = 4
_MAX_PARITY_BITS = 2**17


@dataclass(frozen=True)
class Shingling:
    """Matches texts whose ``words``-word shingle sets meet a Jaccard similarity ``threshold``.

    Words are split on ASCII whitespace, ignoring ASCII case. A text shorter than the shingle size
    has one shingle, and a text with no words has none.
    """

    words: int
    threshold: Fraction

    def are_alike(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        a, b = self._shingles(left), self._shingles(right)
        return self._is_close(len(a), len(b), len(a) + len(b) - 2 * len(a & b))

    def may_be_alike(
        self, size: int, parity: np.ndarray, other_sizes, other_parities: np.ndarray
    ):
        """Compare a sketch against one or more of the same width, with no false negatives.

        Each bit that differs between two parity bitmaps implies a shingle present in only one set.
        """
        hamming_distance = np.bitwise_count(parity ^ other_parities).sum(
            axis=-1, dtype=np.int64
        )
        return self._is_close(
            size, other_sizes, np.maximum(hamming_distance, abs(other_sizes - size))
        )

    def sketch(
        self, text: bytes
    ) -> tuple[int, bytes | None, bytes | None, bytes | None]:
        """Return the shingle set's size, 128-bit digest, MinHash signature and parity bitmap."""
        if not (words := text.lower().split()):
            return 0, None, None, None
        rolling_hashes = RollingHash(hash_words(words)).runs(
            min(self.words, len(words))
        )
        hashes = np.sort(mix_bits(rolling_hashes))
        hashes = hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

        hashes32 = hashes.astype(np.uint32)
        batch_minima = [
            np.outer(_PERMUTATIONS, hashes32[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for start in range(0, len(hashes32), _SHINGLES_PER_BATCH)
        ]
        signature = np.min(batch_minima, axis=0).astype(np.uint16)

        target_bits = min(
            max(_PARITY_BITS_PER_SHINGLE * len(hashes), 64), _MAX_PARITY_BITS
        )
        n_bits = 2 ** math.ceil(math.log2(target_bits))
        counts = np.bincount(
            (hashes >> 32).astype(np.int64) & (n_bits - 1), minlength=n_bits
        )
        parity = np.packbits(counts.astype(np.uint8) & 1)
        digest = xxhash.xxh3_128_digest(hashes.tobytes())
        return len(hashes), digest, signature.tobytes(), parity.tobytes()

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.words, len(words)))), strict=False)
        )

    def _is_close(self, size, other_size, n_differing):
        total = size + other_size
        numerator, denominator = self.threshold.as_integer_ratio()
        return denominator * (total - n_differing) >= numerator * (total + n_differing)


def fold_bitmap(parity: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap to ``n_bytes``, equivalent to sketching the set at that width."""
    return np.bitwise_xor.reduce(
        np.frombuffer(parity, np.uint64).reshape(-1, n_bytes // 8)
    )
