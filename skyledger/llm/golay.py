"""Fuzzy hashing with the binary Golay code (Berkovich and El-Qawasmeh, Computer Journal 2000).

Every 23-bit word is within Hamming distance 4 of either one or six of the 4,096 codewords. Two
words within distance 2 of each other always share one of those codewords, so the 12-bit codeword
indices can be used as error-tolerant join keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
_CHECK_BITS = WORD_BITS - INDEX_BITS
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0xC75


def flip_masks(width: int, max_flips: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``max_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(width), count)
    ]


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (zero for codewords)."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) * (_GENERATOR << shift))
    return words


@dataclass(frozen=True)
class GolayDecoder:
    """Lookup table from each syndrome to the six error patterns that give nearby codewords."""

    corrections: np.ndarray

    @classmethod
    def build(cls) -> GolayDecoder:
        """Build the table by grouping all error patterns of up to four bits by syndrome."""
        errors = np.array(flip_masks(WORD_BITS, 4))
        error_syndromes = syndromes(errors)
        groups = np.split(
            errors[np.argsort(error_syndromes)],
            np.cumsum(np.bincount(error_syndromes))[:-1],
        )
        return cls(np.array([np.resize(group, 6) for group in groups]))

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word, all equal if only one codeword is in range."""
        return (words[:, None] ^ self.corrections[syndromes(words)]) >> _CHECK_BITS
