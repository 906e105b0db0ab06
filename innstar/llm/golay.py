"""Fuzzy hashing with the binary Golay code.

This is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords, which have minimum distance 7. If two words that differ in one bit decode differently,
each is at distance 3 from its own codeword and 4 from the other's. Those codewords differ in seven
bits, so exactly one has odd weight. To guarantee a shared key, only the word that decodes to the
odd-weight codeword needs to also emit the five codewords at distance 4 from it.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


class GolayHasher:
    """Hashes 23-bit words so that any two within Hamming distance 1 share a key."""

    def __init__(self):
        indices = range(1 << INDEX_BITS)
        check_bits = [_remainder(i << CHECK_BITS) for i in indices]
        self._checks = np.array(check_bits)
        self._is_odd = np.array(
            [(i ^ check_bits[i]).bit_count() % 2 == 1 for i in indices]
        )
        # Error patterns of up to four bits for each syndrome, in ascending Hamming weight.
        errors = [[] for _ in range(1 << CHECK_BITS)]
        for weight in range(5):
            for bits in combinations(range(WORD_BITS), weight):
                error = sum(1 << bit for bit in bits)
                errors[_remainder(error)].append(error >> CHECK_BITS)
        self._choices = np.array([len(patterns) for patterns in errors])
        self._errors = np.array(
            [np.resize(patterns, self._choices.max()) for patterns in errors]
        )

    def keys(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word positions, codeword indices), with one or six nearby codewords per word."""
        data_bits = words >> CHECK_BITS
        syndromes = self._checks[data_bits] ^ (words % (1 << CHECK_BITS))
        indices = data_bits[:, None] ^ self._errors[syndromes]
        key_counts = np.where(self._is_odd[indices[:, 0]], self._choices[syndromes], 1)
        positions, cols = np.nonzero(np.arange(indices.shape[1]) < key_counts[:, None])
        return positions, indices[positions, cols]


def _remainder(word: int) -> int:
    while word.bit_length() > CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - CHECK_BITS - 1)
    return word
