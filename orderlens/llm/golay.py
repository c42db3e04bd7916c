"""Join keys guaranteed to match 64-bit fingerprints within Hamming distance 4.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of 4,096 codewords. That
codeword's index is the word's *primary* index. A single bit flip reaches at most five other indices, so probing all
six covers the primary index of every word at distance 1.

Each fingerprint is split into three segments. By the pigeonhole principle, four differing bits either leave one
segment unchanged or put a single error in each of two segments. The first case matches on the segment itself, the
second on a pair of codeword indices. Keys have 21 to 24 bits, so about six in a million unrelated pairs collide.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# Bit offset and width of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_NEIGHBOR_INDICES = 6


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Index error patterns by syndrome. The 2,048 patterns of up to three bits map one-to-one to the syndromes."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(4)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    errors = np.array(patterns)
    return errors[np.argsort(_syndromes(errors))]


_SYNDROME_TABLE = _build_syndrome_table()


def neighbor_indices(words: np.ndarray) -> np.ndarray:
    """Return each word's primary index, then the other indices reachable by one bit flip, padded with -1."""
    flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    errors = _SYNDROME_TABLE[_syndromes(words)[:, None] ^ _syndromes(flip_masks)]
    indices = (words[:, None] ^ flip_masks ^ errors) >> _CHECK_BITS
    primary = indices[:, :1]
    # Each neighboring codeword is at distance 4, so four flips reach it and every fourth sorted entry covers them all.
    neighbors = np.sort(np.where(indices == primary, -1, indices), axis=1)[:, 4::4]
    return np.hstack([primary, neighbors])


def join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all join keys as parallel arrays: fingerprint position, key, and whether the key is primary or a probe.

    If two fingerprints are within ``MAX_DISTANCE``, each has a key that matches a primary join key of the other.
    """
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    tables = [segment[:, None] for segment in segments]
    for first, second in combinations(
        [neighbor_indices(segment) for segment in segments], 2
    ):
        tables.append(
            (first[:, :, None] << _INDEX_BITS | second[:, None, :]).reshape(
                -1, _MAX_NEIGHBOR_INDICES**2
            )
        )
    keys = np.hstack(
        [table | table_id << 2 * _INDEX_BITS for table_id, table in enumerate(tables)]
    )
    is_primary = np.concatenate([np.arange(table.shape[1]) == 0 for table in tables])
    row_indices, col_indices = np.nonzero(keys >= 0)
    return row_indices, keys[row_indices, col_indices], is_primary[col_indices]
