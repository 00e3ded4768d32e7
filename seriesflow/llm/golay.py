"""Fuzzy join keys for 64-bit fingerprints, based on the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. Decoding a word and its 23
one-bit neighbours gives one or six codewords. Two words within distance 2 always share at least one: the
codeword of an intermediate word.
"""

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
NEARBY_CODEWORDS = 6

# Bit offset and width of each fingerprint segment. Segments are zero-padded to a full word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GUARANTEED_DISTANCE = 3


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return six codeword indices per word, nearest first, and the number of valid entries."""
    corrections, counts = _build_correction_table()
    syndromes = _syndromes(words)
    return (words[:, None] ^ corrections[syndromes]) >> CHECK_BITS, counts[syndromes]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys, about 47 per fingerprint. Any two within Hamming distance 3 share a key.

    Three bit errors either leave a segment intact or fall one in each segment. In the first case, some intact
    segment is cyclically followed by one with at most two errors, so each segment's exact value is paired with
    each nearby index of the next. In the second, every segment has even parity in one fingerprint and odd in
    the other, so the indices of all three are combined, using only the nearest for an even-parity segment.
    """
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    indices, counts = zip(*map(nearby_indices, segments))
    slots = np.arange(NEARBY_CODEWORDS)

    keys, valid_masks = [], []
    for idx, segment in enumerate(segments):
        next_idx = (idx + 1) % len(SEGMENTS)
        keys.append(
            (idx << WORD_BITS | segment[:, None]) << INDEX_BITS | indices[next_idx]
        )
        valid_masks.append(slots < counts[next_idx][:, None])

    combined_keys = np.ones((len(fingerprints), 1), np.int64)
    combined_mask = np.ones((len(fingerprints), 1), bool)
    for segment, nearby, count in zip(segments, indices, counts):
        segment_mask = (
            slots < np.where(np.bitwise_count(segment) & 1, count, 1)[:, None]
        )
        combined_keys = (
            combined_keys[:, :, None] << INDEX_BITS | nearby[:, None]
        ).reshape(len(fingerprints), -1)
        combined_mask = (combined_mask[:, :, None] & segment_mask[:, None]).reshape(
            len(fingerprints), -1
        )

    rows, columns = np.nonzero(np.hstack([*valid_masks, combined_mask]))
    return rows, np.hstack([*keys, combined_keys])[rows, columns]


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for a codeword."""
    for bit in reversed(range(INDEX_BITS)):
        words = words ^ (words >> CHECK_BITS + bit & 1) * (GENERATOR_POLYNOMIAL << bit)
    return words


@cache
def _build_correction_table() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, return the XOR masks to its nearby codewords, nearest first, and their count."""
    single_bits = [1 << bit for bit in range(WORD_BITS)]
    error_patterns = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(single_bits, weight)]
    )
    error_by_syndrome = error_patterns[np.argsort(_syndromes(error_patterns))]
    flips = np.array([0, *single_bits])
    corrections = (
        flips
        ^ error_by_syndrome[np.arange(len(error_patterns))[:, None] ^ _syndromes(flips)]
    )
    distinct = [list(dict.fromkeys(row)) for row in corrections.tolist()]
    return np.array([np.resize(row, NEARBY_CODEWORDS) for row in distinct]), np.array(
        list(map(len, distinct))
    )
