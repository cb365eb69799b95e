"""Golay-code join keys: any two fingerprints within Hamming distance four share at least one.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. Decoding a word and its 23 single-bit neighbours gives one or six codewords. Two
words that differ in at most two bits have overlapping neighbourhoods, so they share a codeword.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, either
no segment differs in more than two, and they share a triple of codewords; or one segment differs in
three or four, and they match exactly on a second segment and share a codeword of the third. These
triples and pairs are the join keys. Each fingerprint has about 180 keys of 33 to 36 bits, so two
unrelated fingerprints collide with a probability of about one in three million.
"""

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_MAX_NEARBY_CODEWORDS = 6
_BIT_FLIP_MASKS = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _polynomial_remainder(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return tables of check bits by codeword index and error patterns by syndrome."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(_WORD_BITS), weight)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    check_bits = _polynomial_remainder(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
    return check_bits, error_patterns[np.argsort(_polynomial_remainder(error_patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the codeword nearest to each of the 23-bit ``words``."""
    check_bits, error_patterns = _build_lookup_tables()
    syndromes = check_bits[words >> _CHECK_BITS] ^ words & ((1 << _CHECK_BITS) - 1)
    return (words ^ error_patterns[syndromes]) >> _CHECK_BITS


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each word and its neighbours to distinct codeword indices, padded to six with -1."""
    indices = np.sort(decode(words[:, None] ^ _BIT_FLIP_MASKS))
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return np.sort(indices)[:, -_MAX_NEARBY_CODEWORDS:]


def generate_join_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of all join keys and the fingerprints they belong to."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]

    # Keys that include the -1 padding become negative and are filtered out below.
    def extend_keys(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return (keys[:, :, None] << _INDEX_BITS | indices[:, None, :]).reshape(
            len(keys), -1
        )

    key_families = [extend_keys(extend_keys(codewords[0], codewords[1]), codewords[2])]
    for family_id, (exact_idx, near_idx) in enumerate(
        permutations(range(len(segments)), 2), 1
    ):
        key_families.append(
            extend_keys(
                family_id << 2 * _INDEX_BITS | segments[exact_idx][:, None],
                codewords[near_idx],
            )
        )
    keys = np.hstack(key_families)
    return keys[keys >= 0], np.repeat(fingerprints, (keys >= 0).sum(axis=1))
