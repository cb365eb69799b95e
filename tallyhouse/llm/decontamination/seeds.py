"""Seeds (hashes of word n-grams) and a Bloom filter over a benchmark's seeds."""

import re
import string

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_ASCII_PUNCTUATION = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 byte patterns for Latin-1 spaces and symbols, and the general and CJK punctuation blocks.
_OTHER_PUNCTUATION = tuple(
    map(
        re.compile,
        (rb"\xc2[\x80-\xbf]", rb"\xe2[\x80\x81][\x80-\xbf]", rb"\xe3\x80[\x80-\xbf]"),
    )
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_FILTER_WORDS_PER_SEED = 4
_MAX_FILTER_WORDS = 1 << 22
# Offsets of the three 6-bit fields in a seed that select which bits to set in a filter word.
_BIT_FIELDS = (40, 46, 52)


def word_hashes(text: str) -> np.ndarray:
    """Hash each word in ``text``, ignoring case and punctuation."""
    normalized = text.lower().encode().translate(_ASCII_PUNCTUATION)
    for pattern in _OTHER_PUNCTUATION:
        normalized = pattern.sub(b" ", normalized)
    words = normalized.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def compute_seed_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``length`` words."""
    seeds = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for offset in range(length):
        seeds = seeds * _HASH_MULTIPLIER + words[offset : offset + len(seeds)].view(
            np.uint64
        )
    return seeds.view(np.int64)


def build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter over the ``seed`` column, capped at 32 MB.

    There are no false negatives. An oversized benchmark only sends more false positives to the
    join.
    """
    size = min(
        1 << (seeds.count() * _FILTER_WORDS_PER_SEED).bit_length(), _MAX_FILTER_WORDS
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(seed, {offset}) & 63))" for offset in _BIT_FIELDS
    )
    mask = F.expr(" | ".join(bit_exprs))
    word_masks = (
        seeds.groupBy(F.col("seed").bitwiseAND(size - 1)).agg(F.bit_or(mask)).toArrow()
    )
    filter_words = np.zeros(size, np.int64)
    filter_words[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return filter_words


def probe_bloom_filter(seeds: np.ndarray, filter_words: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in the Bloom filter."""
    words = filter_words[seeds & len(filter_words) - 1]
    is_set = np.ones_like(words)
    for offset in _BIT_FIELDS:
        is_set &= words >> (seeds >> offset & 63)
    return np.flatnonzero(is_set)
