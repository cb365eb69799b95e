"""Tokenization of texts into integer word codes, without a full vocabulary table.

Frequent words are encoded by rank for compact storage. All other words are encoded as a 62-bit
hash of their bytes. Both are modelled identically, so the number of ranks does not affect scores.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Padding for n-grams that extend past the end of a text.
NO_WORD = 0
# End-of-text token. Also serves as the context of a text's first word.
BOUNDARY = 1
FIRST_RARE_CODE = 1 << 62


class TokenBatch(NamedTuple):
    """Concatenated texts, each prefixed with a boundary. Token ``i`` is ``words[indices[i]]``."""

    words: np.ndarray
    indices: np.ndarray
    lengths: np.ndarray


def tokenize(texts: pa.Array) -> TokenBatch:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each distinct word once."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    words = np.append(BOUNDARY, (hashes >> 2).astype(np.int64) | FIRST_RARE_CODE)
    indices = np.zeros(len(text_indices) + len(texts), np.int32)
    indices[np.arange(len(text_indices)) + text_indices + 1] = (
        encoded.indices.to_numpy() + 1
    )
    return TokenBatch(
        words, indices, np.bincount(text_indices, minlength=len(texts)) + 1
    )


def find_sorted_positions(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each of ``values`` in ``sorted_array``, or -1 if missing."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    # Search in ascending order for better CPU cache locality on large arrays.
    sort_indices = np.argsort(values)
    positions = np.empty_like(sort_indices)
    positions[sort_indices] = np.minimum(
        np.searchsorted(sorted_array, values[sort_indices]), len(sorted_array) - 1
    )
    return np.where(sorted_array[positions] == values, positions, -1)


class FrequentWords(NamedTuple):
    """Frequent-word lookup table: sorted ``hashes``, their ``codes``, and ``counts`` by code."""

    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def rank(
        cls, hashes: np.ndarray, counts: np.ndarray, num_texts: int
    ) -> "FrequentWords":
        """Assign codes by descending frequency after ``BOUNDARY``, whose count is ``num_texts``."""
        by_count = np.lexsort((hashes, -counts))
        by_hash = np.argsort(hashes[by_count])
        codes = (by_hash + BOUNDARY + 1).astype(np.int32)
        return cls(
            hashes[by_count][by_hash],
            codes,
            np.append([0, num_texts], counts[by_count]),
        )

    def grams(self, tokens: TokenBatch, order: int) -> list[np.ndarray]:
        """Return the word codes of the n-gram starting at each token, as ``order`` columns."""
        positions = find_sorted_positions(self.hashes, tokens.words)
        codes = tokens.words.copy()
        codes[positions >= 0] = self.codes[positions[positions >= 0]]
        columns = [codes[tokens.indices]]
        for offset in range(1, order):
            shifted_codes = np.roll(columns[0], -offset)
            if offset > 1:
                shifted_codes[columns[-1] <= BOUNDARY] = NO_WORD
            columns.append(shifted_codes)
        return columns
