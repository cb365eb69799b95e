"""Trie storage for a single model shard, with one level per n-gram order.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). The successors of a context are stored contiguously and indexed by a monotone sequence of
pointers. Each successor is stored as its word id plus the last value before its context's range,
so the word sequence of each level is also monotone.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tallyhouse.llm.batches import find_run_starts
from tallyhouse.llm.ngrams.elias_fano import EliasFano
from tallyhouse.llm.ngrams.vocabulary import (
    FIRST_RARE_CODE,
    NO_WORD,
    find_sorted_positions,
)
from tallyhouse.llm.shared_files import load_arrays, save_arrays

# A probability p is stored as the byte nearest to 64 * sqrt(-log10(p)), so high probabilities get
# the finest resolution. The largest byte value represents zero.
_QUANTISATION_STEPS = 64
CERTAIN, IMPOSSIBLE = 0, 255
PROBABILITIES = np.append(
    10.0 ** -((np.arange(IMPOSSIBLE) / _QUANTISATION_STEPS) ** 2), 0.0
)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise positive ``probabilities`` to indices into :data:`PROBABILITIES`."""
    steps = _QUANTISATION_STEPS * np.sqrt(-np.log10(np.minimum(probabilities, 1.0)))
    return np.minimum(np.rint(steps), IMPOSSIBLE - 1).astype(np.uint8)


def count_ngrams(words: Sequence[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """Group by the ``words`` columns and return the sorted n-gram columns, then summed counts."""
    keys = np.zeros(len(counts), np.int64)
    for column in words:
        is_rare = column >= FIRST_RARE_CODE
        digits = column * ~is_rare
        digits[is_rare] = digits.max(initial=0) + 1 + _dense_rank(column[is_rare])
        base = int(digits.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = _dense_rank(keys)
        keys *= base
        keys += digits
    sort_indices = np.argsort(keys)
    starts = find_run_starts(keys[sort_indices])
    first_rows = sort_indices[starts]
    return [
        *(column[first_rows] for column in words),
        np.add.reduceat(counts[sort_indices], starts),
    ]


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


class Trie:
    """A trie of n-grams and their probabilities under absolute discounting.

    Each n-gram stores its discounted probability given its context (``own``). Each context stores
    the ``backoff`` weight of the next lower-order distribution. First words also have exact counts.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._arrays = arrays

    @classmethod
    def build(
        cls, ngrams: Sequence[np.ndarray], hot_word_counts: np.ndarray, discount: float
    ) -> "Trie":
        """Build a trie of the ``ngrams`` returned by :func:`count_ngrams` and their prefixes.

        ``hot_word_counts`` holds the global count of each first word that spans shards, by code.
        """
        *words, counts = ngrams
        rare_words = np.unique(
            np.concatenate([column[column >= FIRST_RARE_CODE] for column in words])
        )
        last_frequent = max(
            column.max(initial=0, where=column < FIRST_RARE_CODE) for column in words
        )
        trie = cls(
            {"rare_words": rare_words, "last_frequent": np.array([last_frequent])}
        )

        is_new = np.zeros(len(counts), bool)
        context_rows = context_counts = None
        for level, column in enumerate(words):
            is_new[find_run_starts(column)] = True
            rows = np.flatnonzero(is_new)
            is_word = column[rows] != NO_WORD
            rows, totals = rows[is_word], np.add.reduceat(counts, rows)[is_word]
            ids = trie._ids(column[rows])
            if level == 0:
                is_hot = column[rows] < len(hot_word_counts)
                totals[is_hot] = hot_word_counts[ids[is_hot]]
                trie._put("counts", np.append(0, np.cumsum(totals)))
            else:
                pointers = np.append(np.searchsorted(rows, context_rows), len(rows))
                successor_counts = np.diff(pointers)
                spans = np.where(
                    successor_counts > 0, np.append(0, ids)[pointers[1:]], 0
                )
                ids += np.repeat(np.cumsum(spans) - spans, successor_counts)
                backoff = np.where(
                    successor_counts > 0,
                    discount * successor_counts / context_counts,
                    1.0,
                )
                discounted = (totals - discount) / np.repeat(
                    context_counts, successor_counts
                )
                trie._put(f"pointers{level}", pointers)
                trie._arrays |= {
                    f"backoff{level}": quantise(backoff),
                    f"own{level}": quantise(discounted),
                }
            trie._put(f"words{level}", ids)
            context_rows, context_counts = rows, totals
        return trie

    def save(self, uri: str) -> None:
        """Write all levels to a single file."""
        save_arrays(uri, self._arrays)

    @classmethod
    def open(cls, uri: str) -> "Trie":
        """Memory-map the trie saved at ``uri`` without decompressing its levels."""
        return cls(load_arrays(uri))

    def successor_counts(self, codes: np.ndarray) -> np.ndarray:
        """Return the number of distinct successors in this shard for each word in ``codes``."""
        nodes = self._first_nodes(codes)
        matched_nodes = nodes[nodes >= 0]
        pointers = self._sequence("pointers1")
        counts = np.zeros(len(codes), np.int64)
        counts[nodes >= 0] = pointers.at(matched_nodes + 1) - pointers.at(matched_nodes)
        return counts

    def look_up(self, words: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Look up the n-grams in the ``words`` columns, traversing the trie level by level.

        Returns:
            The count of the first word and then, for each subsequent word, its context's backoff
            weight and its discounted probability, both quantised.
        """
        size = len(words[0])
        node_indices, first_words = pd.factorize(words[0], sort=True)
        rows, node_indices, nodes = _drop_missing_nodes(
            np.arange(size), node_indices, self._first_nodes(first_words)
        )
        counts = np.zeros(size, np.int64)
        cumulative_counts = self._sequence("counts")
        counts[rows] = (cumulative_counts.at(nodes + 1) - cumulative_counts.at(nodes))[
            node_indices
        ]
        results = [counts]
        for level in range(1, len(words)):
            backoff = np.full(size, CERTAIN, np.uint8)
            discounted = np.full(size, IMPOSSIBLE, np.uint8)
            backoff[rows] = self._arrays[f"backoff{level}"][nodes][node_indices]
            rows, node_indices, steps = _sort_by_step(
                rows, node_indices << 32 | self._ids(words[level][rows])
            )
            children = self._successors(level, nodes, steps >> 32, steps & 0xFFFFFFFF)
            rows, node_indices, nodes = _drop_missing_nodes(
                rows, node_indices, children
            )
            discounted[rows] = self._arrays[f"own{level}"][nodes][node_indices]
            results += [backoff, discounted]
        return results

    def _first_nodes(self, codes: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(codes), np.int64)
        ends = starts + len(self._arrays["backoff1"])
        return self._sequence("words0").find(self._ids(codes), starts, ends)

    def _successors(
        self,
        level: int,
        contexts: np.ndarray,
        context_indices: np.ndarray,
        ids: np.ndarray,
    ) -> np.ndarray:
        """Return the child node of ``contexts[context_indices]`` for each id, or -1 if missing."""
        pointers = self._sequence(f"pointers{level}")
        words = self._sequence(f"words{level}")
        starts = pointers.at(contexts)
        ends = pointers.at(contexts + 1)
        bases = np.zeros_like(starts)
        bases[starts > 0] = words.at(starts[starts > 0] - 1)
        return words.find(
            bases[context_indices] + ids, starts[context_indices], ends[context_indices]
        )

    def _ids(self, codes: np.ndarray) -> np.ndarray:
        """Map ``codes`` to compact, order-preserving ids. Rare words directly follow frequent ones."""
        last_frequent = self._arrays["last_frequent"][0]
        lookup_rows = np.flatnonzero(codes > last_frequent)
        positions = find_sorted_positions(
            self._arrays["rare_words"], codes[lookup_rows]
        )
        ids = codes.copy()
        ids[lookup_rows] = np.where(
            positions < 0, NO_WORD, last_frequent + 1 + positions
        )
        return ids

    def _put(self, name: str, values: np.ndarray) -> None:
        parts = EliasFano.encode(values)._asdict()
        self._arrays |= {f"{name}.{part}": array for part, array in parts.items()}

    def _sequence(self, name: str) -> EliasFano:
        return EliasFano(
            *(self._arrays[f"{name}.{part}"] for part in EliasFano._fields)
        )


def _sort_by_step(rows: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``rows`` sorted by step, each row's index into the distinct steps, and those steps."""
    sort_indices = np.argsort(steps)
    steps = steps[sort_indices]
    is_new = np.diff(steps, prepend=-1) > 0
    return rows[sort_indices], np.cumsum(is_new) - 1, steps[is_new]


def _drop_missing_nodes(
    rows: np.ndarray, node_indices: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Drop missing ``nodes`` (-1) and the ``rows`` that reference them, and reindex the rest."""
    exists = nodes >= 0
    has_node = exists[node_indices]
    return (
        rows[has_node],
        (np.cumsum(exists) - 1)[node_indices[has_node]],
        nodes[exists],
    )
