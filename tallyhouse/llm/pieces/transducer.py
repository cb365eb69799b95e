"""Encode text as piece ids by finding the shortest path through a weighted transducer cascade.

Normalised text passes through three transducers, with weights in the tropical semiring:

* The lexicon is a trie of the pieces. A piece's final state emits it and returns to the root.
  Out-of-vocabulary characters take a fallback arc.
* The grammar assigns each piece a weight. In a unigram model, the weight is the negative score. In
  a byte-pair encoding (BPE) model, the state is the previous piece, and an arc has zero weight if
  merging reproduces the two pieces and infinite weight otherwise. The only finite path is then the
  BPE tokenisation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
* The output transducer emits a piece's id, or a fallback character's bytes.

A user-defined piece, such as a chat marker, is a low-cost arc in a unigram model. In a BPE model it
is never merged: every path takes its leftmost-longest matches and restarts after each one.

The cascade is composed with the input lazily and determinised on the fly (Mohri, 1997): a state is
the set of active paths with their residual weights. States and arcs are cached, so each character
costs one lookup once the cache is warm.
"""

import math
import operator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import slice_by_size
from tallyhouse.llm.pieces.arc_table import ArcTable
from tallyhouse.llm.pieces.model_file import (
    SPACE,
    PieceKind,
    PieceModel,
    piece_to_byte,
    compile_longest_match_pattern,
)
from tallyhouse.llm.pieces.normaliser import Normaliser

# Added to the highest piece cost to get the cost of a fallback character in a unigram model.
_FALLBACK_PENALTY = 10.0
_USER_PIECE_COST = 0.1
# Limits the memory used by the arc cache. Does not affect results.
_MOST_ARCS = 1_000_000
_WORD_BYTES_PER_BATCH = 500_000
# Longer words are processed individually, since there are too few to benefit from vectorisation.
_MAX_VECTORISED_LENGTH = 200

# An arc's key packs a state with a code point, and its value packs a state with a label.
_SYMBOL_BITS = 24
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1


class _Segmenter:
    """Deterministic transducer that combines the lexicon and grammar, building its arcs lazily.

    An arc's label is the last piece on the best path to its character: either the piece id, or the
    vocabulary size plus the code point of a fallback character. State 0 is the initial state.
    """

    def __init__(self, model: PieceModel):
        self._merges_pairs = model.merges_pairs
        self._first_fallback = len(model.pieces)
        self._ids = model.ids_of(PieceKind.NORMAL)
        user_ids = model.ids_of(PieceKind.USER_DEFINED)
        self._costs = {
            text: -model.pieces[id_].score for text, id_ in self._ids.items()
        }
        self._fallback_cost = max(self._costs.values(), default=0.0) + _FALLBACK_PENALTY
        self.unmerged = user_ids if model.merges_pairs else {}
        if not model.merges_pairs:
            self._ids |= user_ids
            self._costs |= dict.fromkeys(user_ids, _USER_PIECE_COST)
        prefixes = {text[:end] for text in self._ids for end in range(1, len(text))}
        self._lexicon = {
            text: (text, text in prefixes) for text in prefixes | set(self._ids)
        }
        self._lengths = np.array([*(len(piece.text) for piece in model.pieces), 1])
        # If no piece spans a word boundary, all paths converge at the start of each word.
        self.restarts_at_words = not any(" " in text.lstrip(" ") for text in self._ids)
        self._arcs = ArcTable(self._expand)
        self._forget()

    def _forget(self) -> None:
        # A state is a flat tuple with three entries per active path: the text consumed since the
        # previous piece, that piece, and the path's weight.
        self._states = [("", "", 0.0)]
        self._numbers = {self._states[0]: 0}
        self._arcs.clear()

    def shortest_paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated best-path labels of ``words`` and each word's offset into them."""
        if len(self._arcs) > _MOST_ARCS:
            self._forget()
        symbols = np.frombuffer(
            "".join(words.to_numpy(False)).encode("utf-32-le"), "<u4"
        )
        offsets = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy()))
        starts, ends = offsets[:-1], offsets[1:]
        is_long = ends - starts > _MAX_VECTORISED_LENGTH
        labels = self._walk_in_step(symbols, starts[~is_long], ends[~is_long])
        for start, end in zip(starts[is_long], ends[is_long]):
            labels[start:end] = self._walk(symbols[start:end].tolist())
        if self.unmerged:
            is_unmerged = pc.is_in(words, pa.array(list(self.unmerged)))
            for index in pc.indices_nonzero(is_unmerged).to_pylist():
                labels[starts[index] : ends[index]] = -1
                labels[ends[index] - 1] = self.unmerged[words[index].as_py()]
        path_indices = np.flatnonzero(labels >= 0)
        return labels[path_indices], np.searchsorted(path_indices, offsets)

    def _walk(self, symbols: list[int]) -> list[int]:
        """Return the label of the best-path piece ending at each character, or -1 if none does."""
        arc, best_labels = 0, []
        for symbol in symbols:
            arc = self._arcs.get(arc & ~_SYMBOL_MASK | symbol)
            best_labels.append(arc & _SYMBOL_MASK)
        labels = [-1] * len(best_labels)
        pos = len(best_labels) - 1
        lengths = self._lengths.take(best_labels, mode="clip").tolist()
        while pos >= 0:
            labels[pos], pos = best_labels[pos], pos - lengths[pos]
        return labels

    def _walk_in_step(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run a vectorised :meth:`_walk` that advances every word by one character per step."""
        best_labels = np.empty(len(symbols), np.int64)
        labels = np.full(len(symbols), -1)
        positions = starts
        limits = ends
        arcs = np.zeros_like(starts)
        while len(positions):
            arcs = self._arcs.get_all(arcs & ~_SYMBOL_MASK | symbols[positions])
            best_labels[positions] = arcs & _SYMBOL_MASK
            active = np.flatnonzero(positions + 1 < limits)
            positions = positions[active] + 1
            limits = limits[active]
            arcs = arcs[active]
        positions, limits = ends - 1, starts
        while len(positions):
            labels[positions] = best_labels[positions]
            positions = positions - self._lengths.take(
                best_labels[positions], mode="clip"
            )
            positions, limits = (
                positions[positions >= limits],
                limits[positions >= limits],
            )
        return labels

    def _expand(self, key: int) -> int:
        """Advance all active paths and start a new one from the cheapest that completes a piece."""
        state = self._states[key >> _SYMBOL_BITS]
        character = chr(key & _SYMBOL_MASK)
        paths, best_weight, best_piece = [], math.inf, None
        for prefix, previous, weight in zip(state[::3], state[1::3], state[2::3]):
            prefix, can_extend = self._lexicon.get(prefix + character) or (
                prefix + character,
                False,
            )
            if can_extend:
                paths += prefix, previous, weight
            if weight < best_weight and (prefix in self._ids or prefix == character):
                if (total := weight + self._weight(previous, prefix)) < best_weight:
                    best_weight, best_piece = total, prefix
        paths += "", best_piece if self._merges_pairs else "", best_weight or 0.0
        if min_weight := min(paths[2::3]):
            paths[2::3] = [weight - min_weight for weight in paths[2::3]]

        state_id = self._numbers.setdefault(
            next_state := tuple(paths), len(self._states)
        )
        if state_id == len(self._states):
            self._states.append(next_state)
        label = self._ids.get(best_piece, self._first_fallback + ord(character))
        return state_id << _SYMBOL_BITS | label

    def _weight(self, previous: str, piece: str) -> float:
        if self._merges_pairs:
            return 0.0 if self._survive_merging(previous, piece) else math.inf
        return self._costs.get(piece, self._fallback_cost)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether merging two pieces' characters, cheapest pair first, reproduces both."""
        parts, get_cost = [*left, *right], self._costs.get
        while costs := [
            get_cost(pair, math.inf) for pair in map(operator.add, parts, parts[1:])
        ]:
            if (min_cost := min(costs)) == math.inf:
                break
            index = costs.index(min_cost)
            parts[index] += parts.pop(index + 1)
        return parts == ([left, right] if left else [right])


class PieceTransducer:
    """Compiled transducer cascade for a piece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalise = Normaliser(model)
        self._segmenter = _Segmenter(model)
        self._unmerged = compile_longest_match_pattern(self._segmenter.unmerged)
        kinds = [piece.kind for piece in model.pieces]
        self._unknown_id = kinds.index(PieceKind.UNKNOWN)
        self._byte_ids = {
            piece_to_byte(p): i
            for i, p in enumerate(model.pieces)
            if p.kind == PieceKind.BYTE
        }

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the piece ids of each text. Each distinct word is encoded only once."""
        words, word_offsets = self._words(
            [self._normalise(text).encode() for text in texts]
        )
        encoded = words.dictionary_encode()
        batches = slice_by_size(encoded.dictionary, _WORD_BYTES_PER_BATCH) or [
            slice(0, 0)
        ]
        ids_per_word = pa.concat_arrays(
            [self._encode_words(encoded.dictionary[b]) for b in batches]
        )
        ids = _regroup(ids_per_word.take(encoded.indices), word_offsets)
        return ids if self._model.byte_fallback else self._fuse_unknowns(ids)

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` where the segmenter restarts. Return the words and each text's offset."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._segmenter.restarts_at_words:
            is_space = np.frombuffer(content, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        for start, end in pairwise(text_offsets.tolist()) if self._unmerged else ():
            for match in self._unmerged.finditer(content, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[match.start()] = is_boundary[match.end()] = True
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, content))
        )
        return words, np.searchsorted(splits, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        labels, label_offsets = self._segmenter.shortest_paths(words)
        codes, unique_labels = pd.factorize(labels)
        ids_per_label = pa.array(
            map(self._spell, unique_labels.tolist()), pa.list_(pa.int32())
        )
        return _regroup(ids_per_label.take(codes), label_offsets)

    def _spell(self, label: int) -> list[int]:
        if (code_point := label - len(self._model.pieces)) < 0:
            return [label]
        if self._model.byte_fallback:
            return [self._byte_ids[byte] for byte in chr(code_point).encode()]
        return [self._unknown_id]

    def _fuse_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        is_repeat = np.zeros(len(values) + 1, bool)
        is_repeat[1:-1] = (values[1:] == self._unknown_id) & (
            values[:-1] == self._unknown_id
        )
        is_repeat[offsets] = False
        keep_indices = np.flatnonzero(~is_repeat[:-1])
        return pa.ListArray.from_arrays(
            np.searchsorted(keep_indices, offsets), values[keep_indices]
        )


def _regroup(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the ``lists`` between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
