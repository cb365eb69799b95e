"""A gap-weighted subsequence kernel and a support vector machine on its Nystroem features.

Two words are similar if they share three-byte subsequences, which need not be contiguous
(Lodhi et al., "Text Classification using String Kernels", 2002). Each skipped byte lowers the
weight of a subsequence, and up to three may be skipped. Start and end markers count as bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import slice_by_size

DECAY = 0.6
MAX_SKIPPED = 3
# The margin of a clearly clean word. Lower margins are clipped to this value.
CLEAN_MARGIN = -1.0

_START, _END = "\x02", "\x03"
_FEATURE_BITS = 24
# The maximum distance between the first and last bytes of a subsequence.
_MAX_SUBSEQUENCE_SPAN = MAX_SKIPPED + 2
_BYTES_AT_ONCE = 50_000
_NEWTON_STEPS, _CONVERGED = 50, 1e-4
_STEP_SIZES = np.linspace(0, 1.5, 31)[:, None]


def _subsequences(
    words: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each gap pattern, yield the word index, subsequence and weight at every byte offset."""
    markers = (pa.scalar(marker, words.type) for marker in (_START, _END, ""))
    delimited = pc.binary_join_element_wise(next(markers), words, *markers)
    word_indices = np.repeat(
        np.arange(len(words)), pc.binary_length(delimited).to_numpy()
    )
    size = len(word_indices)
    data = np.pad(
        np.frombuffer(delimited.buffers()[2], np.uint8, size), (0, MAX_SKIPPED + 2)
    )
    data = data.astype(np.int32)
    padded_indices = np.pad(word_indices, (0, MAX_SKIPPED + 2), constant_values=-1)
    for last in range(2, MAX_SKIPPED + 3):
        weights = (word_indices == padded_indices[last : last + size]) * DECAY ** (
            last - 2
        )
        outer_bytes = data[:size] << 16 | data[last : last + size]
        for middle in range(1, last):
            yield word_indices, outer_bytes | data[middle : middle + size] << 8, weights


class Spectra(NamedTuple):
    """L2-normalised feature vectors of ``count`` words, as a sparse COO matrix sorted by word."""

    words: np.ndarray
    features: np.ndarray
    values: np.ndarray
    count: int

    @classmethod
    def of(cls, words: pa.Array) -> "Spectra":
        """Build feature vectors for ``words`` whose inner products give the normalised kernel."""
        word_indices, features, weights = map(
            np.concatenate, zip(*_subsequences(words))
        )
        cells, inverse = np.unique(
            (word_indices << _FEATURE_BITS | features)[weights > 0], False, True
        )
        word_indices = cells >> _FEATURE_BITS
        values = np.bincount(inverse, weights[weights > 0])
        norms = np.sqrt(np.bincount(word_indices, values**2))
        return cls(
            word_indices,
            cells & (1 << _FEATURE_BITS) - 1,
            values / norms[word_indices],
            len(words),
        )


def kernel_matrix(words: pa.Array, landmarks: pa.Array) -> np.ndarray:
    """Compute the normalised kernel matrix between ``words`` and ``landmarks``."""
    landmark_vectors = Spectra.of(landmarks)
    feature_order = np.argsort(landmark_vectors.features)
    features = landmark_vectors.features[feature_order]
    blocks = []
    for chunk in slice_by_size(words, _BYTES_AT_ONCE // 25):
        vectors = Spectra.of(words[chunk])
        starts, ends = (
            np.searchsorted(features, vectors.features, side)
            for side in ("left", "right")
        )
        left = np.repeat(np.arange(len(starts)), ends - starts)
        right = feature_order[
            np.arange(len(left)) + (ends - np.cumsum(ends - starts))[left]
        ]
        cells = (
            vectors.words[left] * landmark_vectors.count + landmark_vectors.words[right]
        )
        sums = np.bincount(
            cells,
            vectors.values[left] * landmark_vectors.values[right],
            vectors.count * landmark_vectors.count,
        )
        blocks.append(
            sums.reshape(vectors.count, landmark_vectors.count).astype(np.float32)
        )
    return np.vstack(blocks)


def _fit_hyperplane(signed_features: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM using Newton's method with line search (Keerthi and DeCoste, 2005).

    Each row of ``signed_features`` is a feature vector multiplied by its label (+1 or -1).
    """
    weights = np.zeros(signed_features.shape[1])
    margins = np.zeros(len(signed_features))
    ridge = np.eye(len(weights)) / cost
    for _ in range(_NEWTON_STEPS):
        support = signed_features[margins < 1]
        step = (
            np.linalg.solve(support.T @ support + ridge, support.sum(0, np.float64))
            - weights
        )
        trial_weights = weights + _STEP_SIZES * step
        trial_margins = margins + _STEP_SIZES * (
            signed_features @ step.astype(signed_features.dtype)
        )
        losses = cost * (np.maximum(1 - trial_margins, 0) ** 2).sum(axis=1) + (
            trial_weights**2
        ).sum(axis=1)
        weights = trial_weights[losses.argmin()]
        margins = trial_margins[losses.argmin()]
        if losses.min() > losses[0] * (1 - _CONVERGED):
            break
    return weights


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )


def _min_norms_by_length(max_length: int) -> np.ndarray:
    """Return the norms of words of 0 to ``max_length`` bytes with no repeated subsequences."""
    delimited_lengths = np.arange(max_length + 1)[:, None] + 2
    spans = np.arange(2, _MAX_SUBSEQUENCE_SPAN + 1)
    return np.sqrt(
        np.maximum(delimited_lengths - spans, 0)
        @ ((spans - 1) * DECAY ** (2 * (spans - 2)))
    )


def _boundary_sums(
    data: np.ndarray, boundaries: np.ndarray, table: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each boundary's contribution to a word's weighted sum, as its start and as its end.

    The two terms add up to the full sum, unless the word is so short that a subsequence spans it.
    """
    size = len(data)
    padded = np.pad(data, _MAX_SUBSEQUENCE_SPAN).astype(np.int32)
    shifted = [
        padded[_MAX_SUBSEQUENCE_SPAN + offset :][:size]
        for offset in range(_MAX_SUBSEQUENCE_SPAN + 1)
    ]
    context = {
        offset: padded[boundaries + _MAX_SUBSEQUENCE_SPAN + offset]
        for offset in range(-_MAX_SUBSEQUENCE_SPAN, _MAX_SUBSEQUENCE_SPAN)
    }

    def get_weight(
        first: np.ndarray | int, middle: np.ndarray, last: np.ndarray | int
    ) -> np.ndarray:
        return weights.take(table.take(first << 16 | middle << 8 | last))

    start_sums = end_sums = 0.0
    for last in range(2, _MAX_SUBSEQUENCE_SPAN + 1):
        middle_offsets, decay = range(1, last), DECAY ** (last - 2)
        inner_weights = sum(
            get_weight(shifted[0], shifted[i], shifted[last]) for i in middle_offsets
        )
        start_weights = sum(
            get_weight(ord(_START), context[i - 1], context[last - 1])
            for i in middle_offsets
        )
        end_weights = sum(
            get_weight(context[-last], context[-i], ord(_END)) for i in middle_offsets
        )
        prefix_sums = np.append(0, np.cumsum(inner_weights))
        start_sums = start_sums + decay * (start_weights - prefix_sums[boundaries])
        end_sums = end_sums + decay * (
            end_weights + prefix_sums[np.maximum(boundaries - last, 0)]
        )
    return start_sums, end_sums


@dataclass(frozen=True)
class WordSvm:
    """An SVM that scores a word as a weighted sum of kernels with landmark words, plus ``bias``.

    The sum is stored as one weight per landmark subsequence, so scoring a word takes a few
    lookups per byte regardless of the number of landmarks.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, words: pa.Array, labels: np.ndarray, landmarks: pa.Array, cost: float
    ) -> "WordSvm":
        """Minimise ``cost`` times the squared hinge loss, plus the squared norm of the weights.

        The Nystroem map whitens each word's kernel values against ``landmarks``, which makes the
        problem linear. ``labels`` are +1 for toxic words and -1 for clean words.
        """
        eigvals, eigvecs = np.linalg.eigh(
            kernel_matrix(landmarks, landmarks).astype(np.float64)
        )
        whitening = eigvecs[:, eigvals > 1e-3] / np.sqrt(eigvals[eigvals > 1e-3])
        design_matrix = kernel_matrix(words, landmarks) @ whitening.astype(np.float32)
        design_matrix = np.pad(design_matrix, ((0, 0), (0, 1)), constant_values=1)
        design_matrix *= labels[:, None]
        hyperplane = _fit_hyperplane(design_matrix, cost)

        vectors = Spectra.of(landmarks)
        features, inverse = np.unique(vectors.features, return_inverse=True)
        weights = np.bincount(
            inverse, vectors.values * (whitening @ hyperplane[:-1])[vectors.words]
        )
        return cls(features, weights, float(hyperplane[-1]))

    def margins(self, words: pa.Array) -> np.ndarray:
        """Return each word's decision value: 1 or more if toxic, floored at :data:`CLEAN_MARGIN`."""
        return self._rate(words, *self._lookup())

    def toxic_runs(
        self, fragments: pa.Array, max_ends: np.ndarray
    ) -> Iterator[tuple[float, int, int, str]]:
        """Yield ``(margin, start, end, word)`` where ``fragments[start:end]`` form a toxic word.

        A word is toxic if its margin is positive. A run ends no later than ``max_ends[start]``.
        Prefix sums give an upper bound on each run's margin, so few need to be built as strings.
        """
        table, weights = self._lookup()
        for chunk in slice_by_size(fragments, _BYTES_AT_ONCE):
            window = pa.concat_arrays(
                [fragments[chunk.start : max(chunk.stop, max_ends[chunk].max())]]
            )
            boundaries = np.append(0, np.cumsum(pc.binary_length(window).to_numpy()))
            data = np.frombuffer(window.buffers()[2], np.uint8, boundaries[-1])
            local_indices = np.arange(chunk.stop - chunk.start)
            run_counts = max_ends[chunk] - chunk.start - local_indices
            starts = np.repeat(local_indices, run_counts)
            ends = _concat_ranges(local_indices + 1, run_counts)

            start_sums, end_sums = _boundary_sums(data, boundaries, table, weights)
            sizes = boundaries[ends] - boundaries[starts]
            sums = start_sums[starts] + end_sums[ends]
            thresholds = -self.bias * _min_norms_by_length(sizes.max(initial=0))
            is_candidate = (sizes < _MAX_SUBSEQUENCE_SPAN) | (
                np.maximum(sums, 0) >= thresholds[sizes]
            )
            starts = starts[is_candidate]
            ends = ends[is_candidate]
            sizes = sizes[is_candidate]

            offsets = pa.py_buffer(np.append(0, np.cumsum(sizes)).astype(np.int32))
            word_bytes = pa.py_buffer(data[_concat_ranges(boundaries[starts], sizes)])
            words = pa.StringArray.from_buffers(len(sizes), offsets, word_bytes)
            encoded = words.dictionary_encode()
            margins = self._rate(encoded.dictionary, table, weights)[
                encoded.indices.to_numpy()
            ]
            toxic_indices = np.flatnonzero(margins > 0)
            columns = (
                margins[toxic_indices],
                chunk.start + starts[toxic_indices],
                chunk.start + ends[toxic_indices],
            )
            yield from zip(
                *(column.tolist() for column in columns),
                words.take(toxic_indices).to_pylist(),
            )

    def _lookup(self) -> tuple[np.ndarray, np.ndarray]:
        table = np.zeros(
            1 << _FEATURE_BITS, np.uint16 if len(self.features) < 65_535 else np.int32
        )
        table[self.features] = np.arange(1, len(self.features) + 1)
        return table, np.append(0.0, self.weights)

    def _rate(
        self, words: pa.Array, table: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        margins = np.empty(len(words))
        for chunk in slice_by_size(words, _BYTES_AT_ONCE):
            margins[chunk] = self._margins(words[chunk], table, weights)
        return np.maximum(margins, CLEAN_MARGIN)

    def _margins(
        self, words: pa.Array, table: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute margins, skipping the exact norm for words that are clearly clean.

        Repeated subsequences only increase a word's norm, so a lower bound rules out most words.
        """
        sums = squares = 0.0
        for word_indices, features, decay in _subsequences(words):
            sums = sums + weights.take(table.take(features)) * decay
            squares = squares + decay**2
        min_norms = np.sqrt(np.maximum(np.bincount(word_indices, squares), 1))
        margins = np.bincount(word_indices, sums) / min_norms + self.bias
        candidates = np.flatnonzero(np.maximum(margins, self.bias) > CLEAN_MARGIN)
        if len(candidates):
            vectors = Spectra.of(words.take(candidates))
            products = vectors.values * weights[table[vectors.features]]
            margins[candidates] = (
                np.bincount(vectors.words, products, vectors.count) + self.bias
            )
        return margins
