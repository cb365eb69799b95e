"""Cross-polytope LSH from Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

Each unit vector is rotated by three rounds of random sign flips and fast Hadamard transforms, then
hashed to the nearest signed axis. Each table concatenates these hashes until it has enough buckets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_TRANSFORMS = 3
# In fewer dimensions, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_WIDTH = 16


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each row in O(n log n) time."""
    num_rows, width = vectors.shape
    for _ in range(width.bit_length() - 1):
        pairs = vectors.reshape(num_rows, width // 2, 2)
        vectors = np.hstack(
            [pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]]
        )
    return vectors / math.sqrt(width)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` highest ``scores``, breaking ties by lowest index."""
    if k == 1:
        return scores.argmax(axis=1, keepdims=True)
    return np.argsort(-scores, kind="stable")[:, :k]


@dataclass(frozen=True)
class CrossPolytopes:
    """Hash functions for all LSH ``tables``. Bucket ids are unique across tables.

    Attributes:
        width: Padded vector length, a power of two.
        axes: Number of axes used by each polytope in a table.
    """

    width: int
    axes: tuple[int, ...]
    tables: int
    seed: int

    @classmethod
    def sized(
        cls, dimensions: int, min_buckets: float, tables: int, seed: int
    ) -> "CrossPolytopes":
        """Create hashes with one full polytope per table, adding axes to reach ``min_buckets``."""
        width = max(1 << (dimensions - 1).bit_length(), _MIN_WIDTH)
        axes = [width]
        while (
            remaining_factor := min_buckets
            / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(min(math.ceil(remaining_factor / 2), width))
        return cls(width, tuple(axes), tables, seed)

    @property
    def buckets(self) -> int:
        """The number of buckets per table."""
        return math.prod(2 * num_axes for num_axes in self.axes)

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets per vector and table, its own bucket first."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True))[
            :, : self.width
        ]
        unit_vectors = np.pad(
            unit_vectors, ((0, 0), (0, self.width - unit_vectors.shape[1]))
        )
        return np.stack(
            [
                self._probe(unit_vectors, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _probe(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Find a table's top buckets by beam search, summing one vertex score per polytope.

        The i-th best partial sum combined with the j-th best vertex can only stay in the beam if
        i * j <= ``num_probes``.
        """
        scores = np.zeros((len(unit_vectors), 1))
        buckets = np.full((len(unit_vectors), 1), table)
        for products in self._vertex_products(unit_vectors, table):
            vertices = _top_k_indices(products, num_probes)
            limits = np.minimum(
                num_probes // np.arange(1, vertices.shape[1] + 1), buckets.shape[1]
            )
            parent = np.concatenate(list(map(np.arange, limits)))
            vertex = vertices.repeat(limits, 1)
            sums = scores[:, parent] + np.take_along_axis(products, vertex, axis=1)
            candidates, best = buckets[:, parent] * products.shape[
                1
            ] + vertex, _top_k_indices(sums, num_probes)
            scores, buckets = (
                np.take_along_axis(array, best, 1) for array in (sums, candidates)
            )
        return buckets

    def _vertex_products(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        shape = (len(self.axes), _NUM_TRANSFORMS, self.width)
        all_signs = np.random.default_rng([self.seed, table]).choice([-1.0, 1.0], shape)
        for num_axes, rotation in zip(self.axes, all_signs):
            rotated = unit_vectors
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:, :num_axes], -rotated[:, :num_axes]])
