"""Elias-Fano encoding of non-decreasing integers, searchable without decompression.

Each value takes about 2 + log2(universe / length) bits. The low bits are bit-packed. The high bits
are unary-coded: the value at index ``i`` sets bit ``high + i``. The ``i``-th set bit therefore
recovers that value's high part, and the ``h``-th zero bit ends the values with high part ``h``.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_READ = 56
# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BIT_POSITIONS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    kind="stable",
).ravel()


class EliasFano(NamedTuple):
    """An encoded sequence in flat arrays, which may be memory-mapped. Methods are vectorised."""

    low_width: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode ``values``, which must be sorted, non-negative and below 2 ** 56."""
        values = np.ascontiguousarray(values, "<i8")
        max_value = int(values.max(initial=0))
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        lows = np.pad(np.packbits(low_bits, bitorder="little"), (0, 8))
        high_bits = np.zeros(
            (((max_value >> width) + len(values)) // 64 + 2) * 64, bool
        )
        high_bits[(values >> width) + np.arange(len(values))] = True
        highs = np.packbits(high_bits, bitorder="little").view("<u8")
        popcounts = np.bitwise_count(highs)
        return cls(
            np.array([width]),
            lows,
            highs,
            np.cumsum(popcounts, dtype=np.int32) - popcounts,
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        word_idx = np.searchsorted(self.ones_before, positions, "right") - 1
        bit_idx = word_idx * 64 + _select_set_bit(
            self.highs[word_idx], positions - self.ones_before[word_idx]
        )
        return (bit_idx - positions) << self._width | self._low(positions)

    def find(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Binary search for each value in its [start, end) range, returning its position or -1."""
        highs = values >> self._width
        lows = values & ((1 << self._width) - 1)
        run_starts, run_ends = self._with_high_part(highs)
        starts = np.maximum(starts, run_starts)
        ends = np.minimum(ends, run_ends)
        positions = np.full(len(values), -1)
        active = np.flatnonzero(starts < ends)
        starts = starts[active]
        ends = ends[active]
        lows = lows[active]
        while len(active):
            midpoints = (starts + ends) >> 1
            diffs = self._low(midpoints) - lows
            positions[active] = np.where(diffs == 0, midpoints, -1)
            starts = np.where(diffs <= 0, midpoints + 1, starts)
            ends = np.where(diffs >= 0, midpoints, ends)
            remaining = np.flatnonzero(starts < ends)
            active = active[remaining]
            starts = starts[remaining]
            ends = ends[remaining]
            lows = lows[remaining]
        return positions

    @property
    def _width(self) -> int:
        return int(self.low_width[0])

    def _low(self, positions: np.ndarray) -> np.ndarray:
        return _read_bits(self.lows, positions * self._width) & ((1 << self._width) - 1)

    def _with_high_part(self, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each high part's position range, sizing short ranges by their run of set bits."""
        starts = self._count_below(highs)
        bits = _read_bits(
            self.highs, np.minimum(starts + highs, 64 * (len(self.highs) - 1))
        )
        ends = starts + np.bitwise_count((bits & ~(bits + 1)).view(np.uint64))
        long_runs = np.flatnonzero(ends - starts >= _BITS_PER_READ)
        ends[long_runs] = self._count_below(highs[long_runs] + 1)
        return starts, ends

    def _count_below(self, highs: np.ndarray) -> np.ndarray:
        """Count the values whose high part is less than each of ``highs``."""
        zeros_before = 64 * np.arange(len(self.highs)) - self.ones_before
        zero_rank = np.clip(highs - 1, 0, zeros_before[-1])
        word_idx = np.searchsorted(zeros_before, zero_rank, "right") - 1
        bit_idx = word_idx * 64 + _select_set_bit(
            ~self.highs[word_idx], zero_rank - zeros_before[word_idx]
        )
        return np.where(highs > 0, bit_idx - zero_rank, 0)


def _read_bits(packed: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Read an integer at each bit offset. Only the low ``_BITS_PER_READ`` bits are reliable."""
    unaligned_words = np.ndarray(packed.nbytes - 7, "<i8", packed, strides=(1,))
    return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7)


def _select_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each of ``words``."""
    ranks = ranks.astype(np.uint8)
    bit_offsets = np.zeros(len(words), np.uint8)
    for half_dtype in (np.uint32, np.uint16, np.uint8):
        popcounts = np.bitwise_count(words.astype(half_dtype))
        in_upper_half = ranks >= popcounts
        shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
        ranks -= in_upper_half * popcounts
        bit_offsets += shift
        words = (words >> shift).astype(half_dtype)
    return bit_offsets + _SET_BIT_POSITIONS[words.astype(np.intp) * 8 + ranks]
