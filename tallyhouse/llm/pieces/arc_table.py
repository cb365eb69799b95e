"""Arc cache for a lazily built transducer, backed by a fixed 32 MB open-addressing hash table."""

from array import array
from collections.abc import Callable

import numpy as np

_SLOT_BITS = 21
_LAST_SLOT = (1 << _SLOT_BITS) - 1
_EMPTY_SLOT = -1
# 2 ** 62 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = 0x278DDE6E5FD29F05


class ArcTable:
    """Memoises ``compute`` for non-negative integer keys. Stops inserting once half full."""

    def __init__(self, compute: Callable[[int], int]):
        self._compute = compute
        self._keys, self._values = (
            array("q", [_EMPTY_SLOT]) * (_LAST_SLOT + 1) for _ in range(2)
        )
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def clear(self) -> None:
        """Remove all cached entries."""
        np.asarray(self._keys).fill(_EMPTY_SLOT)
        self._size = 0

    def get(self, key: int) -> int:
        """Return the value for ``key``, computing it on a cache miss."""
        slot = _hash_to_slot(key)
        while (stored_key := self._keys[slot]) != key and stored_key != _EMPTY_SLOT:
            slot = slot + 1 & _LAST_SLOT
        if stored_key == key:
            return self._values[slot]
        value = self._compute(key)
        if 2 * self._size < _LAST_SLOT:
            self._keys[slot], self._values[slot] = key, value
            self._size += 1
        return value

    def get_all(self, keys: np.ndarray) -> np.ndarray:
        """Return the values for an array of ``keys``, computing any cache misses."""
        stored_keys = np.asarray(self._keys)
        slots = _hash_to_slot(keys)
        mismatched = pending = np.flatnonzero(stored_keys[slots] != keys)
        while len(pending := pending[stored_keys[slots[pending]] != _EMPTY_SLOT]):
            slots[pending] = slots[pending] + 1 & _LAST_SLOT
            pending = pending[stored_keys[slots[pending]] != keys[pending]]
        values = np.asarray(self._values)[slots]
        misses = mismatched[stored_keys[slots[mismatched]] == _EMPTY_SLOT]
        values[misses] = list(map(self.get, keys[misses].tolist()))
        return values


def _hash_to_slot(keys: int | np.ndarray) -> int | np.ndarray:
    return keys * _HASH_MULTIPLIER >> 62 - _SLOT_BITS & _LAST_SLOT
