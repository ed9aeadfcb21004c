"""Vectorized lookup of symbol pairs."""

from collections.abc import Iterable

import numpy as np

from foldwise.llm.kernels.batches import HASH_MULTIPLIER

_SLOT_BITS = 20
_COLLISION = -1


def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _hash_to_slots(codes: np.ndarray) -> np.ndarray:
    return (codes.view(np.uint64) * HASH_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(
        np.int64
    )


class PairTable:
    """Maps distinct pairs to their index in the input. ``missing`` is one past the last index.

    A hash table serves nearly every lookup. Hash collisions fall back to binary search.
    """

    def __init__(self, pairs: Iterable[tuple[int, int]]):
        codes = _codes(*np.array(list(pairs), np.int32).reshape(-1, 2).T)
        self.missing = len(codes)
        self._codes = np.append(codes, np.iinfo(np.int64).max)
        self._by_code = np.argsort(self._codes).astype(np.int32)
        self._ascending = self._codes[self._by_code]
        self._by_slot = np.full(2**_SLOT_BITS, self.missing, np.int32)
        self._by_slot[_hash_to_slots(codes)] = np.arange(self.missing)
        self._by_slot[np.flatnonzero(np.bincount(_hash_to_slots(codes)) > 1)] = (
            _COLLISION
        )

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each pair, or ``missing`` if it is not in the table."""
        codes = _codes(left, right)
        indices = self._by_slot.take(_hash_to_slots(codes))
        collisions = (indices == _COLLISION).nonzero()[0]
        if len(collisions):
            indices[collisions] = self._by_code[
                self._ascending.searchsorted(codes[collisions])
            ]
        return np.where(self._codes.take(indices) == codes, indices, self.missing)
