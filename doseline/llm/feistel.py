"""A keyed permutation of 0 .. size - 1, computed independently for each number without a lookup table or sort.

A Feistel network permutes the smallest power-of-four domain that covers ``size``. Cycle walking reapplies the network
to out-of-range results until they are in range, which takes fewer than four iterations on average (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). It is suitable for shuffling but is not cryptographically secure.
"""

from collections.abc import Callable

import numpy as np

from doseline.llm.arrays import GOLDEN_GAMMA, mix64

_LAYERS = 8


class FeistelPermutation:
    def __init__(self, size: int, key: int):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._half_mask = 2**self._half_bits - 1
        self._keys = mix64(
            mix64(np.array([key % 2**64], np.uint64))
            + np.arange(1, _LAYERS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, lambda values: self._network(values, self._keys))

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse of ``forward``."""
        return self._walk(
            indices, lambda values: self._network(values, self._keys[::-1])
        )

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for key in keys:
            left, right = right, left ^ (mix64(right + key) & self._half_mask)
        return right << self._half_bits | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted")
        pending_idx = np.arange(len(values))
        while len(pending_idx):
            values[pending_idx] = permute(values[pending_idx])
            pending_idx = pending_idx[values[pending_idx] >= self.size]
        return values.astype(np.int64)
