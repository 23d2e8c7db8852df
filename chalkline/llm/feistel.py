"""A keyed permutation of the integers in [0, size), computed without a lookup table.

See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (CT-RSA 2002). Intended for
shuffling, not for cryptographic use.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from chalkline.llm.texts import mix64

_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A Feistel network over the next power of four, restricted to [0, size) by cycle walking."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(indices, self._step_keys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(indices, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ mix64(right ^ round_key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
