"""A minimal perfect hash over a fixed set of byte strings.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace, and Compress" (ESA 2009).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from chalkline.llm.texts import as_bytes, mix64


class PerfectHash:
    """Maps n distinct keys to unique slots in [0, n), so a lookup takes one comparison.

    Keys are hashed to buckets. Each bucket stores a seed that maps its keys to slots without
    collisions. A single-key bucket instead stores the slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_values(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs at least one key, and no key twice.")
        self.keys = pa.array(keys, pa.large_binary())
        self._seeds = _find_bucket_seeds(hashes)
        self._key_in_slot = np.argsort(self.slots(self.keys))

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot of each value. Values outside the key set get an arbitrary slot."""
        hashes = _hash_values(as_bytes(values))
        seeds = self._seeds[hashes % len(self.keys)]
        return np.where(seeds < 0, ~seeds, _seeded_slots(hashes, seeds, len(self.keys)))

    def find(self, values: pa.Array) -> np.ndarray:
        """Return the index of each value in `keys`, or -1 if it is not found."""
        positions = self._key_in_slot[self.slots(values)]
        found = pc.equal(self.keys.take(positions), values).to_numpy(
            zero_copy_only=False
        )
        return np.where(found, positions, -1)


def _find_bucket_seeds(hashes: np.ndarray) -> np.ndarray:
    """Find a collision-free seed per bucket, largest first, batching buckets of equal size."""
    n_slots = len(hashes)
    buckets = (hashes % n_slots).astype(np.int64)
    by_bucket = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets, minlength=n_slots)[buckets[by_bucket]]
    seeds = np.zeros(n_slots, np.int64)
    occupied = np.zeros(n_slots, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = by_bucket[bucket_sizes == bucket_size].reshape(-1, bucket_size)
        for seed in count(1):
            if not len(pending):
                break
            slots = _seeded_slots(hashes[pending], np.int64(seed), n_slots)
            slot_counts = np.bincount(slots.ravel(), minlength=n_slots) + occupied
            collision_free = (slot_counts[slots] == 1).all(axis=1)
            occupied[slots[collision_free]] = True
            seeds[buckets[pending[collision_free, 0]]] = seed
            pending = pending[~collision_free]
    seeds[buckets[by_bucket[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return seeds


def _seeded_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64)) % n_slots).astype(np.int64)


def _hash_values(values: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
