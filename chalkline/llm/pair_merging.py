"""The BPE merge loop, implemented with a heap of adjacent pairs over a linked list of bytes.

The pair with the lowest rank is merged first. Ties go to the leftmost pair.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Mapping
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from chalkline.llm.texts import split_at_offsets, flatten, concat_ranges, batch_slices

# Pieces shorter than one of these widths are padded to that width and merged in vectorized batches.
_ROW_WIDTHS = (8, 16, 32, 64, 128, 256)
_COLUMN_BITS = 8
_CELLS_PER_BATCH = 1 << 16
_NO_RANK = (1 << 31 - _COLUMN_BITS) - 1
_EMPTY = -1


class PairMerger:
    """Encodes byte strings as token ids using a vocabulary's merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(pair_ranks, np.int64))
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK], np.int32)
        self._byte_pair_ranks = self._rank(
            self._byte_ids.repeat(256), np.tile(self._byte_ids, 256)
        )

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as 32-bit integers."""
        data, offsets = flatten(pieces)
        lengths = np.diff(offsets)
        ids = np.full(len(data), _EMPTY, np.int32)
        for min_length, width in pairwise((0, *_ROW_WIDTHS)):
            bucket = np.flatnonzero((min_length <= lengths) & (lengths < width))
            for batch in batch_slices(len(bucket), _CELLS_PER_BATCH // width):
                sizes = lengths[bucket[batch]]
                positions = concat_ranges(offsets[bucket[batch]], sizes)
                ids[positions] = self._merge_rows(data[positions], sizes, width)
        for piece in np.flatnonzero(lengths >= _ROW_WIDTHS[-1]):
            merged = self._merge_one(
                data[offsets[piece] : offsets[piece + 1]].tobytes()
            )
            ids[offsets[piece] : offsets[piece] + len(merged)] = merged
        token_positions = np.flatnonzero(ids != _EMPTY)
        return split_at_offsets(
            ids[token_positions], 4 * np.searchsorted(token_positions, offsets)
        )

    def _merge_one(self, piece: bytes) -> list[int]:
        """Merge one piece of any length in O(n log n), skipping stale heap entries."""
        size, ranks, heap = len(piece), self._ranks, []
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))

        def heap_entry(start: int) -> int:
            """Pack the rank and position of the current pair at `start` into one integer."""
            if start < 0 or next_pos[start] == _EMPTY or next_pos[start] == size:
                return _NO_RANK << 32
            return (
                ranks.get(piece[start : next_pos[next_pos[start]]], _NO_RANK) << 32
                | start
            )

        def push_pairs(starts: Iterable[int]) -> None:
            for entry in map(heap_entry, starts):
                if entry >> 32 != _NO_RANK:
                    heappush(heap, entry)

        push_pairs(range(size))
        while heap:
            min_entry = heappop(heap)
            if min_entry == heap_entry(start := min_entry & 0xFFFFFFFF):
                middle = next_pos[start]
                end = next_pos[middle]
                next_pos[start], next_pos[middle], prev_pos[end] = end, _EMPTY, start
                push_pairs((prev_pos[start], start))
        return [
            ranks[piece[pos:end]]
            for pos, end in enumerate(next_pos[:size])
            if end != _EMPTY
        ]

    def _merge_rows(
        self, data: np.ndarray, sizes: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge short pieces in lockstep. Return the token id starting at each byte, or `_EMPTY`.

        Each piece has a row of linked cells ending in an empty sentinel, and a binary heap whose
        leaves are the pairs that start in those cells. `heap` lists the levels of all heaps from
        the leaves to the roots, so the parent of entry i is entry i // 2 of the next level.
        """
        cells = concat_ranges(width * np.arange(len(sizes)), sizes)
        n_cells = width * len(sizes)
        ids = np.full(n_cells, _EMPTY)
        ids[cells] = self._byte_ids[data]
        next_pos = np.arange(1, n_cells + 1)
        prev_pos = np.arange(-1, n_cells - 1)
        ranks = np.full(n_cells, _NO_RANK, np.int32)
        ranks[cells[:-1]] = self._byte_pair_ranks[
            data[:-1].astype(np.int64) << 8 | data[1:]
        ]
        ranks[cells[np.cumsum(sizes) - 1]] = _NO_RANK
        heap = [
            ranks << _COLUMN_BITS
            | np.tile(np.arange(width, dtype=np.int32), len(sizes))
        ]
        while len(heap[-1]) > len(sizes):
            heap.append(np.minimum(heap[-1][::2], heap[-1][1::2]))

        while len(rows := np.flatnonzero(heap[-1] < _NO_RANK << _COLUMN_BITS)):
            top = heap[-1][rows].astype(np.int64)
            left = rows * width + (top & width - 1)
            merged_ids = top >> _COLUMN_BITS
            previous, right = prev_pos[left], next_pos[left]
            end = next_pos[right]
            ids[left], ids[right], next_pos[left], prev_pos[end] = (
                merged_ids,
                _EMPTY,
                end,
                left,
            )

            changed = np.stack([previous, left, right])
            ranks = np.full(changed.shape, _NO_RANK, np.int32)
            ranks[0] = self._rank(ids[previous], merged_ids)
            ranks[1] = self._rank(merged_ids, ids[end])
            heap[0][changed] = ranks << _COLUMN_BITS | (changed & width - 1).astype(
                np.int32
            )
            for children, parents in pairwise(heap):
                changed >>= 1
                siblings = children.reshape(-1, 2).take(changed, axis=0)
                parents[changed] = np.minimum(siblings[..., 0], siblings[..., 1])
        return ids[cells]

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left_ids << 32 | right_ids)]
