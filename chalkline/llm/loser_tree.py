"""K-way merge of sorted byte strings using LCP-aware loser trees.

An LCP is the length of the longest common prefix of two strings. Each tree node stores the loser of
its last comparison and that loser's LCP with the winner. All LCPs on the path of the last emitted
string are therefore relative to that string: the longer LCP wins without reading any bytes, and
ties are compared starting from that offset. See Bingmann, Eberle and Sanders, "Engineering Parallel
String Sorting" (Algorithmica 2017).

A single tree makes one comparison at a time, which vectorizes poorly in numpy. The key space is
therefore range-partitioned into lanes, each with its own tree, and all trees advance in lockstep.
"""

from __future__ import annotations

import numpy as np

_KEYS_PER_LANE = 128
_SAMPLES_PER_LANE = 16

# Sentinel LCP for an exhausted run, which sorts after every string.
_EXHAUSTED = -1


def merge_runs(
    keys: np.ndarray, lcps: np.ndarray, run_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs stored consecutively in the rows of the byte matrix `keys`.

    The width must be a multiple of 8. `lcps` holds each row's LCP with the previous row in its run.
    Returns the row indices in merged order and the LCP array of the merged output.
    """
    n_keys = len(keys)
    order = np.empty(n_keys, np.int64)
    merged_lcps = np.empty(n_keys, np.int16)
    if not n_keys:
        return order, merged_lcps
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    lane_ids = _assign_lanes(keys)
    is_head = np.ones(n_keys, bool)
    is_head[1:] = (run_ids[1:] != run_ids[:-1]) | (lane_ids[1:] != lane_ids[:-1])
    entry_lcps = np.append(np.where(is_head, _EXHAUSTED, lcps), _EXHAUSTED).astype(
        np.int16
    )

    lane_sizes = np.bincount(lane_ids)
    lane_starts = np.cumsum(lane_sizes) - lane_sizes
    trees = _LoserTrees(keys, len(lane_sizes), len(run_lengths))
    winners, winner_lcps = trees.fill(
        np.flatnonzero(is_head), lane_ids[is_head], run_ids[is_head]
    )
    lanes = np.arange(len(lane_sizes))
    for step in range(lane_sizes.max()):
        active = winner_lcps != _EXHAUSTED
        lanes = lanes[active]
        winners = winners[active]
        winner_lcps = winner_lcps[active]
        positions = lane_starts[lanes] + step
        order[positions], merged_lcps[positions] = winners, winner_lcps
        winners, winner_lcps = trees.replay(
            lanes, run_ids[winners], winners + 1, entry_lcps[winners + 1]
        )

    boundaries = lane_starts[lane_sizes > 0][1:]
    merged_lcps[boundaries] = common_prefix_lengths(
        keys[order[boundaries - 1]], keys[order[boundaries]]
    )
    return order, merged_lcps


def as_strings(keys: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width byte strings that numpy can sort."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP of each row of `left` with the corresponding row of `right`."""
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1).astype(np.int16)


def neighbour_lcps(keys: np.ndarray) -> np.ndarray:
    """Return the LCP of each row with the previous row, or 0 for the first row."""
    lcps = np.zeros(len(keys), np.int16)
    lcps[1:] = common_prefix_lengths(keys[:-1], keys[1:])
    return lcps


def _assign_lanes(keys: np.ndarray) -> np.ndarray:
    strings = as_strings(keys)
    sample = np.sort(strings[:: _KEYS_PER_LANE // _SAMPLES_PER_LANE])
    return np.searchsorted(sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE], strings)


class _LoserTrees:
    """One loser tree per lane, with a leaf per run. Node 1 is the root; n has parent n // 2."""

    def __init__(self, keys: np.ndarray, n_lanes: int, runs: int):
        self.width = keys.shape[1]
        self.words = keys.view("<u8").ravel()
        self.lanes = n_lanes
        self.height = (runs - 1).bit_length()
        self.losers = np.zeros(n_lanes << self.height, np.int64)
        self.lcps = np.zeros(n_lanes << self.height, np.int16)

    def fill(
        self, rows: np.ndarray, lanes: np.ndarray, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build the trees from each run's first row per lane; return the winners and their LCPs."""
        winners = np.zeros((1 << self.height, self.lanes), np.int64)
        winner_lcps = np.full(winners.shape, _EXHAUSTED, np.int16)
        winners[runs, lanes], winner_lcps[runs, lanes] = rows, 0
        for level in reversed(range(self.height)):
            nodes = np.arange(self.lanes << level, self.lanes << level + 1)
            self.losers[nodes], self.lcps[nodes] = (
                winners[1::2].ravel(),
                winner_lcps[1::2].ravel(),
            )
            results = self._play(nodes, winners[::2].ravel(), winner_lcps[::2].ravel())
            winners, winner_lcps = (
                values.reshape(-1, self.lanes) for values in results
            )
        return winners[0], winner_lcps[0]

    def replay(
        self,
        lanes: np.ndarray,
        runs: np.ndarray,
        rows: np.ndarray,
        row_lcps: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert each lane's next row at its run's leaf and replay comparisons up to the root."""
        leaves = runs + (1 << self.height)
        for level in range(1, self.height + 1):
            rows, row_lcps = self._play(
                (leaves >> level) * self.lanes + lanes, rows, row_lcps
            )
        return rows, row_lcps

    def _play(
        self, nodes: np.ndarray, rows: np.ndarray, row_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Store the loser of each comparison in its node; return the winners and their LCPs."""
        stored_rows = self.losers[nodes]
        stored_lcps = self.lcps[nodes]
        stored_wins = stored_lcps > row_lcps
        loser_lcps = np.minimum(stored_lcps, row_lcps)
        tied = np.flatnonzero((stored_lcps == row_lcps) & (row_lcps != _EXHAUSTED))
        if len(tied):
            stored_wins[tied], loser_lcps[tied] = self._compare(
                stored_rows[tied], rows[tied], row_lcps[tied]
            )
        swap_delta = (stored_rows - rows) * stored_wins
        self.losers[nodes], self.lcps[nodes] = stored_rows - swap_delta, loser_lcps
        return rows + swap_delta, np.maximum(stored_lcps, row_lcps)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, known_lcps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each left row sorts first, and the LCP. Skips words within `known_lcps`."""
        words_per_row = self.width // 8
        word_index = known_lcps.astype(np.int64) >> 3
        left, right = left * words_per_row, right * words_per_row
        lhs, rhs = (
            self.words.take(row + word_index, mode="clip") for row in (left, right)
        )
        pending = np.flatnonzero(lhs == rhs)
        while len(pending := pending[word_index[pending] + 1 < words_per_row]):
            word_index[pending] += 1
            lhs[pending] = self.words[left[pending] + word_index[pending]]
            rhs[pending] = self.words[right[pending] + word_index[pending]]
            pending = pending[lhs[pending] == rhs[pending]]
        diff = lhs ^ rhs
        lcps = np.minimum(
            8 * word_index + (np.bitwise_count(~diff & diff - 1) >> 3), self.width
        )
        return (lcps < self.width) & (lhs.byteswap() < rhs.byteswap()), lcps
