"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    queries: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score, with its start and end in the passage.

    Both matrices hold word ids, one pair per column; negative ids never match. Each DP cell packs
    the alignment score into its high bits and the start offset into its low bits, so no traceback
    is needed. The gap penalty is linear, so a cumulative maximum resolves a whole row at once.
    """
    passage_length, num_pairs = passages.shape
    scale = np.int32(1 << passage_length.bit_length())
    start_offsets = np.arange(passage_length + 1, dtype=np.int32)[:, None]
    gap_costs = start_offsets * GAP * scale
    row = np.repeat(start_offsets, num_pairs, axis=1)
    best = row.copy()
    for word_ids in np.where(queries < 0, np.iinfo(queries.dtype).min, queries):
        match_scores = (passages == word_ids) * (
            (MATCH - MISMATCH) * scale
        ) + MISMATCH * scale
        np.maximum(row[:-1] + match_scores, row[1:] + GAP * scale, out=row[1:])
        np.maximum(row, start_offsets, out=row)
        row = np.maximum.accumulate(row - gap_costs, axis=0) + gap_costs
        np.maximum(best, row, out=best)
    ends = (best // scale).argmax(axis=0)
    scores, starts = np.divmod(best[ends, np.arange(num_pairs)], scale)
    return scores, starts, ends
