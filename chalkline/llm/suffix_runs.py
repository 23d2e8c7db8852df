"""Sorted runs of sampled suffixes, and their front-coded serialization.

A window is a substring of the minimum repeat length. Its anchor is its minimizer, the short
substring with the lowest hash, so equal windows have the same anchor at the same position, and
about twenty consecutive windows share one. Only suffixes that start at anchors are sorted. Each
represents all windows of its anchor and has a fixed-width key:

    the suffix, up to the end of its last window | the preceding bytes, reversed, back to the start
    of its first window | the lengths of these two zero-padded parts
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from chalkline.llm.loser_tree import as_strings, merge_runs, neighbour_lcps
from chalkline.llm.texts import sliding_uint64_view, concat_ranges, mix64, batch_slices

ANCHOR_BYTES = 12
SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", "<i8")])

_HASH_BATCH_SIZE = 1 << 16
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_KEY_FIELDS = np.dtype(
    [
        ("lcp", "<i2"),
        ("ahead", "u1"),
        ("behind", "u1"),
        ("count", "<i4"),
        ("doc_id", "<i8"),
    ]
)


class Suffixes(NamedTuple):
    """Anchor positions in flattened texts, and how many bytes their windows cover on each side."""

    positions: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Suffixes:
        return Suffixes(*(values[indexer] for values in self))


class Run(NamedTuple):
    """Sorted distinct keys, each with its earliest document and `counts` offsets into it."""

    keys: np.ndarray
    lcps: np.ndarray
    doc_ids: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray


class FrontCodedRun(NamedTuple):
    """A run serialized for the shuffle. `tails` omits the prefix shared with the previous key."""

    fields: bytes
    tails: bytes
    offsets: bytes


@dataclass(frozen=True)
class SuffixFormat:
    """Builds, encodes and merges runs for a given window length."""

    window: int

    def __post_init__(self) -> None:
        if not ANCHOR_BYTES < self.window < 256:
            raise ValueError(f"A repeat must be {ANCHOR_BYTES + 1} to 255 bytes long.")

    @property
    def reach(self) -> int:
        """The maximum number of bytes before the anchor in a window."""
        return self.window - ANCHOR_BYTES

    @property
    def width(self) -> int:
        """The key size in bytes, rounded up to whole machine words."""
        return 8 * math.ceil((self.window + self.reach + 2) / 8)

    def sample(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[Suffixes]:
        """Yield, in chunks, the anchors of all windows that do not cross a text boundary."""
        for chunk in batch_slices(len(data) - self.window + 1, _HASH_BATCH_SIZE):
            anchors = (
                self._anchors(data[chunk.start : chunk.stop + self.window - 1])
                + chunk.start
            )
            chunk_bounds = bounds[
                slice(*np.searchsorted(bounds, [chunk.start, chunk.stop + self.window]))
            ]
            breaks = (
                np.concatenate([chunk_bounds, chunk_bounds - self.window + 1])
                - chunk.start
            )
            is_group_start = np.append(True, anchors[1:] != anchors[:-1])
            is_group_start[breaks[(breaks >= 0) & (breaks < len(is_group_start))]] = (
                True
            )
            first = np.flatnonzero(is_group_start) + chunk.start
            last = np.append(first[1:], chunk.stop) - 1
            positions = anchors[first - chunk.start]
            in_bounds = (
                first + self.window <= bounds[np.searchsorted(bounds, first, "right")]
            )
            suffixes = Suffixes(
                positions, last + self.window - positions, positions - first
            )
            yield suffixes.take(in_bounds)

    def single_windows(self, suffixes: Suffixes) -> Suffixes:
        """Expand each suffix into one suffix per window."""
        min_behind = self.window - suffixes.ahead
        counts = suffixes.behind - min_behind + 1
        behind = concat_ranges(min_behind, counts)
        return Suffixes(
            np.repeat(suffixes.positions, counts), self.window - behind, behind
        )

    def keys(self, data: np.ndarray, suffixes: Suffixes) -> np.ndarray:
        """Build a byte matrix with one sort key per row. `suffixes` must not be empty."""
        positions, ahead, behind = suffixes
        low = (positions - behind).min()
        high = (positions + ahead).max()
        padded_data = np.pad(data[low:high], self.window)
        reversed_data = padded_data[::-1].copy()
        positions = positions - low + self.window
        keys = np.empty((len(positions), self.width), np.uint8)
        keys[:, : self.window] = sliding_window_view(padded_data, self.window)[
            positions
        ]
        preceding_bytes = sliding_window_view(reversed_data, self.width - self.window)
        keys[:, self.window :] = preceding_bytes[len(reversed_data) - positions]
        keys *= self._text_cells(ahead, behind, 0)
        keys[:, -2], keys[:, -1] = ahead, behind
        return keys

    def encode(
        self, run: Run, groups: np.ndarray
    ) -> Iterator[tuple[int, FrontCodedRun]]:
        """Partition a run by each key's group, and front-code each partition."""
        order = np.argsort(groups, kind="stable")
        group_ids, starts = np.unique(groups[order], return_index=True)
        keys, counts = run.keys[order], run.counts[order]
        offsets = run.offsets[
            concat_ranges((np.cumsum(run.counts) - run.counts)[order], counts)
        ]
        fields = np.empty(len(keys), _KEY_FIELDS)
        fields["lcp"] = neighbour_lcps(keys)
        fields["lcp"][starts] = 0
        fields["ahead"], fields["behind"] = keys[:, -2], keys[:, -1]
        fields["count"], fields["doc_id"] = counts, run.doc_ids[order]
        tail_mask = self._text_cells(fields["ahead"], fields["behind"], fields["lcp"])
        offset_bounds = np.append(0, np.cumsum(counts))
        compress = zstandard.ZstdCompressor(level=1).compress
        for group_id, (low, high) in zip(
            group_ids.tolist(), pairwise([*starts, len(keys)])
        ):
            encoded_run = FrontCodedRun(
                compress(_to_byte_planes(fields[low:high])),
                compress(keys[low:high][tail_mask[low:high]]),
                compress(
                    _to_byte_planes(offsets[offset_bounds[low] : offset_bounds[high]])
                ),
            )
            yield group_id, encoded_run

    def merge(self, runs: Sequence[FrontCodedRun]) -> tuple[Run, np.ndarray]:
        """Decode runs and merge them into one; see `deduplicate_keys` for the result."""
        decompress = zstandard.ZstdDecompressor().decompress
        parts = [_from_byte_planes(decompress(run.fields), _KEY_FIELDS) for run in runs]
        lengths = np.array([len(part) for part in parts])
        keys = np.zeros((lengths.sum(), self.width), np.uint8)
        for run, part, rows in zip(runs, parts, np.split(keys, np.cumsum(lengths))):
            tail_mask = self._text_cells(part["ahead"], part["behind"], part["lcp"])
            rows[tail_mask] = np.frombuffer(decompress(run.tails), np.uint8)
        fields = np.concatenate(parts)
        keys[:, -2], keys[:, -1] = fields["ahead"], fields["behind"]
        _restore_prefixes(keys, fields["lcp"])
        offsets = np.concatenate(
            [_from_byte_planes(decompress(run.offsets), "<i8") for run in runs]
        )

        order, lcps = merge_runs(keys, fields["lcp"], lengths)
        counts = fields["count"].astype(np.int64)
        offsets = offsets[
            concat_ranges((np.cumsum(counts) - counts)[order], counts[order])
        ]
        return deduplicate_keys(
            keys, order, lcps, fields["doc_id"][order], counts[order], offsets
        )[:2]

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset, using a sliding minimum computed by doubling."""
        words = sliding_uint64_view(data)
        count = len(data) - ANCHOR_BYTES + 1
        minima = _hash_anchors(words[:count], words[ANCHOR_BYTES - 8 :])
        minima &= np.uint64(0xFFFFFFFF00000000)
        minima |= np.arange(count, dtype=np.uint64)
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & 0xFFFFFFFF).view(np.int64)

    def _text_cells(
        self, ahead: np.ndarray, behind: np.ndarray, prefix_lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of each key's text bytes, excluding its first `prefix_lengths` bytes."""
        prefix_masks = _prefix_masks(self.width)
        mask = prefix_masks.take(ahead, axis=0)
        mask |= (prefix_masks[self.window :] ^ prefix_masks[self.window]).take(
            behind, axis=0
        )
        mask &= (~prefix_masks).take(prefix_lengths, axis=0)
        return mask


def sort_suffixes(
    keys: np.ndarray, doc_ids: np.ndarray, offsets: np.ndarray
) -> tuple[Run, np.ndarray, np.ndarray]:
    """Sort suffixes and return the run, the repeated spans and the indices of retained rows."""
    order = np.argsort(as_strings(keys))
    lcps = neighbour_lcps(keys[order])
    ones = np.ones(len(keys), np.int64)
    run, spans, keep_mask = deduplicate_keys(
        keys, order, lcps, doc_ids[order], ones, offsets[order]
    )
    return run, spans, order[keep_mask]


def deduplicate_keys(
    keys: np.ndarray,
    order: np.ndarray,
    lcps: np.ndarray,
    doc_ids: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> tuple[Run, np.ndarray, np.ndarray]:
    """Deduplicate keys, keeping only the occurrences in each key's earliest document.

    All arrays except `keys` must already be sorted by `order`. In later documents, every window of
    the key is a repeat, so a passage is shuffled once per run regardless of how many copies exist.
    Returns the run, the repeated spans and a mask of the retained offsets.
    """
    is_new_key = lcps < keys.shape[1]
    key_starts = np.flatnonzero(is_new_key)
    key_idx = np.cumsum(is_new_key) - 1
    min_doc_ids = np.minimum.reduceat(doc_ids, key_starts)
    row_idx = np.repeat(np.arange(len(order)), counts)
    keep_mask = (doc_ids == min_doc_ids[key_idx])[row_idx]
    duplicates = row_idx[~keep_mask]
    ahead = keys[order[duplicates], -2]
    behind = keys[order[duplicates], -1]
    spans = merge_spans(
        doc_ids[duplicates], offsets[~keep_mask] - behind, offsets[~keep_mask] + ahead
    )
    counts = np.bincount(key_idx[row_idx[keep_mask]], minlength=len(key_starts))
    run = Run(
        keys[order[key_starts]],
        lcps[key_starts],
        min_doc_ids,
        counts,
        offsets[keep_mask],
    )
    return run, spans, keep_mask


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each document's adjacent or overlapping byte ranges into `SPAN_DTYPE` records."""
    order = np.lexsort((starts, doc_ids))
    doc_ids, starts, ends = (
        doc_ids[order],
        starts[order],
        ends[np.lexsort((ends, doc_ids))],
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] > ends[:-1])
    return np.rec.fromarrays(
        [doc_ids[is_gap[:-1]], starts[is_gap[:-1]], ends[is_gap[1:]]], SPAN_DTYPE
    )


def anchor_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash the anchor at the start of each key."""
    return mix64(
        _hash_anchors(_read_uint64(keys, 0), _read_uint64(keys, ANCHOR_BYTES - 8))
    )


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash each full key."""
    hashes = _read_uint64(keys, keys.shape[1] - 8)
    for column in range(0, keys.shape[1] - 8, 8):
        hashes = mix64(hashes) ^ _read_uint64(keys, column)
    return mix64(hashes)


def _hash_anchors(first_bytes: np.ndarray, last_bytes: np.ndarray) -> np.ndarray:
    return first_bytes * _HASH_MULTIPLIERS[0] + last_bytes * _HASH_MULTIPLIERS[1]


def _read_uint64(keys: np.ndarray, column: int) -> np.ndarray:
    return keys[:, column : column + 8].view("<u8").ravel()


@cache
def _prefix_masks(width: int) -> np.ndarray:
    """Return a boolean matrix in which row n selects the first n of `width` columns."""
    return np.tri(width + 1, width, -1, bool)


def _restore_prefixes(keys: np.ndarray, lcps: np.ndarray) -> None:
    """Restore the prefixes omitted by front coding, forward-filling from earlier rows in place."""
    rows = np.arange(len(keys))
    for column in range(lcps.max(initial=0)):
        is_missing = lcps > column
        rows, lcps = rows[is_missing], lcps[is_missing]
        source_rows = np.where(np.diff(rows, prepend=-1) > 1, rows - 1, 0)
        keys[rows, column] = keys[np.maximum.accumulate(source_rows), column]


def _to_byte_planes(records: np.ndarray) -> bytes:
    """Transpose records into one plane per byte position, so that small numbers compress well."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def _from_byte_planes(planes: bytes, dtype: np.dtype | str) -> np.ndarray:
    by_plane = np.frombuffer(planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return by_plane.T.copy().view(dtype).ravel()
