"""Exact substring deduplication: remove passages that also occur in an earlier document.

This is a distributed merge sort of suffixes. Each task sorts the sampled suffixes of a block of
text and shuffles them as front-coded runs. Loser trees merge the runs of a bucket into one
partition of a sparse suffix array and its longest common prefix (LCP) array, which identify the
repeats. Hashes are only used for partitioning; every match compares the actual bytes. See Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    get,
    greatest,
    length,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from chalkline.llm.columns import let, row_key, unique_column_name, utf8
from chalkline.llm.loser_tree import as_strings, neighbour_lcps
from chalkline.llm.runtime import prepare_workers, releasing_shuffles
from chalkline.llm.suffix_runs import (
    ANCHOR_BYTES,
    SPAN_DTYPE,
    FrontCodedRun,
    Run,
    Suffixes,
    SuffixFormat,
    anchor_hashes,
    merge_spans,
    key_hashes,
    sort_suffixes,
)
from chalkline.llm.texts import as_bytes, flatten, batch_slices
from chalkline.operators.joins import broadcast_if_small
from chalkline.operators.numbering import number_rows
from chalkline.operators.sets import union_all
from chalkline.session import checkpoint_df

_SUFFIXES_PER_RUN = 1 << 18
_OFFSET_BITS = 32
_MAX_TEXTS_PER_ID = 2**31 - 1
_MAX_TASKS = 100_000
_RUNS_SCHEMA = "group int, fields binary, tails binary, offsets binary, spans binary"

# Fraction of documents sampled to detect hot anchors. They affect load balancing, not the result.
_SAMPLE_FRACTION = 1 / 64
_MAX_HOT_ANCHORS = 1 << 20


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 6 << 20,
    fan_out: int = 256,
) -> DataFrame:
    """Add a `repeats` column with the maximal byte ranges of `text` seen in earlier documents.

    A byte is in a range if it is covered by a substring of `min_bytes` bytes that also occurs in a
    document with a smaller `doc_id`. Ranges are sorted, half-open structs of `start` and `end`.
    Each merge processes the suffixes of about `bucket_bytes` of text. A run is split into at most
    `fan_out` partitions, so a corpus with more buckets is merged in multiple levels. It is then
    sorted in as many waves as levels, to keep peak shuffle storage proportional to the input size.

    All rows and columns are preserved, except that an existing `repeats` column is overwritten.
    Null, empty and short texts have no repeats, and long texts are not truncated. Rows with a null
    id are excluded from matching. Rows that share an id are not matched against each other, and
    each gets the ranges for its own text. Duplicate rows are searched only once.
    """
    prepare_workers(documents.sparkSession)
    key_col = unique_column_name(documents, "text_key")
    ranges_col = unique_column_name(documents, "found")
    keyed, total_bytes = _with_text_key(documents, key_col)
    texts = keyed.select(f"{key_col}.*", utf8("text").alias("text")).dropna(
        subset=["doc_id"]
    )
    has_unique_id = col("base") == 0
    texts = texts.filter(has_unique_id).union(texts.filter(~has_unique_id).distinct())
    spans = _repeated_spans(
        texts, total_bytes, SuffixFormat(min_bytes), bucket_bytes, fan_out
    )

    base = shiftleft(shiftright("start", _OFFSET_BITS), _OFFSET_BITS)
    endpoints = (
        sort_array(collect_list((col(endpoint) - base).cast("int"))).alias(endpoint)
        for endpoint in ("start", "end")
    )
    spans_by_text = spans.groupBy(struct("doc_id", base.alias("base")).alias(key_col))
    merged_ranges = spans_by_text.agg(
        let(struct(*endpoints), _merge_ranges).alias(ranges_col)
    )
    joined = keyed.join(broadcast_if_small(merged_ranges), key_col, "left")
    return joined.withColumn("repeats", coalesce(ranges_col, array())).drop(
        key_col, ranges_col
    )


def remove_repeats(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the ranges found by `find_repeats` from each document, keeping the same columns.

    A character is removed if any of its bytes is, so texts stay valid UTF-8. A document whose
    entire text is repeated is dropped. Documents without repeats, including null and empty ones,
    are unchanged.
    """
    backup_col = unique_column_name(documents, "own_repeats")
    annotated = find_repeats(
        documents.withColumnRenamed("repeats", backup_col), min_bytes
    )
    repeats = col("repeats")
    deduped_text = remove_byte_ranges(col("text"), repeats, whole_characters=True).cast(
        "string"
    )
    fully_repeated = exists(
        repeats, lambda span: span["end"] - span["start"] == octet_length("text")
    )
    text = when(F.size(repeats) > 0, deduped_text).otherwise(col("text"))
    return (
        annotated.filter(~fully_repeated)
        .withColumn("text", text)
        .drop("repeats")
        .toDF(*documents.columns)
    )


def remove_byte_ranges(
    text: Column, repeats: Column, *, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of `text` outside `repeats`, optionally dropping partial characters."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _character_boundary(data, start, 1)
                end = _character_boundary(data, end, -1)
            return substring(data, start + 1, greatest(end - start, lit(0))).cast(
                "string"
            )

        starts = array_prepend(repeats["end"], 0)
        ends = array_append(repeats["start"], length(data))
        return array_join(zip_with(starts, ends, extract_gap), "").cast("binary")

    return let(utf8(text), concat_gaps)


def _with_text_key(documents: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Add a key struct of `doc_id` and the text's `base` offset, and also return the total bytes.

    When rows share an id, each distinct text is numbered and gets its own base to disambiguate it.
    For all other rows the base is 0, which takes no extra space.
    """
    docs_with_id = documents.select("doc_id", "text").filter(col("doc_id").isNotNull())
    id_stats = checkpoint_df(
        docs_with_id.groupBy("doc_id").agg(
            count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
        )
    )
    duplicate_ids = broadcast_if_small(
        id_stats.filter(col("rows") > 1).select("doc_id")
    )
    collisions = docs_with_id.join(duplicate_ids, "doc_id", "left_semi")
    numbered = number_rows(
        collisions.select(row_key(collisions).alias("row")).distinct(), "n", ["row"]
    )
    base = shiftleft(col("n") % _MAX_TEXTS_PER_ID + 1, _OFFSET_BITS).alias("base")
    base_lookup = broadcast_if_small(numbered.select(struct("row", base).alias(name)))
    joined = documents.join(base_lookup, row_key(documents) == col(name)["row"], "left")
    key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col(name)["base"], lit(0)).alias("base"),
    )
    return joined.withColumn(name, key), id_stats.agg(F.sum("bytes")).first()[0] or 0


def _repeated_spans(
    texts: DataFrame,
    total_bytes: int,
    suffixes: SuffixFormat,
    bucket_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Return rows of `doc_id`, `start` and `end` that together cover all repeated bytes."""
    buckets = max(1, math.ceil(total_bytes / bucket_bytes))
    levels = waves = max(1, math.ceil(math.log(buckets, fan_out)))
    splits = math.ceil((buckets / waves) ** (1 / levels))
    suffixes_per_bucket = 2 * bucket_bytes / (suffixes.reach + 2)
    hot_anchors = _find_hot_anchors(texts, suffixes, suffixes_per_bucket / 4)
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")

    def partition_by_group(runs: DataFrame) -> GroupedData:
        return runs.repartitionById(min(splits**levels, _MAX_TASKS), "group").groupBy(
            "group"
        )

    def find_wave_spans(wave: int) -> DataFrame:
        sorter = SuffixSort(suffixes, splits**levels, hot_anchors, wave, waves)
        runs = sorted_texts.mapInArrow(
            sorter.first_pass(splits ** (levels - 1)), _RUNS_SCHEMA
        )
        for level in reversed(range(levels - 1)):
            runs = partition_by_group(runs).applyInArrow(
                sorter.middle_pass(splits**level), _RUNS_SCHEMA
            )
        return partition_by_group(runs).applyInArrow(
            sorter.last_pass(), "doc_id long, start long, end long"
        )

    with releasing_shuffles(texts.sparkSession):
        return union_all(
            [checkpoint_df(find_wave_spans(wave)) for wave in range(waves)]
        )


def _find_hot_anchors(
    texts: DataFrame, suffixes: SuffixFormat, threshold: float
) -> np.ndarray:
    """Return the hashes of anchors estimated to prefix more than `threshold` shuffled keys."""
    sorter = SuffixSort(suffixes, 1, np.empty(0, np.uint64))

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, _ in sorter.sorted_runs(batches):
            anchors, key_counts = np.unique(anchor_hashes(run.keys), return_counts=True)
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "keys": key_counts}
            )

    counts = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_keys, "anchor long, keys long"
    )
    totals = counts.groupBy("anchor").agg(F.sum("keys").alias("keys"))
    hot_anchors = totals.filter(col("keys") > threshold * _SAMPLE_FRACTION).orderBy(
        desc("keys")
    )
    return (
        hot_anchors.limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


@dataclass(frozen=True)
class SuffixSort:
    """Task functions for one wave of the sort, which handles one hash partition of the anchors.

    A pass with a `range_size` above 1 routes each key only to the correct range of that many
    buckets. Runs are salted across all groups in the range, so group size is the same at every
    level. Spans found in earlier passes are shuffled alongside the runs. Every pass reads its input
    in a deterministic order, so a retried task sends identical output to each group.
    """

    suffixes: SuffixFormat
    buckets: int
    hot_anchors: np.ndarray
    wave: int = 0
    waves: int = 1

    def first_pass(self, range_size: int):
        def emit_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run, spans in self.sorted_runs(batches):
                yield self._send(run, spans, range_size)

        return emit_runs

    def middle_pass(self, range_size: int):
        return lambda runs: pa.Table.from_batches(
            [self._send(*self._receive(runs), range_size)]
        )

    def last_pass(self):
        def finalize_spans(runs: pa.Table) -> pa.Table:
            run, spans = self._receive(runs)
            spans = np.concatenate([spans, _find_partial_repeats(run, self.suffixes)])
            return pa.table(
                {name: np.ascontiguousarray(spans[name]) for name in SPAN_DTYPE.names}
            )

        return finalize_spans

    def sorted_runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[Run, np.ndarray]]:
        """Yield size-bounded sorted runs of this wave's windows, each with its repeated spans."""
        for batch in batches:
            for suffixes in _rebatch_suffixes(
                self._own_suffixes(*flatten(batch["text"]))
            ):
                yield from self._sort_block(batch, suffixes)

    def _own_suffixes(self, data: np.ndarray, bounds: np.ndarray) -> Iterator[Suffixes]:
        for chunk in self.suffixes.sample(data, bounds):
            anchors = sliding_window_view(data, ANCHOR_BYTES)[chunk.positions]
            yield chunk.take((anchor_hashes(anchors) >> 32) % self.waves == self.wave)

    def _sort_block(
        self, texts: pa.RecordBatch, sampled: Suffixes
    ) -> Iterator[tuple[Run, np.ndarray]]:
        """Sort suffixes, splitting those with a hot anchor into single windows to reduce skew."""
        data, bounds = flatten(texts["text"])
        doc_ids = texts["doc_id"].to_numpy()
        shifts = texts["base"].to_numpy() - bounds[:-1]

        def build_run(suffixes: Suffixes) -> tuple[Run, np.ndarray, np.ndarray]:
            text_idx = np.searchsorted(bounds, suffixes.positions, "right") - 1
            offsets = suffixes.positions + shifts[text_idx]
            return sort_suffixes(
                self.suffixes.keys(data, suffixes), doc_ids[text_idx], offsets
            )

        run, spans, retained_idx = build_run(sampled)
        is_hot = np.repeat(
            np.isin(anchor_hashes(run.keys), self.hot_anchors), run.counts
        )
        if not is_hot.any():
            yield run, spans
            return
        windows = self.suffixes.single_windows(sampled.take(retained_idx[is_hot]))
        remaining = _concatenate([sampled.take(retained_idx[~is_hot]), windows])
        for chunk in batch_slices(len(remaining.positions), _SUFFIXES_PER_RUN):
            run, chunk_spans, _ = build_run(remaining.take(chunk))
            yield run, (
                chunk_spans if chunk.start else np.concatenate([spans, chunk_spans])
            )

    def _send(self, run: Run, spans: np.ndarray, range_size: int) -> pa.RecordBatch:
        hashes = anchor_hashes(run.keys)
        is_hot = np.isin(hashes, self.hot_anchors)
        hashes[is_hot] = key_hashes(run.keys[is_hot])
        salt = zlib.crc32(run.doc_ids) ^ zlib.crc32(run.offsets)
        range_ids = (hashes % self.buckets).astype(np.int64) // range_size
        groups, encoded_runs = zip(
            *self.suffixes.encode(run, range_ids * range_size + salt % range_size)
        )
        span_chunks = [chunk.tobytes() for chunk in np.array_split(spans, len(groups))]
        columns = dict(zip(FrontCodedRun._fields, zip(*encoded_runs)))
        return pa.record_batch(
            {"group": np.array(groups, np.int32), **columns, "spans": span_chunks}
        )

    def _receive(self, runs: pa.Table) -> tuple[Run, np.ndarray]:
        columns = (as_bytes(runs[name]) for name in FrontCodedRun._fields)
        run, spans = self.suffixes.merge(sorted(map(FrontCodedRun, *columns)))
        upstream_spans = np.frombuffer(
            b"".join(sorted(as_bytes(runs["spans"]))), SPAN_DTYPE
        )
        return run, np.concatenate([upstream_spans, spans])


def _find_partial_repeats(run: Run, suffixes: SuffixFormat) -> np.ndarray:
    """Return the repeated spans for windows shared by different keys of a fully merged run.

    Two windows are equal if they match both from the anchor onwards and before it. The first check
    uses the LCP array from the merge, and the second uses the LCP array of the backward parts.
    """
    window = suffixes.window
    shared_ahead = np.minimum(_max_prefix_lengths(run.lcps), run.keys[:, -2])
    rows = np.flatnonzero(shared_ahead + run.keys[:, -1] >= window)
    rows = rows[np.argsort(as_strings(run.keys[rows, window:-2]))]
    backward_lcps = neighbour_lcps(run.keys[rows, window:-2])
    shared_behind = np.minimum(_max_prefix_lengths(backward_lcps), run.keys[rows, -1])
    ranks = np.flatnonzero(shared_ahead[rows] + shared_behind >= window)
    rows = rows[ranks]
    max_behind = shared_behind[ranks]
    min_behind = window - shared_ahead[rows]

    ahead, behind = np.zeros((2, len(run.keys)), np.int64)
    for anchor_pos in range(suffixes.reach + 1):
        has_window = (min_behind <= anchor_pos) & (anchor_pos <= max_behind)
        if not has_window.any():
            continue
        candidates = rows[has_window]
        forward_ids = np.cumsum(run.lcps < window - anchor_pos)[candidates]
        backward_ids = np.cumsum(backward_lcps < anchor_pos)[ranks[has_window]]
        unique_windows, window_idx = np.unique(
            forward_ids << 32 | backward_ids, return_inverse=True
        )
        min_doc_ids = np.full(len(unique_windows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_idx, run.doc_ids[candidates])
        repeated = candidates[run.doc_ids[candidates] > min_doc_ids[window_idx]]
        ahead[repeated], behind[repeated] = (
            np.maximum(ahead[repeated], window - anchor_pos),
            anchor_pos,
        )

    # All windows of a key contain its anchor, so the repeated ones form one contiguous span.
    key_idx = np.repeat(np.arange(len(run.keys)), run.counts)
    has_repeat = ahead[key_idx] > 0
    key_idx = key_idx[has_repeat]
    offsets = run.offsets[has_repeat]
    return merge_spans(
        run.doc_ids[key_idx], offsets - behind[key_idx], offsets + ahead[key_idx]
    )


def _max_prefix_lengths(lcps: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each sorted string shares with any other."""
    return np.maximum(lcps, np.roll(lcps, -1))


def _rebatch_suffixes(chunks: Iterable[Suffixes]) -> Iterator[Suffixes]:
    """Combine small chunks of suffixes into batches large enough for a run."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk.positions)
        if size >= _SUFFIXES_PER_RUN:
            yield _concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield _concatenate(buffer)


def _concatenate(chunks: list[Suffixes]) -> Suffixes:
    return Suffixes(*map(np.concatenate, zip(*chunks)))


def _merge_ranges(edges: Column) -> Column:
    """Merge adjacent or overlapping ranges, given independently sorted starts and ends."""
    starts, ends = edges["start"], edges["end"]
    new_starts = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
    )
    new_ends = F.filter(
        ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
    )
    return zip_with(
        new_starts, new_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )


def _character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from `offset` in `direction`."""
    boundary = offset + 3 * direction
    for distance in (2, 1, 0):
        candidate = offset + distance * direction
        is_continuation = substring(data, candidate + 1, 1).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary
