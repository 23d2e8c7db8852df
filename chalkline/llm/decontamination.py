"""Detect benchmark contamination in training documents, including edited copies of items.

Uses seed-and-extend matching, with each item's rarer word trigrams as seeds. Seeds are joined to
document trigrams map-side, so documents are never shuffled, and each passage containing a seed is
aligned with the item using Smith-Waterman. Words are lowercase alphanumeric runs, so matching
ignores case, whitespace and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from chalkline.llm.alignment import MATCH, align
from chalkline.llm.columns import row_key, unique_column_name, utf8
from chalkline.llm.runtime import prepare_workers
from chalkline.llm.texts import (
    LETTER,
    NUMBER,
    classify_bytes,
    split_at_offsets,
    flatten,
    concat_ranges,
    batch_slices,
)
from chalkline.operators.joins import broadcast_if_small, join_skewed
from chalkline.session import checkpoint_df

SEED_WORDS = 3
SEGMENT_WORDS = 64

# An edit changes at most three trigrams, so a copy retains a seed if under 20% of it is edited.
_SEED_FRACTION = 0.75

# Seed hits in the same diagonal band share one candidate passage, padded by the margin on each side.
_BAND, _MARGIN = 16, 24
_ALIGNMENT_BATCH_SIZE = 256
_SEED_HIT_BATCH_SIZE = 1 << 14
_WORD_BITS = 21

_MATCH_COLUMNS = "item_id long, score double, start_word long, end_word long"


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    min_words: int = 6,
    sufficient_words: int = 13,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the best alignment for each pair of document and leaked benchmark item.

    Output columns are `doc_id`, `text_hash`, `item_id`, `score`, and the passage's `start_word` and
    `end_word`. A verbatim copy scores 1. Items longer than a segment are aligned in overlapping
    segments. An alignment is a match if it reaches `min_score` and is equivalent to at least
    `min_words` consecutive matching words, or to `sufficient_words` regardless of its score. The
    benchmark is broadcast in blocks of about `block_bytes`, with one document scan per block.

    Texts are never truncated. Null or empty texts and items never match, nor do items shorter than
    `min_words` words. Null ids are preserved, duplicate rows on either side count once, and ties
    go to the earliest alignment. Other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        _to_valid_utf8("text"),
    )
    segments = checkpoint_df(_build_seeded_segments(benchmark, min_words))
    total_bytes = (
        segments.agg(F.sum(octet_length(array_join("words", " ")))).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)

    def search_block(block: int) -> DataFrame:
        block_df = segments.where(
            pmod(xxhash64("item_id", "words"), lit(n_blocks)) == block
        )
        broadcast_index = spark.sparkContext.broadcast(
            _SeedIndex(block_df.toArrow(), min_score, min_words, sufficient_words)
        )

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from broadcast_index.value.matches(batch)

        return texts.mapInArrow(
            scan_partition, f"doc_id long, text_hash long, {_MATCH_COLUMNS}"
        )

    best = F.min(
        struct((-col("score")).alias("shortfall"), "start_word", "end_word", "score")
    )
    group_keys = ["doc_id", "text_hash", "item_id"]
    matches = reduce(DataFrame.union, map(search_block, range(n_blocks))).groupBy(
        *group_keys
    )
    return matches.agg(best.alias("best")).select(
        *group_keys, "best.score", "best.start_word", "best.end_word"
    )


def mark_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add or replace a `leaks` column with each row's `find_leaks` matches, highest score first."""
    key = unique_column_name(documents, "leaking_row")
    leaks_col = unique_column_name(documents, "found")
    match = struct("score", "item_id", "start_word", "end_word")
    leaks_by_doc = leaks.groupBy(struct("doc_id", "text_hash").alias(key)).agg(
        sort_array(collect_list(match), asc=False).alias(leaks_col)
    )
    keyed_df = documents.withColumn(key, row_key(documents))
    joined_df = keyed_df.join(broadcast_if_small(leaks_by_doc), key, "left")
    return joined_df.withColumn("leaks", coalesce(leaks_col, array())).drop(
        key, leaks_col
    )


def drop_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents matched by `find_leaks`, preserving the input schema."""
    key = unique_column_name(documents, "leaking_row")
    leaked_keys = broadcast_if_small(
        leaks.select(struct("doc_id", "text_hash").alias(key))
    )
    return documents.join(
        leaked_keys, row_key(documents) == leaked_keys[key], "left_anti"
    )


def _build_seeded_segments(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Return `item_id`, `words` and `seeds` (offsets of the rarer trigrams) for each segment.

    Trigrams are ranked by the frequency of their words across the benchmark. This keeps boilerplate
    and templates out of the seeds, and an item stays detectable however often it has leaked.
    """
    split = arrow_udf(
        lambda texts: _tokenize_words(texts).cast(pa.list_(pa.string())),
        "array<string>",
    )
    items = benchmark.select(
        col("item_id").cast("long"), split(_to_valid_utf8("text")).alias("words")
    )
    items = items.where(size("words") >= max(min_words, SEED_WORDS))
    last_start = greatest(size("words") - SEGMENT_WORDS, lit(0))
    starts = array_append(
        sequence(lit(0), last_start, lit(SEGMENT_WORDS // 2)), last_start
    )
    windows = transform(
        starts, lambda start: F.slice("words", start + 1, SEGMENT_WORDS)
    )
    segments = checkpoint_df(
        items.select("item_id", explode(windows).alias("words")).distinct()
    )

    occurrences = segments.select(
        "item_id",
        xxhash64("words").alias("segment"),
        posexplode("words").alias("at", "word"),
    )
    log_counts = occurrences.groupBy("word").agg(log(count("*")).alias("commonness"))
    weighted_df = (
        join_skewed(occurrences, log_counts, "word")
        .groupBy("item_id", "segment")
        .agg(sort_array(collect_list(struct("at", "word", "commonness"))).alias("uses"))
    )

    def sort_key(start: Column) -> Column:
        log_frequency = sum(
            col("uses")[start + i]["commonness"] for i in range(SEED_WORDS)
        )
        return struct(log_frequency, start.alias("start"))

    n_trigrams = size("uses") - SEED_WORDS + 1
    by_rarity = sort_array(transform(sequence(lit(0), n_trigrams - 1), sort_key))[
        "start"
    ]
    seeds = F.slice(by_rarity, 1, ceil(n_trigrams * _SEED_FRACTION).cast("int"))
    return weighted_df.select(
        "item_id", col("uses.word").alias("words"), seeds.alias("seeds")
    )


class _SeedIndex:
    """A block of dictionary-encoded segments with a hash index on their seed trigrams."""

    def __init__(
        self,
        segments: pa.Table,
        min_score: float,
        min_words: int,
        sufficient_words: int,
    ):
        words, seeds = (segments[name].combine_chunks() for name in ("words", "seeds"))
        encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = segments["item_id"].combine_chunks()
        self.lengths = pc.list_value_length(words).to_numpy()
        self.needed = MATCH * np.clip(
            min_score * self.lengths, min_words, sufficient_words
        )
        self.words = np.full((len(words), SEGMENT_WORDS), -1, np.int32)
        self.words[np.arange(SEGMENT_WORDS) < self.lengths[:, None]] = (
            encoded.indices.to_numpy()
        )

        segment_ids = pc.list_parent_indices(seeds).to_numpy()
        starts = seeds.flatten().to_numpy()
        keys = _trigram_keys(self.words.ravel())[segment_ids * SEGMENT_WORDS + starts]
        order = np.argsort(keys)
        self.owners = segment_ids[order]
        self.starts = starts[order]
        keys, self.firsts, self.counts = np.unique(
            keys[order], True, return_counts=True
        )
        self.seeds = pd.Index(keys)

    def matches(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the alignments that meet the score threshold for a batch of documents."""
        words = _tokenize_words(batch["text"])
        offsets = words.offsets.to_numpy()
        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        for rows, segment_ids, starts in self._passages(word_ids, offsets):
            positions = (
                starts
                + np.arange(_BAND + SEGMENT_WORDS + 2 * _MARGIN)[:, None]
                + offsets[rows]
            )
            in_document = (offsets[rows] <= positions) & (positions < offsets[rows + 1])
            passages = np.where(in_document, word_ids.take(positions, mode="clip"), -1)
            items = self.words[segment_ids, : self.lengths[segment_ids].max()].T
            raw_scores, match_starts, match_ends = align(
                np.ascontiguousarray(items), passages
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "item_id": self.item_ids.take(segment_ids),
                "score": raw_scores / (MATCH * self.lengths[segment_ids]),
                "start_word": starts + match_starts,
                "end_word": starts + match_ends,
            }
            yield pa.record_batch(columns).filter(
                raw_scores >= self.needed[segment_ids]
            )

    def _passages(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (document, segment, start word) for the passages around seed hits."""
        seed_ids = self.seeds.get_indexer(_trigram_keys(word_ids))
        hits = np.flatnonzero(seed_ids >= 0)
        batch_ids = np.cumsum(self.counts[seed_ids[hits]]) // _SEED_HIT_BATCH_SIZE
        for positions in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            seeds = seed_ids[positions]
            entries = concat_ranges(self.firsts[seeds], self.counts[seeds])
            positions = np.repeat(positions, self.counts[seeds])
            rows = np.searchsorted(offsets, positions, "right") - 1
            starts = (
                positions - offsets[rows] - self.starts[entries]
            ) // _BAND * _BAND - _MARGIN
            passages = np.unique([rows, self.owners[entries], starts], axis=1)
            for batch in batch_slices(passages.shape[1], _ALIGNMENT_BATCH_SIZE):
                yield passages[:, batch]


def _to_valid_utf8(column_name: str) -> Column:
    return utf8(make_valid_utf8(column_name)).alias(column_name)


def _tokenize_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric words."""
    data, offsets = flatten(pc.utf8_lower(texts.cast(pa.large_string(), safe=False)))
    byte_classes = classify_bytes(data)
    in_word = np.append((byte_classes == LETTER) | (byte_classes == NUMBER), False)
    is_boundary = np.diff(in_word, prepend=False)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(in_word[boundaries])
    word_offsets = np.searchsorted(boundaries[word_runs], offsets)
    return pa.ListArray.from_arrays(
        word_offsets, split_at_offsets(data, boundaries).take(word_runs)
    )


def _trigram_keys(word_ids: np.ndarray) -> np.ndarray:
    """Pack each trigram into an integer key, which is negative if any word is out of vocabulary."""
    n_trigrams = max(len(word_ids) - SEED_WORDS + 1, 0)
    keys = np.zeros(n_trigrams, np.int64)
    for offset in range(SEED_WORDS):
        keys = keys << _WORD_BITS | word_ids[offset : offset + n_trigrams]
    return keys
