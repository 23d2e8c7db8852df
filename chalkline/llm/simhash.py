"""Near-duplicate detection with SimHash fingerprints.

When split into bit blocks, fingerprints within Hamming distance r differ in at most r blocks
(Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", WWW 2007). Hashing on each
combination of blocks therefore puts every such pair in the same bucket (`cell`) at least once.
Comparison within a bucket is exact and tiled, and each task emits only a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from chalkline.llm.columns import unique_column_name, utf8
from chalkline.llm.runtime import prepare_workers
from chalkline.llm.texts import as_bytes, batch_slices
from chalkline.operators.components import find_connected_components
from chalkline.operators.joins import broadcast_if_small, join_skewed
from chalkline.session import checkpoint_df

_SEED = 42
_NODE_SCHEMA = "struct<first_id long, fingerprint long>"
_TILE_SIZE = 256
_CELL_FINGERPRINTS = 4096
_SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    shard_size: int = 32_768,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, the 64-bit `fingerprint` and `component_id` for each row.

    Documents share an edge if their fingerprints differ in at most `radius` bits. `component_id` is
    the minimum id in the connected component. No task compares more than about two shards of
    `shard_size` distinct fingerprints, regardless of the number of exact and near duplicates.

    Long texts are not truncated. Null, empty and blank texts get fingerprint 0, which is matched
    like any other. Every row is returned and grouped by its own text, even if its id is duplicated.
    Rows with a null id have no edges and a null `component_id`. Other columns are ignored.
    """
    prepare_workers(documents.sparkSession)
    hashed_df = checkpoint_df(
        documents.select(
            col("doc_id").cast("long"),
            xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    valid_df = hashed_df.filter(col("doc_id").isNotNull())
    fingerprints_df = checkpoint_df(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    nodes_df = fingerprints_df.select(
        "fingerprint", struct("first_id", "fingerprint").alias("high")
    )
    roots_df = nodes_df.join(
        find_connected_components(_build_edges(fingerprints_df, radius, shard_size)),
        "high",
        "left",
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("low", "high")["first_id"])
    return join_skewed(hashed_df, roots_df, "fingerprint", "left").select(
        "doc_id", "text_hash", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the minimum id in each `group_near_duplicates` group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id belong to no group and are
    dropped.
    """
    groups_df = group_near_duplicates(documents, shingle_words, radius)
    hash_col = unique_column_name(documents, "text_hash")
    row_num_col = unique_column_name(documents, "place")
    join_keys = ["doc_id", hash_col]
    canonical_df = groups_df.filter(col("doc_id") == col("component_id")).select(
        "doc_id", "text_hash"
    )
    hashed_df = documents.withColumn(hash_col, xxhash64("text"))
    tiebreak_cols = [
        documents[f"`{name}`"] for name in documents.columns if name != "text"
    ]
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        to_json(struct(*tiebreak_cols))
    )
    return (
        hashed_df.join(canonical_df.toDF(*join_keys), join_keys, "left_semi")
        .withColumn(row_num_col, row_number().over(dedup_window))
        .filter(col(row_num_col) == 1)
        .select(documents["*"])
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` forms a single shingle.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(text_bytes, shingle_words) for text_bytes in as_bytes(texts)
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return arrow_udf(hash_texts, "long")(utf8(text))


def block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bitmasks such that any two fingerprints within `radius` match under at least one.

    Each mask has enough bits to distribute `num_fingerprints` across buckets of the target size.
    """
    if not 0 <= radius < 32:
        raise ValueError("The radius must be 0 to 31 bits.")
    num_blocks = radius + 1
    while (
        _CELL_FINGERPRINTS * 2 ** (64 * (num_blocks - radius) // num_blocks)
        < num_fingerprints
    ):
        num_blocks += 1
    boundaries = [64 * block // num_blocks for block in range(num_blocks + 1)]
    block_bits = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = [sum(subset) for subset in combinations(block_bits, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_close_pairs(
    left: np.ndarray, right: np.ndarray | None, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs within Hamming distance `radius`, per pair of tiles.

    Both sides must be sorted by popcount. If `right` is None, `left` is compared with itself. Each
    differing bit changes the popcount by one, so tiles whose popcounts are more than `radius` apart
    cannot contain a match and are skipped.
    """
    candidates = left if right is None else right
    left_popcounts, right_popcounts = (
        np.bitwise_count(side).astype(np.int64) for side in (left, candidates)
    )
    for tile in batch_slices(len(left), _TILE_SIZE):
        lower = np.searchsorted(right_popcounts, left_popcounts[tile.start] - radius)
        upper = np.searchsorted(
            right_popcounts, left_popcounts[tile.stop - 1] + radius, "right"
        )
        for start in range(tile.start if right is None else lower, upper, _TILE_SIZE):
            right_tile = candidates[start : min(start + _TILE_SIZE, upper)]
            matches = np.flatnonzero(
                np.bitwise_count(left[tile, None] ^ right_tile) <= radius
            )
            if len(matches):
                yield matches // len(right_tile) + tile.start, matches % len(
                    right_tile
                ) + start


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for batch in batch_slices(len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += (
            np.unpackbits(hashes[batch].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_edges(fingerprints_df: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Build `high` to `low` edges with the same connectivity as the full near-duplicate graph."""
    num_fingerprints = fingerprints_df.count()
    masks = array(
        *(lit(mask).cast("long") for mask in block_masks(num_fingerprints, radius))
    )
    num_buckets = max(1, math.ceil(num_fingerprints / _CELL_FINGERPRINTS))
    bucket = pmod(
        xxhash64(col("fingerprint").bitwiseAND(col("mask"))), lit(num_buckets)
    )
    bucketed_df = fingerprints_df.select(
        "*", posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "first_id",
        (col("table").cast("long") * num_buckets + bucket).alias("cell"),
    )

    # Split skewed buckets into shards. Each shard pair, including self-pairs, is compared in a task.
    shard_counts_df = bucketed_df.groupBy("cell").agg(
        ceil(count("*") / shard_size).alias("shards")
    )
    skewed_buckets_df = broadcast_if_small(shard_counts_df.filter(col("shards") > 1))
    num_shards = coalesce("shards", lit(1))
    sharded_df = bucketed_df.join(skewed_buckets_df, "cell", "left").select(
        *bucketed_df.columns,
        pmod(F.hash("fingerprint"), num_shards).alias("shard"),
        explode(sequence(lit(0), num_shards - 1)).alias("partner"),
    )
    pair_cols = {
        "first": least("shard", "partner"),
        "second": greatest("shard", "partner"),
    }
    shard_pairs = sharded_df.withColumns(pair_cols).groupBy("cell", *pair_cols)
    schema = f"high {_NODE_SCHEMA}, low {_NODE_SCHEMA}"
    return shard_pairs.applyInArrow(
        lambda group: _spanning_forest(group, radius), schema
    )


def _spanning_forest(group: pa.Table, radius: int) -> pa.Table:
    """Return an edge from each non-root node to its component's minimum node in a shard pair."""
    group = group.sort_by([("first_id", "ascending"), ("fingerprint", "ascending")])
    nodes = group.select(["first_id", "fingerprint"]).to_struct_array()
    fingerprints = group["fingerprint"].to_numpy().view(np.uint64)
    popcount_order = np.argsort(np.bitwise_count(fingerprints), kind="stable")
    in_first_shard = (group["shard"].to_numpy() == group["first"].to_numpy())[
        popcount_order
    ]
    left = popcount_order[in_first_shard]
    right = popcount_order[~in_first_shard]
    is_self_pair = group["first"][0] == group["second"][0]
    roots = np.arange(len(nodes))
    for left_idx, right_idx in find_close_pairs(
        fingerprints[left], None if is_self_pair else fingerprints[right], radius
    ):
        roots = _union_sets(
            roots, left[left_idx], (left if is_self_pair else right)[right_idx]
        )
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"high": nodes.take(non_root_idx), "low": nodes.take(roots[non_root_idx])}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root, the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
