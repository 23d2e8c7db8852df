"""Test SimHash groups against bit-by-bit reference fingerprints and an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chalkline.llm import queries, simhash
from chalkline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lower_ascii,
    prose,
    stored,
    with_conflicting_columns,
    words_of,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = words_of(lower_ascii(text))
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_duplicate_groups(input_rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in input_rows
    ]
    group_by_row = {row: {row} for row in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if None not in (left[0], right[0]) and (left[1] ^ right[1]).bit_count() <= 4:
            merged_group = group_by_row[left] | group_by_row[right]
            group_by_row.update(dict.fromkeys(merged_group, merged_group))
    return sort_rows((*row, min(group_by_row[row])[0]) for row in fingerprints)


def collect_duplicate_groups(documents_df, **options) -> list[tuple]:
    result = collect_sorted_rows(group_near_duplicates(documents_df, **options))
    return sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, _, fingerprint, group_id in result
    )


def make_near_duplicate_chain(count: int) -> list[tuple[int, str]]:
    """Generate documents with random IDs, each differing from the previous one by a single word."""
    rng = random.Random(1)
    words = prose(1, 300).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(-count, count), count), texts))


@pytest.mark.parametrize(
    "shard_size", [32_768, 6], ids=["whole cells", "crowded cells"]
)
def test_transitive_near_duplicate_groups_match_brute_force(
    spark, monkeypatch, shard_size
):
    monkeypatch.setattr(simhash, "_CELL_FINGERPRINTS", 16)
    input_rows = make_near_duplicate_chain(200) + [
        (1000 + n, prose(n % 3, 20)) for n in range(100)
    ]
    expected = reference_duplicate_groups(input_rows)
    assert 5 < len({group_id for _, _, group_id in expected}) < 150
    assert (
        collect_duplicate_groups(
            create_documents_df(spark, input_rows), shard_size=shard_size
        )
        == expected
    )


def test_tiled_search_finds_exactly_the_pairs_within_hamming_distance():
    rng = np.random.default_rng(1)
    centres = rng.random((30, 64)) < np.linspace(0, 1, 30)[:, None]
    bits = centres[rng.integers(30, size=1500)] ^ (rng.random((1500, 64)) < 0.04)
    fingerprints = (
        np.packbits(bits[np.argsort(bits.sum(axis=1))], axis=1).view(np.uint64).ravel()
    )
    for left, right in ((fingerprints, None), (fingerprints[::2], fingerprints[1::2])):
        pairs = {
            pair for tile in find_close_pairs(left, right, 4) for pair in zip(*tile)
        }
        if right is None:
            pairs, right = pairs | {pair[::-1] for pair in pairs}, left
        assert pairs == set(
            zip(*np.nonzero(np.bitwise_count(left[:, None] ^ right) <= 4))
        )


@pytest.mark.parametrize("fingerprints", [0, 10**9, 10**11])
def test_close_fingerprints_share_a_block_at_any_corpus_size(fingerprints):
    masks = simhash.block_masks(fingerprints, 4)
    rng = random.Random(1)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


def test_groups_and_deduplicates_edge_case_rows(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (20, "two \n words"),
    ]
    input_rows += [(21, prose(1, 70_000)), (22, prose(1, 69_990)), (22, "la " * 70_000)]
    documents_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    assert collect_duplicate_groups(documents_df) == reference_duplicate_groups(
        input_rows
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id in (0, 3, 4, 5, 6, 7, 8, 9, 21, 22)
    ]
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    expected = reference_duplicate_groups(
        stored(data_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.near_duplicate_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
