"""Test suffix deduplication against a brute-force window lookup, and its merges against sorted()."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm import queries
from chalkline.llm.loser_tree import merge_runs, neighbour_lcps
from chalkline.llm.suffix_dedup import SuffixSort, find_repeats, remove_repeats
from chalkline.llm.suffix_runs import SuffixFormat, anchor_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_repeated_ranges(
    input_rows: list[tuple], window_size: int = 50
) -> list[tuple]:
    """Return each row with the byte ranges covered by windows that also occur under a lower ID."""
    first_doc_id_by_window, result = {}, []
    for doc_id, text in sort_rows(input_rows):
        text_bytes = b"" if doc_id is None else (text or "").encode()
        repeat_mask = bytearray(len(text_bytes))
        for start in range(len(text_bytes) - window_size + 1):
            if (
                first_doc_id_by_window.setdefault(
                    text_bytes[start : start + window_size], doc_id
                )
                < doc_id
            ):
                repeat_mask[start : start + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", repeat_mask)
        ]
        result.append((doc_id, text, spans))
    return result


def make_overlapping_texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Generate documents from overlapping substrings of one source, many near the window size."""
    rng = random.Random(seed)
    source = prose(seed, 400) + "ab" * 60 + "\x00" * 70

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([5, 30, 46, 48, 49, 50, 51, 52, 70, 200])
        ]

    doc_ids = rng.sample(range(-(10**15), 10**15), count)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(0, 6))))
        for doc_id in doc_ids
    ]


def collect_repeated_ranges(table, **options) -> list[tuple]:
    return collect_sorted_rows(
        find_repeats(table, **options).select("doc_id", "text", "repeats")
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 300), min_size=1, max_size=9),
    st.floats(0, 0.5),
    st.integers(0, 99),
)
def test_loser_tree_merge_returns_sorted_order_and_lcps(lengths, density, seed):
    rng = np.random.default_rng(seed)
    runs = [
        sorted(map(bytes, (rng.random((n, 24)) < density) * np.uint8(200)))
        for n in lengths
    ]
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 24) for run in runs]
    keys = np.concatenate(matrices)
    lcps = np.concatenate(list(map(neighbour_lcps, matrices)))
    order, merged_lcps = merge_runs(keys, lcps, np.array(lengths))
    expected = sorted(map(bytes, keys))
    assert sorted(order) == list(range(len(keys)))
    assert list(map(bytes, keys[order])) == expected
    assert list(merged_lcps[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(expected)
    ]


def test_loser_tree_merge_skips_words_in_known_common_prefix():
    rng = np.random.default_rng(1)
    runs = [
        sorted(map(bytes, (rng.random((25, 32)) < 0.03) * np.uint8(9)))
        for _ in range(5)
    ]
    matrices = [np.frombuffer(b"".join(run), np.uint8).reshape(-1, 32) for run in runs]
    keys = np.concatenate(matrices)
    lcps = np.concatenate(list(map(neighbour_lcps, matrices)))
    prefix_mask = np.arange(32) < lcps[:, None] // 8 * 8
    prefix_mask[:, -8:] = False
    corrupted_keys = np.where(
        prefix_mask, rng.integers(256, size=keys.shape, dtype=np.uint8), keys
    )
    order, _ = merge_runs(corrupted_keys, lcps, np.full(5, 25))
    assert prefix_mask.mean() > 0.3 and list(map(bytes, keys[order])) == sorted(
        map(bytes, keys)
    )


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"bucket_bytes": 3000},
        {"bucket_bytes": 1000, "fan_out": 4},
        {"min_bytes": 17},
    ],
    ids=["one bucket", "many buckets", "three levels", "short window"],
)
def test_repeated_ranges_match_brute_force(spark, options):
    input_rows = make_overlapping_texts(1, 150) + [
        (doc_id, prose(doc_id % 7, 30)) for doc_id in range(60)
    ]
    expected = reference_repeated_ranges(input_rows, options.get("min_bytes", 50))
    assert (
        collect_repeated_ranges(create_documents_df(spark, input_rows), **options)
        == expected
    )


def test_finds_minimum_length_repeat_and_ignores_matches_within_or_spanning_documents(
    spark,
):
    shared_text = "".join(map(chr, range(40, 90)))
    input_rows = enumerate(
        ["z" * 200, shared_text, shared_text[:49], shared_text[49:], f"a{shared_text}b"]
    )
    result_df = find_repeats(
        create_documents_df(spark, input_rows).orderBy("doc_id").coalesce(1)
    )
    assert collect_sorted_rows(
        result_df.filter("size(repeats) > 0").select("doc_id", "repeats")
    ) == [(4, [{"start": 1, "end": 51}])]


def test_balances_hot_anchors_across_buckets_and_deduplicates_before_shuffle():
    phrase = "a stock phrase that a great many documents use"
    texts = [prose(n, 8) + phrase + prose(-n - 5000, 8) for n in range(1500)] + [
        prose(1, 90)
    ] * 900
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "base": [0] * len(texts), "text": texts}
    )
    baseline_sorter = SuffixSort(SuffixFormat(50), 64, np.empty(0, np.uint64))
    [(run, local_repeats)] = baseline_sorter.sorted_runs([batch])
    assert set(local_repeats["doc_id"]) >= set(range(1501, 2400))
    assert np.sum(run.doc_ids > 1500) < np.sum(run.doc_ids == 1500)
    hot_anchors = [
        anchor
        for anchor, key_count in Counter(anchor_hashes(run.keys)).items()
        if key_count > 50
    ]

    sorter = SuffixSort(baseline_sorter.suffixes, 64, np.array(hot_anchors, np.uint64))
    bucketed_runs = pa.Table.from_batches(sorter.first_pass(1)([batch]))
    bucket_sizes = [len(tails) for tails in bucketed_runs["tails"].to_pylist()]
    assert hot_anchors and max(bucket_sizes) < 2 * np.mean(bucket_sizes)
    spans = pa.concat_tables(
        sorter.last_pass()(bucketed_runs.slice(n, 1)) for n in range(64)
    ).to_pylist()
    assert {
        (span["doc_id"], offset)
        for span in spans
        for offset in range(span["start"], span["end"])
    } == {
        (doc_id, offset)
        for doc_id, _, repeats in reference_repeated_ranges(list(enumerate(texts)))
        for span in repeats
        for offset in range(span["start"], span["end"])
    }


def test_merge_is_deterministic_regardless_of_run_order():
    sorter = SuffixSort(SuffixFormat(50), 16, np.empty(0, np.uint64))
    input_rows = [
        {"doc_id": n // 2, "base": 0, "text": "-" * n + prose(n // 4, 50)}
        for n in range(9)
    ]
    batches = pa.Table.from_pylist(input_rows).to_batches(1)
    runs = pa.Table.from_batches(sorter.first_pass(16)(batches))
    assert sorter.middle_pass(4)(runs) == sorter.middle_pass(4)(runs[::-1])


def test_finds_repeats_in_edge_case_rows(spark):
    long_text = prose(3, 40_000)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "x" * 300),
        (9, "x" * 300),
        (19, "x" * 300),
    ]
    input_rows += [
        (50, long_text),
        (51, long_text[100:150_000] + "!" + long_text[150_030:]),
    ]
    input_rows += [(52, "y" * 300_000), (53, "y" * 70_000)]
    input_rows += [
        (60, long_text[:80]),
        (60, prose(5, 30)),
        (60, prose(5, 30) + long_text[:70]),
    ]
    assert collect_repeated_ranges(
        with_conflicting_columns(create_documents_df(spark, input_rows))
    ) == reference_repeated_ranges(input_rows)
    assert collect_repeated_ranges(create_documents_df(spark, [])) == []
    assert collect_repeated_ranges(
        create_documents_df(spark, [(1, None), (2, "")])
    ) == [(1, None, []), (2, "", [])]


def test_remove_repeats_respects_utf8_boundaries_and_drops_fully_duplicated_documents(
    spark,
):
    shared_text = prose(4, 20)
    input_rows = [
        (1, f"ĩ{shared_text}🙂"),
        (2, f"aé{shared_text}🙃b"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    documents_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    result_df = remove_repeats(documents_df)
    assert result_df.dtypes == documents_df.dtypes
    expected = [input_rows[0], (2, "ab"), (4, None), (5, "")]
    assert collect_sorted_rows(result_df.select("doc_id", "text", "repeats")) == [
        (*row, "mine") for row in expected
    ]


def test_query_matches_brute_force(spark, data_dir):
    expected = []
    for doc_id, text, spans in reference_repeated_ranges(
        stored(data_dir, "documents", "doc_id", "text")
    ):
        text_bytes = (text or "").encode()
        remaining_bytes = bytearray(text_bytes)
        for span in reversed(spans):
            del remaining_bytes[span["start"] : span["end"]]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(text_bytes),
                len(text_bytes) - len(remaining_bytes),
                len(spans),
                digest,
            )
        )
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected
