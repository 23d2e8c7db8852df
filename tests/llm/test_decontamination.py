"""Test benchmark leak detection on injected copies, and alignment against reference Smith-Waterman."""

import random
import re

import numpy as np
import pytest

from chalkline.llm import queries
from chalkline.llm.alignment import GAP, MATCH, MISMATCH, align
from chalkline.llm.decontamination import drop_leaks, find_leaks, mark_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH if item_token == passage_token >= 0 else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def perturb_text(text: str, seed: int) -> str:
    """Apply a random substitution, deletion or insertion to one sixth of the words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), len(words) // 6):
        words[index] = rng.choice(["other", "", f"{words[index]} extra"])
    return " ".join(words)


def test_alignment_scores_match_reference():
    rng = np.random.default_rng(1)
    items = rng.integers(-1, 5, (12, 150))
    passages = rng.integers(-1, 5, (20, 150))
    for item, passage, score, start, end in zip(
        items.T, passages.T, *align(items, passages)
    ):
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize(
    "block_bytes", [8 << 20, 4000], ids=["one block", "several blocks"]
)
def test_detects_edited_copies_without_false_positives(spark, block_bytes):
    template = "Which of the following is "
    items = [
        (item_id, template + prose(1000 + item_id, 12 + item_id))
        for item_id in range(40)
    ]
    contaminated_rows = [
        (n, f"{prose(n, 80)} {perturb_text(text, n)} {prose(-n, 9)}")
        for n, text in items
    ]
    clean_rows = [(doc_id, template + prose(doc_id, 200)) for doc_id in range(100, 200)]
    documents_df = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark_df = create_df(spark, items, ITEMS_SCHEMA)
    leaks = collect_sorted_rows(
        find_leaks(documents_df, benchmark_df, block_bytes=block_bytes).drop(
            "text_hash"
        )
    )
    assert [leak[:2] for leak in leaks] == [(n, n) for n in range(40)]
    assert all(0.7 <= leak[2] <= 1 for leak in leaks)


def test_finds_marks_and_drops_leaks_in_edge_case_rows(spark):
    item, long_item = prose(1, 20), prose(2, 5000)
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    words = item.split()
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (21, "an id used twice"),
    ]
    clean_rows += [(30 + n, " ".join(words[5 * n : 5 * n + 5])) for n in range(4)]
    contaminated_rows = [
        (None, item),
        (20, f"{prose(3, 90_000)} “{', '.join(words).upper()}”"),
    ]
    contaminated_rows += [
        (21, item),
        (21, item),
        (22, " ".join(long_item.split()[1000:1020])),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, clean_rows + contaminated_rows)
        .orderBy("doc_id")
        .coalesce(1)
    )
    leaks_df = find_leaks(documents_df, create_df(spark, items, ITEMS_SCHEMA))
    assert collect_sorted_rows(
        leaks_df.drop("text_hash").filter("item_id IS NOT NULL")
    ) == [
        (None, 1, 1.0, 0, 20),
        (20, 1, 1.0, 90_000, 90_020),
        (21, 1, 1.0, 0, 20),
        (22, 2, 20 / 64, 0, 20),
    ]
    marked_df = mark_leaks(documents_df, leaks_df).selectExpr(
        "doc_id", "size(leaks) AS items"
    )
    assert collect_sorted_rows(marked_df.filter("items > 0")) == [
        (None, 2),
        (20, 2),
        (21, 2),
        (21, 2),
        (22, 1),
    ]
    decontaminated_df = drop_leaks(documents_df, leaks_df)
    assert decontaminated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(decontaminated_df.select("doc_id", "text")) == sort_rows(
        clean_rows
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], [prose(1, 20)]), ([prose(1, 20), ""], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    documents_df = create_documents_df(spark, enumerate(texts))
    leaks_df = find_leaks(
        documents_df, create_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert drop_leaks(documents_df, leaks_df).count() == len(texts)


def test_query_flags_documents_sharing_long_ngrams_with_benchmark(spark, data_dir):
    def extract_ngrams(text: str | None, n: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_doc_ids(n: int) -> set[int]:
        items = stored(data_dir, "benchmark", "item_id", "text")
        benchmark_ngrams = set().union(*(extract_ngrams(text, n) for _, text in items))
        documents = stored(data_dir, "documents", "doc_id", "text")
        return {
            doc_id
            for doc_id, text in documents
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    flagged_ids = {
        row[0]
        for row in collect_sorted_rows(queries.benchmark_leaks(spark, data_dir))
        if row[1]
    }
    assert flagged_ids and find_overlapping_doc_ids(
        13
    ) <= flagged_ids <= find_overlapping_doc_ids(6)
