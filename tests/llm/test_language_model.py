"""Test token counts against a Python reference, plus model normalisation and held-out likelihood."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from chalkline.llm import language_model, queries
from chalkline.llm.language_model import score_texts, train_language_model
from chalkline.llm.maxent import SYMBOLS, MaxEntModel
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


def tokenize_text(text: str | None) -> list[str | None]:
    return [*words_of(lower_ascii(text)), None]


def reference_base_scores(
    training_texts: list[str | None], scoring_rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    result = []
    for doc_id, text in sort_rows(scoring_rows):
        token_counts = [counts[token] for token in tokenize_text(text)]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        result.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                pytest.approx(score, rel=1e-10),
            )
        )
    return result


def train_on_random_data() -> tuple[MaxEntModel, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(1)
    model = MaxEntModel.untrained(rng.random(SYMBOLS), hash_bits=6)
    model = replace(
        model, weights=rng.normal(0, 0.3, model.weights.shape).astype(np.float32)
    )
    return model, rng.integers(SYMBOLS, size=300), np.array([0, 1, 120, 300])


def test_probabilities_sum_to_one_and_texts_are_scored_independently():
    model, symbols, offsets = train_on_random_data()
    texts = np.column_stack([np.tile([5, 77, 4000], (SYMBOLS, 1)), np.arange(SYMBOLS)])
    log_probs = model.log10_chances(texts.ravel(), 4 * np.arange(SYMBOLS + 1))
    assert (10 ** log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)
    single_text_log_probs = model.log10_chances(symbols[120:], np.array([0, 180]))
    assert model.log10_chances(symbols, offsets)[120:] == pytest.approx(
        single_text_log_probs
    )


def test_log_likelihood_gradient_matches_finite_difference():
    model, symbols, offsets = train_on_random_data()
    counts = model.new_tally()
    model.tally(symbols, offsets, counts)
    gradient = (counts[0] - counts[1]).swapaxes(-1, -2)
    perturbation = 0.002 * np.sign(gradient)
    log_likelihood_plus, log_likelihood_minus = (
        replace(model, weights=model.weights + step)
        .log10_chances(symbols, offsets)
        .sum()
        for step in (perturbation, -perturbation)
    )
    assert (log_likelihood_plus - log_likelihood_minus) * math.log(
        10
    ) / 2 == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_learns_bigrams_and_skipgrams_regardless_of_task_count(spark, monkeypatch):
    rng = random.Random(1)

    def make_text(bigram_shift: int = 0, skipgram_shift: int = 0) -> str:
        index_pairs = ((rng.randrange(8), rng.randrange(8)) for _ in range(20))
        return " ".join(
            f"a{n} b{(n + bigram_shift) % 8} c{m} and d{(m + skipgram_shift) % 8}"
            for n, m in index_pairs
        )

    training_df = create_documents_df(
        spark, [(doc_id, make_text()) for doc_id in range(300)]
    )
    held_out_df = create_documents_df(
        spark,
        enumerate(
            [make_text(), make_text(bigram_shift=1), make_text(skipgram_shift=1)]
        ),
    )
    baseline_row, shifted_bigram_row, shifted_skipgram_row = collect_sorted_rows(
        score_texts(held_out_df, train_language_model(training_df))
    )
    assert baseline_row[4] > baseline_row[3] / 2
    assert baseline_row[4] > max(shifted_bigram_row[4], shifted_skipgram_row[4]) + 10
    monkeypatch.setattr(language_model, "_TASK_TOKENS", 3000)
    monkeypatch.setattr(language_model, "_SUMMED_AT_ONCE", 2)
    distributed_rows = collect_sorted_rows(
        score_texts(held_out_df, train_language_model(training_df))
    )
    assert distributed_rows[0][4] == pytest.approx(baseline_row[4], rel=1e-4)


def test_scores_edge_case_rows_when_most_counts_are_not_broadcast(spark):
    training_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "ONE"),
        (20, prose(1, 80_000)),
    ]
    scoring_rows = [*training_rows, (21, "unheard-of words"), (22, prose(2, 500))]
    training_df = with_conflicting_columns(create_documents_df(spark, training_rows))
    model = train_language_model(training_df, steps=1, hash_bits=8, frequent_words=50)
    assert (
        model.symbol_masses.sum()
        == model.train_tokens + model.distinct_tokens + SYMBOLS // 2
    )
    result = collect_sorted_rows(
        score_texts(
            with_conflicting_columns(create_documents_df(spark, scoring_rows)), model
        )
    )
    assert [row[:4] for row in result] == reference_base_scores(
        [text for _, text in training_rows], scoring_rows
    )
    assert all(-math.inf < row[4] < 0 for row in result)


def test_handles_empty_training_and_scoring_data(spark):
    model = train_language_model(create_documents_df(spark, []), steps=1, hash_bits=8)
    assert score_texts(create_documents_df(spark, []), model).collect() == []
    [row] = collect_sorted_rows(
        score_texts(create_documents_df(spark, [(1, "a b")]), model)
    )
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row[4] < 0


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir
):
    documents = stored(data_dir, "documents", "doc_id", "text")
    training_texts = [
        text for doc_id, text in documents if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    result = collect_sorted_rows(queries.text_likelihoods(spark, data_dir))
    assert [
        (row[0], row[2], row[3], row[5]) for row in result
    ] == reference_base_scores(training_texts, documents)
    assert {row[4] for row in result} == {
        sum(len(tokenize_text(text)) for text in training_texts)
    }
    held_out_rows = [row for row in result if row[1]]
    assert len(held_out_rows) == len(documents) - len(training_texts)
    assert sum(row[6] for row in held_out_rows) > sum(row[5] for row in held_out_rows)
