"""Test text statistics against a Python reference, and both quality models on held-out labels."""

import re
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from chalkline.llm import queries
from chalkline.llm.boosted_trees import fit_boosted_trees
from chalkline.llm.quality_classifier import score_quality, train_classifier
from chalkline.llm.quality_rules import (
    REPORTED_COUNTS,
    Condition,
    DecisionList,
    apply_quality_rules,
    keep_good,
    learn_rules,
)
from chalkline.llm.statistics import build_labelled_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_labelled_texts,
    prose,
    stored,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text: str | None) -> tuple:
    """Return the expected REPORTED_COUNTS values and whether the text fails the base rules."""
    words = words_of(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)


def tables(spark, examples: list[tuple], num_labelled: int):
    """Return DataFrames of all documents and of the first `num_labelled` labels."""
    labels = [(doc_id, quality) for doc_id, _, quality in examples[:num_labelled]]
    return create_documents_df(spark, [row[:2] for row in examples]), create_df(
        spark, labels, LABELS_SCHEMA
    )


def test_computes_counts_and_applies_base_rules_to_edge_case_rows(spark):
    text_at_repetition_limit = "a b c d e " * 2 + prose(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        text_at_repetition_limit,
        text_at_repetition_limit.rsplit(" ", 1)[0],
        "a " * 5,
        "a " * 6,
    ]
    texts += [prose(2, 9), prose(2, 10), prose(3, 60_000) + " " + prose(3, 5000)]
    input_rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    documents_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    result_df = apply_quality_rules(documents_df, DecisionList()).select(
        "doc_id", *REPORTED_COUNTS, "base_failed"
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in input_rows
    )
    filtered_df = keep_good(documents_df, DecisionList())
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(filtered_df.select("doc_id", "kept")) == [
        (doc_id, "mine") for doc_id in (6, 10, 15, 16)
    ]


def test_learns_rules_for_each_low_quality_pattern_despite_label_noise(spark):
    examples = make_labelled_texts(400)
    noisy_examples = [
        (doc_id, text, quality ^ (doc_id % 41 == 1))
        for doc_id, text, quality in examples
    ]
    documents_df, labels_df = tables(spark, noisy_examples, 300)
    rules = learn_rules(documents_df, labels_df)
    held_out_df = (
        apply_quality_rules(documents_df, rules)
        .where("doc_id >= 300")
        .select("doc_id", "kept")
    )
    assert collect_sorted_rows(held_out_df) == [
        (doc_id, bool(quality)) for doc_id, _, quality in examples[300:]
    ]


def test_keeps_clean_text_longer_than_all_training_examples(spark):
    small_vocabulary = prose(1, 40).split()
    examples = [(n, prose(n, 120), 1) for n in range(40)]
    examples += [
        (n, " ".join(Random(n).choices(small_vocabulary, k=120)), 0)
        for n in range(40, 60)
    ]
    examples = [(n, " ".join(text.split()), quality) for n, text, quality in examples]
    documents_df, labels_df = tables(spark, [*examples, (60, prose(60, 60_000), 1)], 60)
    filtered_df = keep_good(documents_df, learn_rules(documents_df, labels_df))
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in (*range(40), 60)
    ]


def test_learns_rule_with_two_conditions(spark):
    def make_text(doc_id: int) -> str:
        base_text = prose(doc_id // 4, 60)
        text = base_text.replace("a", "#") if doc_id & 1 else base_text
        return text.upper() if doc_id & 2 else text

    examples = [
        (doc_id, make_text(doc_id), int(doc_id % 4 < 3)) for doc_id in range(240)
    ]
    documents_df, labels_df = tables(spark, examples, 200)
    rules = learn_rules(documents_df, labels_df)
    assert [len(rule) for rule in rules.rules] == [2]
    assert collect_sorted_rows(keep_good(documents_df, rules).select("doc_id")) == [
        (doc_id,) for doc_id, _, quality in examples if quality
    ]


def test_reports_first_matching_rule(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    short_words = Condition("word_length", False, 9)
    documents_df = create_documents_df(
        spark, [(1, "AB CD"), (2, "ab cd"), (3, "x" * 20)]
    )
    result_df = apply_quality_rules(
        documents_df, DecisionList(((mostly_uppercase, short_words), (short_words,)))
    )
    assert collect_sorted_rows(result_df.select("doc_id", "rule")) == [
        (1, "capital_share > 0.5 AND word_length <= 9"),
        (2, "word_length <= 9"),
        (3, None),
    ]


def test_labelled_features_respect_row_limit_and_skip_invalid_labels(spark):
    documents_df = create_documents_df(
        spark, [(doc_id, "some text") for doc_id in (1, 1, 2, 3, 4, 5, None)]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 0),
        (6, 1),
        (None, 1),
    ]
    labels = create_df(spark, labels, LABELS_SCHEMA)
    features_df = build_labelled_features(
        with_conflicting_columns(documents_df), labels, 10
    )
    assert collect_sorted_rows(features_df.select("doc_id", "good")) == [
        (1, True),
        (5, False),
    ]
    assert build_labelled_features(documents_df, labels, 1).count() == 1


@pytest.mark.parametrize(
    "texts", [[], ["some text"]], ids=["no documents", "no labels"]
)
def test_handles_empty_training_data(spark, texts):
    documents_df = create_documents_df(spark, enumerate(texts))
    labels_df = create_df(spark, [], LABELS_SCHEMA)
    assert learn_rules(documents_df, labels_df) == DecisionList()
    assert apply_quality_rules(documents_df, DecisionList()).count() == len(texts)
    scored_df = score_quality(documents_df, train_classifier(documents_df, labels_df))
    assert collect_sorted_rows(scored_df.select("score")) == [(0.5,)] * len(texts)


def test_boosted_trees_learn_feature_interaction_and_match_per_row_traversal():
    feature_matrix = np.random.default_rng(1).normal(size=(4000, 3))
    labels = (feature_matrix[:, 0] > 0.3) ^ (feature_matrix[:, 1] > -0.4)
    model = fit_boosted_trees(
        feature_matrix[:3000], labels[:3000], trees=30, depth=3, learning_rate=0.3
    )
    probabilities = model.probability(feature_matrix[3000:])
    assert np.mean((probabilities >= 0.5) == labels[3000:]) > 0.98
    for row, probability in zip(feature_matrix[3000:3020], probabilities):
        margin = model.prior
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifier_scores_held_out_and_edge_case_rows(spark):
    examples = make_labelled_texts(400)
    documents_df, labels_df = tables(spark, examples, 300)
    model = train_classifier(documents_df, labels_df)
    held_out_df = score_quality(documents_df, model).where("doc_id >= 300")
    assert collect_sorted_rows(
        held_out_df.selectExpr("doc_id", "int(score >= 0.5)")
    ) == [(doc_id, quality) for doc_id, _, quality in examples[300:]]
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, prose(1, 60_000)),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows)), model
    )
    scores = collect_sorted_rows(scored_df.select("doc_id", "score"))
    assert len(scores) == len(edge_case_rows) and all(
        0 < score < 1 for _, score in scores
    )
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[None] == dict(scores)[3]


def test_rules_query_matches_reference_and_labels_without_udfs_or_shuffles(
    spark, data_dir
):
    result_df = queries.quality_rules(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result_df))
    result_rows = collect_sorted_rows(result_df)
    documents = stored(data_dir, "documents", "doc_id", "text")
    assert [row[:7] for row in result_rows] == sort_rows(
        (doc_id, *reference_quality_counts(text)) for doc_id, text in documents
    )
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    matches_label = [
        row[7] == labels[row[0]]
        for row in result_rows
        if row[0] in labels and not row[6]
    ]
    assert np.mean(matches_label) > 0.97


def test_classifier_query_predicts_held_out_labels(spark, data_dir):
    scored_rows = collect_sorted_rows(queries.quality_scores(spark, data_dir))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, _, _ in scored_rows
    )
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    matches_label = [
        predicted == labels[doc_id]
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    ]
    assert np.mean(matches_label) > 0.95
