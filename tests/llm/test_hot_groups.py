"""Test skewed corpora where one ID, duplicate row or word makes up at least a third of the data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, when

from chalkline.llm import queries, suffix_dedup, training_shards
from chalkline.llm.bpe import Tokenizer
from chalkline.llm.language_model import score_texts, train_language_model
from chalkline.llm.simhash import drop_near_duplicates
from chalkline.llm.suffix_dedup import find_repeats
from tests.llm.corpus import create_documents_df, prose
from tests.support import get_physical_plan, collect_sorted_rows, settings
from tests.test_scaling import SKEW_JOIN_CONF

PASSAGE = prose(1, 12)
FULL_PASSAGE_RANGES = [{"start": 0, "end": len(PASSAGE.encode())}]


@pytest.fixture
def flooded(spark):
    """Return a corpus with PASSAGE once under ID 1 and 20,000 times under ID 3, plus short texts."""
    is_duplicate = col("id") % 3 == 0
    text = when(is_duplicate | (col("id") == 1), PASSAGE).otherwise(
        col("id").cast("string")
    )
    return spark.range(60_000, numPartitions=8).select(
        when(is_duplicate, 3).otherwise(col("id")).alias("doc_id"),
        text.alias("text"),
        md5(col("id").cast("string")).alias("source"),
    )


def test_finds_repeats_per_text_when_many_texts_share_an_id(spark):
    id_string = col("id").cast("string")
    text = when(col("id") % 20 == 0, concat(lit(PASSAGE), id_string)).otherwise(
        id_string
    )
    hot_key_df = spark.range(600_000).select(lit(2).alias("doc_id"), text.alias("text"))
    documents_df = (
        create_documents_df(spark, [(1, PASSAGE)])
        .select("doc_id", "text")
        .union(hot_key_df)
    )
    grouped_repeats = find_repeats(documents_df).groupBy(
        "doc_id", col("text").startswith(PASSAGE), "repeats"
    )
    assert collect_sorted_rows(grouped_repeats.count()) == [
        (1, True, [], 1),
        (2, False, [], 570_000),
        (2, True, FULL_PASSAGE_RANGES, 30_000),
    ]


def test_find_repeats_deduplicates_before_sorting_and_uses_skew_join(
    spark, flooded, monkeypatch
):
    original_repeated_spans = suffix_dedup._repeated_spans
    hot_key_counts = []

    def spy_on_repeated_spans(texts_df, *args):
        hot_key_counts.append(texts_df.filter(col("doc_id") == 3).count())
        return original_repeated_spans(texts_df, *args)

    monkeypatch.setattr(suffix_dedup, "_repeated_spans", spy_on_repeated_spans)
    with settings(spark, SKEW_JOIN_CONF):
        repeats_df = find_repeats(flooded)
        rows_with_repeats = [
            (doc_id, repeats)
            for doc_id, _, _, repeats in collect_sorted_rows(repeats_df)
            if repeats
        ]
    assert rows_with_repeats == [(3, FULL_PASSAGE_RANGES)] * 20_000
    assert (hot_key_counts, "skew=true" in get_physical_plan(repeats_df)) == ([1], True)


def test_drop_near_duplicates_keeps_one_copy_and_uses_skew_join(spark, flooded):
    with settings(spark, SKEW_JOIN_CONF):
        deduplicated_df = drop_near_duplicates(flooded.filter(col("doc_id") != 1))
        doc_ids = [row[0] for row in collect_sorted_rows(deduplicated_df)]
    assert doc_ids == [
        doc_id for doc_id in range(2, 60_000) if doc_id % 3 or doc_id == 3
    ]
    assert "skew=true" in get_physical_plan(deduplicated_df)


def test_tokenization_distributes_duplicate_rows_across_partitions(spark, flooded):
    tokenizer = Tokenizer.load(spark, queries.VOCABULARY)
    with settings(spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}):
        token_stream_df = training_shards._build_token_stream(flooded, tokenizer, "<u2")
        partition_sizes = [
            token_count
            for _, token_count in collect_sorted_rows(
                token_stream_df.groupBy("part").agg(F.max("end"))
            )
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_scoring_uses_skew_join_for_frequent_word_rare_in_training(spark):
    training_df = create_documents_df(spark, [(1, "often " * 9 + "seldom")])
    model = train_language_model(training_df, steps=1, hash_bits=6, frequent_words=1)
    text = concat_ws(" ", lit("seldom"), col("id"), -col("id"))
    documents_df = (
        spark.range(90_000, numPartitions=8).select("id", text).toDF("doc_id", "text")
    )
    with settings(spark, SKEW_JOIN_CONF):
        counts_df = (
            score_texts(documents_df, model).groupBy("n_tokens", "n_known").count()
        )
        assert collect_sorted_rows(counts_df) == [(4, 2, 90_000)]
    assert "skew=true" in get_physical_plan(counts_df)
