"""Test token ledger totals against hand-computed values and independent token counts."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from chalkline.llm import queries
from chalkline.llm.bpe import Tokenizer
from chalkline.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    count_words,
    build_delete_deltas,
    build_update_deltas,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.llm.test_bpe import library
from tests.support import collect_sorted_rows


def create_token_counts_df(spark, *input_rows: tuple):
    return count_tokens(create_documents_df(spark, input_rows), {"words": count_words})


@pytest.mark.parametrize(
    "order", [(0, 1, 1, 2, 0), (2, 1, 0, 2)], ids=["in order", "reversed"]
)
def test_inserts_updates_and_deletes_are_idempotent_in_any_order(
    spark, tmp_path, order
):
    unchanged_row = (1, "a b", "en", "web")
    row_to_update = (2, "c", None, "web")
    row_to_delete = (3, "d e f", "de", "books")
    batches = [
        create_token_counts_df(spark, unchanged_row, row_to_update, row_to_delete),
        build_update_deltas(
            create_token_counts_df(spark, row_to_update),
            create_token_counts_df(spark, (2, "c c c", "en", "web")),
        ),
        build_delete_deltas(create_token_counts_df(spark, row_to_delete)),
    ]
    for position, batch_index in enumerate(order):
        is_new = TokenLedger(spark, str(tmp_path)).commit(
            f"batch-{batch_index}", batches[batch_index]
        )
        assert is_new == (batch_index not in order[:position])
    assert collect_sorted_rows(TokenLedger(spark, str(tmp_path)).totals()) == [
        ("web", "en", "words", 2, 5, 8)
    ]


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    batch_df = create_token_counts_df(spark, (1, "a b", "en", "web"))
    ledger.commit("first", batch_df)
    with pytest.raises(PySparkException):
        ledger.commit(
            "second", batch_df.withColumn("n_tokens", raise_error("lost").cast("long"))
        )
    # Simulate the incomplete commit directory left by a writer killed before cleanup.
    (tmp_path / "commit=000000000007-second").mkdir()
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "words", 1, 2, 3)]
    assert ledger.commit("second", batch_df)
    assert collect_sorted_rows(ledger.totals()) == [("web", "en", "words", 2, 4, 6)]


def test_counts_edge_case_rows_with_two_tokenizers(spark, tmp_path):
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, "one", prose(1, 60_000))]
    documents_df = create_documents_df(spark, [(None, text or None) for text in texts])
    tokenizers = {
        "bpe": Tokenizer.load(spark, queries.VOCABULARY).count,
        "words": count_words,
    }
    ledger = TokenLedger(spark, f"{tmp_path}/new")
    assert ledger.totals().collect() == []
    assert (
        ledger.commit("empty", create_token_counts_df(spark))
        and ledger.totals().collect() == []
    )
    ledger.commit(
        "odd", count_tokens(with_conflicting_columns(documents_df), tokenizers)
    )
    total_bytes = sum(len(text.encode()) for text in texts)
    assert collect_sorted_rows(ledger.totals()) == [
        (
            None,
            None,
            name,
            len(texts),
            sum(len(tokenize(text)) for text in texts),
            total_bytes,
        )
        for name, tokenize in (("bpe", library().encode_ordinary), ("words", words_of))
    ]
    with pytest.raises(ValueError, match="folder name"):
        ledger.commit("../up", create_token_counts_df(spark))
