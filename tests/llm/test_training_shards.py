"""Test that training shard files round-trip exactly to the original token stream."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from chalkline.llm import queries
from chalkline.llm.bpe import Tokenizer
from chalkline.llm.feistel import Permutation
from chalkline.llm.training_shards import ShardSet, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.llm.test_bpe import library
from tests.support import sort_rows, collect_sorted_rows, settings

END_OF_TEXT_ID = 50_256


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark, queries.VOCABULARY)


def reference_packed_sequences(
    input_rows: list[tuple], sequence_length: int
) -> np.ndarray:
    texts = (text or "" for _, text in sort_rows(input_rows))
    token_ids = [
        token
        for text in texts
        for token in (*library().encode_ordinary(text), END_OF_TEXT_ID)
    ]
    return np.array(
        token_ids + [END_OF_TEXT_ID] * (-len(token_ids) % sequence_length), "<u2"
    ).reshape(-1, sequence_length)


def read_shard_bytes(shard_dir: Path) -> list[bytes]:
    return [path.read_bytes() for path in sorted(shard_dir.glob("*.bin"))]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutations_are_uncorrelated_across_keys_and_scale_without_lookup_table():
    indices = np.arange(10_000)
    permuted_indices = [Permutation(len(indices), key).forward(indices) for key in "ab"]
    assert np.abs(np.corrcoef([indices, *permuted_indices]) - np.eye(3)).max() < 0.05
    large_permutation = Permutation(10**13 + 1, "a")
    assert np.array_equal(
        large_permutation.backward(large_permutation.forward(indices)), indices
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, tokenizer, tmp_path
):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (15, prose(1, 30_000)),
    ]
    input_rows += [(n, prose(n, n)) for n in range(20, 90)]
    documents_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    shard_dir = tmp_path / "new shards"
    shards = write_shards(
        documents_df, tokenizer, str(shard_dir), "key", 100, 64, waves=2
    )
    expected = reference_packed_sequences(input_rows, 100)
    shard_contents = read_shard_bytes(shard_dir)
    assert {len(content) for content in shard_contents[:-1]} == {64 * 100 * 2}
    written_sequences = np.frombuffer(b"".join(shard_contents), "<u2").reshape(-1, 100)
    assert not np.array_equal(written_sequences, expected)
    assert np.array_equal(
        written_sequences[
            shards.layout.order.forward(np.arange(len(written_sequences)))
        ],
        expected,
    )

    for offset in (0, 63, 64, 700):
        assert np.array_equal(
            np.concatenate([*ShardSet(str(shard_dir)).read(offset)]),
            written_sequences[offset:],
        )
    assert [*shards.read(len(written_sequences))] == []

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(
            documents_df.repartition(5),
            tokenizer,
            f"{tmp_path}/again",
            "key",
            100,
            64,
            waves=1,
        )
    assert read_shard_bytes(tmp_path / "again") == shard_contents


def test_large_vocabulary_uses_wider_token_dtype(spark, tmp_path):
    large_vocab_tokenizer = Tokenizer(
        spark, {bytes([value]): value for value in range(256)} | {b"ab": 70_000}
    )
    shards = write_shards(
        create_documents_df(spark, [(1, "abc")]),
        large_vocab_tokenizer,
        f"{tmp_path}/shards",
        "key",
        4,
    )
    assert [block.tolist() for block in shards.read()] == [
        [[70_000, 99, 70_001, 70_001]]
    ]


def test_handles_empty_corpus_and_rejects_overwrite(spark, tokenizer, tmp_path):
    shards = write_shards(
        create_documents_df(spark, []), tokenizer, f"{tmp_path}/shards", "key"
    )
    assert shards.layout.tokens == 0 and shards.to_frame(spark).collect() == []
    with pytest.raises(FileExistsError):
        write_shards(
            create_documents_df(spark, []), tokenizer, f"{tmp_path}/shards", "key"
        )


def test_query_lists_every_sequence_in_corpus(spark, data_dir):
    expected = reference_packed_sequences(
        stored(data_dir, "documents", "doc_id", "text"), 2048
    )
    result = collect_sorted_rows(
        queries.training_sequences(spark, data_dir).select("sequence", "ids_sha256")
    )
    assert result == [
        (n, hashlib.sha256(token_ids).hexdigest())
        for n, token_ids in enumerate(expected)
    ]
