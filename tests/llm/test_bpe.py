"""Test the encoder against tiktoken and the pretokenizer regex, and the decoder by round trips."""

import hashlib
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm import queries
from chalkline.llm.bpe import Codec, Tokenizer, find_pretoken_boundaries, read_ranks
from chalkline.llm.perfect_hash import PerfectHash
from chalkline.llm.texts import split_at_offsets, flatten
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, get_physical_plan, collect_sorted_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS_STRATEGY = st.lists(
    st.text("''  \n\tstrevmldS1.é漢²  \x85\x1c\x00🙂́"), max_size=5
)


@cache
def library(name: str = queries.VOCABULARY) -> tiktoken.Encoding:
    ranks = read_ranks(name)
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def codec(name: str = queries.VOCABULARY) -> Codec:
    return Codec(read_ranks(name))


def compute_digests(text: str | None) -> tuple[int, str, str]:
    token_ids = library().encode_ordinary(text or "")
    payloads = (struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode())
    return len(token_ids), *(
        hashlib.sha256(payload).hexdigest() for payload in payloads
    )


@settings(max_examples=500, deadline=None, database=None)
@given(EDGE_CASE_TEXTS_STRATEGY)
def test_edge_case_splits_match_regex_and_tokens_match_tiktoken(texts):
    batch = pa.array(texts, pa.string())
    data, offsets = flatten(batch)
    expected = [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)
    ]
    assert (
        split_at_offsets(data, find_pretoken_boundaries(data, offsets)).to_pylist()
        == expected
    )
    assert codec().encode(batch).to_pylist() == [
        library().encode_ordinary(t) for t in texts
    ]


def test_bmp_character_classes_match_tiktoken():
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x10000)])
    text = "".join(f"{char}'s 1{char}'t\n\n{char} " for char in characters)
    assert codec().encode(
        pa.array([text])
    ).values.to_pylist() == library().encode_ordinary(text)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_multi_50k"])
def test_merges_match_tiktoken_across_pretoken_lengths(name):
    long_word = "".join(prose(1, 2000).split())
    texts = [long_word[n : 2 * n] for n in range(300)] + [
        c * n for c in "a=\n0" for n in range(300)
    ]
    texts += [long_word, "漢字" * 500, "<|endoftext|>"]
    token_ids = codec(name).encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        library(name).encode_ordinary(text) for text in texts
    ]
    assert codec(name).decode(token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 30_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    table = PerfectHash([str(i).encode() for i in range(size)])
    assert sorted(table.slots(table.keys)) == list(range(size))
    assert np.array_equal(table.find(table.keys), np.arange(size))
    assert table.find(pa.array([b"", b"x", b"00"], pa.large_binary())).tolist() == [
        -1,
        -1,
        -1,
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Codec({b"a": 0})


def test_tokenizer_handles_edge_case_rows_and_empty_input(spark):
    tokenizer = Tokenizer.load(spark, queries.VOCABULARY)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, prose(2, 200_000)),
    ]
    audit_col = tokenizer.audit(tokenizer.encode("text")).alias("result")
    input_df = with_conflicting_columns(create_documents_df(spark, input_rows))
    result_df = input_df.select("doc_id", audit_col).select("doc_id", "result.*")
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in input_rows
    )
    assert create_documents_df(spark, []).select(audit_col).collect() == []


def test_null_and_unknown_ids_decode_to_empty_bytes(spark):
    token_ids_df = create_df(
        spark, [(None,), ([],), ([64, None, -1, 10**9, 65],)], "ids array<int>"
    )
    decoded_df = token_ids_df.select(
        Tokenizer.load(spark, queries.VOCABULARY).decode("ids")
    )
    assert collect_sorted_rows(decoded_df) == [(b"",), (b"",), (b"ab",)]


def test_token_digests_encodes_each_text_once_and_matches_tiktoken(spark, data_dir):
    result_df = queries.token_digests(spark, data_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert get_physical_plan(result_df).count("describe(") == 1
    input_rows = stored(data_dir, "documents", "doc_id", "text")
    assert collect_sorted_rows(result_df) == sort_rows(
        (doc_id, *compute_digests(text)) for doc_id, text in input_rows
    )
