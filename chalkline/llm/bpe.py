"""Byte-level BPE: encode text to token ids and decode them back.

Encoding has two stages. A minimal perfect hash resolves pre-tokens that exactly match a vocabulary
entry. The rest go through pairwise merging, using a heap over a linked list of their bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from chalkline.llm.columns import utf8
from chalkline.llm.pair_merging import PairMerger
from chalkline.llm.perfect_hash import PerfectHash
from chalkline.llm.runtime import prepare_workers
from chalkline.llm.texts import (
    SPACE,
    as_bytes,
    classify_bytes,
    split_at_offsets,
    flatten,
)

# English contraction suffixes. Each forms its own pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

MAX_VOCABULARY_SIZE = 1 << 21


class Tokenizer:
    """Column functions for encoding and decoding with a vocabulary that is broadcast once.

    Null text is treated as empty, and empty text yields no tokens. Text is never truncated, and
    there are no special tokens. Rows are processed independently, so duplicate rows and other
    columns do not affect the result.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        prepare_workers(spark)
        self.size = max(ranks.values(), default=-1) + 1
        if self.size > MAX_VOCABULARY_SIZE:
            raise ValueError(
                f"A vocabulary may have up to {MAX_VOCABULARY_SIZE} ids, not {self.size}."
            )
        self.codec = spark.sparkContext.broadcast(Codec(ranks))

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> Tokenizer:
        """Load a tokenizer from a rank file; see `read_ranks`."""
        return cls(spark, read_ranks(name, directory))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        codec = self.codec
        return arrow_udf(lambda texts: codec.value.encode(texts), "array<int>")(
            utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""
        codec = self.codec
        return arrow_udf(lambda id_lists: codec.value.decode(id_lists), "binary")(ids)

    def count(self, text: Column | str) -> Column:
        """Count the tokens in `text`. The ids never leave the Python worker."""
        length_udf = arrow_udf(
            lambda ids: pc.list_value_length(ids).cast(pa.int64()), "long"
        )
        return length_udf(self.encode(text))

    def audit(self, ids: Column | str, *, keep_ids: bool = False) -> Column:
        """Decode token ids and return a struct with the token count and checksums.

        Its fields are `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit integers) and
        `decoded_sha256`, which matches the original text's digest if the round trip is lossless.
        `keep_ids` adds `token_ids`, which avoids encoding a second time.
        """
        codec = self.codec

        def describe(id_lists: pa.Array) -> pa.Array:
            flat_ids, row_offsets = _unnest(id_lists)
            packed_ids = split_at_offsets(
                flat_ids.fill_null(-1).to_numpy().astype("<u4"), 4 * row_offsets
            )
            fields = {
                "n_tokens": pa.array(np.diff(row_offsets)),
                "ids_sha256": _sha256(packed_ids),
                "decoded_sha256": _sha256(codec.value.decode(id_lists)),
            } | ({"token_ids": id_lists} if keep_ids else {})
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
        return arrow_udf(
            describe, schema + (", token_ids array<int>" if keep_ids else "")
        )(ids)


def read_ranks(name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read `<name>.tiktoken` (one base64 token and its rank per line) from a local directory.

    `directory` defaults to the TOKENIZER_DIR environment variable.
    """
    fields = (
        Path(directory or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
        .read_bytes()
        .split()
    )
    return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))


class Codec:
    """Encodes and decodes Arrow batches on a Python worker."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._whole = PerfectHash(list(ranks))
        self._whole_ids = split_at_offsets(
            np.fromiter(ranks.values(), np.int32), 4 * np.arange(len(ranks) + 1)
        )
        self._merger = PairMerger(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        token_bytes = [
            tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, looking up each distinct pre-token once per batch."""
        data, text_offsets = flatten(texts)
        pretoken_offsets = find_pretoken_boundaries(data, text_offsets)
        pretokens = split_at_offsets(data, pretoken_offsets).dictionary_encode()
        lookup_indices = self._whole.find(pretokens.dictionary)
        misses = np.flatnonzero(lookup_indices < 0)
        merged_ids = self._merger.merge(pretokens.dictionary.take(misses))
        lookup_indices[misses] = len(self._whole_ids) + np.arange(len(misses))
        packed_ids = pa.concat_arrays([self._whole_ids, merged_ids])
        ids, id_byte_offsets = flatten(
            packed_ids.take(lookup_indices).take(pretokens.indices)
        )
        row_offsets = (
            id_byte_offsets[np.searchsorted(pretoken_offsets, text_offsets)] // 4
        )
        return pa.ListArray.from_arrays(row_offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, row_offsets = _unnest(id_lists)
        empty_token_id = len(self._spellings) - 1
        clipped_ids = np.minimum(
            ids.fill_null(empty_token_id).to_numpy().astype(np.uint32), empty_token_id
        )
        data, token_offsets = flatten(self._spellings.take(clipped_ids))
        return split_at_offsets(data, token_offsets[row_offsets]).cast(pa.binary())


def find_pretoken_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    r"""Return the start offset of each pre-token in flattened texts, plus the final end offset.

    Equivalent to matching the regex below, vectorized over the batch by comparing adjacent bytes:

        's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
    """
    byte_classes = classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins the word.
    last_whitespace = np.flatnonzero(
        (byte_classes[:-1] == SPACE) & is_boundary[1:-1] & ~is_text_boundary[1:-1]
    )
    is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
    for _ in range(2):
        last_whitespace -= (data[last_whitespace] & 0xC0) == 0x80
    is_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[data[starts + offset] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return np.flatnonzero(is_boundary)


def _unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _sha256(values: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in as_bytes(values)], pa.string()
    )
