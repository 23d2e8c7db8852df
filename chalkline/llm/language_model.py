"""Train a word-level language model on the corpus and score texts by log likelihood.

A token is an ASCII-lowercased word or an end-of-text marker. The most frequent tokens get dedicated
symbols in a maximum-entropy model. The rest share symbols by suffix and split each symbol's
probability by add-one smoothed counts, with one pseudocount reserved for unknown words.

Counts are exact for every word. Frequent word counts are broadcast. The rest of the vocabulary
grows with the corpus, so it is joined instead. A word can skew that join only if it is very long or
was rare in training, in which case adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from chalkline.llm.columns import utf8
from chalkline.llm.maxent import SYMBOLS, MaxEntModel
from chalkline.llm.runtime import prepare_workers, releasing_shuffles
from chalkline.llm.texts import split_at_offsets, flatten, mix64
from chalkline.session import checkpoint_df

_DEDICATED_SYMBOLS = SYMBOLS // 2
_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_BYTES = 64
_WORD_COUNT_BUFFER_SIZE = 1 << 20

# Target tokens per gradient task, large enough to amortize the cost of sending its count table.
_TASK_TOKENS = 4_000_000
_TABLE_CHUNKS = 128
_SUMMED_AT_ONCE = 128
_CHUNK_SCHEMA = "piece long, origin long, numbers binary"


class Lexicon:
    """Stores the frequent words in descending count order and maps any word to its symbol."""

    def __init__(self, frequent_words: pa.Table):
        self.words = frequent_words["word"].combine_chunks().cast(pa.large_binary())
        self.counts = frequent_words["count"].to_numpy()

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for tokens not in the lexicon."""
        ranks = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        dedicated = (0 <= ranks) & (ranks < _DEDICATED_SYMBOLS)
        return (
            np.where(dedicated, ranks, _suffix_symbols(tokens)),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has one (`word`, `count`) row per distinct training token."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    symbol_masses: np.ndarray
    maxent: MaxEntModel


def train_language_model(
    documents: DataFrame,
    steps: int = 4,
    learning_rate: float = 0.5,
    hash_bits: int = 14,
    frequent_words: int = 1 << 18,
) -> LanguageModel:
    """Count the tokens in `text`, then train for one epoch of `steps` gradient updates.

    Each update aggregates the gradient of one mini-batch across the cluster. The weight table has
    2 ** `hash_bits` rows per feature and level, and at most `frequent_words` counts are broadcast.
    Null texts are treated as empty, rows are not deduplicated, and other columns are ignored.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(utf8("text").alias("text"))
    with releasing_shuffles(spark):
        partial_df = texts.mapInArrow(
            _count_words, "word binary, shared long, count long"
        )
        counts = checkpoint_df(
            partial_df.groupBy("word", "shared").agg(F.sum("count").alias("count"))
        )
        top_words = _get_most_frequent_words(counts, frequent_words)
        suffix_counts = (
            counts.groupBy("shared").agg(F.sum("count"), count("*")).collect()
        )
        masses = _symbol_masses(suffix_counts, top_words[:_DEDICATED_SYMBOLS])
        n_tokens, n_distinct = (
            sum(row[column] for row in suffix_counts) for column in (1, 2)
        )

        maxent = MaxEntModel.untrained(masses, hash_bits)
        lexicon = Lexicon(
            top_words.take(np.arange(min(len(top_words), _DEDICATED_SYMBOLS)))
        )
        n_tasks = max(1, math.ceil(n_tokens / steps / _TASK_TOKENS))
        for step in range(steps):
            batch = texts.filter(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
                n_tasks
            )
            broadcast_model = spark.sparkContext.broadcast((lexicon, maxent))
            maxent = maxent.step(
                _aggregate_feature_counts(batch, broadcast_model, n_tasks),
                learning_rate,
            )
            broadcast_model.destroy()
    return LanguageModel(
        counts, n_tokens, n_distinct, Lexicon(top_words), masses, maxent
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    `score` is the log10 probability of the full, untruncated text. `base_score` is the same under
    an add-one smoothed unigram model, and `n_known` counts the tokens seen in training. A null or
    empty text has only the end-of-text token. Rows are scored independently, so ids may be null or
    duplicated. Other columns are ignored. Scores are finite even if the training set was empty.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(
        (model.lexicon, model.symbol_masses, model.maxent)
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_score_batch(batch, *broadcast_model.value) for batch in batches)

    schema = (
        "doc_id long, n_tokens long, symbol_score double, known long, log_counts double,"
        " rare array<binary>"
    )
    texts = documents.select(col("doc_id").cast("long"), utf8("text").alias("text"))
    scores = texts.mapInArrow(score_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    scores = checkpoint_df(scores)
    rare_word_stats = (
        scores.select("row", explode("rare").alias("word"))
        .join(model.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(count("*"), F.sum(log10(col("count") + 1)))
        .toDF("row", "more_known", "more_logs")
    )
    log_counts = col("log_counts") + coalesce("more_logs", lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("more_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("symbol_score")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and each text's offsets into it. An empty token ends each text."""
    data, offsets = flatten(
        pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    )
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    word_offsets = np.searchsorted(starts, offsets)
    boundaries = np.cumsum(np.insert(lengths, word_offsets, 0))
    token_bytes = np.frombuffer(
        data.tobytes().translate(None, b" \t\n\v\f\r"), np.uint8
    )
    return split_at_offsets(token_bytes, boundaries), word_offsets + np.arange(
        len(offsets)
    )


def _suffix_symbols(tokens: pa.Array) -> np.ndarray:
    """Hash each token's suffix to a shared symbol."""
    data, offsets = flatten(tokens)
    padded = np.pad(data, (_SUFFIX_BYTES, 0))
    lengths = np.diff(offsets)
    suffixes = np.zeros(len(tokens), np.uint32)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = suffixes << 8 | padded[_SUFFIX_BYTES - i :][offsets[1:]] * (
            lengths >= i
        )
    return _DEDICATED_SYMBOLS + (
        mix64(suffixes) & SYMBOLS - _DEDICATED_SYMBOLS - 1
    ).view(np.int64)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, pre-aggregated across batches in a bounded buffer."""

    def merge_counts(batch_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(batch_counts).flatten()
        words = words.dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts.to_numpy()).astype(
            np.int64
        )
        words = words.dictionary.cast(pa.binary())
        return pa.record_batch(
            {"word": words, "shared": _suffix_symbols(words), "count": totals}
        )

    buffer = []
    for batch in batches:
        buffer.append(_tokenize(batch["text"])[0].value_counts())
        if sum(map(len, buffer)) >= _WORD_COUNT_BUFFER_SIZE:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` short words by descending count, using a histogram for the cutoff."""
    short_words = counts.filter(length("word") <= _MAX_FREQUENT_WORD_BYTES)
    bucket = floor(8 * log2("count"))
    histogram = sorted(short_words.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > limit), -1
    )
    top_words = short_words.filter(bucket > cutoff).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _symbol_masses(
    suffix_counts: list[tuple[int, int, int]], top_words: pa.Table
) -> np.ndarray:
    """Sum add-one smoothed word counts per symbol, plus 1 per shared symbol for unknown words."""
    masses = (np.arange(SYMBOLS) >= _DEDICATED_SYMBOLS).astype(np.float64)
    for symbol, n_tokens, n_words in suffix_counts:
        masses[symbol] += n_tokens + n_words
    masses[: len(top_words)] = top_words["count"].to_numpy() + 1
    np.subtract.at(masses, top_words["shared"].to_numpy(), masses[: len(top_words)])
    return masses


def _aggregate_feature_counts(
    texts: DataFrame, broadcast_model: Broadcast, n_tasks: int
) -> np.ndarray:
    """Sum observed and expected feature counts over all texts with a chunked tree aggregation."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, maxent = broadcast_model.value
        counts = maxent.new_tally()
        for batch in batches:
            tokens, offsets = _tokenize(batch["text"])
            maxent.tally(lexicon.look_up(tokens)[0], offsets, counts)
        partition_id = TaskContext.get().partitionId()
        for chunk_id, values in enumerate(
            np.array_split(counts.ravel(), _TABLE_CHUNKS)
        ):
            row = {
                "piece": chunk_id,
                "origin": partition_id,
                "numbers": values.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([row])

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        values = flatten(chunks.sort_by("origin")["numbers"].combine_chunks())[0].view(
            np.float32
        )
        total = values.reshape(len(chunks), -1).sum(axis=0).tobytes()
        first = chunks[:1]
        return pa.table(
            {"piece": first["piece"], "origin": first["parent"], "numbers": [total]}
        )

    chunks = texts.mapInArrow(count_features, _CHUNK_SCHEMA)
    while n_tasks > 1:
        with_parent = chunks.withColumn(
            "parent", floor(col("origin") / _SUMMED_AT_ONCE)
        )
        chunks = with_parent.groupBy("piece", "parent").applyInArrow(
            sum_chunks, _CHUNK_SCHEMA
        )
        n_tasks = math.ceil(n_tasks / _SUMMED_AT_ONCE)
    counts = broadcast_model.value[1].new_tally()
    chunk_views = np.array_split(counts.ravel(), _TABLE_CHUNKS)
    for chunk_id, _, values in chunks.collect():
        chunk_views[chunk_id] += np.frombuffer(values, np.float32)
    return counts


def _score_batch(
    batch: pa.RecordBatch,
    lexicon: Lexicon,
    symbol_masses: np.ndarray,
    maxent: MaxEntModel,
) -> pa.RecordBatch:
    """Return each text's partial scores and the `rare` words whose counts must still be joined."""
    tokens, offsets = _tokenize(batch["text"])
    symbols, counts = lexicon.look_up(tokens)
    symbol_scores = maxent.log10_chances(symbols, offsets) - np.log10(
        symbol_masses[symbols]
    )
    rare_indices = np.flatnonzero(counts == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "symbol_score": np.add.reduceat(symbol_scores, offsets[:-1]),
        "known": np.diff(offsets - rare_offsets),
        "log_counts": np.add.reduceat(np.log10(counts + 1), offsets[:-1]),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, tokens.take(rare_indices).cast(pa.binary())
        ),
    }
    return pa.record_batch(columns)
