"""Text statistics and ratio features, computed using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from chalkline.llm.columns import let

WINDOW_WORDS = 5
CHUNK_WORDS = 100

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Input features for the quality models, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def with_statistics(documents: DataFrame, output_col: str) -> DataFrame:
    """Add the struct column `output_col` with these counts over the full `text` (all 0 for null).

    - `n_words`: tokens delimited by ASCII whitespace
    - `n_distinct_words`: distinct words summed over 100-word chunks, to avoid penalizing long texts
    - `word_chars`: code points in words
    - `n_symbols`, `n_capitals`, `n_digits`: characters in `#*$%&|<>`, uppercase letters, and digits
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line
    - `n_repeat_words`: words covered by a five-word window that occurs more than once in the text
    """
    counts = let(coalesce("text", lit("")), _compute_statistics)
    # Unlike an alias, a generator is never inlined into the expressions that use its fields.
    return documents.withColumn(output_col, explode_outer(array(counts)))


def features(statistics: Column) -> dict[str, Column]:
    """Compute the FEATURES from a struct of counts. A ratio with a zero denominator is 0."""
    return {
        name: statistics[numerator] / greatest(statistics[denominator], lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def build_labelled_features(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return `doc_id`, the FEATURES and a boolean `good` for up to `max_examples` labelled documents.

    `labels` has `doc_id` and a `quality` of 0 or 1. Other values are ignored, as are documents
    with conflicting labels. Documents are deduplicated by id and sampled by a hash of the id. The
    bounded sample size allows the labels to be broadcast, which avoids shuffling the text.
    """
    valid_labels_df = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    presampled_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() <= 2 * max_examples + 100
    )
    sample_df = presampled_df.orderBy(sample_key, "doc_id").limit(max_examples)
    texts_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    feature_cols = features(col("statistics"))
    return (
        with_statistics(texts_df, "statistics")
        .groupBy("doc_id", (col("quality") == 1).alias("good"))
        .agg(*(F.max(value).alias(name) for name, value in feature_cols.items()))
    )


def _compute_statistics(text: Column) -> Column:
    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": size(words),
            "n_distinct_words": _count_distinct_words_by_chunk(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), build_counts)


def _count_distinct_words_by_chunk(words: Column) -> Column:
    def add_chunk_count(acc: Column, start: Column) -> Column:
        return acc + size(array_distinct(F.slice(words, start + 1, CHUNK_WORDS)))

    starts = sequence(lit(0), size(words), lit(CHUNK_WORDS))
    return aggregate(starts, lit(0), add_chunk_count)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by sliding windows that occur more than once.

    A hash check rules out duplicates for most texts; only the rest need their windows sorted by text.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_window_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                get(windows, i - 1)["text"], get(windows, i + 1)["text"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(duplicate_starts, i - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(duplicate_starts, count_new_words), lit(0), lambda acc, x: acc + x
        )

    hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_window(start)))
    )
    windows = sort_array(transform(starts, build_window_struct))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(size(hashes) == size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(let(let(windows, find_duplicate_starts), count_covered_words))
    )
