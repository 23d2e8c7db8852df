"""Probabilistic data structures: Bloom filters, frequent-item sketches and quantile sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from chalkline.schemas import LONG, build_struct

BLOOM_FILTER_SCHEMA = build_struct(word_count=LONG, word=LONG, bits=LONG)

# Four keys per 64-bit word, with six bits set for each, give about 0.4% false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6
_TASKS_PER_MERGE = 256


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter over the values of `key`, as a table of 64-bit words.

    All bits of a key lie in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
    Filters"), so the filter is built with one aggregation and probed with one join. It never has
    to fit on a single machine.
    """
    word_count = max(1, math.ceil(df.count() / _KEYS_PER_WORD))
    return (
        df.groupBy(_word_index(key, word_count).alias("word"))
        .agg(bit_or(_bit_mask(key)).alias("bits"))
        .select(lit(word_count).cast(LONG).alias("word_count"), "word", "bits")
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is false only for keys that are definitely not in the filter."""
    first_row = bloom_filter.select("word_count").first()
    if first_row is None:
        return df.withColumn(flag_column, lit(False))
    probes = df.withColumns(
        {"word": _word_index(key, first_row.word_count), "mask": _bit_mask(key)}
    )
    has_all_bits = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
    return probes.join(bloom_filter, "word", "left").select(
        *df.columns, has_all_bits.alias(flag_column)
    )


def find_frequent_values(
    df: DataFrame, group_column: str, value_column: str, min_share: float
) -> DataFrame:
    """Find values in at least `min_share` of each group's non-null rows, with `estimated_count`.

    The estimation error is below a quarter of `min_share`, so values under half that threshold
    are never reported. Only fixed-size sketches are shuffled, and they are merged in two levels
    so that no task receives a sketch from every other task.
    """
    # A frequent-items sketch that tracks m items has an error of at most 2.7 / m of the row count.
    max_tracked = math.ceil(12 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col(value_column), lit(max_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked)
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        df.filter(col(value_column).isNotNull())
        .withColumn("merge_group", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy(group_column, "merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("total"))
        .groupBy(group_column)
        .agg(merged_sketch.alias("sketch"), F.sum("total").alias("total"))
        .select(group_column, "total", inline(top_items))
        .filter(col("count") >= col("total") * min_share * 0.75)
        .select(
            group_column,
            col("item").alias(value_column),
            col("count").alias("estimated_count"),
        )
    )


def quantiles_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    count_column: str,
) -> DataFrame:
    """Compute each group's exact count and approximate percentiles `p<N>`, within 0.01% in rank."""
    estimates = percentile_approx(value_column, [p / 100 for p in percentiles], 10_000)
    grouped = df.groupBy(*keys).agg(
        count("*").alias(count_column), estimates.alias("all")
    )
    percentile_columns = (
        col("all")[index].alias(f"p{p}") for index, p in enumerate(percentiles)
    )
    return grouped.select(*keys, count_column, *percentile_columns)


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    digest = xxhash64(lit("bits"), key)
    bit_positions = (
        shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast(LONG), pos) for pos in bit_positions)
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
