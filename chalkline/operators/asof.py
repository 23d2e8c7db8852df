"""As-of join that avoids per-key cross joins and sorting a key's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, desc, struct

from chalkline.functions.dates import time_bucket_start
from chalkline.operators.joins import join_skewed


def join_asof(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    *,
    forward: bool = False,
    bucket_size: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same key at or before its time.

    With `forward`, match the earliest right row at or after that time. `match` is a struct of the
    right row's time and remaining non-key columns, which break ties (highest first, or lowest first
    with `forward`). It is null if no row matches; null keys never match.

    Each key's distinct timestamps are searched within time buckets. A row with no match in its
    own bucket falls back to a much smaller window with one row per bucket.
    """
    value_columns = [
        name for name in right_df.columns if name not in (*keys, time_column)
    ]
    nearest_agg, sort_order = (F.min, desc) if forward else (F.max, asc)
    candidates = right_df.select(
        *keys, time_column, struct(time_column, *value_columns).alias("offer")
    )
    timestamps = (
        candidates.unionByName(
            left_df.select(*keys, time_column), allowMissingColumns=True
        )
        .dropna(subset=[*keys, time_column])
        .groupBy(*keys, time_column)
        .agg(nearest_agg("offer").alias("offer"))
        .withColumn("slot", time_bucket_start(time_column, bucket_size))
    )
    bucket_window = Window.partitionBy(*keys, "slot").orderBy(sort_order(time_column))
    bucket_matches = timestamps.withColumn(
        "in_slot", nearest_agg("offer").over(bucket_window)
    )

    preceding_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_matches = (
        bucket_matches.groupBy(*keys, "slot")
        .agg(nearest_agg("in_slot").alias("offer"))
        .select(
            *keys,
            "slot",
            nearest_agg("offer").over(preceding_buckets_window).alias("carried"),
        )
    )
    matches = bucket_matches.join(fallback_matches, [*keys, "slot"]).select(
        *keys, time_column, coalesce("in_slot", "carried").alias("match")
    )
    return join_skewed(left_df, matches, [*keys, time_column], "left")
