"""Helpers for joining large, skewed tables to per-key aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from chalkline.session import checkpoint_df


def join_skewed(
    skewed_df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `skewed_df`, which may contain a hot key, to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. An aggregate on the join key would reuse its partitioning, so it is rebalanced first.
    """
    return skewed_df.join(
        agg_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(lookup_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Materialize `lookup_df` and add a broadcast hint if its measured size is within the limit.

    Spark cannot estimate the size of an aggregate, and only knows it after the large side has also
    been shuffled. Above `max_bytes` (default: the session's broadcast threshold), the result uses
    a shuffle join, with AQE splitting skewed partitions.
    """
    observation = Observation()
    row_bytes = octet_length(to_json(struct("*")))
    materialized_df = checkpoint_df(
        lookup_df.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    threshold = max_bytes or lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        broadcast(materialized_df)
        if (observation.get["bytes"] or 0) <= threshold
        else materialized_df
    )
