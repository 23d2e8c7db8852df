"""Site audience metrics, estimated from sketches rather than user-level data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    some,
    to_date,
    when,
)
from pyspark.sql.types import BinaryType

from chalkline.operators.periods import filter_by_period
from chalkline.operators.sketches import find_frequent_values
from chalkline.schemas import DATE, build_struct

USER_SKETCHES_SCHEMA = build_struct(event_date=DATE, users=BinaryType())

# 2**14 HyperLogLog buckets: at most 17 kB per date, and a standard error of 0.8%.
_LOG_BUCKETS = 14


def build_daily_user_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a mergeable sketch of distinct users per date. Redeliveries do not affect it."""
    return (
        deliveries.filter(col("ts").isNotNull() & col("user_id").isNotNull())
        .groupBy(to_date("ts").alias("event_date"))
        .agg(hll_sketch_agg("user_id", _LOG_BUCKETS).alias("users"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day active users for each date that has a sketch."""
    is_sketch_date = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            some(is_sketch_date).alias("has_sketch"),
            hll_union_agg(when(is_sketch_date, col("users"))).alias("day"),
            hll_union_agg("users").alias("week"),
        )
        .filter("has_sketch")
        .select(
            "event_date",
            hll_sketch_estimate("day").alias("daily_users"),
            hll_sketch_estimate("week").alias("weekly_users"),
        )
    )


def estimate_users_in_period(sketches: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row with the estimated distinct `users` in the date range [`start`, `end`)."""
    period_sketches = filter_by_period(sketches, "event_date", start, end)
    return period_sketches.agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("users")
    )


def find_hot_keys(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find user and course ids making up at least `min_share` of their column's non-null values."""
    keys = deliveries.unpivot([], ["user_id", "course_id"], "key_column", "key_value")
    return find_frequent_values(keys, "key_column", "key_value", min_share)
