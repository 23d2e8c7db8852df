"""Sessionize timestamped rows without sorting all of a key's rows in a single task.

A span is a row with `session_start`, `last_event_at` and additive measures. Rows are pre-aggregated
to one span per key and time bucket, so the input to the window that merges spans scales with the
time range rather than the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from chalkline.functions.dates import time_bucket_start


def build_bucket_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    *measures: Column,
) -> DataFrame:
    """Build one span per key and `gap`-sized time bucket, whose rows always share a session."""
    return (
        df.groupBy(*keys, time_bucket_start(time_column, gap).alias("slot"))
        .agg(
            F.min(time_column).alias("session_start"),
            F.max(time_column).alias("last_event_at"),
            *measures,
        )
        .drop("slot")
    )


def merge_session_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, and sum their measures."""
    boundary_columns = ("session_start", "last_event_at")
    measures = [
        field for field in spans.schema if field.name not in (*keys, *boundary_columns)
    ]
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_prior_end = F.max("last_event_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("session_start") > max_prior_end + lit(gap))
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("last_event_at").alias("last_event_at"),
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in measures
            ),
        )
        .drop("session")
    )
