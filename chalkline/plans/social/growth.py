"""Time series of video counters and follower counts.

Fetches are downsampled to one row per hour or day before applying window functions, so window
partition size depends on the time span rather than on how often a video or user was polled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_trunc,
    lag,
    to_date,
    try_subtract,
    unix_seconds,
)

from chalkline.operators.ranking import last_per_key
from chalkline.operators.sets import union_all
from chalkline.plans.social.payloads import CALL_ORDER, profiles, explode_videos
from chalkline.schemas import COUNTER_COLUMNS, VIDEO_METRICS_HOURLY


def hourly_video_metrics(calls: DataFrame, *existing_metrics: DataFrame) -> DataFrame:
    """Return the latest counters per video and hour, since the counters are cumulative.

    Rows in `existing_metrics` are kept unless the same video and hour has an equally recent or
    newer fetch.
    """
    fetched = explode_videos(calls).select(
        col("id").alias("video_id"),
        date_trunc("hour", "fetched_at").alias("hour"),
        *COUNTER_COLUMNS,
        col("fetched_at").alias("collected_at"),
        "call_id",
        "pos",
    )
    order_by = ["collected_at", "call_id", -col("pos")]
    latest = last_per_key(
        union_all([fetched, *existing_metrics]), ["video_id", "hour"], order_by
    )
    return latest.select(*VIDEO_METRICS_HOURLY.names)


def hourly_growth(metrics: DataFrame) -> DataFrame:
    """Compute each video's counter deltas between consecutive `hourly_video_metrics` rows."""
    video_window = Window.partitionBy("video_id").orderBy("hour")

    def compute_delta(counter: Column) -> Column:
        return try_subtract(counter, lag(counter).over(video_window))

    deltas = metrics.select(
        "video_id",
        "hour",
        (compute_delta(unix_seconds("hour")) / 3600)
        .cast("bigint")
        .alias("hours_elapsed"),
        compute_delta(col("view_count")).alias("views_gained"),
        compute_delta(col("like_count")).alias("likes_gained"),
        compute_delta(col("share_count")).alias("shares_gained"),
    )
    return deltas.dropna(subset=["hours_elapsed"]).withColumn(
        "views_per_hour", col("views_gained") / col("hours_elapsed")
    )


def daily_follower_growth(calls: DataFrame) -> DataFrame:
    """Return each user's last follower count per day and its change from the prior observed day."""
    follower_counts = (
        profiles(calls)
        .dropna(subset=["follower_count"])
        .select(
            col("id").alias("user_id"),
            to_date("fetched_at").alias("fetched_date"),
            "username",
            "follower_count",
            *CALL_ORDER,
        )
    )
    daily_counts = last_per_key(
        follower_counts, ["user_id", "fetched_date"], CALL_ORDER
    ).drop(*CALL_ORDER)
    user_window = Window.partitionBy("user_id").orderBy("fetched_date")
    previous_count = lag("follower_count").over(user_window)
    return daily_counts.withColumns(
        {
            "previous_date": lag("fetched_date").over(user_window),
            "follower_change": try_subtract("follower_count", previous_count),
        }
    )
