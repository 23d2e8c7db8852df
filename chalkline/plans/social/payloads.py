"""Flatten API responses.

A call may be ingested more than once. Most consumers take a minimum or maximum, which duplicates
do not affect, so only those that count rows incur the cost of `deduplicate_calls`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    size,
    timestamp_seconds,
    when,
)

# Maximum number of videos read from the start of each page.
VIDEOS_PER_PAGE = 20

# Maps each video counter column to its source field in the API response.
COUNTER_SOURCES = {
    "like_count": "digg_count",
    "comment_count": "comment_count",
    "view_count": "play_count",
    "share_count": "share_count",
}

CALL_ORDER = ("fetched_at", "call_id")


def deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Return one row per call. Duplicates of a call are identical in every column."""
    return calls.distinct()


def has_profile() -> Column:
    """Check whether a call returned a user profile."""
    return col("user_info.profile.id").isNotNull()


def select_calls_with_payload(calls: DataFrame) -> DataFrame:
    """Keep only the rows, columns and page items used by `profiles` and `explode_videos`."""
    page = F.slice("video_page", 1, VIDEOS_PER_PAGE).alias("video_page")
    return calls.filter(has_profile() | (size("video_page") > 0)).select(
        "call_id", "username", "fetched_at", "user_info", page
    )


def profiles(calls: DataFrame) -> DataFrame:
    """Return one flattened profile per call that returned a user. Missing values stay null."""
    return calls.filter(has_profile()).select(
        "call_id", "username", "fetched_at", "user_info.profile.*", "user_info.stats.*"
    )


def video_pages(calls: DataFrame, per_page: int = VIDEOS_PER_PAGE) -> DataFrame:
    """Select calls that returned videos, truncating each page to its first `per_page` items."""
    return calls.filter(size("video_page") > 0).select(
        "call_id",
        "username",
        "fetched_at",
        F.slice("video_page", 1, per_page).alias("video_page"),
    )


def explode_videos(calls: DataFrame, per_page: int = VIDEOS_PER_PAGE) -> DataFrame:
    """Explode pages into one row per video with a non-null id. `pos` is its 1-based page position.

    Missing captions default to an empty string, missing counts to 0, and missing or invalid
    timestamps to the Unix epoch.
    """
    raw_time = col("item.create_time")
    epoch_seconds = when(
        raw_time.rlike(r"^[0-9]{1,10}\z"), raw_time.cast("bigint")
    ).otherwise(0)
    return (
        video_pages(calls, per_page)
        .select("*", posexplode("video_page").alias("index", "item"))
        .filter(col("item.id").isNotNull())
        .select(
            "call_id",
            (col("index") + 1).alias("pos"),
            "username",
            "fetched_at",
            col("item.id").alias("id"),
            coalesce("item.description", lit("")).alias("caption"),
            timestamp_seconds(epoch_seconds).alias("create_time"),
            *(
                coalesce(f"item.stats.{source}", lit(0)).alias(name)
                for name, source in COUNTER_SOURCES.items()
            ),
        )
    )


def video_id_lists(calls: DataFrame, per_page: int = VIDEOS_PER_PAGE) -> DataFrame:
    """Select `call_id` and the first `per_page` video `ids` without reading other video fields."""
    return calls.select("call_id", F.slice("video_page.id", 1, per_page).alias("ids"))


def explode_video_ids(id_lists: DataFrame) -> DataFrame:
    """Explode `video_id_lists` output into one row per non-null id, keeping duplicates."""
    return id_lists.select(explode("ids").alias("id")).dropna()


def fetched_video_ids(calls: DataFrame) -> DataFrame:
    """Return the distinct video ids that `explode_videos` would produce."""
    return explode_video_ids(video_id_lists(calls)).distinct()
