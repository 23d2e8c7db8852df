"""Engagement metrics for stored videos and their creators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from chalkline.functions.dates import format_month
from chalkline.functions.social import engagement_score
from chalkline.operators.ranking import top_per_group
from chalkline.operators.sketches import quantiles_per_group
from chalkline.schemas import COUNTER_COLUMNS

_TOTALS = ("total_likes", "total_comments", "total_views", "total_shares")


def with_engagement_score(videos: DataFrame) -> DataFrame:
    """Add an `engagement_score` column, computed with `guarded=True`."""
    return videos.withColumn("engagement_score", engagement_score(guarded=True))


def usernames(users: DataFrame) -> DataFrame:
    """Return a username lookup table keyed by `user_id`."""
    return users.select(col("id").alias("user_id"), "username")


def video_engagement(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Return videos that have a known owner, with the owner's username and an engagement score.

    There is no broadcast hint because the users table grows with the data. Above the broadcast
    threshold, both sides are shuffled and adaptive query execution splits skewed partitions caused
    by owners with many videos.
    """
    return with_engagement_score(videos.join(usernames(users), "user_id")).select(
        "id",
        "user_id",
        "username",
        "caption",
        "create_time",
        *COUNTER_COLUMNS,
        "engagement_score",
    )


def creator_summary(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Return every user's video totals and the engagement score computed from those totals."""
    totals = videos.groupBy("user_id").agg(
        count("*").alias("video_count"),
        *(
            F.sum(counter).alias(total)
            for counter, total in zip(COUNTER_COLUMNS, _TOTALS)
        ),
        F.max("create_time").alias("last_posted_at"),
    )
    return (
        usernames(users)
        .join(totals, "user_id", "left")
        .fillna(0, ["video_count", *_TOTALS])
        .select(
            "user_id",
            "username",
            "video_count",
            *_TOTALS,
            engagement_score(*_TOTALS, guarded=True).alias("engagement_score"),
            "last_posted_at",
        )
    )


def top_videos_per_creator(
    videos: DataFrame, users: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's top `n` videos by engagement score, excluding null scores."""
    scored = with_engagement_score(videos).dropna(subset=["engagement_score"])
    top_videos = top_per_group(
        scored, ["user_id"], [desc("engagement_score"), "id"], n, "video_rank"
    )
    return top_videos.join(usernames(users), "user_id").select(
        "user_id", "video_rank", "username", "id", "view_count", "engagement_score"
    )


def score_quantiles_by_month(videos: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 engagement scores by month posted."""
    scored = (
        with_engagement_score(videos.filter(col("view_count") > 0))
        .dropna(subset=["create_time", "engagement_score"])
        .withColumn("month", format_month("create_time"))
    )
    return quantiles_per_group(
        scored, ["month"], "engagement_score", (50, 90, 99), "video_count"
    )
