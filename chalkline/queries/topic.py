"""Queries that publish to and consume from the message topic.

Stored messages are replayed in arrival order, and consumers are restarted during the replay.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from chalkline.functions.dates import utc_literal
from chalkline.plans.social import messages
from chalkline.queries.context import run_stream_replay
from chalkline.schemas import SOCIAL_USERS, VIDEOS
from chalkline.session import scratch_folder
from chalkline.sources.inputs import read_table
from chalkline.sources.topics import FolderTopic
from chalkline.streaming import topic_aggregates, topic_tables
from chalkline.streaming.job import StreamJob
from chalkline.streaming.replay import split_by_arrival_time, replay, stop_before_commit

FIRST_SUBSCRIPTION = datetime(2024, 1, 26, tzinfo=UTC)


def publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored users and videos and return the messages with selected fields decoded."""
    users = messages.encode_users(read_table(spark, data_dir, "social_users"))
    videos = messages.encode_videos(read_table(spark, data_dir, "videos"))
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    topic.publish(users.unionByName(videos))
    return messages.decode(topic.read(), SOCIAL_USERS, VIDEOS).select(
        col("route").alias("msg_type"),
        "msg_key",
        "msg_value",
        col("data.id").alias("data_id"),
        coalesce("data.bio", "data.caption").alias("data_text"),
        coalesce("data.updated_at", "data.collected_at").alias("data_time"),
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into its route and typed fields, for inspecting producer output."""
    decoded = messages.route_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("message_id", "route", "data.*")


def stream_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each video message and compute its engagement score."""
    return _consume(spark, data_dir, topic_tables.ScoredVideoSink)


def stream_engagement_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the real-time metrics table after recovery from a failure between write and commit."""
    folder = scratch_folder(spark, "stream")
    history = read_table(spark, data_dir, "topic_messages")
    topic = FolderTopic(spark, f"{folder}/topic")
    checkpoint = f"{folder}/checkpoint"
    job = topic_tables.RealtimeMetricsSink(spark, f"{folder}/video_metrics_realtime")

    first_batch, second_batch, third_batch = split_by_arrival_time(
        history, "sent_at", 3
    )
    replay(job, [first_batch], topic.table, checkpoint)
    topic.table.append(second_batch)
    stop_before_commit(job, topic.subscribe(), checkpoint)
    replay(job, [third_batch], topic.table, checkpoint)
    return job.read()


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the latest offset, skipping the backlog on first start but not on restart."""
    folder = scratch_folder(spark, "stream")
    history = read_table(spark, data_dir, "topic_messages")
    topic = FolderTopic(spark, f"{folder}/topic")
    checkpoint = f"{folder}/checkpoint"
    job = topic_tables.RawMessageSink(spark, f"{folder}/output")

    is_backlog = col("sent_at") < utc_literal(FIRST_SUBSCRIPTION)
    live_batches = split_by_arrival_time(history.filter(~is_backlog), "sent_at", 2)
    for batch in (history.filter(is_backlog), *live_batches):
        topic.table.append(batch)
        job.catch_up(topic.subscribe("latest", checkpoint), checkpoint)
    return job.read()


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each message to the video, user or dead-letter sink and return its destination."""
    return _consume(spark, data_dir, topic_tables.MessageRouter)


def stream_latest_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each video."""
    return _consume(spark, data_dir, topic_tables.LatestVideoMetrics)


def stream_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first message for each video that is not stored yet."""
    return _consume(
        spark,
        data_dir,
        topic_tables.VideoDeduplicator,
        read_table(spark, data_dir, "videos"),
    )


def stream_upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all user messages into the stored users and return the result."""
    users = read_table(spark, data_dir, "social_users")
    return _consume(spark, data_dir, topic_tables.UserUpdates, users)


def stream_engagement_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, mean score and peak views per video and hourly window."""
    return _consume(spark, data_dir, topic_aggregates.EngagementWindows)


def stream_creator_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count, video count and mean score per stored user and day."""
    users = read_table(spark, data_dir, "social_users")
    return _consume(spark, data_dir, topic_aggregates.CreatorEngagement, users)


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos per day by views gained."""
    return _consume(spark, data_dir, topic_aggregates.TrendingVideos)


def _consume(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], *stored: DataFrame
) -> DataFrame:
    history = read_table(spark, data_dir, "topic_messages")
    return run_stream_replay(history, "sent_at", job_type, *stored).read()
