"""Consumers that write the topic's messages to tables. Each takes the stream from `subscribe`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chalkline import schemas
from chalkline.operators.ranking import last_per_key
from chalkline.operators.sets import union_all
from chalkline.operators.upsert import build_pending_writes, settle_writes
from chalkline.plans.social import messages
from chalkline.schemas import BOOLEAN, DOUBLE, LONG, TEXT, TIMESTAMP, build_struct
from chalkline.session import run_concurrently
from chalkline.sources.jdbc import JdbcTable
from chalkline.sources.tables import SnapshotTable
from chalkline.streaming.dedup import get_first_occurrences, with_occurrence_counts
from chalkline.streaming.job import AppendJob, BatchedJob, computed_once
from chalkline.streaming.sinks import BatchLog, JdbcSink, KeyedTable

TOPIC_ORDER = ("sent_at", "message_id")

_LATEST_METRICS_SCHEMA = build_struct(
    build_struct(id=TEXT, message_id=LONG, collected_at=TIMESTAMP),
    schemas.COUNTERS,
    engagement_score=DOUBLE,
)


class RawMessageSink(AppendJob):
    """Append every raw message, including malformed ones."""

    schema = schemas.TOPIC_MESSAGES


class ScoredVideoSink(AppendJob):
    """Decode the video messages and append them with their engagement score."""

    schema = schemas.VIDEO_METRICS_REALTIME

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.scored_videos(stream_df).select(*self.schema.names)


class RealtimeMetricsSink(BatchedJob):
    """Append each scored video message exactly once to a Parquet directory or a database table."""

    def __init__(self, spark: SparkSession, output: str | JdbcTable):
        if isinstance(output, JdbcTable):
            self.sink = JdbcSink(output, key="message_id")
        else:
            self.sink = BatchLog(spark, output, schemas.VIDEO_METRICS_REALTIME)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.scored_videos(stream_df).select(
            *schemas.VIDEO_METRICS_REALTIME.names
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sink.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.sink.read()

    def owns_rows(self) -> bool:
        if isinstance(self.sink, JdbcSink):
            self.sink.create(schemas.VIDEO_METRICS_REALTIME)
        return super().owns_rows()


class MessageRouter(BatchedJob):
    """Split the topic into decoded videos, decoded users, and dead letters with their raw text."""

    def __init__(self, spark: SparkSession, output: str):
        self.videos = BatchLog(
            spark,
            f"{output}/videos",
            build_struct(schemas.VIDEO_MESSAGES, msg_key=TEXT),
        )
        self.users = BatchLog(
            spark, f"{output}/users", build_struct(schemas.USER_MESSAGES, msg_key=TEXT)
        )
        self.dead_letters = BatchLog(
            spark,
            f"{output}/dead_letters",
            build_struct(schemas.TOPIC_MESSAGES, route=TEXT),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return messages.route_messages(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            videos_df = messages.extract_payloads(batch_df, messages.VIDEO_TYPE)
            users_df = messages.extract_payloads(batch_df, messages.USER_TYPE)
            dead_letters_df = batch_df.filter(
                ~col("route").isin(messages.VIDEO_TYPE, messages.USER_TYPE)
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.videos.write(videos_df, batch_id),
                lambda: self.users.write(users_df, batch_id),
                lambda: self.dead_letters.write(dead_letters_df, batch_id),
            )

    def read(self) -> DataFrame:
        """Return `message_id`, `msg_key` and `route` for every message in the three outputs."""
        output_dfs = (
            self.videos.read().withColumn("route", lit(messages.VIDEO_TYPE)),
            self.users.read().withColumn("route", lit(messages.USER_TYPE)),
            self.dead_letters.read(),
        )
        return union_all(
            df.select("message_id", "msg_key", "route") for df in output_dfs
        )


class LatestVideoMetrics(BatchedJob):
    """Maintain each video's latest counters. A late, older message never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str):
        self.table = KeyedTable(spark, output, _LATEST_METRICS_SCHEMA, ["id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = messages.scored_videos(stream_df).dropna(
            subset=["id", "collected_at"]
        )
        snapshots_df = valid_df.select(*_LATEST_METRICS_SCHEMA.names)
        return last_per_key(snapshots_df, ["id"], ["collected_at", "message_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class VideoDeduplicator(BatchedJob):
    """Deduplicate by video id, emitting the first message of each new video. State never expires.

    The ids of `stored_videos` seed the state once, on the first run, so no batch has to be
    joined to the stored table.
    """

    output_mode = "update"
    needs_arrival_order = True

    def __init__(self, spark: SparkSession, output: str, stored_videos: DataFrame):
        self.stored_videos = stored_videos
        self.initial_ids = SnapshotTable(
            spark, f"{output}/initial_ids", build_struct(id=TEXT)
        )
        self.videos = BatchLog(spark, f"{output}/videos", schemas.VIDEO_MESSAGES)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.initial_ids.is_written():
            self.initial_ids.write_version(self.stored_videos)
        valid_df = (
            messages.video_messages(stream_df).dropna(subset=["id"]).drop("msg_key")
        )
        return with_occurrence_counts(valid_df, "id", self.initial_ids.read_stream())

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.videos.write(get_first_occurrences(batch_df, "id", TOPIC_ORDER), batch_id)

    def read(self) -> DataFrame:
        return self.videos.read()


class UserUpdates(BatchedJob):
    """Upsert the user messages, in topic order, into a table seeded from `stored_users`.

    A batch writes one pending row per user without reading the table. Whether that row changes the
    user, and therefore the audit timestamps, is resolved on read and at each compaction.
    """

    needs_arrival_order = True

    def __init__(self, spark: SparkSession, output: str, stored_users: DataFrame):
        self.stored_users = stored_users
        schema = build_struct(schemas.SOCIAL_USERS, is_pending=BOOLEAN)
        resolve_writes = partial(settle_writes, key="id", turn="batch_id")
        self.table = KeyedTable(spark, output, schema, ["id"], resolve=resolve_writes)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.seed(self.stored_users.withColumn("is_pending", lit(False)))
        valid_df = messages.user_messages(stream_df).dropna(subset=["id", "username"])
        return valid_df.select(*schemas.USER_MESSAGES.names)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            self.table.write(
                build_pending_writes(batch_df, "id", TOPIC_ORDER), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("is_pending")
