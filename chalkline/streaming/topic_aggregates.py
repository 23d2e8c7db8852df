"""Consumers that aggregate the topic's video messages, including duplicate and late messages."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    struct,
    to_date,
    try_divide,
    window,
)

from chalkline.operators.ranking import top_per_group
from chalkline.operators.sets import union_all
from chalkline.plans.social.engagement import usernames
from chalkline.plans.social.messages import scored_videos
from chalkline.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    VIDEO_METRICS_REALTIME,
    build_struct,
)
from chalkline.streaming.job import BatchedJob, format_interval
from chalkline.streaming.sinks import CompactedLog, KeyedRollup, KeyedTable

_ENGAGEMENT_WINDOWS_SCHEMA = build_struct(
    id=TEXT,
    window_start=TIMESTAMP,
    message_count=LONG,
    avg_score=DOUBLE,
    peak_views=LONG,
)
_TRENDS_SCHEMA = build_struct(
    collected_date=DATE, trend_rank=INT, id=TEXT, view_gain=LONG, last_views=LONG
)


class EngagementWindows(BatchedJob):
    """Maintain the message count, mean score and peak views per video and tumbling window.

    `lateness` sets a watermark: older windows are finalized and evicted, which bounds the state.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: timedelta = timedelta(hours=1),
        lateness: timedelta | None = None,
    ):
        self.size = size
        self.lateness = lateness
        self.needs_arrival_order = lateness is not None
        self.table = KeyedTable(
            spark, output, _ENGAGEMENT_WINDOWS_SCHEMA, ["id", "window_start"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scored_df = scored_videos(stream_df).dropna(subset=["id", "collected_at"])
        if self.lateness is not None:
            scored_df = scored_df.withWatermark(
                "collected_at", format_interval(self.lateness)
            )
        windowed_df = scored_df.groupBy(
            "id", window("collected_at", format_interval(self.size))
        ).agg(
            count("*").alias("message_count"),
            avg("engagement_score").alias("avg_score"),
            F.max("view_count").alias("peak_views"),
        )
        return windowed_df.withColumn("window_start", col("window.start"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyVideoRollup(BatchedJob):
    """A `KeyedRollup` of the scored video messages by `key` and collection date."""

    key: str

    def __init__(self, spark: SparkSession, output: str):
        schema = build_struct(VIDEO_METRICS_REALTIME, collected_date=DATE)
        transforms = self.summarize, self.merge, self.finish
        self.rollup = KeyedRollup(
            spark, output, schema, "collected_date", [self.key], *transforms
        )

    @abstractmethod
    def summarize(self, scored_df: DataFrame) -> DataFrame:
        """Compute mergeable partial aggregates for one batch."""

    @abstractmethod
    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Combine partial aggregates into fewer rows without changing the final result."""

    @abstractmethod
    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Compute the final result for a set of dates and keys from all their partial aggregates."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = scored_videos(stream_df).dropna(subset=["collected_at"])
        return valid_df.withColumn("collected_date", to_date("collected_at"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rollup.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.rollup.read()


class CreatorEngagement(DailyVideoRollup):
    """Maintain the daily message count, distinct video count and mean score per stored user."""

    key = "user_id"

    def __init__(self, spark: SparkSession, output: str, stored_users: DataFrame):
        self.usernames = usernames(stored_users)
        super().__init__(spark, output)

    def summarize(self, scored_df: DataFrame) -> DataFrame:
        return scored_df.groupBy("collected_date", "user_id", "id").agg(
            count("*").alias("messages"),
            count("engagement_score").alias("scores"),
            F.sum("engagement_score").alias("score_sum"),
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.sum(name).alias(name) for name in ("messages", "scores", "score_sum")
        )
        return partials_df.groupBy("collected_date", "user_id", "id").agg(*agg_exprs)

    def finish(self, partials_df: DataFrame) -> DataFrame:
        totals_df = partials_df.groupBy("user_id", "collected_date").agg(
            F.sum("messages").alias("message_count"),
            count_distinct("id").alias("video_count"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_score"),
        )
        return totals_df.join(self.usernames, "user_id").select(
            "user_id",
            "collected_date",
            "username",
            "message_count",
            "video_count",
            "avg_score",
        )


class TrendingVideos(DailyVideoRollup):
    """Maintain each day's top `n` videos by views gained between their first and last messages.

    Each batch ranks its videos against the existing top `n`. Other videos can only move up if a
    ranked video's gain decreases, and only then are all gains for that day read.
    """

    key = "id"

    def __init__(self, spark: SparkSession, output: str, n: int = 10):
        self.n = n
        self.ranking = CompactedLog(
            spark, f"{output}/ranking", _TRENDS_SCHEMA, ["collected_date"], 1
        )
        super().__init__(spark, f"{output}/gains")

    def summarize(self, scored_df: DataFrame) -> DataFrame:
        snapshot = struct("collected_at", "message_id", "view_count")
        return (
            scored_df.filter(col("id").isNotNull() & (col("view_count") > 0))
            .groupBy("collected_date", "id")
            .agg(F.min(snapshot).alias("first"), F.max(snapshot).alias("last"))
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = F.min("first").alias("first"), F.max("last").alias("last")
        return partials_df.groupBy("collected_date", "id").agg(*agg_exprs)

    def finish(self, partials_df: DataFrame) -> DataFrame:
        last_views = col("last.view_count").alias("last_views")
        view_gain = (col("last.view_count") - col("first.view_count")).alias(
            "view_gain"
        )
        return self.merge(partials_df).select(
            "collected_date", "id", view_gain, last_views
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        dates = self.rollup.write(batch_df, batch_id)
        join_keys = ["collected_date", "id"]
        updated_df = self.rollup.result.live_rows(dates).filter(
            col("batch_id") == batch_id
        )
        previous_top_df = self.ranking.live_rows(dates, batch_id)
        joined_df = updated_df.join(
            previous_top_df.select(*join_keys, col("view_gain").alias("before")),
            join_keys,
        )
        decreased_df = joined_df.filter(col("view_gain") < col("before")).select(
            "collected_date"
        )
        recompute_dates = [
            row.collected_date for row in decreased_df.distinct().collect()
        ]
        incremental_df = union_all(
            [updated_df, previous_top_df.join(updated_df, join_keys, "left_anti")]
        )
        incremental_df = incremental_df.filter(
            ~col("collected_date").isin(recompute_dates)
        )
        candidates_df = union_all(
            [incremental_df, self.rollup.read(map(str, recompute_dates))]
        )
        order_by = [desc("view_gain"), "id"]
        top_df = top_per_group(
            candidates_df, ["collected_date"], order_by, self.n, "trend_rank"
        )
        self.ranking.write(top_df, batch_id)

    def read(self) -> DataFrame:
        return self.ranking.read()
