"""Sessionization and attribution jobs. A late event updates only the affected user's results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    to_date,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from chalkline.functions.amounts import sum_amounts
from chalkline.operators.ranking import last_per_key
from chalkline.operators.sessions import merge_session_spans, build_bucket_spans
from chalkline.plans.events.conversion import attribute_purchases
from chalkline.plans.events.deliveries import CLICK, PURCHASE, is_event_type
from chalkline.streaming.event_aggregates import EventRollup
from chalkline.streaming.sinks import KeyedRollup


class UserSessions(EventRollup):
    """Group each user's events into sessions, with at most `gap` between consecutive events.

    Sessions are partitioned by date, so a batch reads only its own dates. Sessions within `gap`
    of midnight are merged across the date boundary at read time.
    """

    columns = ("ts", "event_type", "amount", "user_id")

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = timedelta(minutes=30)
    ):
        self.gap = gap
        super().__init__(spark, output)

    def open_rollup(
        self, spark: SparkSession, output: str, schema: StructType
    ) -> KeyedRollup:
        steps = self.summarize, self.merge, self.finish
        return KeyedRollup(spark, output, schema, "event_date", ["user_id"], *steps)

    def summarize(self, events_df: DataFrame) -> DataFrame:
        return build_bucket_spans(
            events_df.dropna(subset=["user_id"]),
            ["user_id", "event_date"],
            "ts",
            self.gap,
            count("*").alias("event_count"),
            count_if(is_event_type(PURCHASE)).alias("purchase_count"),
            sum_amounts(when(is_event_type(PURCHASE), col("amount"))).alias("revenue"),
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return merge_session_spans(partials_df, ["user_id", "event_date"], self.gap)

    def read(self) -> DataFrame:
        sessions_df = super().read().drop("event_date")
        gap = lit(self.gap)
        is_near_midnight = to_date(col("session_start") - gap) != to_date(
            col("last_event_at") + gap
        )
        merged_df = merge_session_spans(
            sessions_df.filter(is_near_midnight), ["user_id"], self.gap
        )
        return sessions_df.filter(~is_near_midnight).unionByName(merged_df)


class PurchaseAttribution(EventRollup):
    """Attribute each purchase to the user's last click on the course within `look_back`.

    Clicks and purchases are partitioned by `period`, and a batch processes only its own periods,
    users and courses. Shorter periods reduce the data read per batch but create more partitions.
    """

    columns = ("ts", "event_type", "amount", "user_id", "course_id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        look_back: timedelta = timedelta(hours=1),
        period: timedelta = timedelta(hours=4),
    ):
        self.look_back = look_back
        self.period = period
        super().__init__(spark, output)

    def open_rollup(
        self, spark: SparkSession, output: str, schema: StructType
    ) -> KeyedRollup:
        # A purchase with a null user or course can never match a click, so key it by event ID.
        has_null_key = col("user_id").isNull() | col("course_id").isNull()
        keys = ["user_id", "course_id", when(has_null_key, col("event_id"))]
        steps = self.summarize, self.merge, self.finish
        return KeyedRollup(spark, output, schema, "period", keys, *steps)

    def summarize(self, events_df: DataFrame) -> DataFrame:
        # Replicate each click to every period that its attribution window overlaps.
        window_end = when(
            is_event_type(CLICK), col("ts") + lit(self.look_back)
        ).otherwise(col("ts"))
        periods = sequence(self._period_of(col("ts")), self._period_of(window_end))
        is_eligible_click = (
            is_event_type(CLICK)
            & col("user_id").isNotNull()
            & col("course_id").isNotNull()
        )
        return events_df.filter(is_eligible_click | is_event_type(PURCHASE)).select(
            "event_id", *self.columns, explode(periods).alias("period")
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Deduplicate clicks only on equal timestamps; others may still match a late purchase."""
        dedup_keys = ["period", "user_id", "course_id", "ts"]
        clicks_df = last_per_key(
            partials_df.filter(is_event_type(CLICK)), dedup_keys, ["event_id"]
        )
        return partials_df.filter(is_event_type(PURCHASE)).unionByName(clicks_df)

    def finish(self, partials_df: DataFrame) -> DataFrame:
        purchases_df = partials_df.filter(is_event_type(PURCHASE)).select(
            "period", "event_id", "user_id", "course_id", "ts", "amount"
        )
        return attribute_purchases(
            purchases_df, partials_df.filter(is_event_type(CLICK)), self.look_back
        )

    def read(self) -> DataFrame:
        return super().read().drop("period")

    def _period_of(self, timestamp: Column) -> Column:
        return floor(unix_seconds(timestamp) / self.period.total_seconds())
