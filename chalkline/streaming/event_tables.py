"""Streaming jobs that deduplicate site events or route them by lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, to_date, xxhash64

from chalkline.operators.ranking import first_per_key
from chalkline.operators.sets import union_all
from chalkline.plans.events.deliveries import ARRIVAL_ORDER, is_late, lateness_by_hour
from chalkline.schemas import SITE_EVENTS, TIMESTAMP, build_struct
from chalkline.session import run_concurrently
from chalkline.streaming.dedup import get_first_occurrences, with_occurrence_counts
from chalkline.streaming.job import BatchedJob, computed_once, format_interval
from chalkline.streaming.sinks import BatchLog, CompactedLog, Rollup

_NUM_SALT_BUCKETS = 64


class EventDeduplicator(BatchedJob):
    """Store only the first delivery of each event, regardless of how late duplicates arrive."""

    output_mode = "update"
    needs_arrival_order = True

    def __init__(self, spark: SparkSession, output: str):
        self.log = BatchLog(spark, output, SITE_EVENTS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream, "event_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(
            get_first_occurrences(batch, "event_id", ARRIVAL_ORDER), batch_id
        )

    def read(self) -> DataFrame:
        return self.log.read()


class BoundedEventDeduplicator(BatchedJob):
    """Drop duplicates that arrive within `horizon`, then evict the event ID from state.

    State size scales with the traffic in one horizon rather than the full history. The trade-off
    is that a later duplicate is treated as a new event. So is a delivery whose file arrives more
    than one horizon out of order, which the watermark alone would discard.
    """

    needs_arrival_order = True

    def __init__(
        self, spark: SparkSession, output: str, horizon: timedelta = timedelta(hours=1)
    ):
        self.horizon = horizon
        self.kept = BatchLog(spark, f"{output}/deliveries", SITE_EVENTS)
        self.newest = CompactedLog(
            spark, f"{output}/newest", build_struct(received_at=TIMESTAMP), [], 1
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        deliveries_df = stream.dropna(subset=["event_id"])
        # Deduplicate on a salted key first so a burst of duplicates does not overload one task.
        deduped_df = (
            deliveries_df.withWatermark("received_at", format_interval(self.horizon))
            .withColumn("salt", pmod(xxhash64("delivery_id"), lit(_NUM_SALT_BUCKETS)))
            .dropDuplicatesWithinWatermark(["event_id", "salt"])
            .dropDuplicatesWithinWatermark(["event_id"])
        )
        return union_all([deliveries_df, deduped_df])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            deduped_df = batch.filter(col("salt").isNotNull())
            previous_max_df = self.newest.live_rows(before_batch=batch_id)
            watermark = previous_max_df.agg(F.max("received_at")).scalar() - lit(
                self.horizon
            )
            late_df = batch.filter(col("received_at") <= watermark)
            deduped_late_df = first_per_key(late_df, ["event_id"], ARRIVAL_ORDER)
            recovered_df = deduped_late_df.join(deduped_df, "event_id", "left_anti")
            new_max_df = union_all([previous_max_df, batch]).agg(
                F.max("received_at").alias("received_at")
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.kept.write(deduped_df.unionByName(recovered_df), batch_id),
                lambda: self.newest.write(new_max_df, batch_id),
            )

    def read(self) -> DataFrame:
        return self.kept.read()


class LatenessMonitor(BatchedJob):
    """Count on-time, late and early deliveries per hour.

    Late deliveries and those with a null event time are written to separate outputs.
    """

    def __init__(
        self, spark: SparkSession, output: str, lateness: timedelta = timedelta(hours=1)
    ):
        self.bound = lateness
        self.late = BatchLog(spark, f"{output}/late", SITE_EVENTS)
        self.timeless = BatchLog(spark, f"{output}/timeless", SITE_EVENTS)
        steps = self._summarize, self._merge, self._merge
        self.hours = Rollup(
            spark, f"{output}/hours", SITE_EVENTS, ["event_date"], *steps
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            run_concurrently(
                batch.sparkSession,
                lambda: self.late.write(batch.filter(is_late(self.bound)), batch_id),
                lambda: self.timeless.write(batch.filter(col("ts").isNull()), batch_id),
                lambda: self.hours.write(batch, batch_id),
            )

    def read(self) -> DataFrame:
        return self.hours.read().drop("event_date")

    def _summarize(self, deliveries_df: DataFrame) -> DataFrame:
        hourly_df = lateness_by_hour(deliveries_df, self.bound)
        return hourly_df.withColumn("event_date", to_date("window_start"))

    def _merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("event_date", "window_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("on_time_count", "late_count", "early_count")
            ),
            F.max("max_delay_us").alias("max_delay_us"),
        )
