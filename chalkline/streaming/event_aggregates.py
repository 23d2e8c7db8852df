"""Streaming jobs that aggregate site events."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_trunc,
    least,
    lit,
    to_date,
    when,
    window,
)
from pyspark.sql.types import StructType

from chalkline.functions.amounts import sum_amounts
from chalkline.functions.dates import time_bucket_start
from chalkline.operators.sets import union_all
from chalkline.plans.events.deliveries import ARRIVAL_ORDER
from chalkline.schemas import (
    DATE,
    LONG,
    MONEY_TOTAL,
    SITE_EVENTS,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from chalkline.session import run_concurrently
from chalkline.streaming.archive import (
    EventArchive,
    filter_by_event_type,
    type_partition,
)
from chalkline.streaming.dedup import (
    get_first_occurrences,
    drop_count_rows,
    with_occurrence_counts,
)
from chalkline.streaming.job import BatchedJob, computed_once, format_interval
from chalkline.streaming.sinks import BatchLog, KeyedRollup, Rollup

_WINDOW_COUNTS_SCHEMA = build_struct(
    window_start=TIMESTAMP,
    event_type=TEXT,
    arrivals=LONG,
    event_count=LONG,
    total_amount=MONEY_TOTAL,
)


class EventRollup(BatchedJob):
    """Maintain a `Rollup` by date over each event's first delivery, excluding null event times."""

    output_mode = "update"
    needs_arrival_order = True
    columns: tuple[str, ...] = ("ts", "event_type", "amount")
    partition_by: tuple[str, ...] = ("event_date",)

    def __init__(self, spark: SparkSession, output: str):
        schema = build_struct(
            StructType([SITE_EVENTS[name] for name in self._used()]), event_date=DATE
        )
        self.rollup = self.open_rollup(spark, output, schema)

    def open_rollup(
        self, spark: SparkSession, output: str, schema: StructType
    ) -> Rollup | KeyedRollup:
        """Return the rollup sink for events with the given schema."""
        steps = self.summarize, self.merge, self.finish
        return Rollup(spark, output, schema, self.partition_by, *steps)

    @abstractmethod
    def summarize(self, events_df: DataFrame) -> DataFrame:
        """Compute mergeable partial aggregates for one batch, each with an `event_date`."""

    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates. By default, sum the totals grouped by all other columns."""
        group_keys = partials_df.drop("event_count", "total_amount").columns
        return partials_df.groupBy(*group_keys).agg(*_merged_total_aggregates())

    def finish(self, partials_df: DataFrame) -> DataFrame:
        """Compute the final result for a set of dates from all of their partial aggregates."""
        return self.merge(partials_df)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream.select(*self._used()), "event_id")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.write_events(
            get_first_occurrences(batch, "event_id", ARRIVAL_ORDER), batch_id
        )

    def write_events(self, events_df: DataFrame, batch_id: int) -> list[str]:
        """Write already deduplicated events to the rollup and return the affected periods."""
        dated_df = events_df.dropna(subset=["ts"]).withColumn(
            "event_date", to_date("ts")
        )
        return self.rollup.write(dated_df, batch_id)

    def read(self) -> DataFrame:
        return self.rollup.read()

    def _used(self) -> list[str]:
        return ["event_id", *ARRIVAL_ORDER, *self.columns]


class DailyTotals(EventRollup):
    """Maintain event counts and total amounts by date and event type."""

    def summarize(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("event_date", "event_type").agg(*_total_aggregates())


class DailyRollup(EventRollup):
    """Maintain event counts, exact distinct user counts and total amounts by date and type."""

    columns = ("ts", "event_type", "amount", "user_id")

    def summarize(self, events_df: DataFrame) -> DataFrame:
        return events_df.groupBy("event_date", "event_type", "user_id").agg(
            *_total_aggregates()
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        event_count, total_amount = _merged_total_aggregates()
        return partials_df.groupBy("event_date", "event_type").agg(
            event_count, count_distinct("user_id").alias("user_count"), total_amount
        )


class SlidingWindowCounts(EventRollup):
    """Maintain event counts and amounts by type in windows of `size` that start every `slide`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ):
        self.window = window("ts", format_interval(size), format_interval(slide))
        super().__init__(spark, output)

    def summarize(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.groupBy(self.window, "event_type")
            .agg(*_total_aggregates())
            .select(
                to_date("window.start").alias("event_date"),
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "event_type",
                "event_count",
                "total_amount",
            )
        )

    def read(self) -> DataFrame:
        return super().read().drop("event_date")


class EventStore(EventRollup):
    """Archive every delivery and maintain hourly totals of the deduplicated events.

    Events with a null event time cannot be assigned to an hour and are quarantined in `timeless`.
    After each batch, the job checks that the stored counts for the affected dates increased by the
    number of new timestamped events.
    """

    columns = ("ts", "user_id", "event_type", "course_id", "amount", "props")
    partition_by = ("event_date", "type")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/hourly")
        self.archive = EventArchive(spark, f"{output}/archive")
        self.timeless = BatchLog(spark, f"{output}/timeless", SITE_EVENTS)

    def summarize(self, events_df: DataFrame) -> DataFrame:
        hour = date_trunc("hour", "ts").alias("window_start")
        return events_df.groupBy(hour, "event_type", "event_date").agg(
            *_total_aggregates()
        )

    def finish(self, partials_df: DataFrame) -> DataFrame:
        return self.merge(partials_df).withColumn("type", type_partition())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch):
            # Only quarantined events need these columns after the shuffle.
            detail_columns = {
                name: when(col("ts").isNull(), col(name))
                for name in ("user_id", "course_id", "props")
            }
            events_df = get_first_occurrences(
                batch.withColumns(detail_columns), "event_id", ARRIVAL_ORDER
            )
            run_concurrently(
                batch.sparkSession,
                lambda: self.archive.write_batch(drop_count_rows(batch), batch_id),
                lambda: self._write_or_set_aside(events_df, batch_id),
            )

    def read(self, event_type: str | None = None) -> DataFrame:
        """Read the hourly totals, optionally filtered by event type."""
        return filter_by_event_type(super().read(), event_type)

    def audit(self) -> None:
        """Raise unless aggregated plus quarantined events equal the archive's distinct ID count."""
        archived_count, aggregated_count, quarantined_count = run_concurrently(
            self.rollup.result.spark,
            lambda: self.archive.read().select("event_id").dropna().distinct().count(),
            lambda: self.read().agg(F.sum("event_count")).first()[0] or 0,
            lambda: self.timeless.read().count(),
        )
        if aggregated_count + quarantined_count != archived_count:
            raise RuntimeError(
                f"The archive holds {archived_count} events, but {aggregated_count} are counted "
                f"and {quarantined_count} set aside."
            )

    def _write_or_set_aside(self, events_df: DataFrame, batch_id: int) -> None:
        with computed_once(events_df, counted="ts") as expected_count:
            _, dates = run_concurrently(
                events_df.sparkSession,
                lambda: self.timeless.write(
                    events_df.filter(col("ts").isNull()), batch_id
                ),
                lambda: self.write_events(events_df, batch_id),
            )
        if (added_count := self._added_counts(dates, batch_id)) != expected_count:
            raise RuntimeError(
                f"Batch {batch_id} has {expected_count} new events, but added {added_count}."
            )

    def _added_counts(self, dates: list[str], batch_id: int) -> int:
        """Return how much the batch increased the stored event counts for `dates`."""
        current_df = self.rollup.result.read_partitions(
            f"event_date={day}" for day in dates
        )
        previous_df = self.rollup.partials.live_rows(dates, batch_id)
        signed_df = current_df.select("event_count").union(
            previous_df.select(-col("event_count"))
        )
        return signed_df.agg(F.sum("event_count")).first()[0] or 0


class WatermarkedCounts(BatchedJob):
    """Emit each window's counts by type once the watermark passes it, dropping late data.

    A delivery is dropped if it arrives `lateness` or more after its window ends. The check uses
    the delivery's own arrival time, so counts do not depend on batch boundaries. State is bounded
    and emitted counts are final. Event time is capped at arrival time; otherwise one fast client
    clock would advance the watermark and close windows for all clients. Deliveries are also
    counted without the watermark to determine how many were dropped.
    """

    needs_arrival_order = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: timedelta = timedelta(hours=1),
        lateness: timedelta = timedelta(hours=1),
    ):
        self.size = size
        self.lateness = lateness
        self.ledger = BatchLog(spark, output, _WINDOW_COUNTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = stream.dropna(subset=["ts"]).withColumn(
            "ts", least("ts", "received_at")
        )
        arrival_cutoff = time_bucket_start("ts", self.size) + lit(
            self.size + self.lateness
        )
        closed_windows_df = (
            events_df.withWatermark("ts", format_interval(self.lateness))
            .filter(col("received_at") < arrival_cutoff)
            .groupBy(window("ts", format_interval(self.size)), "event_type")
            .agg(*_total_aggregates())
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        arrivals_df = events_df.select(
            time_bucket_start("ts", self.size).alias("window_start"), "event_type"
        )
        return union_all([closed_windows_df, arrivals_df])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        arrival_count = count_if(col("event_count").isNull()).alias("arrivals")
        counts_df = batch.groupBy("window_start", "event_type").agg(
            arrival_count, *_merged_total_aggregates()
        )
        self.ledger.write(counts_df, batch_id)

    def read(self) -> DataFrame:
        """Read the closed windows with their emitted totals and `dropped_count` of late rows."""
        counts_df = self.ledger.read()
        last_closed_start = (
            counts_df.filter(col("event_count") > 0).agg(F.max("window_start")).scalar()
        )
        dropped_count = F.sum(col("arrivals") - col("event_count")).alias(
            "dropped_count"
        )
        return (
            counts_df.filter(col("window_start") <= last_closed_start)
            .groupBy("window_start", "event_type")
            .agg(*_merged_total_aggregates(), dropped_count)
        )


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("event_count"),
        sum_amounts("amount").alias("total_amount"),
    ]


def _merged_total_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("event_count"), lit(0)).alias("event_count"),
        sum_amounts("total_amount").alias("total_amount"),
    ]
