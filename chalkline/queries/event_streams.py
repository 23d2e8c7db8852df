"""Streaming queries that replay site events in arrival order across job restarts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from chalkline.operators.sets import union_all
from chalkline.queries.context import run_stream_replay
from chalkline.session import scratch_folder
from chalkline.sources.inputs import read_table
from chalkline.sources.tables import ParquetTable
from chalkline.streaming import event_aggregates, event_tables, journeys
from chalkline.streaming.archive import EventArchive
from chalkline.streaming.job import StreamJob
from chalkline.streaming.replay import split_by_arrival_time, replay

COMPACTION_TIME = datetime(2024, 1, 26, tzinfo=UTC)


def stream_events_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals by event type, deduplicating each micro-batch against seen ids."""
    return _replay_site_events(spark, data_dir, event_aggregates.EventStore).read()


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals from both a job resumed from its checkpoint and a full replay."""
    scratch_dir = scratch_folder(spark, "stream")
    events = read_table(spark, data_dir, "site_events")
    source = ParquetTable(spark, f"{scratch_dir}/inbox", events.schema)
    jobs = {
        name: event_aggregates.DailyTotals(spark, f"{scratch_dir}/{name}/output")
        for name in ("resumed", "replayed")
    }
    batches = split_by_arrival_time(events, "received_at", 2)
    replay(jobs["resumed"], batches, source, f"{scratch_dir}/resumed/checkpoint")
    jobs["replayed"].catch_up(
        source.read_stream(), f"{scratch_dir}/replayed/checkpoint"
    )
    return union_all(
        job.read().select(lit(name).alias("run_name"), "*")
        for name, job in jobs.items()
    )


def stream_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all deliveries, partitioned by date and event type, and return the archived rows."""
    return _replay_site_events(spark, data_dir, EventArchive).read()


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact mid-stream and report deliveries and before/after file counts by date and type."""
    scratch_dir = scratch_folder(spark, "stream")
    events = read_table(spark, data_dir, "site_events")
    source = ParquetTable(spark, f"{scratch_dir}/inbox", events.schema)
    archive = EventArchive(spark, f"{scratch_dir}/output")
    checkpoint_dir = f"{scratch_dir}/checkpoint"
    is_before_compaction = col("received_at") < COMPACTION_TIME
    cutoff = COMPACTION_TIME.date()

    def snapshot_files(column_name: str) -> DataFrame:
        df = archive.read(with_files=True)
        return df.select("event_date", "event_type", col("file").alias(column_name))

    replay(
        archive,
        split_by_arrival_time(events.filter(is_before_compaction), "received_at", 3),
        source,
        checkpoint_dir,
    )
    files_before = snapshot_files("before")
    archive.compact(cutoff)
    files_after = snapshot_files("after")
    replay(archive, [events.filter(~is_before_compaction)], source, checkpoint_dir)
    return (
        union_all([archive.read(), files_before, files_after])
        .groupBy("event_date", "event_type")
        .agg(
            count("delivery_id").alias("delivery_count"),
            count_distinct("event_id").alias("event_count"),
            count(when(col("event_date") < cutoff, col("after"))).alias(
                "compacted_count"
            ),
            count_distinct("before").alias("files_before"),
            count_distinct("after").alias("files_after"),
        )
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each."""
    return _replay_site_events(spark, data_dir, event_tables.EventDeduplicator).read()


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate deliveries, retaining each event id in state for only one hour."""
    deduplicated = _replay_site_events(
        spark, data_dir, event_tables.BoundedEventDeduplicator
    ).read()
    return deduplicated.select("delivery_id", "event_id", "received_at")


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and early deliveries per hour, using a one-hour threshold."""
    return _replay_site_events(spark, data_dir, event_tables.LatenessMonitor).read()


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique events by type in one-hour windows that slide every 15 minutes."""
    return _replay_site_events(
        spark, data_dir, event_aggregates.SlidingWindowCounts
    ).read()


def stream_watermarked_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts finalized by a one-hour watermark, with dropped deliveries per hour."""
    return _replay_site_events(
        spark, data_dir, event_aggregates.WatermarkedCounts, runs=3
    ).read()


def stream_materialized_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized daily rollup of events, distinct users and amounts."""
    return _replay_site_events(
        spark, data_dir, event_aggregates.DailyRollup, runs=3
    ).read()


def stream_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events using a 30-minute inactivity gap."""
    return _replay_site_events(spark, data_dir, journeys.UserSessions).read()


def stream_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last click on that course in the preceding hour."""
    return _replay_site_events(spark, data_dir, journeys.PurchaseAttribution).read()


def _replay_site_events(
    spark: SparkSession, data_dir: str, job_type: type[StreamJob], runs: int = 2
) -> StreamJob:
    return run_stream_replay(
        read_table(spark, data_dir, "site_events"), "received_at", job_type, runs=runs
    )
