"""Queries for API response ingestion, covering individual steps and end-to-end runs."""

from __future__ import annotations

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from chalkline.functions.dates import utc_literal
from chalkline.jobs.social_ingest import (
    SocialIngest,
    record_seen_ids,
    update_hourly_metrics,
)
from chalkline.jobs.warehouse import Warehouse
from chalkline.operators.sets import union_all
from chalkline.operators.sketches import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    probe_bloom_filter,
)
from chalkline.plans.social import accounts, ingest, payloads
from chalkline.queries.context import RUN_TS, land_responses, create_scratch_warehouse
from chalkline.schemas import VIDEOS
from chalkline.session import run_concurrently, scratch_folder
from chalkline.sources.inputs import read_table
from chalkline.sources.tables import ParquetTable
from chalkline.sources.topics import FolderTopic
from chalkline.streaming.replay import PlannedStop
from chalkline.streaming.topic_tables import ScoredVideoSink

_SOCIAL_TABLES = ("accounts", "social_users", "videos")


def social_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest once and return the inserted videos joined to their upserted owners."""
    warehouse, calls = _prepare_warehouse_and_responses(spark, data_dir)
    _create_ingest_job(warehouse).run(calls, RUN_TS)
    users = warehouse.social_users.read()
    owners = users.select(col("id").alias("user_id"), "username", "follower_count")
    inserted = _inserted_videos(warehouse, data_dir).join(owners, "user_id", "left")
    return inserted.select(*VIDEOS.names, "username", "follower_count")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest once and return the logged user and video counts."""
    warehouse = _create_warehouse_with_state(spark, data_dir, *_SOCIAL_TABLES)
    _create_ingest_job(warehouse).run(read_table(spark, data_dir, "api_calls"), RUN_TS)
    return warehouse.ingest_log.read()


def social_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos inserted by a run that fails midway, its retry and a run 30 min later."""
    warehouse, calls = _prepare_warehouse_and_responses(spark, data_dir)
    _run_with_injected_failure(_create_ingest_job(warehouse), calls, "publish_pending")
    _create_ingest_job(warehouse).run(calls, RUN_TS)
    _create_ingest_job(warehouse).run(calls, RUN_TS + timedelta(minutes=30))
    # Older rows with a non-null id always match an input video, so their files can be skipped.
    may_be_new = (col("collected_at") >= utc_literal(RUN_TS)) | col("id").isNull()
    return _inserted_videos(warehouse, data_dir).filter(may_be_new)


def social_ingest_step_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step log for an ingest run that fails before storing data, and for its retry."""
    warehouse, calls = _prepare_warehouse_and_responses(spark, data_dir)
    _run_with_injected_failure(_create_ingest_job(warehouse), calls, "store")
    _create_ingest_job(warehouse).run(calls, RUN_TS)
    return warehouse.ingest_step_log.read().select(
        "attempt",
        "step",
        "run_ts",
        col("error_text").isNotNull().alias("failed"),
        col("row_count").alias("volume"),
        "duration_s",
        "error_text",
    )


def quarantine_social_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ingested user and new video with its constraint violations and stored flag."""
    warehouse, calls = _prepare_warehouse_and_responses(spark, data_dir)
    batch = _create_ingest_job(warehouse, enforce_constraints=True).run(calls, RUN_TS)
    quarantine = warehouse.rejected_rows.read().withColumnRenamed("row_key", "id")

    def get_outcomes(table_name: str, candidates: DataFrame) -> DataFrame:
        stored = (
            warehouse.tables[table_name]
            .read()
            .select("id", lit(True).alias("is_stored"))
        )
        keys = candidates.select(lit(table_name).alias("table_name"), "id")
        return keys.join(quarantine, keys.columns, "left").join(stored, "id", "left")

    outcomes = [
        get_outcomes("social_users", batch.profiles),
        get_outcomes("videos", batch.unseen_videos),
    ]
    reasons = coalesce("reasons", array()).alias("reasons")
    return (
        union_all(outcomes)
        .select("table_name", "id", reasons, "is_stored")
        .fillna(False)
    )


def social_ingest_hourly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly runs over all landed responses and return the run log."""
    warehouse = _create_warehouse_with_state(spark, data_dir, "accounts", "videos")
    _create_ingest_job(warehouse).catch_up(read_table(spark, data_dir, "api_calls"))
    return warehouse.ingest_log.read()


def social_ingest_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest once and return the new videos as scored by the topic consumer."""
    warehouse, calls = _prepare_warehouse_and_responses(spark, data_dir)
    job = _create_ingest_job(warehouse)
    job.run(calls, RUN_TS)
    folder = scratch_folder(spark, "scores")
    consumer = ScoredVideoSink(spark, f"{folder}/output")
    consumer.catch_up(job.topic.subscribe(), f"{folder}/checkpoint")
    return consumer.read().drop("message_id")


def scan_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read API responses from JSON Lines with their nested schema and deduplicate them."""
    return payloads.deduplicate_calls(land_responses(spark, data_dir))


def flatten_user_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per API call that returned a user."""
    return payloads.deduplicate_calls(
        payloads.profiles(read_table(spark, data_dir, "api_calls"))
    )


def flatten_video_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the first 20 videos of each page into rows, filling in default values."""
    pages = payloads.video_pages(read_table(spark, data_dir, "api_calls"))
    return payloads.explode_videos(payloads.deduplicate_calls(pages))


def accounts_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's resolved username and whether it is due for a refresh."""
    resolved = accounts.resolve_usernames(read_table(spark, data_dir, "accounts"))
    return resolved.select(
        "username", "resolved_username", accounts.is_due(RUN_TS).alias("is_due")
    )


def conform_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched user's latest profile, conformed to the users table schema."""
    latest = ingest.latest_profiles(
        read_table(spark, data_dir, "api_calls"), utc_literal(RUN_TS)
    )
    return ingest.conform_users(latest).drop("run_ts")


def new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetched videos that are not stored yet, without inserting them."""
    return _unseen_videos(spark, data_dir, read_table(spark, data_dir, "videos"))


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched profiles and return the updated users table."""
    users = create_scratch_warehouse(spark, data_dir, "social_users").social_users
    latest = ingest.latest_profiles(
        read_table(spark, data_dir, "api_calls"), utc_literal(RUN_TS)
    )
    users.write_version(ingest.merge_users(users.read(), latest, RUN_TS))
    return users.read()


def insert_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetched videos that are not stored yet and return the updated videos table."""
    videos = create_scratch_warehouse(spark, data_dir, "videos").videos
    videos.append(_unseen_videos(spark, data_dir, videos.read()))
    return videos.read()


def advance_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fetched video ids to the persisted set of seen ids and return the updated set."""
    seen_ids = _create_warehouse_with_state(spark, data_dir).seen_videos
    record_seen_ids(
        seen_ids,
        payloads.fetched_video_ids(read_table(spark, data_dir, "api_calls")),
        RUN_TS,
    )
    return seen_ids.read().select("id", col("seen_at").isNotNull().alias("is_new"))


def advance_refresh_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's refresh time from successful fetches and flag whether it changed."""
    input_accounts = read_table(spark, data_dir, "accounts")
    fetches = payloads.profiles(read_table(spark, data_dir, "api_calls"))
    accounts_table = create_scratch_warehouse(spark, data_dir).accounts
    accounts_table.write_version(
        accounts.update_refresh_times(input_accounts, fetches, "fetched_at")
    )
    previous_times = input_accounts.select(
        "username", col("refreshed_at").alias("earlier")
    )
    has_advanced = ~col("refreshed_at").eqNullSafe(col("earlier"))
    joined = accounts_table.read().join(previous_times, "username")
    return joined.select("username", "refreshed_at", has_advanced.alias("advanced"))


def video_metrics_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each fetched video's hourly metrics to a month-partitioned table and return them."""
    table = create_scratch_warehouse(spark, data_dir).video_metrics_hourly
    update_hourly_metrics(table, read_table(spark, data_dir, "api_calls"))
    return table.read().drop("month")


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each fetched video id against a persisted Bloom filter of seen ids."""
    folder = scratch_folder(spark, "seen-filter")
    bloom_table = ParquetTable(spark, folder, BLOOM_FILTER_SCHEMA, sort_by=["word"])
    bloom_table.append(build_bloom_filter(read_table(spark, data_dir, "videos"), "id"))
    fetched_ids = payloads.fetched_video_ids(read_table(spark, data_dir, "api_calls"))
    return probe_bloom_filter(fetched_ids, "id", bloom_table.read(), "maybe_seen")


def _create_ingest_job(
    warehouse: Warehouse, enforce_constraints: bool = False
) -> SocialIngest:
    topic = FolderTopic(warehouse.spark, f"{warehouse.location}/topic")
    return SocialIngest(warehouse, topic, enforce_constraints)


def _run_with_injected_failure(
    job: SocialIngest, calls: DataFrame, method_name: str
) -> None:
    """Simulate a failure by running the job with the named method patched to raise."""

    def raise_failure(*_: object) -> None:
        raise PlannedStop(f"Stopping on purpose before {method_name}")

    setattr(job, method_name, raise_failure)
    with suppress(PlannedStop):
        job.run(calls, RUN_TS)


def _create_warehouse_with_state(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Copy the tables into a scratch warehouse and mark the existing videos as seen."""
    warehouse = create_scratch_warehouse(spark, data_dir, *tables)
    record_seen_ids(warehouse.seen_videos, read_table(spark, data_dir, "videos"))
    return warehouse


def _prepare_warehouse_and_responses(spark: SparkSession, data_dir: str) -> list:
    return run_concurrently(
        spark,
        lambda: _create_warehouse_with_state(spark, data_dir, *_SOCIAL_TABLES),
        lambda: land_responses(spark, data_dir),
    )


def _unseen_videos(spark: SparkSession, data_dir: str, stored: DataFrame) -> DataFrame:
    calls = read_table(spark, data_dir, "api_calls")
    run_ts = utc_literal(RUN_TS)
    owners = ingest.refreshed_handles(ingest.latest_profiles(calls, run_ts))
    return ingest.unseen_videos(calls, stored, owners, run_ts)


def _inserted_videos(warehouse: Warehouse, data_dir: str) -> DataFrame:
    input_videos = read_table(warehouse.spark, data_dir, "videos")
    return warehouse.videos.read().join(input_videos, "id", "left_anti")
