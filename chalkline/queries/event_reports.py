"""Batch reports on the stored site events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.events import audience, conversion, deliveries
from chalkline.session import scratch_folder
from chalkline.sources.inputs import read_table, read_tables
from chalkline.sources.tables import ParquetTable


def audit_event_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids in the stored events."""
    return deliveries.find_duplicate_events(read_table(spark, data_dir, "site_events"))


def dedup_horizon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate deduplication horizons by the duplicate events each could miss."""
    horizons = [timedelta(hours=hours) for hours in (0.25, 1, 6, 24, 72)]
    return deliveries.horizon_coverage(
        read_table(spark, data_dir, "site_events"), horizons
    )


def event_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel of users who viewed, then clicked, then purchased."""
    return conversion.daily_funnel(read_table(spark, data_dir, "site_events"))


def course_event_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each course's monthly views, clicks and purchase events with its booked orders."""
    tables = read_tables(spark, data_dir, "site_events", "course_orders", "courses")
    return conversion.course_conversion(*tables.values())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active users from one stored sketch per date."""
    sketches = ParquetTable(
        spark, scratch_folder(spark, "user-sketches"), audience.USER_SKETCHES_SCHEMA
    )
    sketches.append(
        audience.build_daily_user_sketches(read_table(spark, data_dir, "site_events"))
    )
    return audience.estimate_active_users(sketches.read())


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and courses that account for at least 1% of traffic, as caching candidates."""
    return audience.find_hot_keys(read_table(spark, data_dir, "site_events"))
