"""Reports and audits on users, videos and API polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.social import accounts, audits, engagement, growth, monitoring
from chalkline.queries.context import RUN_TS
from chalkline.sources.inputs import read_table, read_tables


def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each video that has an owner and register the `video_engagement` temp view."""
    scored_videos = engagement.video_engagement(
        *_read_videos_and_users(spark, data_dir)
    )
    scored_videos.createOrReplaceTempView("video_engagement")
    return scored_videos


def creator_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total likes, comments, views and shares, and overall engagement score."""
    return engagement.creator_summary(*_read_videos_and_users(spark, data_dir))


def top_videos_per_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three videos by engagement score."""
    return engagement.top_videos_per_creator(*_read_videos_and_users(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate engagement score quantiles by posting month."""
    return engagement.score_quantiles_by_month(read_table(spark, data_dir, "videos"))


def video_hourly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's growth in views, likes and shares between observed hours."""
    calls = read_table(spark, data_dir, "api_calls")
    return growth.hourly_growth(growth.hourly_video_metrics(calls))


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's daily follower count and the change since the previous observed day."""
    return growth.daily_follower_growth(read_table(spark, data_dir, "api_calls"))


def step_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration histogram, errors, latest progress and volume per polling step."""
    return monitoring.step_metrics(read_table(spark, data_dir, "api_calls"))


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize authentication, rate-limit, outage and timeout failures per hour and step."""
    return monitoring.error_rates(read_table(spark, data_dir, "api_calls"))


def approx_step_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency of successful calls per step and day."""
    return monitoring.latency_quantiles(read_table(spark, data_dir, "api_calls"))


def account_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account as fresh, stale, never polled or never successfully fetched."""
    tracked_accounts, calls = read_tables(
        spark, data_dir, "accounts", "api_calls"
    ).values()
    return accounts.compute_freshness(tracked_accounts, calls, RUN_TS)


def refresh_gate_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the one-hour refresh policy to determine which profile fetches were needed."""
    return accounts.simulate_refresh_policy(read_table(spark, data_dir, "api_calls"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unique key violations across the combined stored and fetched rows."""
    tables = read_tables(spark, data_dir, "api_calls", "social_users", "videos")
    return audits.find_key_conflicts(*tables.values())


def account_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids that are linked by renamed or reused usernames."""
    tables = read_tables(spark, data_dir, "api_calls", "social_users")
    return audits.build_identity_groups(*tables.values())


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify videos that are published but not stored, or stored but not published."""
    tables = read_tables(spark, data_dir, "topic_messages", "videos")
    return audits.reconcile_topic(*tables.values())


def _read_videos_and_users(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(read_tables(spark, data_dir, "videos", "social_users").values())
