"""Username resolution and refresh scheduling for polled accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, when

from chalkline.functions.dates import utc_literal
from chalkline.functions.social import handle_from_url
from chalkline.operators.joins import join_skewed
from chalkline.operators.throttle import throttle
from chalkline.plans.social.payloads import deduplicate_calls, has_profile, profiles

REFRESH_INTERVAL = timedelta(hours=1)


def resolve_usernames(accounts: DataFrame) -> DataFrame:
    """Add `resolved_username` from the account URL, falling back to the configured username."""
    return accounts.withColumn(
        "resolved_username", handle_from_url(col("url"), col("username"))
    )


def is_due(run_ts: datetime, interval: timedelta = REFRESH_INTERVAL) -> Column:
    """Check whether `refreshed_at` is null or at least `interval` before `run_ts`."""
    return coalesce(col("refreshed_at") <= utc_literal(run_ts - interval), lit(True))


def update_refresh_times(
    accounts: DataFrame, refreshes: DataFrame, time_column: str
) -> DataFrame:
    """Advance `refreshed_at` to the latest refresh of each account's resolved username.

    The join key in `refreshes` is `username`. Timestamps never decrease.
    """
    latest_refreshes = refreshes.groupBy(
        col("username").alias("resolved_username")
    ).agg(F.max(time_column).alias("latest"))
    return join_skewed(
        resolve_usernames(accounts), latest_refreshes, "resolved_username", "left"
    ).select(
        "username", "url", greatest("refreshed_at", "latest").alias("refreshed_at")
    )


def compute_freshness(
    accounts: DataFrame, calls: DataFrame, run_ts: datetime
) -> DataFrame:
    """Compute each account's freshness status from the calls made up to `run_ts`.

    The status is 'never_polled', 'never_answered' (a defunct or mistyped username), 'stale' if the
    latest profile is due for a refresh, or 'fresh' otherwise.
    """
    latest_polls = (
        calls.filter(col("fetched_at") <= utc_literal(run_ts))
        .groupBy(col("username").alias("resolved_username"))
        .agg(
            F.max("fetched_at").alias("last_call_at"),
            F.max(when(has_profile(), col("fetched_at"))).alias("refreshed_at"),
        )
    )
    status = (
        when(col("last_call_at").isNull(), "never_polled")
        .when(col("refreshed_at").isNull(), "never_answered")
        .when(is_due(run_ts), "stale")
        .otherwise("fresh")
    )
    resolved_accounts = resolve_usernames(accounts).drop("refreshed_at")
    return join_skewed(
        resolved_accounts, latest_polls, "resolved_username", "left"
    ).select(
        "username",
        "resolved_username",
        "last_call_at",
        col("refreshed_at").alias("last_profile_at"),
        status.alias("status"),
    )


def simulate_refresh_policy(
    calls: DataFrame, interval: timedelta = REFRESH_INTERVAL
) -> DataFrame:
    """Determine which successful profile fetches the refresh policy would have allowed."""
    fetches = deduplicate_calls(
        profiles(calls).select("call_id", "username", "fetched_at")
    )
    throttled = throttle(fetches, "username", "fetched_at", "call_id", interval)
    return throttled.withColumnRenamed("accepted_at", "refreshed_at")
