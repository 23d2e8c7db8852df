"""Transform API responses into users to upsert and videos to insert."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from chalkline.functions.dates import utc_literal
from chalkline.operators.constraints import with_rejection_reasons
from chalkline.operators.joins import join_skewed
from chalkline.operators.numbering import with_running_total
from chalkline.operators.ranking import first_per_key, last_per_key
from chalkline.operators.sets import union_all
from chalkline.operators.upsert import upsert_records
from chalkline.plans.integrity import build_length_rules
from chalkline.plans.social.payloads import CALL_ORDER, profiles, explode_videos
from chalkline.schemas import USER_PROFILE, VIDEOS


def latest_profiles(calls: DataFrame, run_ts: Column) -> DataFrame:
    """Return the latest profile per username, user id and run.

    `run_ts` assigns each call to a run. It is a literal or an expression over `fetched_at`.
    """
    fetched = profiles(calls).withColumnsRenamed(
        {"nickname": "display_name", "signature": "bio"}
    )
    versions = fetched.select(*USER_PROFILE.names, *CALL_ORDER, run_ts.alias("run_ts"))
    return last_per_key(versions, ["username", "id", "run_ts"], CALL_ORDER)


def conform_users(user_profiles: DataFrame) -> DataFrame:
    """Deduplicate `latest_profiles` for the users table, keeping the last fetch per id and run."""
    return last_per_key(user_profiles, ["id", "run_ts"], CALL_ORDER).drop(*CALL_ORDER)


def merge_users(
    stored_users: DataFrame, user_profiles: DataFrame, run_ts: datetime
) -> DataFrame:
    """Return the users table with one run's `latest_profiles` upserted by id."""
    return upsert_records(
        stored_users,
        conform_users(user_profiles).drop("run_ts"),
        "id",
        utc_literal(run_ts),
    )


def refreshed_handles(user_profiles: DataFrame) -> DataFrame:
    """Return the most recently fetched `user_id` per username and run from `latest_profiles`."""
    latest_id = max_by("id", struct(*CALL_ORDER))
    return user_profiles.groupBy("username", "run_ts").agg(latest_id.alias("user_id"))


def filter_refreshed_calls(
    calls: DataFrame, refreshed_users: DataFrame, run_ts: Column
) -> DataFrame:
    """Keep calls whose username appears in `refreshed_users` for the same run."""
    calls_with_run_ts = calls.withColumn("run_ts", run_ts)
    return calls_with_run_ts.join(
        refreshed_users, ["username", "run_ts"], "left_semi"
    ).drop("run_ts")


def unseen_videos(
    calls: DataFrame, seen_ids: DataFrame, refreshed_users: DataFrame, run_ts: Column
) -> DataFrame:
    """Return the first occurrence of each fetched video not in `seen_ids`, as videos table rows.

    The owner is the user fetched for the page's username in the same run, if any. Deduplication
    runs first so that a video fetched millions of times contributes only one row to the anti join.
    """
    first_occurrences = first_per_key(
        explode_videos(calls), ["id"], [*CALL_ORDER, "pos"]
    )
    new_videos = first_occurrences.join(seen_ids, "id", "left_anti").withColumn(
        "run_ts", run_ts
    )
    videos_with_owner = join_skewed(
        new_videos, refreshed_users, ["username", "run_ts"], "left"
    )
    return videos_with_owner.withColumnRenamed("run_ts", "collected_at").select(
        *VIDEOS.names
    )


def validate_users(user_profiles: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Return `conform_users` rows with `reasons` for length violations and username conflicts.

    A username belongs to the stored user who has it, or otherwise to the last user fetched with it.
    """
    candidates = last_per_key(user_profiles, ["id", "run_ts"], CALL_ORDER)
    existing_owners = stored_users.join(candidates, "username", "left_semi").withColumn(
        "holds", lit(True)
    )
    owner_id = max_by("id", struct("holds", *CALL_ORDER, "id")).alias("owner")
    owners = union_all([candidates, existing_owners]).groupBy("username").agg(owner_id)
    rules = {
        **build_length_rules("social_users"),
        "username_taken": col("owner") != col("id"),
    }
    validated = with_rejection_reasons(
        join_skewed(candidates, owners, "username"), rules
    )
    return validated.select(*USER_PROFILE.names, "run_ts", "reasons")


def validate_videos(videos: DataFrame, users: DataFrame) -> DataFrame:
    """Add rejection `reasons` for ids that are too long and owners missing from `users`."""
    known_users = users.select(
        col("id").alias("user_id"), lit(True).alias("is_known")
    ).distinct()
    has_unknown_owner = col("user_id").isNotNull() & col("is_known").isNull()
    rules = {**build_length_rules("videos"), "unknown_owner": has_unknown_owner}
    validated = with_rejection_reasons(
        join_skewed(videos, known_users, "user_id", "left"), rules
    )
    return validated.select(*videos.columns, "reasons")


def build_run_log(
    runs: DataFrame, refreshed_users: DataFrame, seen_ids: DataFrame
) -> DataFrame:
    """Count refreshed usernames, new videos and cumulative seen ids for each `run_ts` in `runs`."""
    entries = [
        runs.select("run_ts", lit("run").alias("kind")),
        refreshed_users.select("run_ts", lit("user").alias("kind")),
        seen_ids.select(col("seen_at").alias("run_ts"), lit("video").alias("kind")),
    ]
    count_exprs = (
        count_if(col("kind") == kind).alias(f"{kind}s_count")
        for kind in ("run", "user", "video")
    )
    counts = union_all(entries).groupBy("run_ts").agg(*count_exprs)
    # Ids that predate the first run have a null timestamp, so they sort first and seed the total.
    totals = with_running_total(counts, "videos_count", "run_ts", "seen_total")
    return totals.filter(col("runs_count") > 0).drop("runs_count")
