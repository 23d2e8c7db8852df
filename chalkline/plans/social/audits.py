"""Consistency checks across API responses, stored tables and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    every,
    lit,
    some,
    try_subtract,
    when,
)

from chalkline.operators.components import group_by_shared_values
from chalkline.operators.constraints import find_duplicate_keys
from chalkline.operators.joins import join_skewed
from chalkline.operators.sets import union_all
from chalkline.plans.social.messages import video_messages
from chalkline.plans.social.payloads import (
    deduplicate_calls,
    explode_video_ids,
    profiles,
    video_id_lists,
)
from chalkline.session import checkpoint_df


def find_key_conflicts(
    calls: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Find primary and unique key violations that inserting the fetched rows would cause."""
    fetched_users = deduplicate_calls(
        profiles(calls).select("call_id", "id", "username")
    )
    all_users = _union_stored_and_fetched(users, fetched_users, "id", "username")
    fetched_videos = explode_video_ids(deduplicate_calls(video_id_lists(calls)))
    all_videos = _union_stored_and_fetched(videos, fetched_videos, "id")
    username_id_pairs = all_users.groupBy("username", "id").agg(
        F.max("is_stored").alias("is_stored")
    )
    checks = (
        ("social_users", "id", all_users),
        ("social_users", "username", username_id_pairs),
        ("videos", "id", all_videos),
    )
    return union_all(
        find_duplicate_keys(df, [column], F.max("is_stored").alias("is_stored")).select(
            lit(f"{table}.{column}").alias("key_name"),
            col(column).alias("key_value"),
            "occurrences",
            "is_stored",
        )
        for table, column, df in checks
    )


def reconcile_topic(messages: DataFrame, videos: DataFrame) -> DataFrame:
    """Report whether each video is in the topic, table or both, with its view count difference."""
    published = (
        video_messages(messages)
        .dropna(subset=["id"])
        .select(
            "id", lit(False).alias("is_stored"), col("view_count").alias("topic_views")
        )
    )
    stored = videos.select("id", lit(True).alias("is_stored"), "view_count")
    status = (
        when(every("is_stored"), "table_only")
        .when(some("is_stored"), "both")
        .otherwise("topic_only")
    )
    return (
        union_all([published, stored])
        .groupBy("id")
        .agg(
            status.alias("status"),
            count_if(~col("is_stored")).alias("message_count"),
            try_subtract(F.max("topic_views"), F.max("view_count")).alias("view_gap"),
        )
    )


def build_identity_groups(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Group user ids into connected components linked by shared current or past usernames."""
    username_id_pairs = _union_stored_and_fetched(
        users, profiles(calls), "id", "username"
    ).drop("is_stored")
    components = group_by_shared_values(
        checkpoint_df(username_id_pairs.distinct()), "id", "username"
    )
    group_sizes = components.groupBy("group_id").agg(
        count_distinct("id").alias("id_count"),
        count_distinct("username").alias("username_count"),
    )
    members = components.select(col("id").alias("user_id"), "group_id").distinct()
    return join_skewed(members, group_sizes, "group_id").select(
        "user_id", "group_id", "id_count", "username_count"
    )


def _union_stored_and_fetched(
    stored: DataFrame, fetched: DataFrame, *columns: str
) -> DataFrame:
    return union_all(
        df.select(*columns, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored, True), (fetched, False))
    )
