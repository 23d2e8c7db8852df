"""Conversion funnels and purchase attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    some,
    to_date,
    trunc,
    try_divide,
    when,
)

from chalkline.functions.dates import format_month
from chalkline.operators.asof import join_asof
from chalkline.operators.joins import join_skewed
from chalkline.operators.sets import union_all
from chalkline.plans.events.deliveries import (
    CLICK,
    EVENT_TYPES,
    PURCHASE,
    VIEW,
    is_event_type,
    deduplicate_events,
)
from chalkline.session import checkpoint_df


def daily_funnel(deliveries: DataFrame) -> DataFrame:
    """Count users per date at each stage of the ordered view, click, purchase funnel.

    A user's earliest click at or after their first view determines both later stages, so two
    aggregations are enough and no user's events need to be sorted or joined pairwise.
    """
    keys = ["event_date", "user_id"]
    events = checkpoint_df(
        deduplicate_events(deliveries, "ts", "user_id", "event_type")
        .filter(col("event_type").isin(*EVENT_TYPES))
        .select(to_date("ts").alias("event_date"), "user_id", "ts", "event_type")
        .dropna()
    )
    viewers = (
        events.groupBy(*keys)
        .agg(
            F.min(when(is_event_type(VIEW), col("ts"))).alias("first_view"),
            F.max(when(is_event_type(PURCHASE), col("ts"))).alias("last_purchase"),
        )
        .filter(col("first_view").isNotNull())
    )
    clickers = (
        join_skewed(events.filter(is_event_type(CLICK)), viewers, keys)
        .filter(col("ts") >= col("first_view"))
        .groupBy(*keys)
        .agg(some(col("ts") <= col("last_purchase")).alias("bought"))
    )
    stages = [
        viewers.select("event_date", lit(False).alias("clicked")),
        clickers.select("event_date", lit(True).alias("clicked"), "bought"),
    ]
    return (
        union_all(stages)
        .groupBy("event_date")
        .agg(
            count_if(~col("clicked")).alias("viewers"),
            count_if("clicked").alias("clickers"),
            count_if("bought").alias("buyers"),
        )
    )


def course_conversion(
    deliveries: DataFrame, orders: DataFrame, courses: DataFrame
) -> DataFrame:
    """Count monthly views, clicks, purchase events and booked orders for each known course."""
    events = (
        deduplicate_events(deliveries, "ts", "event_type", "course_id")
        .filter(col("ts").isNotNull() & col("event_type").isin(*EVENT_TYPES))
        .select(to_date("ts").alias("day"), "course_id", "event_type")
    )
    sales = orders.select(
        col("order_date").alias("day"), "course_id", lit(True).alias("sale")
    )
    counts = (
        union_all([events, sales])
        .groupBy(trunc("day", "month").alias("month"), "course_id")
        .agg(
            *(
                count_if(is_event_type(name)).alias(f"{name}_count")
                for name in EVENT_TYPES
            ),
            count("sale").alias("sales_count"),
        )
    )
    return counts.join(courses, "course_id").select(
        format_month("month").alias("month"),
        "course_id",
        "course_name",
        "view_count",
        "click_count",
        "purchase_count",
        "sales_count",
        try_divide("purchase_count", "view_count").alias("purchase_rate"),
    )


def attribute_purchases(
    purchases: DataFrame, clicks: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each purchase to the user's last click on the same course within `lookback`."""
    join_keys = ["user_id", "course_id"]
    matched = join_asof(
        purchases, clicks.select(*join_keys, "ts", "event_id"), join_keys, "ts"
    )
    click = when(col("match.ts") >= col("ts") - lit(lookback), col("match"))
    return matched.select(
        *purchases.columns,
        click["event_id"].alias("click_event_id"),
        click["ts"].alias("click_ts"),
    )
