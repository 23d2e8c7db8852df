"""Event deduplication and lateness metrics.

An event may be delivered many times; deduplication keeps its first delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_trunc,
    inline,
    lit,
    struct,
    unix_micros,
)

from chalkline.functions.dates import to_microseconds
from chalkline.operators.constraints import find_duplicate_keys
from chalkline.operators.joins import broadcast_if_small
from chalkline.operators.ranking import first_per_key

VIEW = "view"
CLICK = "click"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CLICK, PURCHASE)

ARRIVAL_ORDER = ("received_at", "delivery_id")
EVENT_VALUE_COLUMNS = ("ts", "user_id", "event_type", "course_id", "amount", "props")


def is_event_type(event_type: str) -> Column:
    """Return whether an event's type matches exactly, or null if its type is null."""
    return col("event_type") == event_type


def deduplicate_events(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return `event_id` and the given columns from each event's first delivery."""
    projected = deliveries.select("event_id", *ARRIVAL_ORDER, *columns)
    return first_per_key(projected, ["event_id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def find_duplicate_events(deliveries: DataFrame) -> DataFrame:
    """Find events delivered more than once and count the distinct versions of each.

    Duplicate ids are found first so that only their rows need to be grouped by all value columns.
    """
    duplicate_ids = broadcast_if_small(
        find_duplicate_keys(deliveries, ["event_id"]).select("event_id")
    )
    duplicates = deliveries.join(duplicate_ids, "event_id", "left_semi")
    versions = duplicates.groupBy("event_id", *EVENT_VALUE_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    events = versions.groupBy("event_id").agg(
        F.sum("copies").alias("deliveries"),
        count("*").alias("versions"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )
    return events.filter(col("deliveries") > 1)


def horizon_coverage(deliveries: DataFrame, horizons: Sequence[timedelta]) -> DataFrame:
    """Count events at risk of double counting if deduplication state expires after each horizon.

    An event is at risk if it was redelivered at least that long after its first delivery.
    """
    arrival = unix_micros("received_at")
    spans = deliveries.groupBy("event_id").agg(
        (F.max(arrival) - F.min(arrival)).alias("span")
    )
    horizon_stats = (
        struct(
            lit(horizon.total_seconds()).cast("bigint").alias("horizon_s"),
            count("*").alias("event_count"),
            count_if(col("span") >= to_microseconds(horizon)).alias("events_at_risk"),
        )
        for horizon in horizons
    )
    return spans.agg(array(*horizon_stats).alias("outcomes")).select(inline("outcomes"))


def is_late(threshold: timedelta) -> Column:
    """Return whether the arrival delay exceeds `threshold`, or null if the event time is null."""
    return _arrival_delay_micros() > to_microseconds(threshold)


def lateness_by_hour(deliveries: DataFrame, threshold: timedelta) -> DataFrame:
    """Count on-time, late and early deliveries per event-time hour, with the maximum delay."""
    return (
        deliveries.dropna(subset=["ts"])
        .groupBy(date_trunc("hour", "ts").alias("window_start"))
        .agg(
            count_if((_arrival_delay_micros() >= 0) & ~is_late(threshold)).alias(
                "on_time_count"
            ),
            count_if(is_late(threshold)).alias("late_count"),
            count_if(_arrival_delay_micros() < 0).alias("early_count"),
            F.max(_arrival_delay_micros()).alias("max_delay_us"),
        )
    )


def _arrival_delay_micros() -> Column:
    return unix_micros("received_at") - unix_micros("ts")
