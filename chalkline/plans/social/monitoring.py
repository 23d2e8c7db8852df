"""API polling health metrics, computed from the call log."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    least,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from chalkline.operators.sketches import quantiles_per_group
from chalkline.plans.social.payloads import (
    CALL_ORDER,
    VIDEOS_PER_PAGE,
    deduplicate_calls,
    has_profile,
)

# Upper bounds of the duration histogram in seconds: the default buckets of Prometheus clients.
DURATION_BUCKETS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)

# Substrings that identify each error class. The first matching class takes precedence.
ERROR_CLASSES = {
    "auth_errors": ("401", "unauthorized"),
    "rate_limit_errors": ("429", "too many requests"),
    "unavailable_errors": ("503",),
    "timeout_errors": ("timeout",),
}
OTHER_ERRORS = "other_errors"


def step_metrics(calls: DataFrame) -> DataFrame:
    """Compute call and error counts, a cumulative duration histogram and latest progress per step.

    `latest_volume` is the number of users and videos fetched in the step's latest hour.
    """
    page_size = least(
        coalesce(array_size("video_page.id"), lit(0)), lit(VIDEOS_PER_PAGE)
    )
    call_log = calls.select(
        "step",
        *CALL_ORDER,
        "progress",
        col("error_text").isNotNull().alias("failed"),
        _successful_duration().alias("duration"),
        (has_profile().cast("int") + page_size).alias("volume"),
    )
    duration = col("duration")
    buckets = {f"bucket_{index}": bound for index, bound in enumerate(DURATION_BUCKETS)}
    progress_report = when(col("progress").isNotNull(), struct(*CALL_ORDER, "progress"))
    hourly_metrics = (
        deduplicate_calls(call_log)
        .groupBy("step", date_trunc("hour", "fetched_at").alias("hour"))
        .agg(
            count("*").alias("calls"),
            count_if("failed").alias("errors"),
            F.sum(duration).alias("duration"),
            *(
                count_if(duration <= bound).alias(name)
                for name, bound in buckets.items()
            ),
            F.max(progress_report).alias("reported"),
            F.sum("volume").alias("volume"),
        )
    )
    return hourly_metrics.groupBy("step").agg(
        F.sum("calls").alias("call_count"),
        F.sum("errors").alias("error_count"),
        coalesce(F.sum(duration), lit(0.0)).alias("duration_sum"),
        array(*(F.sum(name) for name in buckets)).alias("bucket_counts"),
        F.max("reported")["progress"].alias("latest_progress"),
        max_by("volume", "hour").alias("latest_volume"),
    )


def error_rates(calls: DataFrame) -> DataFrame:
    """Compute the call count, error counts by class and error rate per hour and step."""
    error_text = col("error_text")
    class_matches = (
        when(error_text.rlike("(?i)" + "|".join(map(re.escape, phrases))), name)
        for name, phrases in ERROR_CLASSES.items()
    )
    call_log = calls.select(
        "call_id",
        date_trunc("hour", "fetched_at").alias("hour"),
        "step",
        coalesce(*class_matches, when(error_text.isNotNull(), OTHER_ERRORS)).alias(
            "failure"
        ),
    )
    class_names = (*ERROR_CLASSES, OTHER_ERRORS)
    return (
        deduplicate_calls(call_log)
        .groupBy("hour", "step")
        .agg(
            count("*").alias("call_count"),
            *(count_if(col("failure") == name).alias(name) for name in class_names),
            (count("failure") / count("*")).alias("error_rate"),
        )
    )


def latency_quantiles(calls: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 latency of successful calls per step and day."""
    durations = calls.select(
        "call_id",
        "step",
        to_date("fetched_at").alias("fetched_date"),
        _successful_duration().alias("duration"),
    ).dropna(subset=["duration"])
    return quantiles_per_group(
        deduplicate_calls(durations),
        ["step", "fetched_date"],
        "duration",
        (50, 95, 99),
        "call_count",
    )


def _successful_duration() -> Column:
    # Spark orders NaN above infinity, so this comparison excludes both.
    is_finite = F.abs("duration_s") < math.inf
    return when(col("error_text").isNull() & is_finite, col("duration_s"))
