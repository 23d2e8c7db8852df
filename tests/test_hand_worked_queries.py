"""Tests for queries on small synthetic inputs with manually calculated expected results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from chalkline.queries.catalog import all_queries
from chalkline.schemas import INPUT_TABLES
from tests.support import create_arrow_table, at, collect_sorted_rows

SUBJECTS = [(1, "Math"), (2, "Art")]
COURSES = [(1, "Exam", 1), (2, "Drawing", 2), (3, "Of a lost subject", 9)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, leaving other input tables empty."""

    def run_query(name, **inputs):
        for table, schema in INPUT_TABLES.items():
            pq.write_table(
                create_arrow_table(inputs.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        return collect_sorted_rows(all_queries()[name](spark, str(tmp_path)))

    return run_query


def make_deliveries(*events):
    """Build deliveries one minute apart from (event ID, time, user, type, course, amount)."""
    return [
        (
            index,
            event_id,
            time and at(time),
            at("2024-02-02") + timedelta(minutes=index),
            *rest,
        )
        for index, (event_id, time, *rest) in enumerate(events)
    ]


def orders(*sales):
    """Build order rows dated in 2024 from (user ID, course ID, month, amount) tuples."""
    return [
        (
            order_id,
            user_id,
            course_id,
            None,
            date(2024, month, 15),
            Decimal(amount),
            "refunded",
        )
        for order_id, (user_id, course_id, month, amount) in enumerate(sales)
    ]


def make_api_call(
    call_id, fetched_at, user_id=None, videos=None, username="ann", step="s", **fields
):
    return {
        "call_id": call_id,
        "username": username,
        "step": step,
        "fetched_at": at(fetched_at),
        "user_info": {"profile": {"id": user_id}},
        "video_page": videos and [{"id": video_id} for video_id in videos],
        **fields,
    }


def make_video_messages(*payloads):
    """Build video messages one minute apart, with IDs in reverse chronological order."""
    values = (json.dumps({"type": "video_data", "data": data}) for data in payloads)
    return [
        (-n, at("12:00") + timedelta(minutes=n), None, text)
        for n, text in enumerate(values)
    ]


def test_funnel_requires_stages_in_order_on_same_day(run):
    events = make_deliveries(
        *(
            (n, "10:00", 1, event_type)
            for n, event_type in enumerate(["purchase", "click", "view"])
        ),
        (3, "09:00", 2, "click"),
        (4, "10:00", 2, "view"),
        (5, "11:00", 2, "purchase"),
        (3, "10:30", 2, "click"),
        (6, "23:00", 3, "view"),
        (7, "23:30", 3, "click"),
        (8, "2024-01-02 00:10", 3, "purchase"),
        (9, "10:00", None, "view"),
        (10, "10:00", 4, "View"),
    )
    assert run("event_funnel_daily", site_events=events) == [
        (date(2024, 1, 1), 3, 2, 1)
    ]


def test_conversion_combines_event_and_order_counts(run):
    events = make_deliveries(
        (1, "10:00", None, "view", 1),
        (2, "10:00", 1, "view", 1),
        (3, "10:00", 1, "purchase", 1),
        (3, "10:00", 1, "purchase", 1),
        (4, None, 1, "click", 1),
        (5, "10:00", 1, "click", 7),
    )
    sales = orders((1, 1, 1, 5), (1, 2, 2, 5), (1, 7, 1, 5))
    inputs = {"site_events": events, "course_orders": sales, "courses": COURSES}
    assert run("course_event_conversion", **inputs) == [
        ("2024-01", 1, "Exam", 2, 0, 1, 1, 0.5),
        ("2024-02", 2, "Drawing", 0, 0, 0, 1, None),
    ]


def test_step_duration_metrics_exclude_failed_calls(run):
    calls = [
        make_api_call(1, "10:00", "u", duration_s=0.005, progress=0.1),
        *[make_api_call(2, "11:00", "u", duration_s=1.0, progress=0.5)] * 2,
        make_api_call(3, "11:00", videos=["v"] * 25, duration_s=11.0, progress=0.4),
        make_api_call(4, "11:30", duration_s=2.0, error_text="refused"),
        make_api_call(5, "11:59", duration_s=float("inf")),
    ]
    assert run("step_metrics", api_calls=calls) == [
        ("s", 5, 1, pytest.approx(12.005), [1] * 9 + [2] * 5 + [3], 0.4, 21)
    ]


def test_errors_are_classified_by_first_matching_category(run):
    errors = [None, "503 then 401", "Too Many Requests", "503 TIMEOUT", "Timeout", ""]
    calls = [
        make_api_call(n, "10:59", error_text=text) for n, text in enumerate(errors)
    ] * 2
    assert run("api_error_rates", api_calls=[*calls, make_api_call(9, "11:00")]) == [
        (at("10:00"), "s", 6, 1, 1, 1, 1, 1, 5 / 6),
        (at("11:00"), "s", 1, 0, 0, 0, 0, 0, 0),
    ]


def test_uniqueness_check_covers_existing_and_incoming_rows(run):
    calls = [
        *[make_api_call(1, "10:00", "a")] * 2,
        make_api_call(2, "10:00", "b"),
        make_api_call(3, "10:00", "c", username="Ann"),
        make_api_call(
            4, "10:00", videos=["old", "twice", "twice", *[None] * 17, "old"]
        ),
    ]
    assert run(
        "check_unique", api_calls=calls, social_users=[("a", "ann")], videos=[("old",)]
    ) == [
        ("social_users.id", "a", 2, True),
        ("social_users.username", "ann", 2, True),
        ("videos.id", "old", 2, True),
        ("videos.id", "twice", 2, False),
    ]


def test_foreign_keys_are_checked_independently(run):
    assert run(
        "check_foreign_keys",
        subjects=SUBJECTS,
        courses=COURSES,
        course_orders=orders((1, 3, 1, 5), (1, None, 1, 5), (1, 7, 1, 5), (1, 7, 1, 5)),
        social_users=[("a", "ann")],
        videos=[("1", "a"), ("2", "A"), ("3", None)],
    ) == [
        ("course_orders.course_id", "7", 2),
        ("courses.subject_id", "9", 1),
        ("videos.user_id", "A", 1),
    ]


def test_rollup_counts_distinct_buyers_at_each_grain(run):
    sales = orders(
        (1, 1, 1, 10), (1, 2, 1, 20), (2, 1, 2, -5), (3, 3, 1, 99), (3, None, 1, 99)
    )
    inputs = {"course_orders": sales, "courses": COURSES, "subjects": SUBJECTS}
    assert run("subject_revenue_rollup", **inputs) == [
        ("month", "2024-01", None, 2, 1, 30),
        ("month", "2024-02", None, 1, 1, -5),
        ("month_subject", "2024-01", "Art", 1, 1, 20),
        ("month_subject", "2024-01", "Math", 1, 1, 10),
        ("month_subject", "2024-02", "Math", 1, 1, -5),
        ("subject", None, "Art", 1, 1, 20),
        ("subject", None, "Math", 2, 2, 5),
        ("total", None, None, 3, 2, 25),
    ]


def test_sales_change_is_relative_to_previous_calendar_month(run):
    sales = orders(
        (1, 7, 1, 5), (1, 7, 1, 5), (1, 7, 2, 3), (1, 7, 4, 0), (1, None, 1, 5)
    )
    assert run("monthly_course_sales", course_orders=sales) == [
        (date(2024, 1, 1), 7, 2, 10, 2),
        (date(2024, 2, 1), 7, 1, 3, -1),
        (date(2024, 4, 1), 7, 1, 0, 1),
    ]


def test_event_is_counted_in_four_sliding_windows(run):
    events = make_deliveries(
        (1, "00:14:59", 1, None, 1, Decimal(2)), (2, None), (1, "05:00"), (3, "00:15")
    )
    window_starts = [
        at("2023-12-31 23:15") + n * timedelta(minutes=15) for n in range(5)
    ]
    assert run("stream_window_counts", site_events=events) == [
        (start, start + timedelta(hours=1), None, *totals)
        for start, totals in zip(
            window_starts, [(1, 2), (2, 2), (2, 2), (2, 2), (1, 0)]
        )
    ]


def test_trending_videos_use_collection_time_and_break_ties_by_id(run):
    views = [
        ("b", 9, 5),
        ("b", 8, 2),
        ("a", 8, 1),
        ("a", 9, 4),
        ("c", 8, 7),
        ("c", 9, 6),
    ]
    views += [("c", 7, 0), ("d", 8, 99)]
    payloads = (
        {"id": video_id, "collected_at": f"2024-01-01T0{hour}:00", "view_count": count}
        for video_id, hour, count in views
    )
    trends = run(
        "stream_trending_videos", topic_messages=make_video_messages(*payloads)
    )
    expected = [(1, "a", 3, 4), (2, "b", 3, 5), (3, "d", 0, 99), (4, "c", -1, 6)]
    assert trends == [(date(2024, 1, 1), *trend) for trend in expected]


def test_new_video_takes_all_fields_from_first_message(run):
    messages = make_video_messages(
        {"id": "a"}, {"id": "old"}, {}, {"id": "a", "caption": "x"}, {"id": "A"}
    )
    assert run("stream_new_videos", topic_messages=messages, videos=[("old",)]) == [
        (-4, "A", *[None] * 8),
        (0, "a", *[None] * 8),
    ]


def test_latest_metrics_ignore_late_arriving_stale_message(run):
    counts = {"like_count": 1, "comment_count": 1, "view_count": 4, "share_count": 1}
    messages = make_video_messages(
        {"id": "a", "collected_at": "2024-01-01T10:00", **counts},
        {"id": "a", "collected_at": "2024-01-01T10:00", "view_count": 50},
        {"id": "a", "collected_at": "2024-01-01T09:00", "view_count": 99},
        {"id": "no time", **counts},
    )
    assert run("stream_latest_video_metrics", topic_messages=messages) == [
        ("a", 0, at("10:00"), 1, 1, 4, 1, 2.5)
    ]


def test_forecast_saves_evaluation_metrics(spark, run):
    run("course_sales_forecast", course_orders=orders((1, 1, 1, 5)), courses=COURSES)
    metrics = collect_sorted_rows(spark.table("course_sales_forecast_metrics"))
    assert metrics and {model for model, _, _ in metrics} == {"course_sales_forecast"}
