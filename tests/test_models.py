"""Tests that models learn a synthetic signal without data leakage from the prediction period."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from chalkline import schemas
from chalkline.models.expected_views import predict_views
from chalkline.models.purchase_propensity import score_users
from chalkline.models.sales_forecast import forecast_course_sales
from tests.support import create_df, collect_sorted_rows

CUTOFF = datetime(2024, 1, 1)


def test_forecast_handles_new_and_discontinued_courses(spark):
    months = [date(2023, month, 1) for month in range(1, 13)] + [CUTOFF.date()]
    sales = {1: [20] * 13, 2: [20] * 8 + [0] * 5, 3: [0] * 8 + [20] * 5, None: [5] * 13}
    order_rows = [
        (0, 1, course_id, None, month, Decimal(1), "completed")
        for course_id, counts in sales.items()
        for month, count in zip(months, counts)
        for _ in range(count)
    ]
    orders = create_df(spark, order_rows, schemas.COURSE_ORDERS)
    courses = create_df(
        spark, [(course_id, "name", 1) for course_id in (1, 2, 3, 4)], schemas.COURSES
    )

    result = forecast_course_sales(orders, courses, CUTOFF.date())
    pre_cutoff_result = forecast_course_sales(
        orders.filter("order_date < '2024-01-01'"), courses, CUTOFF.date()
    )
    for forecast in (result, pre_cutoff_result):
        assert [row[:2] for row in collect_sorted_rows(forecast.predictions)] == [
            (1, 20),
            (2, 0),
            (3, 20),
            (4, 0),
        ]
    assert result.metrics["forecast_error"] == 0 < result.metrics["baseline_error"]


def test_views_model_learns_creator_effect_without_leakage(spark):
    rng = random.Random(1)
    base_views = {
        None: 100,
        "stranger": 100,
        **{f"u{n}": 10 ** rng.randint(1, 6) for n in range(10)},
    }
    video_rows = [
        {
            "id": f"{user_id} {day}",
            "user_id": user_id,
            "create_time": CUTOFF + timedelta(day),
            "view_count": rng.randint(views, 2 * views),
        }
        for user_id, views in base_views.items()
        for day in range(-20, 5)
    ]
    videos = create_df(spark, video_rows, schemas.VIDEOS)
    users = create_df(
        spark, [("u0", "ann", None, None, -5), ("u1", "bo")], schemas.SOCIAL_USERS
    )
    result = predict_views(videos, users, CUTOFF)
    assert result.metrics["rmse"] < 0.5 * result.metrics["baseline_rmse"]

    masked_views = when(col("create_time") < "2024-01-01", col("view_count")).otherwise(
        1
    )
    masked_result = predict_views(
        videos.withColumn("view_count", masked_views), users, CUTOFF
    )
    columns = ["id", F.round("predicted_log_views", 6)]
    assert collect_sorted_rows(
        masked_result.predictions.select(*columns)
    ) == collect_sorted_rows(result.predictions.select(*columns))


def test_views_model_handles_insufficient_training_data(spark):
    video_rows = [
        (str(day), None, None, CUTOFF + timedelta(day), 0, 0, 1) for day in (-1, 1)
    ]
    users = create_df(spark, [], schemas.SOCIAL_USERS)
    for rows in (video_rows, video_rows[1:]):
        result = predict_views(create_df(spark, rows, schemas.VIDEOS), users, CUTOFF)
        assert collect_sorted_rows(result.predictions) == [("1", 0.0, 0.0)]


def test_active_users_are_scored_as_likely_buyers(spark):
    rng = random.Random(2)
    event_types = ["view", "click", "purchase", None]
    activity = [
        (CUTOFF + timedelta(rng.uniform(-14, 7)), user_id, rng.choice(event_types))
        for user_id in range(200)
        for _ in range(rng.choice([2, 30]))
    ]
    events = [
        (n, n, ts, ts, user_id, event_type)
        for n, (ts, user_id, event_type) in enumerate(activity)
    ]
    deliveries = create_df(spark, events, schemas.SITE_EVENTS)
    result = score_users(deliveries, CUTOFF)
    assert result.metrics["area_under_roc"] > 0.8

    pre_cutoff_result = score_users(deliveries.filter("ts < '2024-01-01'"), CUTOFF)
    columns = ["user_id", F.round("score", 6)]
    assert collect_sorted_rows(
        pre_cutoff_result.predictions.select(*columns)
    ) == collect_sorted_rows(result.predictions.select(*columns))
    assert pre_cutoff_result.metrics["area_under_roc"] is None
