"""Model predictions for held-out rows.

Each query also saves the model's error metrics and exposes them as the view `<query>_metrics`.
"""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.expected_views import predict_views
from chalkline.models.purchase_propensity import score_users
from chalkline.models.result import ModelResult
from chalkline.models.sales_forecast import forecast_course_sales
from chalkline.schemas import MODEL_METRICS
from chalkline.session import scratch_folder
from chalkline.sources.inputs import read_table, read_tables
from chalkline.sources.tables import ParquetTable

logger = logging.getLogger(__name__)

FORECAST_MONTH = date(2024, 1, 1)
VIEWS_CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)
PROPENSITY_CUTOFF = datetime(2024, 1, 25, tzinfo=UTC)


def course_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast January 2024 orders per course, alongside actuals and a simple average baseline."""
    orders, courses = read_tables(spark, data_dir, "course_orders", "courses").values()
    forecast = forecast_course_sales(orders, courses, FORECAST_MONTH)
    return _report_and_get_predictions("course_sales_forecast", forecast)


def video_views_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual log views for videos posted in or after October 2023."""
    videos, users = read_tables(spark, data_dir, "videos", "social_users").values()
    return _report_and_get_predictions(
        "video_views_model", predict_views(videos, users, VIEWS_CUTOFF)
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user's purchase probability and outcome for the last week of Jan 2024."""
    events = read_table(spark, data_dir, "site_events")
    return _report_and_get_predictions(
        "purchase_propensity", score_users(events, PROPENSITY_CUTOFF)
    )


def _report_and_get_predictions(model: str, result: ModelResult) -> DataFrame:
    logger.info("%s: %s", model, result.metrics)
    spark = result.predictions.sparkSession
    metrics = ParquetTable(
        spark, scratch_folder(spark, f"{model}_metrics"), MODEL_METRICS
    )
    result.save_metrics(metrics, model)
    metrics.read().createOrReplaceTempView(f"{model}_metrics")
    return result.predictions
