"""Forecast next month's orders per course.

Each course's share of orders is exponentially smoothed to track launches and retirements. The
monthly total is the previous month's, scaled by the same month-over-month change a year earlier.
The smoothing factor is selected by backtesting on recent months, since high-volume shops can rely
on recent sales more than low-volume ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    year,
    zip_with,
)

from chalkline.models.result import ModelResult
from chalkline.session import checkpoint_df

SMOOTHING_FACTORS = (0.2, 0.35, 0.5, 0.65, 0.8, 1.0)
BACKTEST_MONTHS = 3

_YEAR = 12
# Lags are measured in months before the forecast month, which is lag 0.
_MONTH_LAGS = range(BACKTEST_MONTHS + _YEAR + 2)


def forecast_course_sales(
    orders: DataFrame, courses: DataFrame, month: date
) -> ModelResult:
    """Forecast each course's orders in `month` using only earlier orders.

    Prediction columns are `course_id, predicted_sales, actual_sales, baseline_sales`; the baseline
    is the trailing 12-month mean. The metrics are absolute errors summed over all courses.
    """
    history = checkpoint_df(_aggregate_sales_by_lag(orders, courses, month))
    totals = [
        total or 0
        for total in history.agg(
            *(F.sum(_sales_at_lag(lag)) for lag in _MONTH_LAGS)
        ).first()
    ]
    smoothing = _select_smoothing_factor(history, totals)
    predictions = history.select(
        "course_id",
        _forecast(0, smoothing, totals).alias("predicted_sales"),
        _sales_at_lag(0).alias("actual_sales"),
        (sum(_sales_at_lag(lag) for lag in range(1, _YEAR + 1)) / _YEAR).alias(
            "baseline_sales"
        ),
    )
    errors = predictions.agg(
        F.sum(F.abs(col("predicted_sales") - col("actual_sales"))).alias(
            "forecast_error"
        ),
        F.sum(F.abs(col("baseline_sales") - col("actual_sales"))).alias(
            "baseline_error"
        ),
    )
    return ModelResult(predictions, {"smoothing": smoothing, **errors.first().asDict()})


def _aggregate_sales_by_lag(
    orders: DataFrame, courses: DataFrame, month: date
) -> DataFrame:
    """Return `course_id` and `sales`, an array of monthly order counts indexed by lag."""
    order_lag = (month.year - year("order_date")) * _YEAR + (
        month.month - F.month("order_date")
    )
    sales = (
        orders.withColumn("age", order_lag)
        .groupBy("course_id")
        .agg(
            array(*(count_if(col("age") == lag) for lag in _MONTH_LAGS)).alias("sales")
        )
    )
    zero_sales = array_repeat(lit(0).cast("bigint"), len(_MONTH_LAGS))
    return courses.join(sales, "course_id", "left").select(
        "course_id", coalesce("sales", zero_sales).alias("sales")
    )


def _select_smoothing_factor(history: DataFrame, totals: Sequence[int]) -> float:
    def backtest_error(smoothing: float) -> Column:
        lags = range(1, BACKTEST_MONTHS + 1)
        return F.sum(
            sum(
                F.abs(_forecast(lag, smoothing, totals) - _sales_at_lag(lag))
                for lag in lags
            )
        )

    errors = history.agg(*map(backtest_error, SMOOTHING_FACTORS)).first()
    return min(zip((error or 0 for error in errors), SMOOTHING_FACTORS))[1]


def _forecast(lag: int, smoothing: float, totals: Sequence[int]) -> Column:
    """Forecast sales for the month at `lag` from the months before it."""
    prior_totals = totals[lag + 1 : lag + _YEAR + 1]
    year_ago, year_ago_prev_month = totals[lag + _YEAR : lag + _YEAR + 2]
    seasonal_factor = (
        year_ago / year_ago_prev_month if year_ago and year_ago_prev_month else 1.0
    )
    # Clamp the factor, because a shop's first months reflect growth more than seasonality.
    expected_total = prior_totals[0] * min(max(seasonal_factor, 0.5), 2.0)

    decay_factors = [
        (1 - smoothing) ** i if total else 0.0 for i, total in enumerate(prior_totals)
    ]
    weights = [
        expected_total * decay / sum(decay_factors) / total if decay else 0.0
        for decay, total in zip(decay_factors, prior_totals)
    ]
    weighted_sales = zip_with(
        F.slice("sales", lag + 2, _YEAR), lit(weights), lambda n, w: n * w
    )
    mean = aggregate(weighted_sales, lit(0.0), lambda acc, x: acc + x)
    # The median minimizes absolute error, and a Poisson median is approximately the mean plus 1/3.
    return floor(mean + 1 / 3).cast("double")


def _sales_at_lag(lag: int) -> Column:
    return col("sales")[lag]
