"""Predict each known user's probability of purchasing within a time horizon.

The model is trained on an earlier snapshot: features use activity up to one horizon before the
cutoff, and labels use purchases during that last horizon. Activity is weighted with exponential
time decay, so features are comparable between the training and scoring snapshots.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    unix_micros,
    when,
)

from chalkline.functions.dates import to_microseconds, utc_literal
from chalkline.models.result import ModelResult
from chalkline.plans.events.deliveries import (
    EVENT_TYPES,
    PURCHASE,
    is_event_type,
    deduplicate_events,
)
from chalkline.session import checkpoint_df

HALF_LIFE = timedelta(days=7)

_FEATURES = [f"recent_{event_type}s" for event_type in EVENT_TYPES]


def score_users(
    deliveries: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(days=7)
) -> ModelResult:
    """Score the users seen before `cutoff`, using only events before it.

    Prediction columns are `user_id, prior_events, purchased, score`, where `purchased` is the
    actual outcome within `horizon`. The metric is the area under the ROC curve.
    """
    events = deduplicate_events(deliveries, "ts", "user_id", "event_type")
    valid_events = events.dropna(subset=["ts", "user_id"])
    snapshots = checkpoint_df(
        _build_user_snapshots(valid_events, [cutoff - horizon, cutoff], horizon)
    )
    is_current = col("moment") == utc_literal(cutoff)
    score = _fit(snapshots.filter(~is_current))
    predictions = snapshots.filter(is_current).select(
        "user_id", "prior_events", "purchased", score.alias("score")
    )
    return ModelResult(predictions, {"area_under_roc": _area_under_roc(predictions)})


def _build_user_snapshots(
    events: DataFrame, cutoffs: list[datetime], horizon: timedelta
) -> DataFrame:
    """Build point-in-time features and purchase labels for the users seen before each cutoff."""
    is_past = col("ts") < col("moment")
    is_within_horizon = ~is_past & (col("ts") < col("moment") + lit(horizon))
    half_lives = (unix_micros("moment") - unix_micros("ts")) / to_microseconds(
        HALF_LIFE
    )
    activity_features = (
        log1p(
            F.sum(
                when(
                    is_past & is_event_type(event_type), F.pow(0.5, half_lives)
                ).otherwise(0)
            )
        )
        for event_type in EVENT_TYPES
    )
    return (
        events.withColumn("moment", explode(array(*map(utc_literal, cutoffs))))
        .groupBy("moment", "user_id")
        .agg(
            count_if(is_past).alias("prior_events"),
            (count_if(is_within_horizon & is_event_type(PURCHASE)) > 0).alias(
                "purchased"
            ),
            *(value.alias(name) for name, value in zip(_FEATURES, activity_features)),
        )
        .filter(col("prior_events") > 0)
    )


def _fit(train_df: DataFrame) -> Column:
    """Return the fitted probability expression, or a smoothed base rate if a class is missing."""
    positives, negatives = _count_outcomes(train_df)
    if not positives or not negatives:
        return lit((positives + 1) / (positives + negatives + 2))
    labelled_df = train_df.withColumn("label", col("purchased").cast("double"))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        labelled_df
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _area_under_roc(predictions: DataFrame) -> float | None:
    if not all(_count_outcomes(predictions)):
        return None
    labelled_df = predictions.withColumn("label", col("purchased").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled_df
    )


def _count_outcomes(users: DataFrame) -> tuple[int, int]:
    return tuple(users.agg(count_if("purchased"), count_if(~col("purchased"))).first())
