"""Predict expected video views to identify over- and underperforming videos.

A linear regression on log views captures effects shared by all creators. Its residuals are averaged
per creator and shrunk toward zero, more strongly for creators with fewer videos.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log,
    log1p,
    sqrt,
    unix_seconds,
)

from chalkline.functions.dates import utc_literal
from chalkline.models.result import ModelResult
from chalkline.operators.joins import join_skewed
from chalkline.session import checkpoint_df

# Shrinkage strength: a creator's mean residual gets 50% weight at this many videos.
PRIOR_VIDEOS = 2.0


def predict_views(videos: DataFrame, users: DataFrame, cutoff: datetime) -> ModelResult:
    """Train on viewed videos created before `cutoff` and predict log views for the later ones.

    Prediction columns are `id, actual_log_views, predicted_log_views`. A video's own engagement
    counts are never used as features. The metrics are RMSE for the model and for a baseline that
    predicts the training mean.
    """
    features = _build_features()
    followers = users.select(col("id").alias("user_id"), "follower_count")
    examples = checkpoint_df(
        videos.filter(col("create_time").isNotNull() & (col("view_count") > 0))
        .join(followers, "user_id", "left")
        .select(
            "id",
            "user_id",
            (col("create_time") < utc_literal(cutoff)).alias("is_training"),
            log("view_count").alias("actual_log_views"),
            *(value.cast("double").alias(name) for name, value in features.items()),
        )
    )
    train_df = examples.filter("is_training")
    test_df = examples.filter(~col("is_training"))
    training_mean = train_df.agg(avg("actual_log_views")).first()[0]
    global_prediction = (
        lit(0.0) if training_mean is None else _fit(train_df, list(features))
    )

    creator_effect = F.sum(col("actual_log_views") - global_prediction) / (
        count("*") + PRIOR_VIDEOS
    )
    creators = train_df.groupBy("user_id").agg(creator_effect.alias("surplus"))
    predictions = join_skewed(test_df, creators, "user_id", "left").select(
        "id",
        "actual_log_views",
        (global_prediction + coalesce("surplus", lit(0.0))).alias(
            "predicted_log_views"
        ),
    )
    errors = predictions.agg(
        _rmse(col("predicted_log_views")).alias("rmse"),
        _rmse(lit(training_mean)).alias("baseline_rmse"),
    )
    return ModelResult(predictions, errors.first().asDict())


def _build_features() -> dict[str, Column]:
    hours_online = (unix_seconds("collected_at") - unix_seconds("create_time")) / 3600
    return {
        "log_followers": log1p(greatest("follower_count", lit(0))),
        "lacks_followers": col("follower_count").isNull(),
        "log_hours_online": log1p(greatest(hours_online, lit(0))),
        "log_caption_length": log1p(greatest(length("caption"), lit(0))),
    }


def _fit(train_df: DataFrame, features: list[str]) -> Column:
    """Fit a linear regression and return its prediction as a column expression."""
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    regression = LinearRegression(
        labelCol="actual_log_views", solver="normal", regParam=0.01
    )
    model = regression.fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _rmse(predicted: Column) -> Column:
    return sqrt(avg(F.pow(predicted - col("actual_log_views"), 2)))
