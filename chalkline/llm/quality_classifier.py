"""Document quality scoring with boosted trees trained on text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from chalkline.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from chalkline.llm.columns import unique_column_name
from chalkline.llm.runtime import prepare_workers
from chalkline.llm.statistics import (
    FEATURES,
    features,
    build_labelled_features,
    with_statistics,
)


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    num_trees: int = 60,
    max_depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit boosted trees on up to `max_examples` labelled documents.

    Features are derived from the text alone and collected to the driver without it. See
    `build_labelled_features` for how null, duplicate and conflicting labels are handled. If there
    are no labels, the model scores every document 0.5.
    """
    examples = (
        build_labelled_features(documents, labels, max_examples)
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return fit_boosted_trees(
        feature_matrix, examples["good"].to_numpy(), num_trees, max_depth, learning_rate
    )


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace the `score` column with the probability that the text is good quality.

    Null text is scored as an empty string, and long texts are not truncated. Each row is scored
    independently of its id and other columns. Only the features are sent to the Python workers.
    """
    prepare_workers(documents.sparkSession)

    def score_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            model.probability(np.column_stack([c.to_numpy() for c in columns]))
        )

    stats_col = unique_column_name(documents, "statistics")
    scores = arrow_udf(score_batch, "double")(*features(col(stats_col)).values())
    return (
        with_statistics(documents, stats_col)
        .withColumn("score", scores)
        .drop(stats_col)
    )
