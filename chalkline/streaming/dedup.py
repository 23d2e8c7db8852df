"""Streaming deduplication that keeps the first row per key, with no state expiry.

`dropDuplicates` keeps an arbitrary row among duplicates in the same batch, and shuffles all rows
for a key to one task. Here the state is only a running count per key, pre-aggregated before the
shuffle. A key is new when the current batch contains all of its occurrences so far. Its first row
is then selected by a regular aggregation over that batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from chalkline.operators.sets import union_all


def with_occurrence_counts(
    stream: DataFrame, key: str, *other_streams: DataFrame
) -> DataFrame:
    """Return the stream's rows plus a running-count row for each duplicated key in the batch.

    A key without a count row has occurred only once. Requires update output mode. Occurrences in
    `other_streams` are included in the counts.
    """
    keys_df = union_all(source.select(key) for source in (stream, *other_streams))
    counts_df = keys_df.groupBy(key).agg(count("*").alias("sightings"))
    return union_all([stream, counts_df.filter(col("sightings") > 1)])


def drop_count_rows(batch: DataFrame) -> DataFrame:
    """Return the data rows of a `with_occurrence_counts` batch, including duplicates."""
    return batch.filter(col("sightings").isNull()).drop("sightings")


def get_first_occurrences(
    batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each previously unseen key in a `with_occurrence_counts` batch.

    Rows with a null key are dropped.
    """
    columns = [name for name in batch.columns if name != "sightings"]
    is_data_row = col("sightings").isNull()
    per_key_df = (
        batch.dropna(subset=[key])
        .groupBy(key)
        .agg(
            min_by(struct(*columns), when(is_data_row, struct(*order_by))).alias(
                "first"
            ),
            (count_if(is_data_row) == coalesce(F.max("sightings"), lit(1))).alias(
                "is_new"
            ),
        )
    )
    return per_key_df.filter("is_new").select("first.*")
