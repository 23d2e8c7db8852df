"""Date range filters that prune partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_by_period(
    df: DataFrame, time_column: str, start: date, end: date
) -> DataFrame:
    """Return the rows from `start` (inclusive) to `end` (exclusive).

    Spark does not infer month partitions from a date range, so the `month` partition column
    (YYYY-MM) is also filtered when present, to enable partition pruning.
    """
    if "month" in df.columns:
        last_day = end - timedelta(days=1)
        df = df.filter(
            col("month").between(start.isoformat()[:7], last_day.isoformat()[:7])
        )
    timestamp = col(time_column)
    return df.filter((timestamp >= start.isoformat()) & (timestamp < end.isoformat()))
