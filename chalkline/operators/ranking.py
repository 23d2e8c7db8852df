"""Select the first, last or top N rows per group."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the minimum `order_by` value for each key.

    This uses an aggregate rather than a window, so a hot key is reduced to one row per task before
    the shuffle, and it also works on streaming DataFrames.
    """
    return _select_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the maximum `order_by` value for each key; see `first_per_key`."""
    return _select_per_key(df, keys, order_by, max_by)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `n` rows of each group with their 1-based rank.

    For `n` up to spark.sql.optimizer.windowGroupLimitThreshold (1000), Spark also applies the
    limit before the shuffle, so a hot group receives at most `n` rows from each task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(col(rank_column) <= n)


def _select_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    selected_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("picked")
    )
    return selected_df.select(*keys, "picked.*").select(*df.columns)
