"""Set operations over several DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def find_changed_rows(df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return rows with no match in `previous_df`, using a null-safe comparison of all columns."""
    previous_structs = previous_df.select(struct(*df.columns).alias("earlier"))
    return df.join(previous_structs, struct(*df.columns) == col("earlier"), "left_anti")
