"""Validate check, unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, count, lit, size, when


def with_rejection_reasons(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add `reasons`: the names of the rules that each row violates, in the order of `rules`.

    A rule is a condition that is true for invalid rows. A null result is not a violation.
    """
    violations = (
        when(condition, array(lit(name))).otherwise(array())
        for name, condition in rules.items()
    )
    return df.withColumn("reasons", concat(*violations))


def is_rejected() -> Column:
    """Return a predicate for rows from `with_rejection_reasons` that violate any rule."""
    return size("reasons") > 0


def filter_accepted_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows from `with_rejection_reasons` that violate no rules."""
    return checked_df.filter(~is_rejected()).drop("reasons")


def rejected_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows from `with_rejection_reasons` that violate a rule, with their reasons."""
    return checked_df.filter(is_rejected())


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `occurrences` count and any `extra_aggs`."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("occurrences"), *extra_aggs)
    return key_counts.filter(col("occurrences") > 1)


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values missing from `parent`, as `missing_key, orphan_rows`.

    Child rows are aggregated before the join, so a hot key contributes only one row to it.
    """
    child_keys = (
        child.filter(col(foreign_key).isNotNull())
        .groupBy(col(foreign_key).alias("missing_key"))
        .agg(count("*").alias("orphan_rows"))
    )
    parent_keys = parent.select(col(parent_key).alias("missing_key"))
    return child_keys.join(parent_keys, "missing_key", "left_anti")
