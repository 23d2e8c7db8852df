"""Upsert operations for merging incoming rows into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, max_by, min_by, struct, when

from chalkline.operators.joins import join_skewed
from chalkline.operators.numbering import number_rows


def build_new_lookup_entries(
    lookup: DataFrame, natural_keys: DataFrame, id_column: str, start_id: int
) -> DataFrame:
    """Build rows to append to `lookup` for the natural keys it does not yet contain.

    `natural_keys` must be distinct. New keys are assigned surrogate ids in key order, starting at
    `start_id`.
    """
    new_keys = natural_keys.join(lookup, natural_keys.columns, "left_anti")
    new_entries = number_rows(new_keys, id_column, natural_keys.columns, start_id)
    return new_entries.select(*lookup.columns)


def upsert_records(
    target: DataFrame, source: DataFrame, key: str, write_time: Column
) -> DataFrame:
    """Return `target` after upserting `source`, which has one row per key, at `write_time`.

    `target` has the columns of `source` plus `created_at` and `updated_at`. Source nulls overwrite
    existing values, `created_at` is preserved, and `updated_at` changes only if a value changes.
    """
    value_columns = [name for name in source.columns if name != key]
    changes = source.select(
        key,
        struct(*value_columns).alias("final"),
        write_time.alias("first_at"),
        lit(None).cast("timestamp").alias("settled_at"),
    )
    return _apply_changes(target, changes, key)


def merge_history(
    target: DataFrame, history: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return `target` after upserting each row of `history` in order, as in `upsert_records`.

    `order_by` lists the timestamp column first, then any tie-breakers.
    """
    return _apply_changes(target, _compute_net_changes(history, key, order_by), key)


def build_pending_writes(
    history: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compact `history` into one pending row per key without reading the target table.

    The result has the target's columns plus `is_pending`; `settle_writes` merges it later.
    """
    return _compute_net_changes(history, key, order_by).select(
        key,
        "final.*",
        col("first_at").alias("created_at"),
        col("settled_at").alias("updated_at"),
        lit(True).alias("is_pending"),
    )


def settle_writes(rows: DataFrame, key: str, turn: str) -> DataFrame:
    """Merge each key's stored and pending rows, ordered by the sequence column `turn`.

    The result matches `merge_history`. Each key is expected to have only a few pending rows.
    """
    audit_columns = ("created_at", "updated_at", "is_pending")
    values = struct(
        *(name for name in rows.columns if name not in (key, turn, *audit_columns))
    )
    has_changed = ~values.eqNullSafe(
        lag(values).over(Window.partitionBy(key).orderBy(turn))
    )
    use_updated_at = ~col("is_pending") | col("updated_at").isNotNull()
    changed_at = when(use_updated_at, col("updated_at")).otherwise(col("created_at"))
    return (
        rows.withColumn("is_change", use_updated_at | has_changed)
        .groupBy(key)
        .agg(
            max_by(values, turn).alias("row"),
            min_by("created_at", turn).alias("created_at"),
            max_by(changed_at, when(col("is_change"), col(turn))).alias("updated_at"),
        )
        .select(
            key, "row.*", "created_at", "updated_at", lit(False).alias("is_pending")
        )
    )


def _compute_net_changes(
    history: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute each key's first write time, final values, and time of its last change, if any.

    The merge result depends only on these three aggregates, so no key's history needs to be
    sorted or collected.
    """
    value_columns = [
        name for name in history.columns if name != key and name not in order_by
    ]
    writes = history.select(
        key,
        struct(*value_columns).alias("version"),
        struct(*order_by).alias("place"),
        col(order_by[0]).alias("at"),
    )
    final_states = writes.groupBy(key).agg(
        max_by("version", "place").alias("final"), F.min("at").alias("first_at")
    )
    last_differing_writes = (
        join_skewed(writes, final_states, key)
        .filter(~col("version").eqNullSafe(col("final")))
        .groupBy(key)
        .agg(F.max("place").alias("last_other"))
    )
    last_change_times = (
        join_skewed(writes, last_differing_writes, key)
        .filter(col("place") > col("last_other"))
        .groupBy(key)
        .agg(F.min("at").alias("settled_at"))
    )
    return final_states.join(last_change_times, key, "left")


def _apply_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    value_columns = changes.schema["final"].dataType.names
    current = target.select(
        key, struct(*value_columns).alias("current"), "created_at", "updated_at"
    )
    is_new = col("current").isNull()
    has_changed = col("final").isNotNull() & ~col("final").eqNullSafe(col("current"))
    merged = current.join(changes, key, "full").select(
        key,
        coalesce("final", "current").alias("row"),
        when(is_new, col("first_at")).otherwise(col("created_at")).alias("created_at"),
        coalesce("settled_at", when(has_changed, col("first_at")), "updated_at").alias(
            "updated_at"
        ),
    )
    return merged.select(key, "row.*", "created_at", "updated_at")
