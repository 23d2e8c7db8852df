"""Sequential ids and running totals without a single-partition window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from chalkline.session import checkpoint_df

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id in `df` plus one, or 1 if it is empty."""
    max_id = df.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def with_running_total(
    df: DataFrame, value_column: str, order_by: str, total_column: str
) -> DataFrame:
    """Add the cumulative sum of the integer `value_column`, ordered by `order_by`."""
    sorted_df = checkpoint_df(
        df.orderBy(order_by).withColumn("partition", spark_partition_id())
    )
    offset = _partition_offset(sorted_df, col("partition"), col(value_column))
    local_cumsum = F.sum(value_column).over(
        Window.partitionBy("partition").orderBy(order_by)
    )
    return sorted_df.withColumn(total_column, offset + local_cumsum).drop("partition")


def number_rows(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Assign consecutive ids beginning at `start`, ordered by `order_by`.

    The rows are range-sorted and checkpointed, so ids stay stable after executor loss. Each id is
    the row's index in its partition plus the sizes of the preceding partitions; only those sizes
    are collected. `order_by` should be unique, because tied rows end up in the same partition.
    """
    sorted_df = checkpoint_df(
        df.orderBy(*order_by).withColumn(id_column, monotonically_increasing_id())
    )
    partition_id = shiftright(id_column, _ROW_BITS).cast("int")
    row_index = col(id_column).bitwiseAND((1 << _ROW_BITS) - 1)
    offset = _partition_offset(sorted_df, partition_id, lit(1))
    return sorted_df.withColumn(id_column, offset + row_index + start)


def _partition_offset(
    sorted_df: DataFrame, partition_id: Column, value: Column
) -> Column:
    sums = dict(sorted_df.groupBy(partition_id).agg(F.sum(value)).collect())
    offsets = accumulate(
        (sums.get(index) or 0 for index in range(max(sums, default=0))), initial=0
    )
    # A single JSON literal is constant-folded into an array, regardless of the partition count.
    return from_json(lit(json.dumps(list(offsets))), "array<bigint>")[partition_id]
