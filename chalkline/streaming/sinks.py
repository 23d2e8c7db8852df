"""Idempotent micro-batch sinks. Replaying a batch leaves the output unchanged."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, xxhash64
from pyspark.sql.types import StructType

from chalkline.operators.joins import broadcast_if_small, join_skewed
from chalkline.operators.ranking import last_per_key
from chalkline.schemas import LONG, build_struct
from chalkline.session import checkpoint_df
from chalkline.sources import files
from chalkline.sources.jdbc import JdbcTable
from chalkline.sources.tables import ParquetTable, create_empty_df

COMPACTION_INTERVAL = 50

Transform = Callable[[DataFrame], DataFrame]


class BatchLog:
    """An append-only table partitioned by batch. A replay overwrites only its own partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.is_partitioned = bool(partition_by)
        self.table = ParquetTable(
            spark,
            path,
            build_struct(schema, batch_id=LONG),
            [*partition_by, "batch_id"],
        )

    def write(self, df: DataFrame, batch_id: int, *, clustered: bool = False) -> None:
        """Write one batch. Set `clustered` if its rows are already clustered by partition."""
        skip_shuffle = clustered or not self.is_partitioned
        self.table.overwrite_partitions(
            _with_batch_id(df, batch_id), clustered=skip_shuffle
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch_id")


class CompactedLog(BatchLog):
    """A `BatchLog` with periodic compaction, which keeps reads cheap as batches accumulate.

    In every batch for which `is_compaction` is true, the writer must include the `live_rows` of the
    partitions that it writes. Earlier batches of those partitions are never read after that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
        compact_every: int,
    ):
        super().__init__(spark, path, schema, partition_by)
        self.compact_every = compact_every

    def is_compaction(self, batch_id: int) -> bool:
        """Return whether this batch supersedes earlier batches in the partitions it writes."""
        return (batch_id + 1) % self.compact_every == 0

    def read(self) -> DataFrame:
        return self.live_rows().drop("batch_id")

    def live_rows(
        self, partitions: Iterable[str] | None = None, before_batch: float = math.inf
    ) -> DataFrame:
        """Return the rows not superseded before `before_batch`, from `partitions` (default all)."""
        spark = self.table.spark
        path = self.table.path
        partition_col = self.table.partition_by[0]
        prefixes = [""]
        if self.is_partitioned:
            values = (
                files.list_partition_values(spark, path, partition_col)
                if partitions is None
                else partitions
            )
            prefixes = [f"{partition_col}={value}/" for value in values]
        return self.table.read_partitions(
            f"{prefix}batch_id={batch_id}"
            for prefix in prefixes
            for batch_id in self._live_batches(f"{path}/{prefix}", before_batch)
        )

    def _live_batches(self, partition_dir: str, before_batch: float) -> list[int]:
        stored_ids = map(
            int,
            files.list_partition_values(self.table.spark, partition_dir, "batch_id"),
        )
        prior_ids = [batch_id for batch_id in stored_ids if batch_id < before_batch]
        last_compaction_id = max(
            filter(self.is_compaction, prior_ids), default=-math.inf
        )
        return [batch_id for batch_id in prior_ids if batch_id >= last_compaction_id]


class KeyedTable:
    """A merge-on-read table with one current row per key. Write cost scales with batch size.

    A batch appends only changed rows, and readers take each key's latest version or merge its
    versions with `resolve`. The whole table is rewritten only once every `compact_every` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
        resolve: Transform | None = None,
    ):
        self.log = CompactedLog(spark, path, schema, [], compact_every)
        self.keys = list(keys)
        self.resolve = resolve or self._newest

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows before the first batch. Does nothing if the table is not empty."""
        if self.log.live_rows().isEmpty():
            self.log.write(df, -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows with distinct keys."""
        if self.log.is_compaction(batch_id):
            existing_df = self.log.live_rows(before_batch=batch_id)
            df = self.resolve(
                existing_df.union(
                    _with_batch_id(df, batch_id).select(*existing_df.columns)
                )
            )
        self.log.write(df, batch_id)

    def read(self, before_batch: float = math.inf) -> DataFrame:
        """Return the current rows, or the snapshot before `before_batch`, even on its replay."""
        return self.resolve(self.log.live_rows(before_batch=before_batch))

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(versions_df, self.keys, ["batch_id"]).drop("batch_id")


class PartialAggregates(CompactedLog):
    """Partial aggregates partitioned by period. Compaction combines them with `merge`."""

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        period: str,
        merge: Transform,
        compact_every: int,
    ):
        schema = template_df.schema.toNullable()
        super().__init__(
            template_df.sparkSession, path, schema, [period], compact_every
        )
        self.period = period
        self.merge = merge

    def add(self, partials_df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch's partial aggregates and return the affected periods."""
        periods = collect_set(col(self.period).cast("string")).alias("periods")
        if self.is_compaction(batch_id):
            partials_df = checkpoint_df(partials_df)
            existing_df = self.live_rows(
                partials_df.agg(periods).first().periods, batch_id
            )
            partials_df = self.merge(
                partials_df.unionByName(existing_df.drop("batch_id"))
            )
        observation = Observation()
        # Observe after the last shuffle, since Spark prunes the plan below an empty shuffle.
        clustered_df = partials_df.hint("rebalance", self.period).observe(
            observation, periods
        )
        self.write(clustered_df, batch_id, clustered=True)
        return observation.get["periods"]


class Rollup:
    """A materialized aggregate that stays exact for arbitrarily late rows, without streaming state.

    `summarize` reduces a batch to partial aggregates, which are logged by period (the first column
    of `partition_by`) and which `merge` can combine further. `finish` recomputes the result for
    only the periods that the batch affected. This suits results with few rows per period.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: StructType,
        partition_by: Sequence[str],
        summarize: Transform,
        merge: Transform,
        finish: Transform,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.summarize = summarize
        self.finish = finish
        template_df = summarize(create_empty_df(spark, input_schema))
        self.partials = PartialAggregates(
            f"{path}/partials", template_df, partition_by[0], merge, compact_every
        )
        result_schema = finish(template_df).schema.toNullable()
        self.result = ParquetTable(spark, f"{path}/result", result_schema, partition_by)

    def write(self, df: DataFrame, batch_id: int) -> list[str]:
        """Merge one batch into the result and return the affected periods."""
        if affected_periods := self.partials.add(self.summarize(df), batch_id):
            partials_df = self.partials.live_rows(affected_periods).drop("batch_id")
            self.result.overwrite_partitions(self.finish(partials_df))
        return affected_periods

    def read(self) -> DataFrame:
        """Return the materialized result."""
        return self.result.read()


class KeyedRollup:
    """A `Rollup` for results with many rows per period, such as one for each user.

    A batch recomputes and writes only the values of `keys` that it contains, and readers take each
    key's latest rows. Both the partial aggregates and the result must include the `keys` columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        input_schema: StructType,
        period: str,
        keys: Sequence[Column | str],
        summarize: Transform,
        merge: Transform,
        finish: Transform,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        # Hash collisions are harmless: colliding keys are just recomputed together.
        self.key_hash = xxhash64(period, *keys)
        self.scope = [period, "key_hash"]
        self.summarize = summarize
        self.finish = finish
        template_df = summarize(create_empty_df(spark, input_schema))
        self.partials = PartialAggregates(
            f"{path}/partials", template_df, period, merge, compact_every
        )
        result_schema = finish(template_df).schema.toNullable()
        self.result = CompactedLog(
            spark, f"{path}/result", result_schema, [period], compact_every
        )

    def write(self, df: DataFrame, batch_id: int) -> list[str]:
        """Merge one batch into the result and return the affected periods."""
        if affected_periods := self.partials.add(self.summarize(df), batch_id):
            partials_df = self.partials.live_rows(affected_periods).withColumn(
                "key_hash", self.key_hash
            )
            # After a compaction this covers every key in the periods, as the result log requires.
            batch_keys_df = (
                partials_df.filter(col("batch_id") == batch_id)
                .select(*self.scope)
                .distinct()
            )
            affected_df = partials_df.join(
                broadcast_if_small(batch_keys_df), self.scope, "left_semi"
            )
            self.result.write(
                self.finish(affected_df.drop("batch_id", "key_hash")), batch_id
            )
        return affected_periods

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Return the materialized result for `periods` (default all)."""
        versions_df = self.result.live_rows(periods).withColumn(
            "key_hash", self.key_hash
        )
        latest_batch_df = versions_df.groupBy(*self.scope).agg(
            F.max("batch_id").alias("batch_id")
        )
        current_df = join_skewed(
            versions_df, latest_batch_df, latest_batch_df.columns, "left_semi"
        )
        return current_df.select(*versions_df.columns).drop("batch_id", "key_hash")


class JdbcSink:
    """Appends batches to a database table, skipping rows already written by an earlier attempt.

    Rows include their `batch_id`; an index on that column keeps the lookup cheap.
    """

    def __init__(self, table: JdbcTable, key: str):
        self.table = table
        self.key = key

    def create(self, schema: StructType) -> None:
        """Create the table for rows of this schema if it does not exist."""
        self.table.append(_with_batch_id(create_empty_df(self.table.spark, schema), 0))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch, creating the table if it does not exist."""
        self.create(df.schema)
        existing_keys_df = (
            self.table.read().filter(col("batch_id") == batch_id).select(self.key)
        )
        self.table.append(
            _with_batch_id(df, batch_id).join(
                checkpoint_df(existing_keys_df), self.key, "left_anti"
            )
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch_id")


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast(LONG))
