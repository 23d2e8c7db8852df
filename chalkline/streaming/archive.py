"""Long-term archive of site events."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    pmod,
    to_date,
    when,
    xxhash64,
)

from chalkline.operators.joins import broadcast_if_small
from chalkline.plans.events.deliveries import EVENT_TYPES, is_event_type
from chalkline.schemas import DATE, SITE_EVENTS, TEXT, build_struct
from chalkline.sources import files
from chalkline.streaming.job import BatchedJob
from chalkline.streaming.sinks import BatchLog

_PARTITION_COLUMNS = ("event_date", "type")
_OTHER_TYPES = "other"


def type_partition() -> Column:
    """Return the `type` partition value: the event type if it is known, otherwise 'other'.

    Clients can send any string as a type, so the raw value is stored in a column, not in paths.
    """
    is_known = col("event_type").isin(*EVENT_TYPES)
    return when(is_known, col("event_type")).otherwise(_OTHER_TYPES)


def filter_by_event_type(df: DataFrame, event_type: str | None) -> DataFrame:
    """Filter to `event_type`, if given, pruning on the `type_partition` column, then drop it."""
    if event_type is not None:
        partition_value = event_type if event_type in EVENT_TYPES else _OTHER_TYPES
        df = df.filter((col("type") == partition_value) & is_event_type(event_type))
    return df.drop("type")


class EventArchive(BatchedJob):
    """Archive every delivery unchanged, partitioned by date, type and batch ID.

    Deliveries without an event time are partitioned by arrival date. `compact` merges a
    partition's batches up to n into batch -n-1, then writes the marker `_merged=n`. Readers use
    the markers to select batches, so an interrupted compaction does not affect their results.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = output
        schema = build_struct(SITE_EVENTS, event_date=DATE, type=TEXT)
        self.log = BatchLog(spark, output, schema, _PARTITION_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_date = to_date(coalesce("ts", "received_at"))
        archive_df = batch.withColumns(
            {"event_date": event_date, "type": type_partition()}
        )
        self.log.write(archive_df, batch_id)

    def read(
        self, event_type: str | None = None, *, with_files: bool = False
    ) -> DataFrame:
        """Read deliveries, optionally filtered by type. See `read_partitions` for `with_files`."""
        return filter_by_event_type(
            self._live_rows(with_files).drop("batch_id"), event_type
        )

    def dead_letters(self) -> DataFrame:
        """Return messages that could not be parsed as events, with their raw text in `props`."""
        is_malformed = (col("type") == _OTHER_TYPES) & col("event_id").isNull()
        return (
            self._live_rows()
            .filter(is_malformed)
            .select("delivery_id", "received_at", "props")
        )

    def compact(self, before: date, target_file_bytes: int = 512 << 20) -> None:
        """Compact partitions older than `before` that have more files than their size requires.

        The replaced files are never read again. Cleanup is left to the storage retention policy.
        """
        df = self._live_rows(with_files=True).filter(col("event_date") < before)
        file_sizes_df = df.select(
            *_PARTITION_COLUMNS, "batch_id", "file", "file_bytes"
        ).distinct()
        partition_stats_df = file_sizes_df.groupBy(*_PARTITION_COLUMNS).agg(
            F.max("batch_id").alias("last_batch"),
            count("*").alias("files"),
            ceil(F.sum("file_bytes") / target_file_bytes).alias("needed"),
        )
        needs_compaction = (col("files") > col("needed")) & (col("last_batch") >= 0)
        fragmented_df = broadcast_if_small(partition_stats_df.filter(needs_compaction))
        compacted_df = (
            df.join(fragmented_df, list(_PARTITION_COLUMNS))
            .repartition(*_PARTITION_COLUMNS, pmod(xxhash64("file"), "needed"))
            .withColumn("batch_id", -col("last_batch") - 1)
        )
        self.log.table.overwrite_partitions(compacted_df, clustered=True)
        for day, event_type, last_batch in fragmented_df.select(
            *_PARTITION_COLUMNS, "last_batch"
        ).collect():
            marker_path = (
                f"{self.path}/event_date={day}/type={event_type}/_merged={last_batch}"
            )
            files.make_folder(self.spark, marker_path)

    def _live_rows(self, with_files: bool = False) -> DataFrame:
        return self.log.table.read_partitions(
            self._live_folders(), with_files=with_files
        )

    def _live_folders(self) -> Iterator[str]:
        def list_values(parent: str, column: str) -> list[str]:
            return files.list_partition_values(
                self.spark, f"{self.path}/{parent}", column
            )

        for day in list_values("", "event_date"):
            for event_type in list_values(f"event_date={day}", "type"):
                partition = f"event_date={day}/type={event_type}"
                last_compacted_id = max(
                    map(int, list_values(partition, "_merged")), default=-1
                )
                for batch_id in map(int, list_values(partition, "batch_id")):
                    if (
                        batch_id > last_compacted_id
                        or batch_id == -last_compacted_id - 1
                    ):
                        yield f"{partition}/batch_id={batch_id}"
