"""Base classes and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from chalkline.functions.dates import to_microseconds
from chalkline.sources import files
from chalkline.sources.batching import has_batch_limit
from chalkline.sources.tables import ParquetTable

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def format_interval(duration: timedelta) -> str:
    """Format `duration` as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_microseconds(duration)} microseconds"


class StreamJob(ABC):
    """Base class for a streaming query and its sinks, independent of the source.

    A checkpoint is tied to its outputs: reuse both to resume, or replace both to replay.
    Jobs that set `needs_arrival_order` reject streams with a batch limit, which can reorder rows.
    """

    output_mode = "append"
    needs_arrival_order = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer to send the prepared stream to the job's sinks."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def owns_rows(self) -> bool:
        """Return whether existing output would conflict with batches from a new checkpoint."""
        return not self.read().isEmpty()

    def start(
        self, stream: DataFrame, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`, or with `availableNow` if omitted."""
        if self.needs_arrival_order and has_batch_limit(stream):
            raise ValueError(
                f"{type(self).__name__} needs rows in order of arrival, so it takes no batch limit."
            )
        if (
            not files.exists(stream.sparkSession, f"{checkpoint}/metadata")
            and self.owns_rows()
        ):
            raise ValueError(
                f"The output holds rows from another checkpoint than {checkpoint}."
            )
        trigger = (
            {"processingTime": format_interval(every)}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return self.attach_sink(writer).start(checkpointLocation=checkpoint)

    def catch_up(self, stream: DataFrame, checkpoint: str) -> None:
        """Process the data that arrived since the last run with this checkpoint, then stop."""
        self.start(stream, checkpoint).awaitTermination()


class AppendJob(StreamJob):
    """A job that appends to a Parquet directory, or to the console if `output` is 'console'."""

    schema: StructType

    def __init__(self, spark: SparkSession, output: str):
        self.table = ParquetTable(spark, output, self.schema)

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.table.path == "console":
            return writer.format("console")
        return writer.format("parquet").option("path", self.table.path)

    def read(self) -> DataFrame:
        return self.table.read()


class BatchedJob(StreamJob):
    """A job that writes each micro-batch through `foreachBatch`."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. The batch is retried after a failure."""

    def attach_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._write_adaptively)

    def _write_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) to plan a stateful batch. That plan is now
        # fixed, so re-enable AQE: downstream joins and writes rely on it to handle skewed keys.
        conf = batch.sparkSession.conf
        previous_value = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, True)
        try:
            self.write_batch(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, previous_value)


@contextmanager
def computed_once(batch: DataFrame, counted: str = "*") -> Iterator[int]:
    """Cache and materialize a batch for writing to multiple sinks, and unpersist it on exit.

    Yields the row count, or the number of non-null values in the column `counted` if given.
    """
    row_count = batch.persist().agg(count(counted)).first()[0]
    try:
        yield row_count
    finally:
        batch.unpersist()
