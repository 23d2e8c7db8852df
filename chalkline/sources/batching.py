"""Micro-batch size limits for streaming sources.

Spark forms size-limited batches by file modification time or by offsets per Kafka partition. In
both cases batches may overlap in time, so a later batch can contain rows that arrived earlier.
Streams with a batch limit are therefore tagged in their column metadata, and jobs that depend on
arrival order reject them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

_BATCH_LIMIT_METADATA_KEY = "chalkline.batch_limit"


def load_stream(
    reader: DataStreamReader,
    batch_limit: int | None,
    limit_option: str = "maxFilesPerTrigger",
) -> DataFrame:
    """Load a stream. If `batch_limit` is given, set `limit_option` to it and tag the columns."""
    if batch_limit is None:
        return reader.load()
    stream = reader.option(limit_option, batch_limit).load()
    tagged_columns = (
        stream[name].alias(name, metadata={_BATCH_LIMIT_METADATA_KEY: batch_limit})
        for name in stream.columns
    )
    return stream.select(*tagged_columns)


def has_batch_limit(stream: DataFrame) -> bool:
    """Return whether any column is tagged as coming from a stream with a batch limit."""
    return any(_BATCH_LIMIT_METADATA_KEY in field.metadata for field in stream.schema)
