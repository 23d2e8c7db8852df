"""Parquet-backed and Kafka topics. Both are read as `message_id, sent_at, msg_key, msg_value`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)

from chalkline.operators.numbering import next_id
from chalkline.schemas import LONG, TOPIC_MESSAGES, build_struct
from chalkline.sources.batching import load_stream
from chalkline.sources.tables import ParquetTable, SnapshotTable

KAFKA_SCHEME = "kafka://"

_POSITION_SCHEMA = build_struct(sent_micros=LONG, message_id=LONG)
_KAFKA_OFFSET_BITS = 48


class FolderTopic:
    """A topic backed by a Parquet directory, ordered by `sent_at` and then `message_id`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ParquetTable(spark, path, TOPIC_MESSAGES)

    def publish(self, messages: DataFrame) -> None:
        """Append `msg_key, msg_value` rows, blocking until all of them are committed."""
        message_id = monotonically_increasing_id() + next_id(self.read(), "message_id")
        self.table.append(
            messages.withColumns(
                {"message_id": message_id, "sent_at": current_timestamp()}
            )
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.table.read()

    def subscribe(
        self,
        starting: str = "earliest",
        checkpoint_dir: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream messages from the start ('earliest') or end ('latest') of the topic.

        For 'latest', the end position is saved in `checkpoint_dir` on the first run, so a restart
        does not skip messages published since. Each micro-batch reads at most `batch_limit` files.
        """
        if starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {starting!r}"
            )
        if starting == "latest" and checkpoint_dir is None:
            raise ValueError(
                "Starting from the latest message needs the consumer's checkpoint."
            )
        stream = self.table.read_stream(batch_limit)
        end_position = (
            self._end_at_first_start(checkpoint_dir) if starting == "latest" else None
        )
        if end_position is None:
            return stream
        sent_at = timestamp_micros(lit(end_position.sent_micros))
        return stream.filter(
            (col("sent_at") > sent_at)
            | (
                (col("sent_at") == sent_at)
                & (col("message_id") > end_position.message_id)
            )
        )

    def _end_at_first_start(self, checkpoint_dir: str) -> Row | None:
        position_table = SnapshotTable(
            self.table.spark,
            f"{checkpoint_dir}/topic_end",
            build_struct(end=_POSITION_SCHEMA),
        )
        if not position_table.is_written():
            position = struct(unix_micros("sent_at").alias("sent_micros"), "message_id")
            position_table.write_version(self.read().agg(F.max(position).alias("end")))
        return position_table.read().first().end


class KafkaTopic:
    """A Kafka topic. Requires the spark-sql-kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages: DataFrame) -> None:
        """Send `msg_key, msg_value` rows, blocking until all in-sync replicas acknowledge them."""
        options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
            **self.options,
        }
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self.options
        )
        return from_kafka_records(reader.load())

    def subscribe(
        self,
        starting: str = "earliest",
        checkpoint_dir: str | None = None,
        batch_limit: int | None = None,
    ) -> DataFrame:
        """Stream messages, at most `batch_limit` per micro-batch.

        The connector itself records the starting offsets in the stream's checkpoint.
        """
        options = {"subscribe": self.name, "startingOffsets": starting, **self.options}
        reader = self.spark.readStream.format("kafka").options(**options)
        return from_kafka_records(
            load_stream(reader, batch_limit, "maxOffsetsPerTrigger")
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open the topic at `address`, either `kafka://<servers>/<name>` or a directory path."""
    if address.startswith(KAFKA_SCHEME):
        bootstrap_servers, name = address.removeprefix(KAFKA_SCHEME).split("/", 1)
        return KafkaTopic(spark, bootstrap_servers, name)
    return FolderTopic(spark, address)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Serialize messages to the UTF-8 `key, value` columns expected by the Kafka sink."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving `message_id` from the partition and offset."""
    partition_bits = shiftleft(col("partition").cast(LONG), _KAFKA_OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
