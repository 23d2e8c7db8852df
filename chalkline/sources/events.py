"""Streaming source for site events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from chalkline.operators.projection import with_column_once
from chalkline.schemas import SITE_EVENTS
from chalkline.sources.tables import ParquetTable
from chalkline.sources.topics import KAFKA_SCHEME, open_topic


def stream_deliveries(
    spark: SparkSession, address: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream deliveries from a Parquet directory, or as JSON from `kafka://<servers>/<topic>`."""
    if address.startswith(KAFKA_SCHEME):
        return deliveries_from_messages(
            open_topic(spark, address).subscribe(batch_limit=batch_limit)
        )
    return ParquetTable(spark, address, SITE_EVENTS).read_stream(batch_limit)


def deliveries_from_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into one delivery, using the broker timestamp as `received_at`.

    A message without a parsable `event_id` becomes a dead-letter record: `props` holds the raw
    payload and the other event fields are null.
    """
    parsed_df = with_column_once(messages, "event", from_json("msg_value", SITE_EVENTS))
    has_event_id = col("event.event_id").isNotNull()
    columns = {
        name: when(has_event_id, col("event")[name]) for name in SITE_EVENTS.names
    }
    columns["props"] = columns["props"].otherwise(col("msg_value"))
    columns |= {"delivery_id": col("message_id"), "received_at": col("sent_at")}
    return parsed_df.select(*(column.alias(name) for name, column in columns.items()))
