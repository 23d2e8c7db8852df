"""Encode and decode topic messages, which use the JSON envelope `{"type": ..., "data": {...}}`.

All transformations are row-wise, so they support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructType, VariantType

from chalkline.functions.dates import (
    ISO_MICROSECONDS,
    from_epoch_seconds,
    parse_iso_time,
)
from chalkline.functions.social import engagement_score
from chalkline.operators.projection import with_column_once
from chalkline.schemas import TEXT, TIMESTAMP, USER_PROFILE, VIDEOS, build_struct

VIDEO_TYPE = "video_data"
USER_TYPE = "user_data"

_PAYLOAD_SCHEMAS = {VIDEO_TYPE: VIDEOS, USER_TYPE: USER_PROFILE}
_WRITE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_MICROSECONDS}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}

# Patterns for a number the parser may have normalized, and for the next numeric token in raw JSON.
_NORMALIZED_NUMBER_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|"-?Infinity"|0)\z'
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'


def encode_videos(videos: DataFrame) -> DataFrame:
    """Serialize each video to a `msg_key, msg_value` row, keyed by id."""
    return _encode(videos, VIDEO_TYPE, "id")


def encode_users(users: DataFrame) -> DataFrame:
    """Serialize each user to a `msg_key, msg_value` row, keyed by username."""
    return _encode(users, USER_TYPE, "username")


def decode(messages: DataFrame, *payload_schemas: StructType) -> DataFrame:
    """Parse each message once, adding `route` and a `data` struct of the `payload_schemas` fields.

    The route is the message type if recognized, 'other' for any other JSON object, and 'malformed'
    otherwise. Missing fields and type mismatches become null. Timestamps may be ISO 8601 strings or
    integer epoch seconds. Numbers in string fields keep their original formatting.
    """
    field_types = {
        field.name: field.dataType for schema in payload_schemas for field in schema
    }
    raw_types = {
        name: VariantType() if dtype == TIMESTAMP else dtype
        for name, dtype in field_types.items()
    }
    parsed = _parse_json_objects(
        messages, build_struct(type=TEXT, data=build_struct(**raw_types))
    )

    def decode_field(name: str) -> Column:
        value = col("envelope.data")[name]
        if field_types[name] == TEXT:
            value = when(
                value.rlike(_NORMALIZED_NUMBER_PATTERN), _extract_raw_field(name)
            ).otherwise(value)
        return (
            _parse_timestamp(value) if field_types[name] == TIMESTAMP else value
        ).alias(name)

    route = (
        when(col("envelope").isNull(), "malformed")
        .when(col("envelope.type").isin(*_PAYLOAD_SCHEMAS), col("envelope.type"))
        .otherwise("other")
    )
    data = struct(*(decode_field(name) for name in field_types))
    return parsed.select(*messages.columns, route.alias("route"), data.alias("data"))


def route_messages(messages: DataFrame) -> DataFrame:
    """Decode messages using the payload schemas of all known message types."""
    return decode(messages, *_PAYLOAD_SCHEMAS.values())


def extract_payloads(decoded: DataFrame, message_type: str) -> DataFrame:
    """Select `message_id, sent_at, msg_key` and the payload fields for one message type."""
    fields = (
        col("data")[name].alias(name) for name in _PAYLOAD_SCHEMAS[message_type].names
    )
    matching_messages = decoded.filter(col("route") == message_type)
    return matching_messages.select("message_id", "sent_at", "msg_key", *fields)


def video_messages(messages: DataFrame) -> DataFrame:
    """Return decoded video messages, including duplicates from resends."""
    return extract_payloads(decode(messages, VIDEOS), VIDEO_TYPE)


def user_messages(messages: DataFrame) -> DataFrame:
    """Return decoded user messages, including duplicates from resends."""
    return extract_payloads(decode(messages, USER_PROFILE), USER_TYPE)


def scored_videos(messages: DataFrame) -> DataFrame:
    """Return video messages with an `engagement_score`, computed with `guarded=False`."""
    return video_messages(messages).withColumn(
        "engagement_score", engagement_score(guarded=False)
    )


def _encode(df: DataFrame, message_type: str, key: str) -> DataFrame:
    envelope = struct(lit(message_type).alias("type"), struct("*").alias("data"))
    return df.select(
        col(key).alias("msg_key"), to_json(envelope, _WRITE_OPTIONS).alias("msg_value")
    )


def _parse_json_objects(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add `envelope`, which is null unless the whole message is one valid JSON object.

    from_json ignores content after the first value, so each message is wrapped in an object with a
    trailing sentinel field that the parser must reach. It also continues past both syntax errors
    and type mismatches, so the few messages with errors are reparsed to check only their syntax.
    A message containing `]` could close the wrapper early, so it must also parse inside a second
    wrapper that has no array.
    """
    array_wrapped = concat(
        lit('{"values":['), col("msg_value"), lit('],"closed":true}')
    )
    sentinel_schema = build_struct(closed=BooleanType())
    wrapper_schema = build_struct(
        sentinel_schema, values=ArrayType(schema), faulty=TEXT
    )
    parsed = with_column_once(
        messages,
        "frame",
        from_json(array_wrapped, wrapper_schema, _STRICT_JSON_OPTIONS),
    )
    is_valid = when(col("frame.faulty").isNull(), col("frame.closed")).otherwise(
        from_json(array_wrapped, sentinel_schema, _STRICT_JSON_OPTIONS)["closed"]
    )
    object_wrapped = concat(lit('{"value":'), col("msg_value"), lit(',"closed":true}'))
    is_wrapper_intact = when(
        col("msg_value").contains("]"),
        from_json(object_wrapped, sentinel_schema, _STRICT_JSON_OPTIONS)["closed"],
    ).otherwise(True)
    is_single_value = is_valid & is_wrapper_intact & (size("frame.values") == 1)
    return with_column_once(
        parsed, "envelope", when(is_single_value, get("frame.values", 0))
    )


def _extract_raw_field(name: str) -> Column:
    """Extract a payload field, quoting all numbers first to preserve their original formatting."""
    quoted_json = regexp_replace("msg_value", _NEXT_NUMBER_PATTERN, '$1"$2"')
    return get_json_object(quoted_json, f"$.data.{name}")


def _parse_timestamp(value: Column) -> Column:
    seconds = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
    return coalesce(parse_iso_time(value.cast("string")), from_epoch_seconds(seconds))
