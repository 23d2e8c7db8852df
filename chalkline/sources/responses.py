"""Video platform API responses, landed as JSON Lines by an external poller."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, greatest, trim
from pyspark.sql.types import ArrayType

from chalkline.functions.dates import ISO_MICROSECONDS, as_utc
from chalkline.operators.projection import with_column_once
from chalkline.schemas import (
    API_RESPONSES,
    LONG,
    TEXT,
    TIMESTAMP,
    USER_INFO,
    VIDEO_PAGE,
    build_struct,
)

# Raw API field names. Field order must match USER_INFO and VIDEO_PAGE, as casts are positional.
_VERBATIM_RESPONSE_SCHEMA = build_struct(
    call_id=LONG,
    username=TEXT,
    step=TEXT,
    fetched_at=TIMESTAMP,
    userInfo=build_struct(
        user=build_struct(id=TEXT, nickname=TEXT, signature=TEXT),
        stats=build_struct(
            followerCount=LONG, followingCount=LONG, heartCount=LONG, videoCount=LONG
        ),
    ),
    videos=ArrayType(
        build_struct(
            id=TEXT,
            desc=TEXT,
            createTime=TEXT,
            stats=build_struct(
                diggCount=LONG, commentCount=LONG, playCount=LONG, shareCount=LONG
            ),
        )
    ),
)
_CALL_KEY_COLUMNS = ("call_id", "username", "fetched_at")


def write_responses(calls: DataFrame, path: str) -> None:
    """Append the responses to `path` as JSON Lines."""
    writer = calls.select(*API_RESPONSES.names).write.mode("append")
    writer.json(path, timestampFormat=ISO_MICROSECONDS)


def read_responses(
    spark: SparkSession,
    path: str,
    verbatim: bool = False,
    landed_after: datetime | None = None,
) -> DataFrame:
    """The responses in `folder`. Repeats stay; the other lines are `unreadable_responses`.

    With `verbatim`, the lines hold `userInfo` and `videos` as the API sent them. With
    `landed_after`, older files are not opened.
    """
    reader = spark.read.schema(_VERBATIM_RESPONSE_SCHEMA if verbatim else API_RESPONSES)
    responses = reader.json(path, **_modified_after_options(landed_after)).dropna(
        subset=_CALL_KEY_COLUMNS
    )
    if verbatim:
        responses = responses.withColumns(
            {
                "user_info": col("userInfo").cast(USER_INFO),
                "video_page": col("videos").cast(VIDEO_PAGE),
            }
        )
    return responses.select(*API_RESPONSES.names)


def unreadable_responses(
    spark: SparkSession,
    path: str,
    verbatim: bool = False,
    landed_after: datetime | None = None,
) -> DataFrame:
    """Return `file` and `line_text` for non-blank lines without a complete, parsable call key."""
    lines = spark.read.text(path, **_modified_after_options(landed_after)).filter(
        trim("value") != ""
    )
    parsed_call = from_json(
        "value", _VERBATIM_RESPONSE_SCHEMA if verbatim else API_RESPONSES
    )
    lines_with_file = lines.withColumn("file", col("_metadata.file_path"))
    has_null_key = greatest(*(col("call")[name].isNull() for name in _CALL_KEY_COLUMNS))
    malformed_df = with_column_once(lines_with_file, "call", parsed_call).filter(
        has_null_key
    )
    return malformed_df.select("file", col("value").alias("line_text"))


def _modified_after_options(landed_after: datetime | None) -> dict[str, str]:
    return (
        {"modifiedAfter": f"{as_utc(landed_after):%Y-%m-%dT%H:%M:%S}"}
        if landed_after
        else {}
    )
