"""Date and timestamp parsing, UTC conversion and time bucketing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_micros,
    when,
)

from chalkline.functions.cells import require_parsed

# Accepted date formats, in order of precedence.
DATE_FORMATS = ("YYYY-MM-DD", "MM.DD.YYYY", "MM/DD/YYYY", "DD.MM.YYYY", "DD/MM/YYYY")

# Spark's default JSON timestamp format only has millisecond precision.
ISO_MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_FIELD_PATTERNS = {
    "YYYY": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "DD": "(?:0[1-9]|[12][0-9]|3[01])",
}
_TIME_OF_DAY_PATTERN = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
_ISO_8601_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]++)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)
# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_typed_date(
    cell: Column, forms: Sequence[str] = DATE_FORMATS, strict: bool = False
) -> Column:
    """Parse a manually entered date as a timestamp, using the first valid match in `forms`.

    A time of day may follow the date. Any other input, including invalid calendar dates, returns
    null, or fails the job if `strict` is set.
    """
    text = trim(cell)
    parsed = coalesce(*(_parse_date_format(text, fmt) for fmt in forms))
    return require_parsed(parsed, cell, "a date") if strict else parsed


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    # Spark's cast accepts far more than ISO 8601, but only allows an offset after seconds.
    iso_text = regexp_extract(text, _ISO_8601_PATTERN, 0)
    return regexp_replace(iso_text, "^(.{16})(?=[Z+-])", "$1:00").try_cast("timestamp")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Return null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def format_month(moment: Column | str) -> Column:
    """Format a date or timestamp as YYYY-MM."""
    return date_format(moment, "yyyy-MM")


def utc_literal(moment: datetime) -> Column:
    """Create a timestamp literal, treating a naive datetime as UTC in any system time zone."""
    return lit(as_utc(moment))


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def to_microseconds(duration: timedelta) -> int:
    """Convert `duration` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_start(moment: Column | str, bucket_size: timedelta) -> Column:
    """Return the start of the epoch-aligned time bucket containing `moment`."""
    micros = unix_micros(moment)
    return timestamp_micros(micros - pmod(micros, lit(to_microseconds(bucket_size))))


def _parse_date_format(text: Column, fmt: str) -> Column:
    if any(fmt.count(field) != 1 for field in _FIELD_PATTERNS):
        raise ValueError(f"A date form needs YYYY, MM and DD once each: {fmt!r}")
    regex = re.sub(
        "YYYY|MM|DD", lambda match: _FIELD_PATTERNS[match[0]], re.escape(fmt)
    )
    fields = (
        substring(text, fmt.index(field) + 1, len(field)) for field in _FIELD_PATTERNS
    )
    iso_text = concat(concat_ws("-", *fields), substr(text, lit(len(fmt) + 1)))
    return when(
        text.rlike(rf"^{regex}{_TIME_OF_DAY_PATTERN}\z"), iso_text.try_cast("timestamp")
    )
