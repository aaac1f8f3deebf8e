"""Parse timestamp strings with mixed UTC offsets, independently of the session time zone.

Two formats are supported: ``2023-04-01 00:30:00.000 +0200`` and ``2023-04-01T00:30:00+02:00``. Spark's
casts are fast but lenient, so ``is_valid_timestamp`` validates the format once. The other parsers only
cast and expect validated input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    lit,
    struct,
    to_csv,
    try_to_timestamp,
    when,
)

from meteospark.functions.missing import is_missing_text

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR
MAX_OFFSET_HOURS = 18

# Special format name that matches any ISO 8601-style date or timestamp, with or without a time zone.
ISO = "iso"

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SPACE_SEPARATED_PATTERN = (
    rf" {_TIME_PATTERN}\.\d\d\d [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)"
)
_T_SEPARATED_PATTERN = rf"T{_TIME_PATTERN}[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:{_SPACE_SEPARATED_PATTERN}|{_T_SEPARATED_PATTERN})\z"
)
# Spark's cast only ignores a time zone suffix if it follows the seconds field.
_ZONE_SUFFIX_PATTERN = r"(?<=:\d\d) ?(?:Z|[+-]\d\d(?::?\d\d)?)\z"


def is_valid_timestamp(text: str) -> Column:
    """Check whether the entire string is a valid date, time and offset in a supported format; never null."""
    return expr(
        f"try_cast({text} AS DATE) IS NOT NULL AND {text} RLIKE r'{_TIMESTAMP_PATTERN}'"
    )


def is_malformed_timestamp(text: str) -> Column:
    """Check whether a value is present but is not a valid timestamp."""
    return ~(is_missing_text(text) | is_valid_timestamp(text))


def local_date(text: str) -> Column:
    return expr(f"try_cast({text} AS DATE)")


def local_time(text: str) -> Column:
    """Parse the local time, dropping the offset (the last six characters in both formats)."""
    return expr(f"try_cast(left({text}, octet_length({text}) - 6) AS TIMESTAMP_NTZ)")


def instant(text: str) -> Column:
    return expr(f"try_cast({text} AS TIMESTAMP)")


def offset_minutes(text: str) -> Column:
    """Return the UTC offset in minutes, positive east of UTC."""
    signed_hhmm = f"try_cast(replace(right({text}, 6), ':', '') AS INT)"
    return expr(f"CAST({signed_hhmm} DIV 100 * 60 + {signed_hhmm} % 100 AS INT)")


def period_index(timestamp: str, period_millis: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return expr(f"floor(unix_millis({timestamp}) / {period_millis})")


def utc_date(timestamp: str, offset_hours: int = 0) -> Column:
    """Return the date of a timestamp at a UTC offset of ``offset_hours``."""
    shifted_millis = f"unix_millis({timestamp}) + {offset_hours * MILLIS_PER_HOUR}"
    return expr(
        f"date_from_unix_date(CAST(floor(({shifted_millis}) / {MILLIS_PER_DAY}) AS INT))"
    )


def possible_local_dates(timestamp: str) -> Column:
    """Return the two or three local dates a timestamp can have across all valid UTC offsets."""
    offsets = (-MAX_OFFSET_HOURS, 0, MAX_OFFSET_HOURS)
    return array_distinct(array(*(utc_date(timestamp, offset) for offset in offsets)))


def normalize_timestamp(text: str, formats: Sequence[str]) -> Column:
    """Convert a string in one of ``formats`` to the canonical format, keeping its local time with a zero offset.

    Each format is ``ISO`` or a datetime pattern without a time zone. Strings that are already valid timestamps,
    or that match no format, are left unchanged.
    """

    # Parse and format in UTC to preserve times that fall in a DST gap of the session time zone.
    def parse_with_format(fmt: str) -> Column:
        if fmt == ISO:
            wall_clock = f"try_cast(regexp_replace({text}, r'{_ZONE_SUFFIX_PATTERN}', '') AS TIMESTAMP_NTZ)"
            return expr(f"try_cast(string({wall_clock}) || 'Z' AS TIMESTAMP)")
        return try_to_timestamp(expr(f"{text} || ' Z'"), lit(f"{fmt} X"))

    parsed = coalesce(*map(parse_with_format, formats))
    formatted = to_csv(
        struct(parsed),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS xx", "timeZone": "UTC"},
    )
    return when(~is_valid_timestamp(text) & parsed.isNotNull(), formatted).otherwise(
        expr(text)
    )
