"""UTC date and timestamp functions, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    year,
)

# ISO 8601 components. Spark's cast alone would also accept "2024" or "12:30" as a timestamp.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"[T ]\d{2}:\d{2}"
_SECOND_PATTERN = r":\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r" ?(?:Z|[+-]\d{2}(?::?\d{2})?)"
_ISO_PATTERN = rf"^\s*(({_DATE_PATTERN})(?:{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?(?:{_OFFSET_PATTERN})?)?)\s*$"
# Fast paths for the two most common formats, which need no regex extraction.
_NAIVE_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}\z"
_ZONED_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_OFFSET_PATTERN}\z"
)
# Defaults for partial ISO strings, matched by length: midnight, zero seconds, then the UTC zone.
_DEFAULT_SUFFIXES = {r"^.{10}$": "T00:00", r"^.{16}(?!:)": ":00", r"^.{19}[.\d]*$": "Z"}

_SECONDS_PER_DAY = 86_400


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC; null if malformed or out of range."""
    normalized = regexp_extract(text, _ISO_PATTERN, 1)
    for pattern, suffix in _DEFAULT_SUFFIXES.items():
        normalized = regexp_replace(normalized, pattern, f"$0{suffix}")
    return (
        when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), concat(text, lit("Z")))
        .when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_PATTERN), normalized)
        .try_cast("timestamp")
    )


def parse_day(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string; null if malformed or out of range."""
    return regexp_extract(text, _ISO_PATTERN, 2).try_cast("date")


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(date).cast("long") * _SECONDS_PER_DAY)


def utc_clock(instant: Column) -> Column:
    """Format a timestamp's UTC time of day as ``HH:mm:ss``, truncating fractional seconds."""
    second_of_day = pmod(unix_seconds(instant), lit(_SECONDS_PER_DAY))
    parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    hours, minutes, seconds = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_start(month: Column) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return concat(month, lit("-01")).try_cast("date")


def month_index(month: Column) -> Column:
    """Convert a ``yyyy-MM`` month to an integer index, so consecutive months differ by one."""
    start = month_start(month)
    return year(start) * 12 + F.month(start) - 1


def format_month_index(index: Column) -> Column:
    """Format a ``month_index`` value as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)
