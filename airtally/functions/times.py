"""Timestamp parsing and date/time arithmetic in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    format_string,
    greatest,
    lit,
    ltrim,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from airtally.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Accepted format: yyyy-MM-dd HH:mm:ss, with a space or T separator, optional fractional seconds and an optional offset.
_TIMESTAMP_PREFIX_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d"
_PLAIN_TIMESTAMP_PATTERN = _TIMESTAMP_PREFIX_PATTERN + r"\z"
_TIMESTAMP_PATTERN = (
    _TIMESTAMP_PREFIX_PATTERN + r"(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)? *\z"
)
_NO_OFFSET_PATTERN = r"(:\d\d:[\d.]+) *\z"
_PLAIN_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_timestamp(column: str) -> Column:
    """Parse a timestamp string, assuming UTC if it has no offset. Return null for other formats and invalid dates.

    A plain cast is too permissive, accepting values such as ``2026`` or ``12:30``. Nearly all values have no fraction
    or offset, so a fast path converts them to epoch seconds via ``timestamp_ntz``, avoiding a per-row time zone lookup.
    """
    text = col(column)
    since_epoch = text.try_cast("timestamp_ntz") - expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    plain_ts = timestamp_seconds(since_epoch.cast("bigint"))
    zoned_ts = regexp_replace(text, _NO_OFFSET_PATTERN, "$1Z").try_cast("timestamp")
    return when(text.rlike(_PLAIN_TIMESTAMP_PATTERN), plain_ts).when(
        text.rlike(_TIMESTAMP_PATTERN), zoned_ts
    )


def is_earlier(column: str, other: str) -> Column:
    """Return true if the timestamp string in ``column`` is earlier than the one in ``other``, otherwise false or null.

    Strings in the same plain format sort chronologically, so most pairs can be compared without parsing.
    """
    same_separator = substring(column, 11, 1) == substring(other, 11, 1)
    is_comparable = (
        (octet_length(column) == _PLAIN_TIMESTAMP_LENGTH)
        & (octet_length(other) == _PLAIN_TIMESTAMP_LENGTH)
        & same_separator
    )
    return when(
        ~is_comparable | (col(column) < col(other)),
        parse_timestamp(column) < parse_timestamp(other),
    )


def parse_local_date(column: str) -> Column:
    """Parse the date part of a valid timestamp string, ignoring its offset."""
    return ltrim(column).try_cast("date")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``seconds`` that contains a timestamp."""
    return floor_div(unix_seconds(ts), seconds)


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(ts, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(ts), "month")


def start_of_day(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the duration in seconds, rounded half up, or 0 if ``end`` is null or not after ``start``."""
    rounded = call_function(
        "div",
        micros_between(start, end) + MICROS_PER_SECOND // 2,
        lit(MICROS_PER_SECOND),
    )
    return greatest(rounded, lit(0))


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO 8601 (``2026-06-12T00:00:00+00:00``), adding six fractional digits only if nonzero."""
    second_of_day = pmod(unix_seconds(ts), lit(SECONDS_PER_DAY))
    micros = pmod(unix_micros(ts), lit(MICROS_PER_SECOND))
    minute = floor_div(pmod(second_of_day, lit(SECONDS_PER_HOUR)), 60)
    return concat(
        utc_date(ts).cast("string"),
        format_string(
            "T%02d:%02d:%02d",
            floor_div(second_of_day, SECONDS_PER_HOUR),
            minute,
            pmod(second_of_day, lit(60)),
        ),
        when(micros > 0, format_string(".%06d", micros)).otherwise(""),
        lit("+00:00"),
    )
