"""Strict timestamp parsing and UTC date and time helpers."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import floor_div
from kerbline.functions.text import extract_full_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]++)?)?"
# Group 1 is the local datetime and group 2 its UTC offset. A date-only value cannot have a zone.
_ISO_TIMESTAMP = rf"({_DATE}(?:[T ]{_TIME}|(?![Z+-])))(?:Z|([+-]{_HOUR_MINUTE}))?"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp; return null if blank or malformed.

    The time defaults to midnight and the zone to UTC. A plain cast is too lenient (it accepts
    `2026` and `12:30:00`), uses the session time zone, and rejects offsets beyond 18 hours.
    """
    local_ts = extract_full_match(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")
    # Limit the cost of a second regex match to the few strings with a sign after the date.
    has_offset = F.contains(text, F.lit("+")) | (
        F.locate("-", text, len("yyyy-MM-ddT")) > 0
    )
    offset = F.when(has_offset, extract_full_match(text, _ISO_TIMESTAMP, 2)).try_cast(
        "interval hour to minute"
    )
    zero_offset = F.expr("interval 0 minutes")
    since_epoch = (
        local_ts
        - F.expr("timestamp_ntz '1970-01-01'")
        - F.coalesce(offset, zero_offset)
    )
    return F.timestamp_micros(
        F.call_function("div", since_epoch, F.expr("interval 1 microsecond"))
    )


def may_be_between(
    column_name: str, start: datetime, end: datetime | None = None
) -> Column:
    """Build a coarse filter on timestamp strings that keeps every value from `start` to `end`.

    Compares the date prefix as a string, with a one-day margin for the offset, so the predicate
    can be pushed down to Parquet statistics. Strings with leading whitespace sort outside the
    digit range and always pass.
    """
    column = F.col(column_name)
    one_day = timedelta(days=1)
    meets_lower_bound = (column >= (start - one_day).date().isoformat()) | (
        column < "0"
    )
    if end is None:
        return meets_lower_bound
    return meets_lower_bound & (
        (column < (end + 2 * one_day).date().isoformat()) | (column >= ":")
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), MICROS_PER_HOUR)


def hour_start(hours_since_epoch: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_micros(hours_since_epoch * MICROS_PER_HOUR)


def day_start(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_micros(F.unix_date(day) * MICROS_PER_DAY)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return F.date_format(utc_day(timestamp), "yyyy-MM")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)
