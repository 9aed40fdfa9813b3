"""Timestamp parsing and UTC date/time expressions.

Date and time fields are derived from the Unix epoch, so results do not depend on the session time zone.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000


def _make_byte_slicer(text: Column) -> Callable[[int, int], Column]:
    """Return a function that slices ``text`` by byte position. Timestamps are ASCII, so Spark need not count characters."""
    encoded = text.cast("binary")
    return lambda start, length: F.substring(encoded, start, length).cast("string")


def _parse_offset_minutes(text: Column) -> Column:
    """Parse a trailing ``±hh:mm`` offset into minutes. Returns null if there is none."""
    substr = _make_byte_slicer(text)
    sign = substr(-6, 1)
    abs_minutes = substr(-5, 2).try_cast("int") * 60 + substr(-2, 2).try_cast("int")
    return F.when(sign == "+", 1).when(sign == "-", -1) * abs_minutes


def parse_instant(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[T ]hh:mm:ss[.fff][Z|±hh:mm]`` into a timestamp, or null if invalid. Defaults to UTC.

    This is the most expensive step of most jobs. Spark's cast spends most of its time on the time zone, so
    values without fractional seconds are cast as local time and the offset is subtracted afterwards.
    """
    text = F.trim(text)
    substr = _make_byte_slicer(text)
    length = F.octet_length(text)
    has_z_suffix = text.endswith("Z")
    parsed_offset = _parse_offset_minutes(text)
    local_since_epoch = substr(1, 19).try_cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    offset = F.when(length == 25, parsed_offset).when(
        length == F.when(has_z_suffix, 20).otherwise(19), 0
    )
    text_with_zone = F.when(has_z_suffix | parsed_offset.isNotNull(), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return (
        # The cast alone would also accept a bare year or date.
        F.when(substr(17, 1) != ":", None)
        .when(substr(20, 1) == ".", text_with_zone.try_cast("timestamp"))
        .otherwise(F.timestamp_seconds(local_since_epoch.cast("long") - offset * 60))
    )


def offset_minutes(text: Column | str) -> Column:
    """Return the UTC offset of a valid timestamp string in minutes, negative west of Greenwich and 0 if absent."""
    return F.coalesce(_parse_offset_minutes(F.trim(text)), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND)


def within_hours(start: Column | str, end: Column | str, hours: int) -> Column:
    """Return whether ``end`` is at most ``hours`` after ``start``."""
    return (
        F.unix_micros(end) - F.unix_micros(start)
        <= hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch. Consecutive hours differ by one."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return F.timestamp_seconds(hour * SECONDS_PER_HOUR)


def epoch_hour_to_date(hour: Column) -> Column:
    """Convert an epoch hour to its UTC date."""
    return F.date_from_unix_date(F.floor(hour / HOURS_PER_DAY).cast("int"))


def epoch_hour_to_hour_of_day(hour: Column) -> Column:
    """Convert an epoch hour to its UTC hour of day, 0 to 23."""
    return F.pmod(hour, F.lit(HOURS_PER_DAY)).cast("int")


def start_of_day(date: Column) -> Column:
    """Return the timestamp at midnight UTC on a date."""
    return hour_start(F.unix_date(date).cast("long") * HOURS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / (HOURS_PER_DAY * SECONDS_PER_HOUR)).cast(
            "int"
        )
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC hour of day, 0 to 23."""
    return epoch_hour_to_hour_of_day(epoch_hour(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_period(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to its UTC ``day``, ``week``, ``month`` or ``year``, as a date string for partition names."""
    if grain not in ("day", "week", "month", "year"):
        raise ValueError(f"unknown period {grain!r}")
    return (
        utc_date(timestamp) if grain == "day" else F.trunc(utc_date(timestamp), grain)
    ).cast("string")


def count_distinct_hours_of_day(timestamp: Column | str) -> Column:
    """Count the distinct UTC hours of day in a group. Uses a bitmask to avoid the shuffle of a distinct count."""
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour(timestamp))
    return F.bit_count(F.bit_or(hour_bit)).cast("long")
