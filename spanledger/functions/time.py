"""UTC date and time arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to a timestamp. Unlike Spark's interval addition, this ignores the session time zone's DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(duration))


def floor_time(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round a timestamp down to the start of its fixed-size, epoch-aligned bucket."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, to_microseconds(bucket_size))
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return floor_time(timestamp, HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def day_start(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_micros(
        F.unix_date(day.cast("date")) * F.lit(to_microseconds(DAY))
    )


def dates_around(
    dates: Iterable[str], lookback: timedelta, lookahead: timedelta
) -> set[date]:
    """Return all dates that overlap the given ISO dates extended by ``lookback`` and ``lookahead``."""
    offsets = range(-lookback // DAY, -(-lookahead // DAY) + 1)
    return {
        date.fromisoformat(day) + offset * DAY for day in dates for offset in offsets
    }


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision; negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
