"""Time arithmetic on epoch milliseconds. Buckets are epoch-aligned and days are UTC."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    try_multiply,
    unix_micros,
    unix_millis,
    when,
)

from tapeline.functions.columns import ColumnOrName, as_column

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Just short of the furthest that a timestamp can lie from the epoch.
MAX_MS = 9 * 10**15


def epoch_ms(moment: datetime) -> int:
    """Milliseconds since the epoch. A datetime without a zone is taken as UTC."""
    aware = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return (aware - EPOCH) // timedelta(milliseconds=1)


def from_epoch_ms(ms: int) -> datetime:
    """The UTC datetime of an epoch time."""
    return EPOCH + timedelta(milliseconds=ms)


def timestamp_literal(moment: datetime) -> Column:
    """``moment``, to the millisecond, as a timestamp literal."""
    return lit(from_epoch_ms(epoch_ms(moment)))


def last_ms_before(time: ColumnOrName) -> Column:
    """The last whole millisecond strictly before a timestamp, which has microseconds."""
    return unix_millis(timestamp_micros(unix_micros(time) - 1))


def floor_to(ms: ColumnOrName, width_ms: Column | int) -> Column:
    """The start of the bucket that holds ``ms``, before 1970 as well."""
    ms = as_column(ms)
    return ms - pmod(ms, lit(width_ms))


def is_valid_epoch_ms(ms: ColumnOrName) -> Column:
    """Whether a number can be a time at all. A clock that counts nanoseconds gives none."""
    return as_column(ms).between(-MAX_MS, MAX_MS)


def to_time(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as a timestamp, or null if no timestamp can hold them."""
    return timestamp_micros(try_multiply(as_column(ms).cast("long"), lit(1000)))


def to_date(ms: ColumnOrName) -> Column:
    """The UTC date of an epoch time, or null if the number is no time."""
    days = floor(as_column(ms) / DAY).try_cast("int")
    return when(is_valid_epoch_ms(ms), date_from_unix_date(days))


def format_time_of_day(ms: ColumnOrName) -> Column:
    """The UTC time of day as ``HH:MM:SS``, with the fraction cut off."""
    ms_of_day = pmod(as_column(ms), lit(DAY))
    parts = (floor(ms_of_day / unit) % 60 for unit in (HOUR, MINUTE, SECOND))
    return when(ms_of_day.isNotNull(), format_string("%02d:%02d:%02d", *parts))
