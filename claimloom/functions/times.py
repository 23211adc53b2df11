"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_microseconds(duration: timedelta) -> Column:
    return F.lit(duration // timedelta(microseconds=1))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the bucket of size ``width`` that contains ``timestamp``, counted from the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = _to_microseconds(width)
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in UTC, e.g. ``2018-01-01 04:53:00``, with fractional seconds only if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def gap_exceeds(start: Column, end: Column, max_gap: timedelta) -> Column:
    """Return whether the elapsed time from ``start`` to ``end`` exceeds ``max_gap``; null if either is null."""
    return F.unix_micros(end) - F.unix_micros(start) > _to_microseconds(max_gap)
