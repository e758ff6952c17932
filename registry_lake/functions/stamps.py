"""Run timestamp and calendar month helpers. Timestamps are naive, so no time zone conversion is applied."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    trunc,
    unix_date,
)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def month_label(timestamp: Column) -> Column:
    """Format the calendar month as yyyy_MM."""
    return date_format(timestamp.cast("date"), "yyyy_MM")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month (inclusive lower bound)."""
    return trunc(timestamp.cast("date"), "month")


def month_end(timestamp: Column) -> Column:
    """Return the first day of the next month (exclusive upper bound)."""
    return add_months(month_start(timestamp), 1)


def minutes_interval(minutes: int) -> Column:
    """Return an interval of the given number of minutes, which can be added to a timestamp."""
    return make_dt_interval(mins=lit(minutes))


def time_bucket(timestamp: Column, bucket_minutes: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    epoch_minutes = (
        unix_date(timestamp.cast("date")).cast("bigint") * 1440
        + hour(timestamp) * 60
        + minute(timestamp)
    )
    return floor(epoch_minutes / bucket_minutes)
