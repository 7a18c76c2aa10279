"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_column

ONE_DAY = timedelta(days=1)
SECONDS_PER_DAY = 86_400


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if `end` is earlier."""
    return [start + ONE_DAY * offset for offset in range((end - start).days + 1)]


def month_end(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def start_of_day(day: date) -> Column:
    """Return the start of `day` as a `timestamp_ntz`."""
    return F.lit(day).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return F.trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.trunc(day, "week")


def day_offsets(start: Column | str, end: Column | str) -> Column:
    """Return the day offsets 0, 1, ... from `start` through `end`, or null if `end` is earlier."""
    num_days = F.datediff(end, start)
    return F.when(num_days >= 0, F.sequence(F.lit(0), num_days))


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two `timestamp_ntz` values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timezone-aware timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
