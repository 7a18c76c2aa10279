"""Activity bitmaps: one bit per recent day, packed from a list of dates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.values import as_column

MAX_WIDTH = 63


def datelist_bitmap(
    dates: Column | str, as_of: Column | str, width: int = 32, first_day: int = 1
) -> Column:
    """Encode dates `first_day` to `width - 1` days before `as_of`, newest in the highest bit.

    With the default `first_day`, the bitmap starts the day before `as_of` and its lowest bit is
    always 0. Pass 0 to include `as_of` itself.
    """
    return _pack_dates(
        dates, as_of, first_day, width, lambda age: width - 1 + first_day - age
    )


def week_bitmap(dates: Column | str, as_of: Column | str) -> Column:
    """Encode the seven days ending on `as_of`, with `as_of` in the lowest bit."""
    return _pack_dates(dates, as_of, 0, 7, lambda age: age)


def count_active_days(
    bitmap: Column | str,
    min_days_ago: int,
    max_days_ago: int,
    width: int = 32,
    first_day: int = 1,
) -> Column:
    """Count active days in a `datelist_bitmap` from `min_days_ago` to `max_days_ago`, inclusive."""
    ages = range(max(min_days_ago, first_day), min(max_days_ago, width - 1) + 1)
    mask = sum(1 << (width - 1 + first_day - age) for age in ages)
    return F.bit_count(as_column(bitmap).bitwiseAND(F.lit(mask).cast("bigint")))


def to_bit_string(bitmap: Column | str, width: int = 32) -> Column:
    """Format the bitmap as a binary string of length `width`, highest bit first."""
    return F.lpad(F.bin(bitmap), width, "0")


def _pack_dates(
    dates: Column | str,
    as_of: Column | str,
    first_day: int,
    width: int,
    bit_position: Callable[[Column], Column],
) -> Column:
    if not 0 <= first_day < width <= MAX_WIDTH:
        raise ValueError(f"need 0 <= first_day < width <= {MAX_WIDTH}")

    def set_bit(acc: Column, day: Column) -> Column:
        age = F.datediff(as_of, day)
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position(age))
        return F.when(age.between(first_day, width - 1), acc.bitwiseOR(bit)).otherwise(
            acc
        )

    return F.aggregate(dates, F.lit(0).cast("bigint"), set_bit)
