"""Date lists: one row per key, with its active dates in ascending order.

A list has at most one entry per calendar day regardless of hit count, and hits are deduplicated
to distinct days before the shuffle. Events must have an `event_date`; those with a null key are
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import append_items
from tallyhouse.functions.bitmaps import to_bit_string, count_active_days
from tallyhouse.functions.values import all_not_null
from tallyhouse.operators.merging import merge_snapshots
from tallyhouse.operators.rows import collect_sorted


def aggregate_daily_activity(
    events_df: DataFrame,
    keys: Sequence[str],
    visitor: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Count `num_hits` per key and `event_date`, plus exact `unique_visitors` if `visitor` is set.

    Each row counts as one hit, unless `weight_col` provides its hit count.
    """
    measures = [(F.sum(weight_col) if weight_col else F.count("*")).alias("num_hits")]
    if visitor:
        measures.append(F.count_distinct(visitor).alias("unique_visitors"))
    return (
        events_df.filter(all_not_null(*keys))
        .groupBy(*keys, "event_date")
        .agg(*measures)
    )


def build_datelists(
    events_df: DataFrame, keys: Sequence[str], dates_col: str = "dates_active"
) -> DataFrame:
    """Build the full date list for every key in one batch."""
    active_days_df = (
        events_df.filter(all_not_null(*keys)).select(*keys, "event_date").distinct()
    )
    return collect_sorted(active_days_df, keys, "event_date", dates_col)


def advance_datelists(
    previous_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    day: date,
    dates_col: str = "dates_active",
) -> DataFrame:
    """Append `day` to the date lists of keys active that day, and carry all others forward."""
    active_keys_df = (
        events_df.filter(all_not_null(*keys) & (F.col("event_date") == day))
        .select(*keys)
        .distinct()
    )
    current_df = active_keys_df.withColumn(dates_col, F.array(F.lit(day)))
    return merge_snapshots(previous_df, current_df, keys, {dates_col: append_items})


def merge_datelists(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], dates_col: str
) -> DataFrame:
    """Merge new or late-arriving dates into the lists, keeping them sorted and deduplicated."""

    def union_dates(existing_dates: Column, new_dates: Column) -> Column:
        return F.sort_array(F.array_distinct(append_items(existing_dates, new_dates)))

    return merge_snapshots(existing_df, updates_df, keys, {dates_col: union_dates})


def build_datelist_map(
    datelists_df: DataFrame, keys: Sequence[str], map_key: str, dates_col: str
) -> DataFrame:
    """Aggregate to one row per `keys`, with a map from each `map_key` value to its date list."""
    entries_df = collect_sorted(
        datelists_df, keys, F.struct(map_key, dates_col), dates_col
    )
    return entries_df.withColumn(dates_col, F.map_from_entries(dates_col))


def build_activity_calendar(
    datelists_df: DataFrame,
    keys: Sequence[str],
    as_of: date,
    num_days: int = 32,
    dates_col: str = "dates_active",
) -> DataFrame:
    """Return one row per key for each of the `num_days` dates ending on `as_of`, active or not."""
    valid_date = F.date_sub(F.lit(as_of), F.col("days_since"))
    calendar_df = datelists_df.withColumn(
        "days_since", F.explode(F.sequence(F.lit(0), F.lit(num_days - 1)))
    )
    return calendar_df.select(
        *keys,
        valid_date.alias("valid_date"),
        "days_since",
        F.array_contains(dates_col, valid_date).alias("is_active"),
    )


def decode_activity_bitmap(
    bitmaps_df: DataFrame, keys: Sequence[str], bitmap_col: str
) -> DataFrame:
    """Decode a 32-bit date bitmap into activity for the last month, last week and week before."""
    monthly_active_days = count_active_days(bitmap_col, 1, 31)
    weekly_active_days = count_active_days(bitmap_col, 1, 7)
    return bitmaps_df.select(
        *keys,
        to_bit_string(bitmap_col).alias("datelist_bits"),
        (monthly_active_days > 0).alias("monthly_active"),
        monthly_active_days.alias("l32"),
        (weekly_active_days > 0).alias("weekly_active"),
        weekly_active_days.alias("l7"),
        (count_active_days(bitmap_col, 8, 14) > 0).alias("weekly_active_previous_week"),
    )
