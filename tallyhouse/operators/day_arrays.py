"""Reduced fact tables: one row per key and month, with one array slot per day.

The input is a daily table, with one row per key and `event_date`. Each of its `measures`
becomes an array column of the same name, with `idle` as the fill value for days without a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import (
    first_element,
    overlay_slots,
    set_slot,
    slots_from_map,
)
from tallyhouse.functions.dates import day_offsets, month_start
from tallyhouse.operators.merging import MergeRule, merge_snapshots
from tallyhouse.operators.rows import collect_sorted


def build_monthly_arrays(
    daily_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    through: date | None = None,
    idle: int | None = 0,
) -> DataFrame:
    """Aggregate all daily rows into monthly arrays, with `month_start` and `first_found_date`.

    Arrays cover the full month, but are truncated at `through` if it is set.
    """
    last_day = F.last_day("month_start")
    if through:
        daily_df = daily_df.filter(F.col("event_date") <= through)
        last_day = F.least(last_day, F.lit(through))
    day_entry = F.struct(F.dayofmonth("event_date").alias("slot"), *measures)
    with_month_df = daily_df.withColumn("month_start", month_start("event_date"))

    def build_measure_array(measure: str) -> Column:
        values_by_slot = F.map_from_arrays("days.slot", f"days.{measure}")
        return slots_from_map(
            values_by_slot, F.dayofmonth(last_day), F.lit(idle)
        ).alias(measure)

    return collect_sorted(
        with_month_df, [*keys, "month_start"], day_entry, "days"
    ).select(
        *keys,
        "month_start",
        F.date_add("month_start", first_element("days.slot") - 1).alias(
            "first_found_date"
        ),
        *map(build_measure_array, measures),
    )


def upsert_day_into_arrays(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    day: date,
    length: int | None = None,
    idle: int | None = 0,
    other_rules: Mapping[str, MergeRule] | None = None,
) -> DataFrame:
    """Upsert one day's measures into the existing arrays for its month.

    All output arrays have `length` slots, which defaults to the day of the month. Pass a greater
    length to correct an earlier day while preserving later ones.
    """

    def build_merge_rule(measure: str) -> MergeRule:
        padding = F.lit(idle).cast(updates_df.schema[measure].dataType)
        return lambda slots, value: set_slot(
            slots, day.day, value, length or day.day, padding
        )

    rules = {measure: build_merge_rule(measure) for measure in measures} | dict(
        other_rules or {}
    )
    return merge_snapshots(existing_df, updates_df.select(*keys, *rules), keys, rules)


def overlay_arrays(
    existing_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Overwrite existing slots with non-null values from `updates_df`. Missing slots become 0."""
    rules = dict.fromkeys(measures, lambda old, new: overlay_slots(old, new, F.lit(0)))
    return merge_snapshots(
        existing_df, updates_df.select(*keys, *measures), keys, rules
    )


def build_month_to_date_snapshots(
    monthly_df: DataFrame, measures: Sequence[str], snapshot_col: str
) -> DataFrame:
    """Slice `build_monthly_arrays` output into daily snapshots, starting at `first_found_date`."""
    last_day = F.date_add("month_start", F.size(measures[0]) - 1)
    spine_df = monthly_df.withColumn(
        "_offset", F.explode(day_offsets("first_found_date", last_day))
    )
    spine_df = spine_df.withColumn(
        snapshot_col, F.date_add("first_found_date", "_offset")
    ).drop("_offset")
    length = F.datediff(snapshot_col, "month_start") + 1
    return spine_df.withColumns(
        {measure: F.slice(measure, 1, length) for measure in measures}
    )


def sum_array_slots(
    df: DataFrame,
    group_cols: Sequence[str],
    array_col: str,
    slots: Mapping[str, int],
    fill: int | None = 0,
) -> DataFrame:
    """Sum the given 1-based slots per group, defaulting to `fill` for slots with no values."""
    sums = (
        F.coalesce(F.sum(F.get(array_col, slot - 1)), F.lit(fill)).alias(name)
        for name, slot in slots.items()
    )
    return df.groupBy(*group_cols).agg(*sums)


def arrays_to_daily(
    df: DataFrame,
    group_cols: Sequence[str],
    month_col: str,
    array_col: str,
    days: int | None = None,
) -> DataFrame:
    """Sum arrays element-wise into a daily series of `adjusted_date` and `value`.

    If set, `days` limits the series to that many days from the start of each month.
    """
    slots = F.slice(array_col, 1, days) if days is not None else F.col(array_col)
    return (
        df.select(
            *group_cols, month_col, F.posexplode(slots).alias("_offset", "_value")
        )
        .groupBy(*group_cols, F.date_add(month_col, "_offset").alias("adjusted_date"))
        .agg(F.sum("_value").alias("value"))
    )


def audit_array_lengths(
    snapshots_df: DataFrame, array_col: str, snapshot_col: str
) -> DataFrame:
    """Count arrays by snapshot date and length. Skipped or duplicated days cause misalignment."""
    grouped = snapshots_df.groupBy(
        snapshot_col, F.array_size(array_col).alias("array_length")
    )
    is_aligned = F.col("array_length").eqNullSafe(F.dayofmonth(snapshot_col))
    return grouped.agg(F.count("*").alias("num_rows")).withColumn(
        "is_aligned", is_aligned
    )
