"""Cumulative dimensions: one row per entity, with its full history to date in an array."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import append_items, first_element, last_element
from tallyhouse.operators.merging import keep_old, merge_snapshots, take_new
from tallyhouse.operators.rows import collect_sorted


@dataclass(frozen=True)
class CumulativeDimension:
    """Specification for accumulating per-period rows into a snapshot.

    The operators expect one row per entity and `period`, whose `history` column is the array of
    items added in that period. Attributes in `earliest` keep their first non-null value, and
    those in `latest` keep their most recent one.
    """

    keys: Sequence[str]
    period: str
    history: str
    earliest: Sequence[str] = ()
    latest: Sequence[str] = ()

    @property
    def attributes(self) -> list[str]:
        """All columns that describe the entity."""
        return [*self.earliest, *self.latest]


def advance_snapshot(
    previous_df: DataFrame, current_df: DataFrame, dimension: CumulativeDimension
) -> DataFrame:
    """Merge one period's rows into a snapshot. Entities with no new row are carried forward.

    Return the keys, attributes and history, plus an `is_active` flag for entities with a new row.
    """
    rules = (
        {dimension.history: append_items}
        | dict.fromkeys(dimension.earliest, keep_old)
        | dict.fromkeys(dimension.latest, take_new)
    )
    return merge_snapshots(previous_df, current_df, dimension.keys, rules).select(
        *dimension.keys,
        *dimension.attributes,
        dimension.history,
        F.col(dimension.period).isNotNull().alias("is_active"),
    )


def rewind_history(
    snapshot: DataFrame, history: str, stays: Callable[[Column], Column]
) -> DataFrame:
    """Filter history items by the `stays` predicate and drop entities left with no history."""
    return snapshot.withColumn(history, F.filter(history, stays)).filter(
        F.size(history) > 0
    )


def build_snapshot_as_of(
    periods_df: DataFrame, dimension: CumulativeDimension, end: int
) -> DataFrame:
    """Build the snapshot that `advance_snapshot` would reach at period `end`, in one aggregation."""
    timeline = F.col("_timeline")
    return _collect_timelines(periods_df, dimension, end).select(
        *dimension.keys,
        *(
            first_element(F.array_compact(timeline[name])).alias(name)
            for name in dimension.earliest
        ),
        *(
            last_element(F.array_compact(timeline[name])).alias(name)
            for name in dimension.latest
        ),
        F.flatten(timeline[dimension.history]).alias(dimension.history),
        (last_element(timeline[dimension.period]) == end).alias("is_active"),
    )


def backfill_snapshots(
    periods_df: DataFrame, dimension: CumulativeDimension, end: int
) -> DataFrame:
    """Build each entity's snapshot for every period from its first through `end`.

    A backfill reads the full history at once, so each attribute takes its maximum value in every
    snapshot. Snapshots are sliced from one row per entity, without a join or a window.
    """
    timeline = F.col("_timeline")
    period = F.col(dimension.period)
    active_periods = timeline[dimension.period]
    spine_df = _collect_timelines(periods_df, dimension, end).select(
        *dimension.keys,
        *(F.array_max(timeline[name]).alias(name) for name in dimension.attributes),
        active_periods.alias("_active"),
        timeline[dimension.history].alias("_items"),
        F.explode(F.sequence(first_element(active_periods), F.lit(end))).alias(
            dimension.period
        ),
    )
    num_active_to_date = F.size(
        F.filter("_active", lambda active_period: active_period <= period)
    )
    return spine_df.withColumns(
        {
            dimension.history: F.flatten(F.slice("_items", 1, num_active_to_date)),
            "is_active": F.array_contains("_active", period),
        }
    ).drop("_active", "_items")


def forward_fill_periods(
    periods_df: DataFrame, keys: Sequence[str], period: str, end: int
) -> DataFrame:
    """Forward-fill each entity from its first period through `end`.

    The input has one row per entity and active period. Inactive periods repeat the values of the
    last active one, with `is_active` set to false.
    """
    next_period = F.lead(period, default=end + 1).over(
        Window.partitionBy(*keys).orderBy(period)
    )
    spans_df = periods_df.filter(F.col(period) <= end).withColumn(
        "_until", next_period - 1
    )
    spine_df = spans_df.withColumn("_period", F.explode(F.sequence(period, "_until")))
    return spine_df.withColumns(
        {"is_active": F.col("_period") == F.col(period), period: F.col("_period")}
    ).drop("_until", "_period")


def unnest_history(
    snapshot: DataFrame, keys: Sequence[str], history: str, position: str = "position"
) -> DataFrame:
    """Explode history into one row per item, with its fields as columns and a 1-based `position`."""
    exploded_df = snapshot.select(*keys, F.posexplode(history).alias("_index", "_item"))
    return exploded_df.select(*keys, (F.col("_index") + 1).alias(position), "_item.*")


def compute_latest_to_first_ratio(
    snapshot: DataFrame, keys: Sequence[str], history: str, field: str
) -> DataFrame:
    """Compute the ratio of `field` in the last history item to the first, without a shuffle.

    A denominator of 0 is treated as 1.
    """
    first = first_element(history)[field].cast("double")
    latest = last_element(history)[field].cast("double")
    return snapshot.select(
        *keys,
        first.alias(f"first_{field}"),
        latest.alias(f"latest_{field}"),
        (latest / F.when(first == 0, 1.0).otherwise(first)).alias(
            "ratio_most_recent_to_first"
        ),
    )


def _collect_timelines(
    periods_df: DataFrame, dimension: CumulativeDimension, end: int
) -> DataFrame:
    entry = F.struct(dimension.period, dimension.history, *dimension.attributes)
    as_of_df = periods_df.filter(F.col(dimension.period) <= end)
    return collect_sorted(as_of_df, dimension.keys, entry, "_timeline")
