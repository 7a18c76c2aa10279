"""SCD Type 2 history: one version per range of periods in which tracked columns are unchanged.

Snapshots have one row per entity and period, so every window is bounded by the number of periods.
Versions are valid from `start_period` to `end_period`, inclusive. Comparisons are null-safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import first_element
from tallyhouse.functions.lifecycle import career_state
from tallyhouse.functions.values import all_of
from tallyhouse.operators.skew import lookup_join


def flag_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked_columns: Sequence[str],
    break_on_gap: bool = False,
) -> DataFrame:
    """Add a `changed` flag, true on an entity's first row and whenever a tracked column changes.

    With `break_on_gap`, a row that follows a missing period is also flagged.
    """
    window = Window.partitionBy(*keys).orderBy(period)
    previous_period = F.lag(period).over(window)
    has_previous = (
        previous_period.eqNullSafe(F.col(period) - 1)
        if break_on_gap
        else previous_period.isNotNull()
    )
    is_unchanged = all_of(
        F.lag(name).over(window).eqNullSafe(F.col(name)) for name in tracked_columns
    )
    return snapshots.withColumn("changed", ~(has_previous & is_unchanged))


def add_streak_ids(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked_columns: Sequence[str],
    break_on_gap: bool = False,
) -> DataFrame:
    """Add `streak_id`, which numbers each entity's streaks of unchanged rows starting at 1."""
    change_count = F.count_if("changed").over(Window.partitionBy(*keys).orderBy(period))
    flagged = flag_changes(snapshots, keys, period, tracked_columns, break_on_gap)
    return flagged.withColumn("streak_id", change_count).drop("changed")


def backfill_scd2(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    tracked_columns: Sequence[str],
    carry: Sequence[str] = (),
    break_on_gap: bool = False,
) -> DataFrame:
    """Build SCD2 versions from snapshots in one shuffle.

    `is_current` marks each entity's latest version. Changes in `carry` columns do not create a
    new version; each version takes their values from its last period.
    """
    versions = (
        add_streak_ids(snapshots, keys, period, tracked_columns, break_on_gap)
        .groupBy(*keys, "streak_id", *tracked_columns)
        .agg(
            *(F.max_by(name, period).alias(name) for name in carry),
            F.min(period).alias("start_period"),
            F.max(period).alias("end_period"),
        )
    )
    is_latest = F.col("streak_id") == F.max("streak_id").over(Window.partitionBy(*keys))
    return versions.withColumn("is_current", is_latest).drop("streak_id")


def merge_scd2(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    period: int,
    tracked_columns: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Merge the snapshot for `period` into the SCD2 history as of the previous period.

    `merge_action` records the outcome for each version:

    - `kept`: the version was already closed. These rows are not shuffled.
    - `extended`: the entity is unchanged, and its open version now ends at `period`.
    - `closed`: the entity changed or is missing from the snapshot.
    - `changed`: the version replaces one closed by this merge.
    - `new`: the entity had no open version.
    """
    attributes = [*tracked_columns, *carry]
    columns = [*attributes, "start_period", "end_period"]
    is_open = F.col("end_period") == period - 1
    open_versions = history.filter(is_open).select(
        *keys, F.struct(*columns).alias("_old")
    )
    updates = snapshot.select(*keys, F.struct(*attributes).alias("_new"))

    def build_version(
        source: Column, start: Column, end: Column, action: Column
    ) -> Column:
        values = [*(source[name] for name in attributes), start, end, action]
        return F.struct(
            *(v.alias(name) for v, name in zip(values, [*columns, "merge_action"]))
        )

    old = F.col("_old")
    new = F.col("_new")
    current_period = F.lit(period)
    is_unchanged = all_of(
        [
            old.isNotNull(),
            new.isNotNull(),
            *(old[name].eqNullSafe(new[name]) for name in tracked_columns),
        ]
    )
    closed_version = build_version(
        old, old["start_period"], old["end_period"], F.lit("closed")
    )
    current_version = build_version(
        new,
        F.when(is_unchanged, old["start_period"]).otherwise(current_period),
        current_period,
        F.when(is_unchanged, "extended").when(old.isNull(), "new").otherwise("changed"),
    )
    output_versions = F.array(
        F.when(old.isNotNull() & ~is_unchanged, closed_version),
        F.when(new.isNotNull(), current_version),
    )
    merged = (
        open_versions.join(updates, list(keys), "full")
        .select(*keys, F.explode(output_versions).alias("_run"))
        .filter(F.col("_run").isNotNull())
        .select(*keys, "_run.*")
    )
    already_closed = history.filter(~is_open).select(
        *keys, *columns, F.lit("kept").alias("merge_action")
    )
    return merged.unionByName(already_closed)


def scd2_rewind(
    history: DataFrame,
    period: int,
    start: str = "start_period",
    end: str = "end_period",
) -> DataFrame:
    """Roll the history back to `period` so that the following period can be merged again."""
    return history.filter(F.col(start) <= period).withColumn(
        end, F.least(end, F.lit(period))
    )


def lookup_scd2(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    period: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the version valid in each fact's period, or nulls if there is none."""
    version_struct = F.struct("start_period", "end_period", *columns)
    versions = history.groupBy(*keys).agg(F.collect_list(version_struct).alias("_runs"))
    valid_version = first_element(
        F.filter(
            "_runs",
            lambda version: F.col(period).between(
                version["start_period"], version["end_period"]
            ),
        )
    )
    joined = lookup_join(facts, versions, keys, "left")
    return joined.select(
        *facts.columns, *(valid_version[name].alias(name) for name in columns)
    )


def add_state_transitions(
    snapshots: DataFrame,
    keys: Sequence[str],
    period: str,
    active_column: str = "is_active",
) -> DataFrame:
    """Add a lifecycle `state` by comparing each period's activity with the previous period's."""
    was_active = F.lag(active_column).over(Window.partitionBy(*keys).orderBy(period))
    return snapshots.withColumn("state", career_state(F.col(active_column), was_active))
