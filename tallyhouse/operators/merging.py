"""Key-based merges and upserts of new rows into an existing table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MergeRule = Callable[[Column, Column], Column]


def keep_old(old: Column, new: Column) -> Column:
    """Merge rule: keep the existing value, falling back to the new value if it is null."""
    return F.coalesce(old, new)


def take_new(old: Column, new: Column) -> Column:
    """Merge rule: use the new value, falling back to the existing value if it is null."""
    return F.coalesce(new, old)


def merge_snapshots(
    previous: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, MergeRule],
) -> DataFrame:
    """Merge two snapshots into one row per key. Both must have unique, non-null keys.

    A column with a rule becomes `rule(old, new)`, where a missing side is null. The other
    columns of `current` pass through; the other columns of `previous` are dropped.

    Unlike a full join, this leaves the result partitioned by the keys, so a uniqueness check needs
    no extra shuffle. Duplicate keys in either input are preserved so that the check detects them.
    """
    value_columns = [name for name in current.columns if name not in keys]
    old = previous.select(*keys, F.struct(*rules).alias("_old"))
    new = current.select(*keys, F.struct(*value_columns).alias("_new"))
    # Matching rows are co-located only after the shuffle, so partial aggregation would waste a sort.
    unioned = old.unionByName(new, allowMissingColumns=True).repartition(*keys)
    paired = unioned.groupBy(*keys).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("_old", "_new")),
        F.greatest(F.count("_old"), F.count("_new")).alias("_copies"),
    )
    merged_columns = {name: F.col("_new")[name] for name in value_columns}
    merged_columns |= {
        name: rule(F.col("_old")[name], merged_columns[name])
        for name, rule in rules.items()
    }
    with_duplicates = paired.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    )
    return with_duplicates.withColumns(merged_columns).select(*current.columns)


def find_new_entities(
    current: DataFrame, previous: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `current` whose key is not in `previous`."""
    return current.join(previous.select(*keys), list(keys), "left_anti").select(
        *current.columns
    )


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return `target` with new keys inserted and matching keys updated.

    Nulls in `updates` overwrite existing values. If `update_columns` is given, only those columns
    are updated for matching keys.
    """
    if update_columns is None:
        return find_new_entities(target, updates, keys).unionByName(updates)
    updated = target.drop(*update_columns).join(
        updates.select(*keys, *update_columns), list(keys)
    )
    inserted = find_new_entities(updates, target, keys)
    return (
        find_new_entities(target, updates, keys)
        .unionByName(updated)
        .unionByName(inserted)
    )
