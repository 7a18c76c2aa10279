"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task. These operators range-partition the rows
evenly instead. Each partition is scanned independently and combined with the aggregate of the
preceding partitions, so a group that holds most of the table still uses the whole cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_of
from tallyhouse.operators.skew import lookup_join, materialize_lookup
from tallyhouse.runtime import truncate_lineage


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add a column per named value with its running sum over the group, including the current row.

    Rows that tie in `order_by` get the same total.
    """

    def null_safe_add(offset: Column, local_total: Column) -> Column:
        return F.coalesce(offset + local_total, offset, local_total)

    return _add_running_aggregates(df, keys, order_by, values, F.sum, null_safe_add)


def add_running_maxima(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add each named value's running maximum, ignoring nulls. See `add_running_totals`."""
    return _add_running_aggregates(df, keys, order_by, values, F.max, F.greatest)


def longest_streak(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Find each group's longest streak of rows that meet `condition`, treating null as false.

    Returns `num_rows`, `longest_streak` and the `order_by` columns of the streak's `first` and
    `last` rows as structs, which are null if there is no streak. Ties go to the earliest streak.
    `order_by` must be unique within a group.
    """
    is_match = F.col("_hit")
    flagged = df.select(
        *keys, *order_by, F.coalesce(condition, F.lit(False)).alias("_hit")
    )
    match_position = F.when(is_match, F.struct(*order_by))
    streaks = (
        add_running_totals(flagged, keys, order_by, _misses=(~is_match).cast("int"))
        .groupBy(*keys, "_misses")
        .agg(
            F.count("*").alias("_rows"),
            F.count_if(is_match).alias("longest_streak"),
            F.min(match_position).alias("first"),
            F.max(match_position).alias("last"),
        )
    )
    longest = F.max(F.struct("longest_streak", -F.col("_misses"), "first", "last"))
    summary = streaks.groupBy(*keys).agg(
        F.sum("_rows").alias("num_rows"), longest.alias("_best")
    )
    return summary.select(
        *keys, "num_rows", "_best.longest_streak", "_best.first", "_best.last"
    )


def find_max_rolling_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    window_size: int,
) -> DataFrame:
    """Find each group's maximum sum of `value` over a trailing window of up to `window_size` rows.

    Returns `num_rows`, `best_total` and `last`, a struct of the `order_by` columns of that window's
    last row. Ties go to the earliest window. Each rolling sum is the difference of two running
    totals, so the cost does not grow with `window_size`. `order_by` must be unique within a group,
    and keys must be non-null.
    """
    values_df = df.select(*keys, *order_by, F.zeroifnull(value).alias("_value"))
    totals = add_running_totals(
        values_df, keys, order_by, _place=F.lit(1), _total=F.col("_value")
    )
    lagged_totals = totals.select(
        *keys,
        (F.col("_place") + window_size).alias("_place"),
        F.col("_total").alias("_expired"),
    )
    window_summary = F.struct(
        (F.col("_total") - F.zeroifnull("_expired")).alias("best_total"),
        -F.col("_place"),
        F.struct(*order_by).alias("last"),
    )
    return (
        totals.join(lagged_totals, [*keys, "_place"], "left")
        .groupBy(*keys)
        .agg(F.count("*").alias("num_rows"), F.max(window_summary).alias("_best"))
        .select(*keys, "num_rows", "_best.best_total", "_best.last")
    )


def compute_exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute each group's exact `median` of `column`, ignoring nulls.

    For an even count, the two middle values are averaged. Spark's built-in `median` collects all
    of a group's distinct values in one task. This instead locates the middle ranks using running
    counts of the distinct values.
    """
    # Wrap the keys in a struct so that null keys still match in the join with the group sizes.
    non_null_df = df.filter(F.col(column).isNotNull()).select(
        F.struct(*keys).alias("_group"), column
    )
    counts = non_null_df.groupBy("_group", column).agg(F.count("*").alias("_n"))
    ranked = add_running_totals(counts, ["_group"], [column], _through=F.col("_n"))
    group_sizes = materialize_lookup(
        ranked.groupBy("_group").agg(F.sum("_n").alias("_size"))
    )
    running_count = F.col("_through")
    group_size = F.col("_size")
    is_middle_value = (2 * running_count >= group_size) & (
        2 * (running_count - F.col("_n")) <= group_size
    )
    middle_values = lookup_join(ranked, group_sizes, ["_group"]).filter(is_middle_value)
    return (
        middle_values.groupBy("_group")
        .agg(F.avg(column).alias("median"))
        .select("_group.*", "median")
    )


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint the partitions to keep both uses consistent.
    partitioned = truncate_lineage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            F.struct(*keys, "_slice").alias("_into"),
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            *(
                aggregate(F.col(name)).over(preceding_window).alias(f"_carried{name}")
                for name in values
            ),
        )
        .filter(F.col("_earlier_slices") > 0)
    )
    # Only the group that crosses a partition's lower boundary has a prefix aggregate there, so the
    # broadcast holds at most one row per shuffle partition.
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col("_into")[name]) for name in (*keys, "_slice")
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    running_columns = {
        name: combine(F.col(f"_carried{name}"), aggregate(value).over(local_window))
        for name, value in values.items()
    }
    joined = partitioned.join(F.broadcast(prefix_aggregates), join_condition, "left")
    return joined.withColumns(running_columns).select(*df.columns, *values)
