"""Operators to filter, deduplicate, collect, union, rank and replicate rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, start_of_day
from tallyhouse.functions.values import as_column
from tallyhouse.operators.ordered import add_running_totals


def filter_by_event_date(
    events_df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return events with an `event_time` from `first` to `last` inclusive, with their `event_date`.

    An existing `event_date` is filtered directly, enabling partition pruning on input partitioned
    by day. Otherwise the raw timestamp is filtered, enabling predicate pushdown.
    """
    event_time = F.col("event_time")
    has_date = "event_date" in events_df.columns
    events_df = events_df.filter(event_time.isNotNull())
    if first:
        events_df = events_df.filter(
            F.col("event_date") >= first
            if has_date
            else event_time >= start_of_day(first)
        )
    if last:
        events_df = events_df.filter(
            F.col("event_date") <= last
            if has_date
            else event_time < start_of_day(last + ONE_DAY)
        )
    return (
        events_df
        if has_date
        else events_df.withColumn("event_date", event_time.cast("date"))
    )


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `order_by` with other columns as tiebreakers.

    Null is a valid key value and sorts lowest. The result is independent of row order, and
    partial aggregation shuffles at most one row per key from each input partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    sort_cols = [
        as_column(col).alias(f"_rank_{index}") for index, col in enumerate(order_by)
    ]
    deduped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols, *value_cols)).alias("_best")
    )
    return deduped_df.select(
        *(name if name in keys else f"_best.{name}" for name in df.columns)
    )


def collect_sorted(
    df: DataFrame, keys: Sequence[str], item_col: Column | str, output_col: str
) -> DataFrame:
    """Collect each key's items into an ascending array. The caller must bound the group size.

    Partial aggregation would not reduce the shuffled data, so rows are repartitioned first.
    """
    grouped = df.repartition(*keys).groupBy(*keys)
    return grouped.agg(F.sort_array(F.collect_list(item_col)).alias(output_col))


def collect_paginated(
    df: DataFrame, keys: Sequence[str], item_col: str, output_col: str, size: int
) -> DataFrame:
    """Paginate `collect_sorted` for unbounded groups: one row per `page` of `size` distinct items."""
    numbered_df = add_running_totals(df, keys, [item_col], _place=F.lit(1))
    paged_df = numbered_df.withColumn(
        "page", F.ceil(F.col("_place") / size).cast("int")
    )
    return collect_sorted(paged_df, [*keys, "page"], item_col, output_col)


def union_all(
    dfs: Sequence[DataFrame] | Mapping[str, DataFrame], label: str = "source"
) -> DataFrame:
    """Union DataFrames by column name. For a mapping, record each one's key in the `label` column."""
    if isinstance(dfs, Mapping):
        dfs = [df.select(F.lit(name).alias(label), "*") for name, df in dfs.items()]
    return reduce(DataFrame.unionByName, dfs)


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int = 5
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit within each partition before it shuffles the remaining rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def split_copies(df: DataFrame, count_col: str, most: int = 4096) -> DataFrame:
    """Split each row's repeat count in `count_col` into chunks of up to `most`, one row per chunk."""
    count = F.col(count_col)
    offsets = F.sequence(F.lit(0).cast("bigint"), count - 1, F.lit(most).cast("bigint"))
    chunks_df = df.filter(count > 0).withColumn("_start", F.explode(offsets))
    return chunks_df.withColumn(
        count_col, F.least(count - F.col("_start"), F.lit(most))
    ).drop("_start")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times consecutively, preserving order within partitions."""
    repeats = F.array_repeat(F.lit(True), F.col(count_col).cast("int"))
    return df.withColumn("_copy", F.explode(repeats)).drop("_copy", count_col)
