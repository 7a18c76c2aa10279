"""Estimate distinct visitors from daily HyperLogLog sketches, which, unlike counts, are mergeable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.values import all_not_null

# 2^14 registers: at most 16 KB per sketch, for a standard error of about 0.8%.
SKETCH_BITS = 14


def build_daily_visitor_sketches(
    events_df: DataFrame, keys: Sequence[str], visitor_col: str, bits: int = SKETCH_BITS
) -> DataFrame:
    """Compute exact `num_hits` and a sketch of non-null `visitors` per key and `event_date`."""
    return (
        events_df.filter(all_not_null(*keys))
        .groupBy(*keys, "event_date")
        .agg(
            F.count("*").alias("num_hits"),
            F.hll_sketch_agg(visitor_col, bits).alias("visitors"),
        )
    )


def estimate_visitors(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate daily, trailing seven-day and month-to-date distinct visitors."""
    week_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy(*keys, month_start("event_date")).orderBy(
        "event_date"
    )
    merged_sketch = F.hll_union_agg("visitors")
    return sketches_df.select(
        *keys,
        "event_date",
        "num_hits",
        F.hll_sketch_estimate("visitors").alias("visitors_day"),
        F.hll_sketch_estimate(merged_sketch.over(week_window)).alias("visitors_7_days"),
        F.hll_sketch_estimate(merged_sketch.over(month_window)).alias("visitors_month"),
    )
