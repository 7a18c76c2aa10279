"""Multi-level aggregation in a single pass using grouping sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import first_match


def aggregate_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    label: str = "aggregation_level",
) -> DataFrame:
    """Aggregate by each level's grouping set, recording the level name in the `label` column.

    Dimensions outside a level's grouping set are null in its rows.
    """
    if len({frozenset(cols) for cols in levels.values()}) < len(levels):
        raise ValueError("two levels group by the same columns")
    dimensions = list(dict.fromkeys(name for cols in levels.values() for name in cols))

    def get_grouping_id(cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in cols
        )

    level = first_match(
        (F.grouping_id() == get_grouping_id(cols), name)
        for name, cols in levels.items()
    )
    grouped = df.groupingSets([list(cols) for cols in levels.values()], *dimensions)
    totals_df = grouped.agg(level.alias(label), *measures)
    return totals_df.select(
        label, *(name for name in totals_df.columns if name != label)
    )


def aggregate_labelled_levels(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Sequence[Column],
    null_label: str = "unknown",
    rollup_label: str = "(overall)",
) -> DataFrame:
    """Run `aggregate_levels` on string dimensions, labelling null and rolled-up values separately."""
    dimensions = sorted({name for cols in levels.values() for name in cols})
    totals_df = aggregate_levels(df.fillna(null_label, dimensions), levels, measures)
    return totals_df.fillna(rollup_label, dimensions)
