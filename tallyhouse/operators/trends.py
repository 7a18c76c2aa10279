"""Running and rolling sums over daily series.

The input has one row per series and date, so window size is bounded by the number of calendar
days. All operators partition by the series alone and share one shuffle when chained.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start


def totals_to_date(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    overall: str,
    in_month: str,
) -> DataFrame:
    """Add each series' running total as `overall` and its month-to-date total as `in_month`."""
    return daily_df.withColumns(
        {
            overall: F.sum(value_col).over(Window.partitionBy(*keys).orderBy(date_col)),
            in_month: F.sum(value_col).over(
                Window.partitionBy(*keys, month_start(date_col)).orderBy(date_col)
            ),
        }
    )


def add_share_of_total(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add `month_total` and `series_total`, and the row's `pct_of_month` and `pct_of_total`."""
    totals = {
        "month_total": F.sum(value_col).over(
            Window.partitionBy(*keys, month_start(date_col))
        ),
        "series_total": F.sum(value_col).over(Window.partitionBy(*keys)),
    }
    shares = {
        "pct_of_month": F.try_divide(value_col, "month_total"),
        "pct_of_total": F.try_divide(value_col, "series_total"),
    }
    return daily_df.withColumns(totals).withColumns(shares)


def add_rolling_sums(
    daily_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    frames: Mapping[str, tuple[int, int]],
    unit: str = "rows",
) -> DataFrame:
    """Add a rolling sum per named window frame, such as `(-6, 0)` for a row and the six before it.

    `unit` sets whether frame bounds are in `rows` or calendar `days`. A row frame entirely before
    the start of the series yields null. Missing days contribute 0.
    """
    window = Window.partitionBy(*keys).orderBy(F.unix_date(date_col))
    if unit == "rows":
        sums = {
            name: F.sum(value_col).over(window.rowsBetween(*bounds))
            for name, bounds in frames.items()
        }
    elif unit == "days":
        sums = {
            name: F.coalesce(
                F.sum(value_col).over(window.rangeBetween(*bounds)), F.lit(0)
            )
            for name, bounds in frames.items()
        }
    else:
        raise ValueError(f"unit must be 'rows' or 'days', not {unit!r}")
    return daily_df.withColumns(sums)
