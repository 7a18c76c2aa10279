"""Growth accounting, retention and engagement metrics computed from user activity date lists.

The input has one row per user with an ascending `dates_active` array that ends on or before the
report date. The reports avoid generating a row per user and calendar day by aggregating active
days first and expanding those counts over the calendar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.arrays import first_element, last_element
from tallyhouse.functions.dates import day_offsets, week_start
from tallyhouse.functions.lifecycle import daily_state, weekly_state


def growth_states(lists: DataFrame, day: Column) -> DataFrame:
    """Add each user's first and last active dates and daily and weekly states as of `day`."""
    last_active = last_element("dates_active")
    is_active = last_active == day
    previous_active = F.when(
        is_active, F.try_element_at("dates_active", F.lit(-2))
    ).otherwise(last_active)
    gap_days = F.datediff(day, previous_active)
    return lists.withColumns(
        {
            "first_active_date": first_element("dates_active"),
            "last_active_date": last_active,
            "daily_active_state": daily_state(is_active, gap_days),
            "weekly_active_state": weekly_state(is_active, gap_days),
            "date": day,
        }
    )


def backfill_growth_states(lists: DataFrame, end_date: date) -> DataFrame:
    """Compute `growth_states` for each user and day from first activity through `end_date`."""
    first_active = first_element("dates_active")
    user_days = lists.withColumn(
        "_offset", F.explode(day_offsets(first_active, F.lit(end_date)))
    )
    user_days = user_days.withColumn("date", F.date_add(first_active, "_offset")).drop(
        "_offset"
    )
    activity_to_date = F.filter(
        "dates_active", lambda active_date: active_date <= F.col("date")
    )
    return growth_states(
        user_days.withColumn("dates_active", activity_to_date), F.col("date")
    )


def compute_daily_growth(
    lists: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute user counts per daily state and `net_growth` for every date through `as_of`."""
    daily_counts = (
        _explode_active_days(lists, by)
        .groupBy(*by, "active_date")
        .agg(
            F.count("*").alias("active"),
            F.count_if(F.col("gap_before").isNull()).alias("new"),
            F.count_if(F.col("gap_before") == 1).alias("retained"),
        )
    )
    age = F.col("age")
    active, new, retained = (
        _sum_where(age == 0, name) for name in ("active", "new", "retained")
    )
    resurrected = active - new - retained
    churned = _sum_where(age == 1, "active") - retained
    return _group_by_as_of_date(daily_counts, as_of, by).agg(
        new.alias("new_users"),
        retained.alias("retained_users"),
        resurrected.alias("resurrected_users"),
        churned.alias("churned_users"),
        (F.sum("new") - active - churned).alias("stale_users"),
        (new + resurrected - churned).alias("net_growth"),
    )


def weekly_growth(lists: DataFrame, as_of: date, by: Sequence[str] = ()) -> DataFrame:
    """Count the users in each weekly state for every date through `as_of`."""
    daily_counts = (
        _explode_active_days(lists, by)
        .groupBy(*by, "active_date")
        .agg(
            F.count_if(F.col("gap_before").isNull()).alias("new"),
            _count_gaps_over("gap_before", 7).alias("arriving"),
            _count_gaps_over("gap_after", 7).alias("lapsing"),
            _count_gaps_over("gap_after", 8).alias("churning"),
        )
    )
    age = F.col("age")
    new = _sum_where(age == 0, "new")
    new_or_resurrected = _sum_where(age == 0, "arriving")
    retained = _sum_where(age > 0, "arriving") - _sum_where(age > 7, "lapsing")
    churned = _sum_where(age == 8, "churning")
    return _group_by_as_of_date(daily_counts, as_of, by).agg(
        new.alias("new_users"),
        retained.alias("retained_users"),
        (new_or_resurrected - new).alias("resurrected_users"),
        churned.alias("churned_users"),
        (F.sum("new") - new_or_resurrected - retained - churned).alias("stale_users"),
    )


def count_rolling_active_users(
    lists: DataFrame, as_of: date, windows: Mapping[str, int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact distinct user counts over trailing day windows for every date through `as_of`.

    A user enters a window's count after an inactivity gap longer than the window, and exits one
    window length after the visit that precedes such a gap. The count is cumulative entries minus
    cumulative exits.
    """
    daily_counts = (
        _explode_active_days(lists, by)
        .groupBy(*by, "active_date")
        .agg(
            *(
                _count_gaps_over("gap_before", days).alias(f"enter_{name}")
                for name, days in windows.items()
            ),
            *(
                _count_gaps_over("gap_after", days).alias(f"leave_{name}")
                for name, days in windows.items()
            ),
        )
    )
    active_user_counts = (
        (
            F.sum(f"enter_{name}") - _sum_where(F.col("age") >= days, f"leave_{name}")
        ).alias(name)
        for name, days in windows.items()
    )
    return _group_by_as_of_date(daily_counts, as_of, by).agg(*active_user_counts)


def compute_cohort_retention(
    lists: DataFrame, as_of: date, weekly: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Compute retention for user cohorts defined by the day or week of first activity.

    Returns one row per `cohort` and `periods_since`, through the period containing `as_of`, with
    `cohort_users` and `active_users`. Weeks start on Monday.
    """
    days_per_period = 7 if weekly else 1
    first_active = first_element("dates_active")
    cohorts = lists.withColumn(
        "cohort", week_start(first_active) if weekly else first_active
    )

    def get_period_offset(day: Column) -> Column:
        return (F.datediff(day, "cohort") / days_per_period).cast("int")

    active_periods = F.array_distinct(F.transform("dates_active", get_period_offset))
    counts = (
        cohorts.select(*by, "cohort", F.explode(active_periods).alias("period"))
        .groupBy(*by, "cohort", "period")
        .count()
        .groupBy(*by, "cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "count"))).alias(
                "active"
            )
        )
    )
    observed_periods = F.explode(F.sequence(F.lit(0), get_period_offset(F.lit(as_of))))
    return counts.withColumn("periods_since", observed_periods).select(
        *by,
        "cohort",
        "periods_since",
        F.try_element_at("active", F.lit(0)).alias("cohort_users"),
        F.zeroifnull(F.try_element_at("active", "periods_since")).alias("active_users"),
    )


def compute_retention_curve(
    lists: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute day-N retention: the share active on day N among users observed at least N days."""
    return (
        compute_cohort_retention(lists, as_of, by=by)
        .groupBy(*by, F.col("periods_since").alias("days_since_first_active"))
        .agg(
            (F.sum("active_users") / F.sum("cohort_users")).alias("pct_active"),
            F.sum("cohort_users").alias("num_users"),
        )
    )


def _explode_active_days(lists: DataFrame, by: Sequence[str]) -> DataFrame:
    exploded_dates = F.posexplode("dates_active").alias("at", "active_date")
    active_days = lists.select(*by, "dates_active", exploded_dates)
    return active_days.select(
        *by,
        "active_date",
        F.datediff("active_date", F.get("dates_active", F.col("at") - 1)).alias(
            "gap_before"
        ),
        F.datediff(F.get("dates_active", F.col("at") + 1), "active_date").alias(
            "gap_after"
        ),
    )


def _group_by_as_of_date(
    daily_counts: DataFrame, as_of: date, by: Sequence[str]
) -> GroupedData:
    """Expand daily counts to every `date` from `active_date` through `as_of` and group by it.

    `age` is the number of days since `active_date`. Aggregating the groups yields running totals
    and fills in dates without activity. The expansion depends only on the date range.
    """
    expanded = daily_counts.withColumn(
        "age", F.explode(day_offsets("active_date", F.lit(as_of)))
    )
    return expanded.groupBy(*by, F.date_add("active_date", "age").alias("date"))


def _count_gaps_over(gap_column: str, days: int) -> Column:
    """Count active days where `gap_column` exceeds `days` or is null (no adjacent active day)."""
    return F.count_if(F.coalesce(F.col(gap_column) > days, F.lit(True)))


def _sum_where(condition: Column, column: str) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
