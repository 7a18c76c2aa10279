"""Engagement and retention reports built from user activity date lists as of `day`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.growth import (
    compute_cohort_retention,
    compute_retention_curve,
    count_rolling_active_users,
    weekly_growth,
)
from tallyhouse.operators.return_model import fit_return_model, returned_after
from tallyhouse.runtime import truncate_lineage

ACTIVE_USER_WINDOWS = {"daily_active": 1, "weekly_active": 7, "monthly_active": 30}


def engagement_report(lists: DataFrame, day: date) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU/MAU) for each date through `day`."""
    active_users = count_rolling_active_users(lists, day, ACTIVE_USER_WINDOWS)
    return active_users.withColumn(
        "stickiness", F.try_divide("daily_active", "monthly_active")
    )


def weekly_growth_report(lists: DataFrame, day: date) -> DataFrame:
    """Count users by weekly lifecycle state for each date through `day`."""
    return weekly_growth(lists, day)


def daily_retention(lists: DataFrame, day: date) -> DataFrame:
    """Compute day-N retention: the fraction of users active N days after their first activity."""
    return compute_retention_curve(lists, day)


def weekly_cohort_retention(lists: DataFrame, day: date) -> DataFrame:
    """Compute the fraction of each weekly cohort that is active in each subsequent week."""
    return compute_cohort_retention(lists, day, weekly=True).select(
        F.col("cohort").alias("cohort_week"),
        F.col("periods_since").alias("weeks_since"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("pct_active"),
    )


def predict_returns(lists: DataFrame, day: date) -> DataFrame:
    """Predict each user's probability of returning in the week after `day` from prior activity.

    If the date lists extend past `day`, `returned` holds the observed outcome.
    """
    lists = truncate_lineage(lists.select("user_id", "dates_active"))
    predictions = fit_return_model(lists, day).score(lists, day)
    returned = returned_after(F.lit(day)).alias("returned")
    return predictions.select("user_id", "return_probability", returned)
