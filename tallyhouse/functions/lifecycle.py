"""Lifecycle state classification for users and player careers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def daily_state(is_active: Column, gap_days: Column) -> Column:
    """Classify a user's daily state. `gap_days` counts days since their previous active day."""
    return (
        F.when(gap_days.isNull(), "New")
        .when(is_active, F.when(gap_days == 1, "Retained").otherwise("Resurrected"))
        .otherwise(F.when(gap_days == 1, "Churned").otherwise("Stale"))
    )


def weekly_state(is_active: Column, gap_days: Column) -> Column:
    """Like `daily_state`, but one visit keeps a user retained for the next seven days."""
    return (
        F.when(gap_days.isNull(), "New")
        .when(gap_days <= 7, "Retained")
        .when(is_active, "Resurrected")
        .otherwise(F.when(gap_days == 8, "Churned").otherwise("Stale"))
    )


def career_state(is_active: Column, was_active: Column) -> Column:
    """Classify a player's state for a season. `was_active` is null in their first season."""
    if_active = F.when(was_active, "Continued Playing").otherwise(
        "Returned from Retirement"
    )
    if_inactive = F.when(was_active, "Retired").otherwise("Stayed Retired")
    return (
        F.when(was_active.isNull(), "New")
        .when(is_active, if_active)
        .otherwise(if_inactive)
    )
