"""Pipeline entry points for growth, retention and engagement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import ONE_DAY
from tallyhouse.jobs import engagement
from tallyhouse.jobs.activity import GROWTH_ACCOUNTING, backfill_growth
from tallyhouse.operators.return_model import HORIZON_DAYS
from tallyhouse.plans.activity import (
    RUN_DAY,
    USER_DAYS_CTES,
    seed_and_load,
    build_user_datelists,
)
from tallyhouse.plans.defaults import RUN_DATE, create_workspace

GROWTH_STATES_CTES = f"""
{USER_DAYS_CTES},
observed AS (
    SELECT user_id, date, min(day) AS first_active_date, max(day) AS last_active_date,
           list(day ORDER BY day) AS dates_active, bool_or(day = date) AS active,
           date - max(day) FILTER (day < date) AS gap
    FROM user_days JOIN calendar ON day <= date GROUP BY user_id, date),
states AS (
    SELECT user_id::VARCHAR AS user_id, first_active_date, last_active_date,
           CASE WHEN gap IS NULL THEN 'New' WHEN active AND gap = 1 THEN 'Retained'
                WHEN active THEN 'Resurrected' WHEN gap = 1 THEN 'Churned' ELSE 'Stale'
           END AS daily_active_state,
           CASE WHEN gap IS NULL THEN 'New' WHEN gap <= 7 THEN 'Retained'
                WHEN active THEN 'Resurrected' WHEN gap = 8 THEN 'Churned' ELSE 'Stale'
           END AS weekly_active_state,
           dates_active, date
    FROM observed)
"""


def growth_accounting_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Advance each user's daily and weekly lifecycle state by one day."""
    return seed_and_load(GROWTH_ACCOUNTING, spark, data_dir, day)


GROWTH_ACCOUNTING_LOAD_SQL = (
    f"WITH {GROWTH_STATES_CTES} FROM states WHERE date = {RUN_DAY}"
)


def growth_accounting_backfill(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Backfill all daily lifecycle snapshots in one batch."""
    return backfill_growth(*create_workspace(spark, data_dir), day)


GROWTH_ACCOUNTING_BACKFILL_SQL = f"WITH {GROWTH_STATES_CTES} FROM states"


def weekly_growth_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Count users by date and weekly lifecycle state."""
    return engagement.weekly_growth_report(
        build_user_datelists(spark, data_dir, day), day
    )


WEEKLY_GROWTH_REPORT_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT date, count(*) FILTER (weekly_active_state = 'New') AS new_users,
       count(*) FILTER (weekly_active_state = 'Retained') AS retained_users,
       count(*) FILTER (weekly_active_state = 'Resurrected') AS resurrected_users,
       count(*) FILTER (weekly_active_state = 'Churned') AS churned_users,
       count(*) FILTER (weekly_active_state = 'Stale') AS stale_users
FROM states GROUP BY date
"""


def retention_curve(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute the user retention rate by days since first activity."""
    return engagement.daily_retention(build_user_datelists(spark, data_dir, day), day)


RETENTION_CURVE_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT (date - first_active_date)::INT AS days_since_first_active,
       avg(active::INT) AS pct_active, count(*) AS num_users
FROM observed GROUP BY ALL
"""


def cohort_retention(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute weekly retention for cohorts defined by first active week."""
    return engagement.weekly_cohort_retention(
        build_user_datelists(spark, data_dir, day), day
    )


COHORT_RETENTION_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT date_trunc('week', first_active_date)::DATE AS cohort_week,
       ((date - date_trunc('week', first_active_date)::DATE) // 7)::INT AS weeks_since,
       count(DISTINCT user_id) AS cohort_users,
       count(DISTINCT user_id) FILTER (active) AS active_users,
       active_users / cohort_users AS pct_active
FROM observed GROUP BY 1, 2
"""


def engagement_report(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU/MAU) for each day."""
    return engagement.engagement_report(build_user_datelists(spark, data_dir, day), day)


ENGAGEMENT_REPORT_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT date, count(*) FILTER (active) AS daily_active,
       count(*) FILTER (date - last_active_date < 7) AS weekly_active,
       count(*) FILTER (date - last_active_date < 30) AS monthly_active,
       daily_active / nullif(monthly_active, 0) AS stickiness
FROM observed GROUP BY date
"""


def user_return_model(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Predict which users return in the week ending on `day`, from activity before that week."""
    datelists = build_user_datelists(spark, data_dir, day)
    return engagement.predict_returns(datelists, day - ONE_DAY * HORIZON_DAYS)
