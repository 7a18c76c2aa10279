"""Pipelines for date lists and activity bitmaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import ONE_DAY
from tallyhouse.jobs import activity
from tallyhouse.jobs.activity import (
    HOSTS_CUMULATED,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
)
from tallyhouse.jobs.catch_up import DailyModel
from tallyhouse.plans.defaults import RUN_DATE, create_workspace
from tallyhouse.sources.inputs import Inputs

RUN_DAY = f"DATE '{RUN_DATE}'"

USER_DAYS_CTES = f"""
hits AS (SELECT *, event_time::DATE AS day FROM web_events WHERE event_time::DATE <= {RUN_DAY}),
user_days AS (SELECT DISTINCT user_id, day FROM hits WHERE user_id IS NOT NULL),
users AS (SELECT user_id, min(day) AS first_day FROM user_days GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(day)), {RUN_DAY}, INTERVAL 1 DAY))::DATE
           AS date
    FROM hits)
"""

BROWSER_LISTS_CTES = f"""
{USER_DAYS_CTES},
browser_lists AS (
    SELECT user_id, coalesce(browser_type, 'unknown') AS browser_type,
           list(DISTINCT day ORDER BY day) AS days
    FROM hits JOIN devices USING (device_id) WHERE user_id IS NOT NULL GROUP BY 1, 2)
"""


def seed_and_load(
    model: DailyModel, spark: SparkSession, data_dir: str, day: date
) -> DataFrame:
    """Seed a daily table through the previous day, then load `day` incrementally."""
    inputs, warehouse = create_workspace(spark, data_dir)
    model.seed(inputs, warehouse, day - ONE_DAY)
    return model.load(inputs, warehouse, day)


def build_user_datelists(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    """Build each user's `dates_active` through `day` directly from raw events."""
    return USERS_CUMULATED.snapshot(Inputs(spark, data_dir), day)


def users_cumulated_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Merge one day's events into each user's list of active dates."""
    return seed_and_load(USERS_CUMULATED, spark, data_dir, day)


USERS_CUMULATED_LOAD_SQL = f"""
WITH {USER_DAYS_CTES}
SELECT user_id, list(day ORDER BY day) AS dates_active, {RUN_DAY} AS date
FROM user_days GROUP BY user_id
"""


def user_devices_cumulated_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Merge one day's events into the list of active dates for each user and browser."""
    return seed_and_load(USER_DEVICES_CUMULATED, spark, data_dir, day)


USER_DEVICES_CUMULATED_LOAD_SQL = f"""
WITH {BROWSER_LISTS_CTES}
SELECT user_id, browser_type, days AS device_activity_datelist, {RUN_DAY} AS date
FROM browser_lists
"""


def hosts_cumulated_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Merge one day's events into each host's list of active dates."""
    return seed_and_load(HOSTS_CUMULATED, spark, data_dir, day)


HOSTS_CUMULATED_LOAD_SQL = f"""
WITH {USER_DAYS_CTES}
SELECT host, list(DISTINCT day ORDER BY day) AS host_activity_datelist, {RUN_DAY} AS date
FROM hits WHERE host IS NOT NULL GROUP BY host
"""


def user_datelist_int_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Seed the user date lists, then encode and write each one as a 32-bit bitmap."""
    inputs, warehouse = create_workspace(spark, data_dir)
    USERS_CUMULATED.seed(inputs, warehouse, day)
    return activity.load_user_bitmaps(warehouse, day)


USER_DATELIST_INT_LOAD_SQL = f"""
WITH {USER_DAYS_CTES}
SELECT user_id, sum(if(age BETWEEN 1 AND 31, 2 ** (32 - age), 0))::BIGINT AS datelist_int,
       {RUN_DAY} AS date
FROM (SELECT user_id, {RUN_DAY} - day AS age FROM user_days) GROUP BY user_id
"""


def user_activity_flags(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Derive monthly, weekly and previous-week activity flags from each user's bitmap."""
    return activity.activity_flags(build_user_datelists(spark, data_dir, day), day)


USER_ACTIVITY_FLAGS_SQL = f"""
WITH {USER_DAYS_CTES},
aged AS (SELECT user_id, list({RUN_DAY} - day) AS ages FROM user_days GROUP BY ALL)
SELECT user_id,
       array_to_string([list_contains(ages, age)::INT FOR age IN range(1, 32)], '') || '0'
           AS datelist_bits,
       list_has_any(ages, range(1, 32)) AS monthly_active,
       len(list_intersect(ages, range(1, 32)))::INT AS l32,
       list_has_any(ages, range(1, 8)) AS weekly_active,
       len(list_intersect(ages, range(1, 8)))::INT AS l7,
       list_has_any(ages, range(8, 15)) AS weekly_active_previous_week
FROM aged
"""


def user_device_week_bitmap(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Build a seven-day bitmap and active day count for each user and browser."""
    datelists_df = USER_DEVICES_CUMULATED.snapshot(Inputs(spark, data_dir), day)
    return activity.browser_week_bitmaps(datelists_df, day)


USER_DEVICE_WEEK_BITMAP_SQL = f"""
WITH {BROWSER_LISTS_CTES}
SELECT user_id, browser_type, sum(if(age < 7, 2 ** least(age, 7), 0))::BIGINT AS datelist_int,
       count(*) FILTER (age < 7)::INT AS days_active_last_week
FROM (SELECT *, {RUN_DAY} - unnest(days) AS age FROM browser_lists) GROUP BY ALL
"""


def user_browser_date_map(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Build a map from browser to active dates for each user."""
    datelists_df = USER_DEVICES_CUMULATED.snapshot(Inputs(spark, data_dir), day)
    return activity.browser_date_maps(datelists_df, day)


USER_BROWSER_DATE_MAP_SQL = f"""
WITH {BROWSER_LISTS_CTES}
SELECT user_id, map_from_entries(list((browser_type, days))) AS device_activity_datelist,
       {RUN_DAY} AS date
FROM browser_lists GROUP BY user_id
"""


def user_activity_calendar(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Expand each user's date list into a dense calendar of the last 32 days."""
    return activity.user_calendar(build_user_datelists(spark, data_dir, day), day)


USER_ACTIVITY_CALENDAR_SQL = f"""
WITH {USER_DAYS_CTES},
recent AS (SELECT user_id, unnest(range(32))::INT AS days_since FROM users)
SELECT recent.user_id, {RUN_DAY} - days_since AS valid_date, days_since,
       day IS NOT NULL AS is_active
FROM recent LEFT JOIN user_days
  ON user_days.user_id = recent.user_id AND day = {RUN_DAY} - days_since
"""
