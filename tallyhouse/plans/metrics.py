"""Pipeline entry points for the reduced fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY
from tallyhouse.jobs import metrics
from tallyhouse.jobs.catch_up import (
    DAILY_MODELS,
    catch_up,
    reconcile,
    seed_daily_models,
)
from tallyhouse.jobs.late_hits import restate_late_hits, totals_to_date
from tallyhouse.jobs.snapshots import list_loaded_periods
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.activity import RUN_DAY, USER_DAYS_CTES, seed_and_load
from tallyhouse.plans.defaults import RUN_DATE, create_workspace
from tallyhouse.runtime import truncate_lineage

FIRST_LATE_CUTOFF = datetime(2023, 4, 3)

USER_SLOTS_CTES = f"""
{USER_DAYS_CTES},
user_hits AS (SELECT user_id, day, count(*) AS n FROM hits WHERE user_id IS NOT NULL GROUP BY ALL),
user_months AS (
    SELECT user_id, date_trunc('month', day)::DATE AS month_start, min(day) AS first_found_date
    FROM user_days GROUP BY ALL),
user_slots AS (
    SELECT user_months.*, date, n
    FROM user_months JOIN calendar ON date_trunc('month', date) = month_start
    LEFT JOIN user_hits ON user_hits.user_id = user_months.user_id AND day = date)
"""


def monthly_user_site_hits_load(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Load one day's snapshot of users' month-to-date hits, and return all month-end snapshots."""
    inputs, warehouse = create_workspace(spark, data_dir)
    metrics.seed_monthly_hits(inputs, warehouse, day - ONE_DAY)
    metrics.load_monthly_hits(inputs, warehouse, day)
    snapshots = warehouse.read(metrics.MONTHLY_USER_SITE_HITS)
    return snapshots.filter(F.col("date_partition") == F.last_day("date_partition"))


MONTHLY_USER_SITE_HITS_LOAD_SQL = f"""
WITH {USER_SLOTS_CTES}
SELECT user_id, list(n ORDER BY date) AS hit_array, month_start, first_found_date,
       max(date) AS date_partition
FROM user_slots GROUP BY ALL
"""


def monthly_site_hits_rollup(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Backfill daily hit array snapshots, then sum each one's hits for days 1-3 of the month."""
    inputs, warehouse = create_workspace(spark, data_dir)
    metrics.backfill_monthly_hits(inputs, warehouse, day)
    start_date = list_loaded_periods(warehouse, metrics.MONTHLY_USER_SITE_HITS)[0]
    return metrics.roll_up_monthly_hits(warehouse, day, since=start_date)


MONTHLY_SITE_HITS_ROLLUP_SQL = f"""
WITH {USER_DAYS_CTES}
SELECT date AS date_partition, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (dayofmonth(day) = 1) AS num_hits_first_day,
       count(*) FILTER (dayofmonth(day) = 2) AS num_hits_second_day,
       count(*) FILTER (dayofmonth(day) = 3) AS num_hits_third_day
FROM calendar JOIN hits ON day BETWEEN date_trunc('month', date) AND date
WHERE user_id IS NOT NULL GROUP BY date
"""


def array_metrics_upsert(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Upsert one day's hits into the users' monthly metric arrays, and return the whole table."""
    return seed_and_load(metrics.USER_SITE_HITS, spark, data_dir, day)


ARRAY_METRICS_UPSERT_SQL = f"""
WITH {USER_SLOTS_CTES}
SELECT user_id, month_start, 'site_hits' AS metric_name,
       list(coalesce(n, 0)::DOUBLE ORDER BY date) AS metric_array
FROM user_slots GROUP BY user_id, month_start
"""


def array_metrics_to_daily(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Seed the users' monthly metric arrays, then aggregate them into daily totals."""
    inputs, warehouse = create_workspace(spark, data_dir)
    metrics.USER_SITE_HITS.seed(inputs, warehouse, day)
    return metrics.daily_metric_totals(warehouse)


ARRAY_METRICS_TO_DAILY_SQL = f"""
WITH {USER_SLOTS_CTES}
SELECT 'site_hits' AS metric_name, date AS adjusted_date, coalesce(sum(n), 0)::DOUBLE AS value
FROM user_slots GROUP BY date
"""


def host_activity_reduced_upsert(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Upsert one day's hits and visitors into the hosts' monthly arrays, and return the table."""
    return seed_and_load(metrics.HOST_ACTIVITY, spark, data_dir, day)


HOST_ACTIVITY_REDUCED_UPSERT_SQL = f"""
WITH {USER_DAYS_CTES},
host_days AS (
    SELECT host, day AS date, count(*) AS n, count(DISTINCT user_id) AS visitors
    FROM hits WHERE host IS NOT NULL GROUP BY ALL),
host_months AS (SELECT DISTINCT host, date_trunc('month', date)::DATE AS month FROM host_days)
SELECT month, host, list(coalesce(n, 0) ORDER BY date) AS hit_array,
       list(coalesce(visitors, 0) ORDER BY date) AS unique_visitors
FROM host_months JOIN calendar ON date_trunc('month', date) = month
LEFT JOIN host_days USING (host, date)
GROUP BY ALL
"""


def daily_models_catch_up(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE, missed_days: int = 3
) -> DataFrame:
    """Load missed days in two runs, the first ending on a partially loaded day, then reconcile."""
    inputs, warehouse = create_workspace(spark, data_dir)
    last_run_date = day - ONE_DAY * missed_days
    seed_daily_models(inputs, warehouse, last_run_date)
    catch_up(inputs, warehouse, day, max_loads=len(DAILY_MODELS) * 3 // 2)
    catch_up(inputs, warehouse, day)
    return reconcile(warehouse, day, since=last_run_date + ONE_DAY)


DAILY_MODELS_CATCH_UP_SQL = f"""
WITH {USER_DAYS_CTES}
SELECT date,
       (SELECT count(*) FROM users WHERE first_day <= date) AS known_users,
       (SELECT count(*) FROM user_days WHERE day = date) AS active_users,
       (SELECT count(*) FROM users WHERE first_day = date) AS new_users,
       (SELECT count(user_id) FROM hits WHERE day = date) AS user_hits,
       (SELECT count(host) FROM hits WHERE day = date) AS host_hits
FROM (SELECT {RUN_DAY} - unnest([2, 1, 0]) AS date)
"""


def daily_models_restate(
    spark: SparkSession,
    data_dir: str,
    day: date = RUN_DATE,
    num_snapshots: int = 4,
    cutoffs: Sequence[datetime | None] = (FIRST_LATE_CUTOFF, None),
) -> DataFrame:
    """Build the daily tables, restate them at each cutoff, and return totals before and after."""
    inputs, warehouse = create_workspace(spark, data_dir)
    seed_daily_models(inputs, warehouse, day - ONE_DAY * (num_snapshots - 1))
    catch_up(inputs, warehouse, day)
    totals = [truncate_lineage(totals_to_date(warehouse))]
    for cutoff in cutoffs:
        restate_late_hits(inputs, warehouse, cutoff)
        totals.append(truncate_lineage(totals_to_date(warehouse)))
    return union_all(
        [df.select(F.lit(i).alias("round"), "*") for i, df in enumerate(totals)]
    )


DAILY_MODELS_RESTATE_SQL = f"""
WITH hits AS (
    SELECT 0 AS since, host, user_id, event_time::DATE AS day FROM web_events
    UNION ALL
    SELECT if(stored_at < TIMESTAMP '{FIRST_LATE_CUTOFF}', 1, 2), host, user_id, event_time::DATE
    FROM late_web_events),
states AS (
    SELECT round, {RUN_DAY} - age AS date
    FROM unnest([0, 1, 2]) cutoffs(round), unnest([0, 1, 2, 3]) ages(age))
SELECT round, date, count(DISTINCT user_id) FILTER (day = date) AS active_users,
       count(DISTINCT user_id) - count(DISTINCT user_id) FILTER (day < date) AS new_users,
       count(DISTINCT user_id) AS known_users,
       count(DISTINCT (user_id, day)) FILTER (user_id IS NOT NULL) AS user_days,
       count(DISTINCT (host, user_id, day)) FILTER (user_id IS NOT NULL AND host IS NOT NULL)
           AS host_visitor_days,
       count(user_id) AS user_hits_to_date, count(host) AS host_hits_to_date
FROM states LEFT JOIN hits ON since <= round AND day <= date GROUP BY round, date
"""
