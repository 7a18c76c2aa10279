"""Pipeline entry points for A/B test analysis."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import experiments
from tallyhouse.plans.activity import RUN_DAY, USER_DAYS_CTES, build_user_datelists
from tallyhouse.plans.defaults import RUN_DATE
from tallyhouse.plans.growth import GROWTH_STATES_CTES
from tallyhouse.sources.inputs import Inputs

BUTTON_VARIANT = "if(md5('button_color_v3:' || user_id) < '8', 'control', 'test')"

OUTCOMES_CTES = f"""
entries AS (
    SELECT user_id, min(event_time) AS entered_at FROM web_events
    WHERE url = '/tasks' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL),
later AS (SELECT * FROM web_events JOIN entries USING (user_id) WHERE event_time > entered_at),
units AS (
    SELECT user_id, {BUTTON_VARIANT} AS variant,
           sign(count(*) FILTER (url = '/signup'))::BIGINT AS visited_signup,
           sign(count(*) FILTER (url = '/api/v1/user'))::BIGINT AS signed_up,
           count(event_time) AS later_hits,
           count(*) FILTER (event_time < entered_at + INTERVAL 24 HOUR) AS first_day_hits,
           sign(count(*) FILTER (event_time >= entered_at + INTERVAL 168 HOUR)) AS retained
    FROM entries LEFT JOIN later USING (user_id, entered_at) GROUP BY user_id)
"""

WELCH_TEST_SELECT = """
SELECT metric, n0 AS n_control, n1 AS n_test, m0 AS mean_control, m1 AS mean_test,
       m1 / nullif(m0, 0) - 1 AS lift,
       (m1 - m0) / nullif(sqrt(v0 / n0 + v1 / n1), 0) AS t_stat,
       (v0 / n0 + v1 / n1) ** 2
           / nullif((v0 / n0) ** 2 / (n0 - 1) + (v1 / n1) ** 2 / (n1 - 1), 0) AS dof
FROM (
    SELECT metric, count(control) AS n0, avg(control) AS m0, var_samp(control) AS v0,
           count(test) AS n1, avg(test) AS m1, var_samp(test) AS v1
    FROM metrics LEFT JOIN (
        SELECT metric, if(variant = 'control', amount, NULL) AS control,
               if(variant = 'test', amount, NULL) AS test
        FROM (UNPIVOT units ON COLUMNS(* EXCLUDE (user_id, variant)) INTO NAME metric VALUE amount)
    ) USING (metric)
    GROUP BY ALL)
"""


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each user a button experiment variant and button colour."""
    return experiments.user_assignments(Inputs(spark, data_dir))


EXPERIMENT_ASSIGNMENT_SQL = f"""
SELECT user_id, ('0x' || md5('button_color_v3:' || user_id)[:8])::BIGINT AS bucket,
       (bucket >> 30)::INT AS cell, {BUTTON_VARIANT} AS variant,
       ['blue', 'Green', 'Red', 'Orange'][cell + 1] AS button_color
FROM (SELECT DISTINCT user_id FROM web_events WHERE user_id IS NOT NULL)
"""


def experiment_task_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that each user was shown on the experiment page."""
    return experiments.task_exposures(Inputs(spark, data_dir))


EXPERIMENT_TASK_EXPOSURES_SQL = f"""
SELECT user_id, if(button_color IN ('Red', 'Orange'), 2, 1) AS task_id, button_color,
       count(*) AS num_views, min(event_time) AS first_seen_at
FROM web_events JOIN ({EXPERIMENT_ASSIGNMENT_SQL}) USING (user_id)
WHERE url = '/tasks' AND event_time IS NOT NULL GROUP BY ALL
"""


def experiment_sample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check exposed users per cell for sample ratio mismatch, which would invalidate results."""
    return experiments.exposure_balance(Inputs(spark, data_dir))


EXPERIMENT_SAMPLE_RATIO_SQL = f"""
WITH {OUTCOMES_CTES},
exposed AS (SELECT cell, user_id FROM entries JOIN ({EXPERIMENT_ASSIGNMENT_SQL}) USING (user_id)),
cells AS (
    SELECT cell, count(user_id) AS num_units, sum(count(user_id)) OVER () / 4 AS expected_units
    FROM (SELECT unnest([0, 1, 2, 3]) AS cell) LEFT JOIN exposed USING (cell) GROUP BY cell)
SELECT cell, if(cell < 2, 'control', 'test') AS variant, num_units, expected_units,
       (num_units - expected_units) / nullif(sqrt(expected_units * 0.75), 0) AS z_score
FROM cells
"""


def experiment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's user count, conversion rate, and leading and lagging metrics."""
    return experiments.variant_metrics(Inputs(spark, data_dir))


EXPERIMENT_METRICS_SQL = f"""
WITH {OUTCOMES_CTES}
SELECT variant, count(*) AS num_users, sum(visited_signup)::BIGINT AS num_converted,
       avg(visited_signup) AS conversion_rate, avg(first_day_hits) AS avg_first_day_hits,
       avg(retained) AS retained_rate
FROM units GROUP BY ALL
"""


def experiment_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the button changed sign-up visits, completed sign-ups or engagement."""
    return experiments.button_lift(Inputs(spark, data_dir))


EXPERIMENT_LIFT_SQL = f"""
WITH {OUTCOMES_CTES},
metrics AS (SELECT unnest(['visited_signup', 'signed_up', 'later_hits']) AS metric)
{WELCH_TEST_SELECT}
"""


def experiment_revenue_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the sign-up offer increased sign-ups and revenue per user."""
    return experiments.offer_lift(Inputs(spark, data_dir))


EXPERIMENT_REVENUE_LIFT_SQL = f"""
WITH units AS (
    SELECT user_id, if(md5('signup_offer:' || user_id) < '8', 'control', 'test') AS variant,
           count(*) FILTER (event_type = 'signup')::DOUBLE AS signups,
           coalesce(sum(value) FILTER (event_type = 'purchase' AND isfinite(value)), 0) AS revenue
    FROM events WHERE user_id IS NOT NULL GROUP BY user_id),
metrics AS (SELECT unnest(['signups', 'revenue']) AS metric)
{WELCH_TEST_SELECT}
"""


def experiment_daily_growth(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute daily growth accounting metrics for each variant."""
    return experiments.variant_daily_growth(
        build_user_datelists(spark, data_dir, day), day
    )


EXPERIMENT_DAILY_GROWTH_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT {BUTTON_VARIANT} AS variant, date,
       count(*) FILTER (daily_active_state = 'New') AS new_users,
       count(*) FILTER (daily_active_state = 'Retained') AS retained_users,
       count(*) FILTER (daily_active_state = 'Resurrected') AS resurrected_users,
       count(*) FILTER (daily_active_state = 'Churned') AS churned_users,
       count(*) FILTER (daily_active_state = 'Stale') AS stale_users,
       new_users + resurrected_users - churned_users AS net_growth
FROM states GROUP BY 1, 2
"""


def experiment_retention(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Compute the retention curve for each variant."""
    return experiments.variant_retention(
        build_user_datelists(spark, data_dir, day), day
    )


EXPERIMENT_RETENTION_SQL = f"""
WITH {GROWTH_STATES_CTES}
SELECT {BUTTON_VARIANT} AS variant, (date - first_active_date)::INT AS days_since_first_active,
       avg(active::INT) AS pct_active, count(*) AS num_users
FROM observed GROUP BY 1, 2
"""


def leading_metric_regression(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Fit a linear regression of activity in weeks 2-5 on first-week activity, per variant."""
    return experiments.leading_metric_fit(
        build_user_datelists(spark, data_dir, day), day
    )


LEADING_METRIC_REGRESSION_SQL = f"""
WITH {USER_DAYS_CTES},
points AS (
    SELECT {BUTTON_VARIANT} AS variant, count(*) FILTER (day - first_day <= 6) AS x,
           count(*) FILTER (day - first_day BETWEEN 7 AND 34) AS y
    FROM user_days JOIN users USING (user_id) WHERE first_day + 34 <= {RUN_DAY} GROUP BY user_id),
sums AS (
    SELECT variant, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
           n * sum(x * x) - sum(x) * sum(x) AS xx, n * sum(y * y) - sum(y) * sum(y) AS yy,
           n * sum(x * y) - sum(x) * sum(y) AS xy
    FROM points GROUP BY variant)
SELECT variant, n AS num_users, xy / nullif(xx, 0) AS slope, mean_y - slope * mean_x AS intercept,
       xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
"""


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test revenue, engagement and sign-up hypotheses, with p-values and confidence intervals."""
    return experiments.decide_hypotheses(Inputs(spark, data_dir))
