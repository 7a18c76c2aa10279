"""Query plans for page, channel, host and device metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import devices, traffic
from tallyhouse.jobs.experiments import SIGNUP_API_PATH
from tallyhouse.plans.defaults import RUN_DATE, create_workspace
from tallyhouse.sources.inputs import Inputs

VISIT_PAIRS_CTES = """
visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS day, event_time, url FROM web_events),
pairs AS (
    SELECT user_id, early.event_time, early.url, late.url AS later_url
    FROM visits early JOIN visits late USING (user_id, day)
    WHERE early.event_time < late.event_time)
"""


def daily_page_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and exact distinct visitors per host, page and day."""
    return traffic.page_activity(Inputs(spark, data_dir))


DAILY_PAGE_ACTIVITY_SQL = """
SELECT host, url, event_time::DATE AS event_date, count(*) AS num_hits,
       count(DISTINCT user_id) AS unique_visitors
FROM web_events WHERE host IS NOT NULL AND url IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""


def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same-day conversion rate from visit to completed sign-up for each page."""
    return traffic.signup_conversion(Inputs(spark, data_dir))


SIGNUP_FUNNEL_SQL = f"""
WITH {VISIT_PAIRS_CTES},
counted AS (
    SELECT url, list_contains(list(later_url), '{SIGNUP_API_PATH}') AS converted
    FROM pairs GROUP BY user_id, event_time, url)
SELECT url, count(*) AS num_visits, avg(converted::INT) AS conversion_rate
FROM counted GROUP BY url HAVING num_visits > 100 AND bool_or(converted)
"""


def signup_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-days reaching each funnel step: home page, sign-up form, completed sign-up."""
    return traffic.signup_steps(Inputs(spark, data_dir))


SIGNUP_STEP_FUNNEL_SQL = """
WITH visits AS (
    SELECT DISTINCT user_id, event_time::DATE AS day, event_time, url FROM web_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
journeys AS (
    SELECT 1 + sign(count(form.url)) + sign(count(done.url)) AS depth
    FROM visits home
    LEFT JOIN visits form ON form.url = '/signup' AND form.user_id = home.user_id
          AND form.day = home.day AND form.event_time > home.event_time
    LEFT JOIN visits done ON done.url = '/api/v1/user' AND done.user_id = form.user_id
          AND done.day = form.day AND done.event_time > form.event_time
    WHERE home.url = '/' GROUP BY home.user_id, home.day)
SELECT step, url, (SELECT count(*) FROM journeys WHERE depth >= step) AS num_user_days,
       (SELECT avg((depth >= step)::INT) FROM journeys) AS pct_of_started
FROM (VALUES (1, '/'), (2, '/signup'), (3, '/api/v1/user')) steps(step, url)
"""


def page_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page pairs, matching each visit to all later visits by the same user that day."""
    return traffic.page_follows(Inputs(spark, data_dir))


PAGE_FOLLOW_PAIRS_SQL = f"""
WITH {VISIT_PAIRS_CTES}
SELECT url, later_url, count(*) AS num_pairs, count(DISTINCT user_id) AS num_users
FROM pairs WHERE url IS NOT NULL AND later_url IS NOT NULL GROUP BY ALL
"""


def page_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits per page, with running totals and a week-over-week comparison."""
    return traffic.page_running_totals(Inputs(spark, data_dir))


PAGE_RUNNING_TOTALS_SQL = """
WITH daily AS (
    SELECT url, event_time::DATE AS day, count(*) AS n
    FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL)
SELECT this.url, this.day AS event_date, this.n AS num_hits, sum(past.n)::BIGINT AS running_hits,
       sum(if(past.day >= date_trunc('month', this.day), past.n, 0))::BIGINT AS month_to_date_hits,
       sum(if(this.day - past.day < 7, past.n, 0))::BIGINT AS last_7_days,
       sum(if(this.day - past.day BETWEEN 7 AND 13, past.n, 0))::BIGINT AS previous_7_days
FROM daily this JOIN daily past ON past.url IS NOT DISTINCT FROM this.url AND past.day <= this.day
GROUP BY this.url, this.day, this.n
"""


def referrer_traffic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily hits per channel and page, with rolling sums and traffic shares."""
    return traffic.referrer_trends(Inputs(spark, data_dir))


CHANNEL_CASES = " ".join(
    f"WHEN contains(referrer, '{pattern}') THEN '{channel}'"
    for pattern, channel in traffic.CHANNEL_RULES
)

REFERRER_TRAFFIC_TRENDS_SQL = f"""
WITH daily AS (
    SELECT CASE {CHANNEL_CASES} ELSE referrer END AS channel, url, event_time::DATE AS day,
           count(*) AS n
    FROM web_events JOIN devices USING (device_id)
    WHERE event_time IS NOT NULL AND referrer IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY channel, url ORDER BY day) AS i FROM daily)
SELECT this.channel AS referrer, this.url, this.day AS event_date, this.n AS num_hits,
       sum(peer.n) FILTER (this.i - peer.i BETWEEN 0 AND 6)::BIGINT AS weekly_rolling_count,
       sum(peer.n) FILTER (this.i - peer.i BETWEEN 6 AND 13)::BIGINT
           AS previous_weekly_rolling_count,
       this.n / sum(peer.n) FILTER (last_day(peer.day) = last_day(this.day)) AS pct_of_month,
       this.n / sum(peer.n) AS pct_of_total
FROM numbered this JOIN numbered peer
  ON peer.channel = this.channel AND peer.url IS NOT DISTINCT FROM this.url
GROUP BY this.channel, this.url, this.day, this.n HAVING sum(peer.n) > 500
"""


def approx_host_visitors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Store a visitor sketch per host and day, then estimate daily, weekly and monthly visitors."""
    inputs, warehouse = create_workspace(spark, data_dir)
    traffic.store_host_sketches(inputs, warehouse, run_date)
    return traffic.host_visitor_estimates(warehouse)


def device_hits_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard table of hits by browser, device type and operating system."""
    return traffic.build_device_dashboard(*create_workspace(spark, data_dir))


DEVICE_HITS_DASHBOARD_SQL = """
WITH hits AS (
    SELECT ifnull(os_type, 'unknown') AS os, ifnull(device_type, 'unknown') AS kind,
           ifnull(browser_type, 'unknown') AS browser
    FROM web_events JOIN devices USING (device_id))
SELECT 'os_type__device_type__browser' AS aggregation_level, os AS os_type, kind AS device_type,
       browser AS browser_type, count(*) AS number_of_hits
FROM hits GROUP BY os, kind, browser
UNION ALL SELECT 'os_type', os, '(overall)', '(overall)', count(*) FROM hits GROUP BY os
UNION ALL SELECT 'device_type', '(overall)', kind, '(overall)', count(*) FROM hits GROUP BY kind
UNION ALL SELECT 'browser_type', '(overall)', '(overall)', browser, count(*)
FROM hits GROUP BY browser
"""


def user_device_staging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage hit counts and visited hosts per user and device."""
    return devices.stage_user_devices(*create_workspace(spark, data_dir), run_date)


USER_DEVICE_STAGING_SQL = """
SELECT user_id, device_id, count(*) AS event_counts,
       list_sort(list_distinct(list(host))) AS host_array
FROM web_events WHERE user_id IS NOT NULL GROUP BY ALL
"""


def devices_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's devices, with hits on the most active device and total hits."""
    return devices.devices_per_user(
        devices.summarize_user_devices(Inputs(spark, data_dir))
    )


DEVICES_PER_USER_SQL = f"""
SELECT user_id, max(event_counts) AS top_device_hits, sum(event_counts)::BIGINT AS total_hits,
       list_sort(list_distinct(list(device_id))) AS devices
FROM ({USER_DEVICE_STAGING_SQL}) GROUP BY ALL
"""


def users_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users of each known device."""
    inputs = Inputs(spark, data_dir)
    return devices.users_per_device(devices.summarize_user_devices(inputs), inputs)


USERS_PER_DEVICE_SQL = """
SELECT device_id, device_type, list(DISTINCT user_id ORDER BY user_id) AS users
FROM devices JOIN web_events USING (device_id) WHERE user_id IS NOT NULL GROUP BY ALL
"""


def users_per_device_paged(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct users of each known device, paginated to bound the array size."""
    inputs = Inputs(spark, data_dir)
    return devices.users_per_device(
        devices.summarize_user_devices(inputs), inputs, page_size=100
    )


USERS_PER_DEVICE_PAGED_SQL = f"""
SELECT device_id, device_type, page::INT AS page, users[100 * page - 99:100 * page] AS users
FROM (SELECT *, unnest(generate_series(1, (len(users) + 99) // 100)) AS page
      FROM ({USERS_PER_DEVICE_SQL}))
"""
