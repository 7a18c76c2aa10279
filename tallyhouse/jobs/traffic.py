"""Traffic reports by page, channel, device and host."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import classify_referrers, all_not_null
from tallyhouse.jobs.activity import site_hits
from tallyhouse.jobs.experiments import SIGNUP_API_PATH, SIGNUP_PAGE
from tallyhouse.operators.datelists import aggregate_daily_activity
from tallyhouse.operators.funnels import (
    count_visit_pairs,
    compute_funnel_conversion,
    compute_step_funnel,
)
from tallyhouse.operators.rollups import aggregate_labelled_levels
from tallyhouse.operators.sketches import (
    build_daily_visitor_sketches,
    estimate_visitors,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.operators.trends import (
    add_rolling_sums,
    add_share_of_total,
    totals_to_date,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

# Maps referrer substrings to channels. The first match wins. Note that "t.co" also matches any
# domain that ends in "t.com".
CHANNEL_RULES = (
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("quillmarrow", "On Site"),
    ("fennowick", "On Site"),
)

SIGNUP_STEPS = ("/", SIGNUP_PAGE, SIGNUP_API_PATH)

DASHBOARD_LEVELS = {
    "os_type__device_type__browser": ["os_type", "device_type", "browser_type"],
    "os_type": ["os_type"],
    "device_type": ["device_type"],
    "browser_type": ["browser_type"],
}

DEVICE_HITS_DASHBOARD = Table(
    "device_hits_dashboard",
    """
    aggregation_level string, os_type string, device_type string, browser_type string,
    number_of_hits bigint
    """,
    key=["aggregation_level", "os_type", "device_type", "browser_type"],
)

HOST_VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "host string, num_hits bigint, visitors binary, event_date date",
    key=["host", "event_date"],
    partition_by=["event_date"],
)


def page_activity(inputs: Inputs) -> DataFrame:
    """Count hits and exact distinct visitors per host, page and day."""
    return aggregate_daily_activity(
        site_hits(inputs), ["host", "url"], visitor="user_id"
    )


def signup_conversion(inputs: Inputs, min_visits: int = 100) -> DataFrame:
    """Compute the share of each page's visits followed by a completed sign-up on the same day."""
    return compute_funnel_conversion(site_hits(inputs), SIGNUP_API_PATH, min_visits)


def signup_steps(inputs: Inputs, steps: Sequence[str] = SIGNUP_STEPS) -> DataFrame:
    """Compute user drop-off at each funnel step, from the home page to a completed sign-up."""
    return compute_step_funnel(site_hits(inputs), steps)


def page_follows(inputs: Inputs) -> DataFrame:
    """Count page pairs, matching each visit with all later visits by the same user that day."""
    return count_visit_pairs(site_hits(inputs))


def build_device_dashboard(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rebuild the table of hits by OS, device type and browser, combined and per dimension."""
    hits = (
        inputs.read("web_events").groupBy("device_id").agg(F.count("*").alias("hits"))
    )
    by_device = inputs.read("devices").groupBy(
        "device_id", "os_type", "device_type", "browser_type"
    )
    device_hits = by_device.agg(F.count("*").alias("listings")).join(hits, "device_id")
    number_of_hits = F.sum(F.col("hits") * F.col("listings")).alias("number_of_hits")
    dashboard = aggregate_labelled_levels(
        device_hits, DASHBOARD_LEVELS, [number_of_hits]
    )
    warehouse.overwrite(DEVICE_HITS_DASHBOARD, dashboard)
    return warehouse.read(DEVICE_HITS_DASHBOARD)


def referrer_trends(
    inputs: Inputs,
    min_hits: int = 500,
    rules: Sequence[tuple[str, str]] = CHANNEL_RULES,
) -> DataFrame:
    """Count daily hits per channel and page, for series with more than `min_hits` in total.

    A hit counts once per matching row in `devices`. The weekly sums use row-based windows rather
    than calendar days, and the previous week overlaps the current one by one row. See
    `page_running_totals` for non-overlapping windows based on calendar days.
    """
    hits = (
        site_hits(inputs)
        .filter(all_not_null("referrer", "device_id"))
        .select(
            classify_referrers("referrer", rules).alias("referrer"),
            "url",
            "event_date",
            "device_id",
        )
    )
    device_counts = inputs.read("devices").groupBy("device_id").count()
    series_keys = ["referrer", "url"]
    daily = (
        lookup_join(hits, device_counts, ["device_id"])
        .groupBy(*series_keys, "event_date")
        .agg(F.sum("count").alias("num_hits"))
    )
    shares = add_share_of_total(daily, series_keys, "event_date", "num_hits")
    windows = {
        "weekly_rolling_count": (-6, 0),
        "previous_weekly_rolling_count": (-13, -6),
    }
    high_traffic = shares.filter(F.col("series_total") > min_hits)
    return add_rolling_sums(
        high_traffic, series_keys, "event_date", "num_hits", windows
    ).select(*daily.columns, *windows, "pct_of_month", "pct_of_total")


def page_running_totals(inputs: Inputs) -> DataFrame:
    """Count daily hits per page, with running totals and sums for the last and previous 7 days."""
    daily = (
        site_hits(inputs)
        .groupBy("url", "event_date")
        .agg(F.count("*").alias("num_hits"))
    )
    series = (["url"], "event_date", "num_hits")
    totals = totals_to_date(
        daily, *series, overall="running_hits", in_month="month_to_date_hits"
    )
    windows = {"last_7_days": (-6, 0), "previous_7_days": (-13, -7)}
    return add_rolling_sums(totals, *series, windows, unit="days")


def store_host_sketches(
    inputs: Inputs, warehouse: Warehouse, day: date, since: date | None = None
) -> None:
    """Write one visitor sketch per host and day through `day`, starting at `since` if given."""
    sketches = build_daily_visitor_sketches(
        site_hits(inputs, since, day), ["host"], "user_id"
    )
    warehouse.replace_partitions(
        HOST_VISITOR_SKETCHES, HOST_VISITOR_SKETCHES.gather(sketches)
    )


def host_visitor_estimates(warehouse: Warehouse) -> DataFrame:
    """Estimate daily, weekly and monthly visitors per host using only the stored sketches."""
    return estimate_visitors(warehouse.read(HOST_VISITOR_SKETCHES), ["host"])
