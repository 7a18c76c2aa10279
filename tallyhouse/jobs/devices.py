"""Reports on devices per user and users per device."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null
from tallyhouse.jobs.snapshots import publish_snapshot
from tallyhouse.operators.rows import collect_paginated
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

USER_DEVICE_STAGING = Table(
    "user_device_staging",
    """
    user_id bigint, device_id bigint, event_counts bigint, host_array array<string>, run_date date
    """,
    partition_by=["run_date"],
)


def summarize_user_devices(inputs: Inputs) -> DataFrame:
    """Count events and collect distinct hosts per user and device, including null devices."""
    return (
        inputs.read("web_events")
        .filter(all_not_null("user_id"))
        .groupBy("user_id", "device_id")
        .agg(
            F.count("*").alias("event_counts"),
            F.sort_array(F.collect_set("host")).alias("host_array"),
        )
    )


def stage_user_devices(inputs: Inputs, warehouse: Warehouse, day: date) -> DataFrame:
    """Stage the summary in its `run_date` partition so both reports share one event scan."""
    staged = publish_snapshot(
        warehouse, USER_DEVICE_STAGING, summarize_user_devices(inputs), day
    )
    return staged.drop("run_date")


def devices_per_user(summary: DataFrame) -> DataFrame:
    """Return each user's devices, maximum per-device event count and total event count."""
    return summary.groupBy("user_id").agg(
        F.max("event_counts").alias("top_device_hits"),
        F.sum("event_counts").alias("total_hits"),
        F.sort_array(F.collect_list("device_id")).alias("devices"),
    )


def users_per_device(
    summary: DataFrame, inputs: Inputs, page_size: int | None = None
) -> DataFrame:
    """List the users for each distinct device ID and type in the `devices` table.

    By default, all users of a device are collected into one row. If a device may have millions
    of users, set `page_size` to paginate the list into rows numbered by `page`.
    """
    pairs = summary.filter(all_not_null("device_id")).select("device_id", "user_id")
    if page_size:
        users = collect_paginated(pairs, ["device_id"], "user_id", "users", page_size)
    else:
        user_ids = F.sort_array(F.collect_list("user_id")).alias("users")
        users = pairs.groupBy("device_id").agg(user_ids)
    device_types = inputs.read("devices").select("device_id", "device_type").distinct()
    return device_types.join(users, "device_id")
