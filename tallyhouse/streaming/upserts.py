"""Clickstream jobs that upsert into warehouse tables and accept arbitrarily late data.

The tables are change logs: each micro-batch writes only its own rows, and replaying a batch after
a restart is idempotent. The streaming queries themselves are stateless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.values import all_not_null
from tallyhouse.jobs.experiments import BUTTON_COLOR, EXPERIMENT_PAGE, SIGNUP_PAGE
from tallyhouse.operators.day_arrays import build_monthly_arrays
from tallyhouse.operators.experiments import assign_variants
from tallyhouse.operators.merging import find_new_entities
from tallyhouse.operators.skew import fits_broadcast
from tallyhouse.runtime import cached
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.changes import ChangeLog
from tallyhouse.streaming.messages import timed_messages
from tallyhouse.streaming.runner import StreamConfig, start_stream

HOST_DAYS = Table(
    "live_host_activity",
    "event_date date, host string, hits bigint, visitors bigint",
    key=["event_date", "host"],
)

HOST_VISITORS = Table(
    "live_host_sightings",
    "event_date date, host string, ip string",
    key=["event_date", "host", "ip"],
)

# IPs with a sign-up but no exposure are stored too, since the exposure event may arrive later.
ADDRESS_PROGRESS = Table(
    "experiment_addresses",
    "ip string, first_exposed_at timestamp, last_signup_at timestamp",
    key=["ip"],
)

MERGE_RULES = {
    HOST_DAYS.name: {"hits": F.sum, "visitors": F.sum},
    HOST_VISITORS.name: {},
    ADDRESS_PROGRESS.name: {"first_exposed_at": F.min, "last_signup_at": F.max},
}


def get_change_log(warehouse: Warehouse, table: Table) -> ChangeLog:
    """Return the change log for one of this module's tables, configured with its merge rules."""
    return ChangeLog(
        warehouse.spark, warehouse.path(table), table, MERGE_RULES[table.name]
    )


def start_host_activity(
    spark: SparkSession, config: StreamConfig, warehouse: Warehouse
) -> list[StreamingQuery]:
    """Start upserting daily hit and distinct IP counts per host. Read them with `host_activity`."""
    totals_log = get_change_log(warehouse, HOST_DAYS)
    visitors_log = get_change_log(warehouse, HOST_VISITORS)
    key_columns = list(HOST_VISITORS.key)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        hits = batch_df.filter(all_not_null("host")).withColumn(
            "event_date", utc_date("event_timestamp")
        )
        with cached(
            hits.groupBy(*key_columns).agg(F.count("*").alias("hits"))
        ) as hit_counts:
            event_dates = [
                row.event_date
                for row in hit_counts.select("event_date").distinct().collect()
            ]
            batch_visitors = hit_counts.filter(all_not_null("ip")).select(*key_columns)
            existing_visitors = visitors_log.changes(before=batch_id).filter(
                F.col("event_date").isin(event_dates)
            )
            if fits_broadcast(batch_visitors):
                existing_visitors = existing_visitors.join(
                    F.broadcast(batch_visitors), key_columns, "left_semi"
                )
            with cached(
                find_new_entities(batch_visitors, existing_visitors, key_columns)
            ) as new_visitors:
                visitors_log.add(new_visitors, batch_id)
                increments = hit_counts.drop("ip").unionByName(
                    new_visitors, allowMissingColumns=True
                )
                agg_exprs = F.sum("hits").alias("hits"), F.count("ip").alias("visitors")
                totals_log.add(
                    increments.groupBy(*HOST_DAYS.key).agg(*agg_exprs), batch_id
                )

    messages = timed_messages(config.source.read(spark), ["host", "ip"])
    return [start_stream(messages, config, HOST_DAYS.name, write_batch)]


def host_activity(warehouse: Warehouse) -> DataFrame:
    """Return arrays of the daily hit and distinct IP counts streamed so far, per host and month."""
    array_columns = {"hits": "hit_array", "visitors": "unique_visitors"}
    daily_df = (
        get_change_log(warehouse, HOST_DAYS).read().withColumnsRenamed(array_columns)
    )
    monthly_df = build_monthly_arrays(daily_df, ["host"], list(array_columns.values()))
    return monthly_df.select(
        F.col("month_start").alias("month"), "host", *array_columns.values()
    )


def start_signup_tracking(
    spark: SparkSession, config: StreamConfig, warehouse: Warehouse
) -> list[StreamingQuery]:
    """Track each IP's first view of the experiment page and last visit to the sign-up page."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        get_change_log(warehouse, ADDRESS_PROGRESS).add(
            _aggregate_address_progress(batch_df), batch_id
        )

    messages = timed_messages(config.source.read(spark), ["ip", "url"])
    return [start_stream(messages, config, ADDRESS_PROGRESS.name, write_batch)]


def exposed_addresses(warehouse: Warehouse) -> DataFrame:
    """Return each exposed IP with its variant and whether a sign-up visit followed the exposure."""
    exposed_df = (
        get_change_log(warehouse, ADDRESS_PROGRESS)
        .read()
        .filter(all_not_null("first_exposed_at"))
    )
    is_converted = F.coalesce(
        F.col("last_signup_at") > F.col("first_exposed_at"), F.lit(False)
    )
    return assign_variants(exposed_df, "ip", BUTTON_COLOR).select(
        "ip",
        "variant",
        "first_exposed_at",
        "last_signup_at",
        is_converted.alias("converted"),
    )


def _aggregate_address_progress(visits: DataFrame) -> DataFrame:
    url = F.col("url")
    event_time = F.col("event_timestamp")
    return (
        visits.filter(all_not_null("ip") & url.isin(EXPERIMENT_PAGE, SIGNUP_PAGE))
        .groupBy("ip")
        .agg(
            F.min(F.when(url == EXPERIMENT_PAGE, event_time)).alias("first_exposed_at"),
            F.max(F.when(url == SIGNUP_PAGE, event_time)).alias("last_signup_at"),
        )
    )
