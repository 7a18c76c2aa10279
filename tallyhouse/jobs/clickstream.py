"""Batch reports over stored clickstream messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookups import LOCATION_FIELDS, Resolver, resolve_keys
from tallyhouse.operators.ordered import add_running_totals
from tallyhouse.operators.sessions import (
    arrival_fronts,
    session_length_quantiles,
    session_stats,
    sessionize,
)
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse
from tallyhouse.streaming.jobs import SESSIONS
from tallyhouse.streaming.messages import decode_messages, timed_messages
from tallyhouse.streaming.sinks import DatabaseSink, FolderSink
from tallyhouse.streaming.windows import (
    SESSION_DELAY,
    WINDOW_DELAY,
    WINDOW_SIZE,
    milliseconds,
)

SESSION_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}

IP_LOCATIONS = Table(
    "ip_locations",
    "ip string, found boolean, country string, state string, city string, num_messages bigint",
    key=["ip"],
)


def sessionize_messages(
    inputs: Inputs, hosts: Sequence[str] | None = None
) -> DataFrame:
    """Sessionize messages by IP address and host, optionally filtering to `hosts`."""
    messages = timed_messages(inputs.read("web_messages"), ["ip", "host"])
    if hosts is not None:
        messages = messages.filter(F.col("host").isin(*hosts))
    return sessionize(messages, ["ip", "host"], "event_timestamp")


def host_session_stats(inputs: Inputs, hosts: Sequence[str] | None = None) -> DataFrame:
    """Compute the session count and events per session for each host."""
    return session_stats(sessionize_messages(inputs, hosts), ["host"])


def report_stored_sessions(
    spark: SparkSession, source: str, platform_ending: str, kind: str = "files"
) -> DataFrame:
    """Run `session_report` on the streaming job's output table without reading raw messages.

    Depending on `kind`, `source` is the job's output directory (`files`), its JDBC URL
    (`database`) or a table name (`catalog`).
    """
    readers = {
        "files": lambda: FolderSink(source).read(spark, SESSIONS),
        "database": lambda: DatabaseSink(source).read(spark, SESSIONS, "session_start"),
        "catalog": lambda: spark.table(source),
    }
    if kind not in readers:
        raise ValueError(f"kind must be one of {', '.join(readers)}, not {kind!r}")
    return session_report(readers[kind](), platform_ending)


def session_report(sessions: DataFrame, platform_ending: str) -> DataFrame:
    """Aggregate sessions, visitors and events per session for each non-empty `scope`.

    The scopes are `host` (one row per host), `platform` (hosts ending in `platform_ending`) and
    `all`. `place` ranks hosts by mean events per session, descending. Ties share a rank.
    """
    event_count = F.col("event_count")
    host = F.col("host")
    platform_scope = F.when(host.endswith(platform_ending), "platform")
    scopes = F.array(F.lit("host"), F.lit("all"), platform_scope)
    scoped_sessions = sessions.withColumn("scope", F.explode(F.array_compact(scopes)))
    is_host = F.col("scope") == "host"
    stats = scoped_sessions.groupBy("scope", F.when(is_host, host).alias("host")).agg(
        F.count("*").alias("total_sessions"),
        F.count_distinct("ip").alias("num_visitors"),
        (F.sum(event_count) / F.count("*")).alias("avg_events_per_session"),
        F.min(event_count).alias("min_events"),
        F.max(event_count).alias("max_events"),
    )
    stats = truncate_lineage(
        stats.withColumn("order", -F.col("avg_events_per_session"))
    )
    tie_counts = stats.filter(is_host).groupBy("scope", "order").count()
    ranks = add_running_totals(
        tie_counts, ["scope"], ["order"], through=F.col("count")
    ).select("scope", "order", (F.col("through") - F.col("count") + 1).alias("place"))
    ranked = lookup_join(stats, ranks, ["scope", "order"], "left")
    return ranked.select(*stats.drop("order").columns, "place")


def host_session_quantiles(
    inputs: Inputs, hosts: Sequence[str] | None = None
) -> DataFrame:
    """Compute the p50, p90 and p99 session duration for each host."""
    return session_length_quantiles(
        sessionize_messages(inputs, hosts), ["host"], SESSION_QUANTILES
    )


def lateness_audit(inputs: Inputs) -> DataFrame:
    """Report event-time lag and how many messages streaming jobs would drop, by arrival hour."""
    messages = timed_messages(inputs.read("web_messages"), [])
    arrivals = arrival_fronts(messages, "arrived_at", "event_timestamp")
    event_ms = F.unix_millis("event_timestamp")
    max_event_ms = F.unix_millis("front")
    lag_ms = F.greatest(max_event_ms - event_ms, F.lit(0))
    window_end = (
        event_ms
        - F.pmod(event_ms, F.lit(milliseconds(WINDOW_SIZE)))
        + milliseconds(WINDOW_SIZE)
    )
    arrival_day = F.to_date("arrived_at").cast("timestamp_ntz")
    arrival_hour = arrival_day + F.make_dt_interval(hours=F.hour("arrived_at"))

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("num_messages")).otherwise(0))

    return arrivals.groupBy(arrival_hour.alias("arrival_hour")).agg(
        F.sum("num_messages").alias("num_messages"),
        count_messages_if(lag_ms > milliseconds(SESSION_DELAY)).alias("over_5s"),
        count_messages_if(lag_ms > milliseconds(WINDOW_DELAY)).alias("over_15s"),
        F.max(lag_ms).alias("max_lag_ms"),
        count_messages_if(
            window_end + milliseconds(WINDOW_DELAY) <= max_event_ms
        ).alias("window_closed"),
    )


def build_ip_locations(
    inputs: Inputs, warehouse: Warehouse, locate: Resolver
) -> DataFrame:
    """Overwrite the IP geolocation table, querying `locate` once per distinct IP address."""
    messages = decode_messages(inputs.read("web_messages"), ["ip"])
    locations = resolve_keys(messages, "ip", locate, LOCATION_FIELDS)
    warehouse.overwrite(
        IP_LOCATIONS, locations.withColumnRenamed("num_rows", "num_messages")
    )
    return warehouse.read(IP_LOCATIONS)
