"""Ingestion, validation and storage layout of raw web events."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null, upper_unicode
from tallyhouse.operators.quality import enforce_schema
from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources import schemas
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.layout import layout_report, read_ordered, write_ordered
from tallyhouse.sources.schemas import parse_schema
from tallyhouse.sources.warehouse import Table, Warehouse

SCHEMA_MODES = ("declared", "inferred", "text")
EXPORT_ORDER = (
    "event_date",
    "host",
    "event_time",
    "user_id",
    "device_id",
    "url",
    "referrer",
)

# Approximate row limit per sort task. Events are many times larger in memory than on disk.
SORTED_HITS = 500_000

# Schemas that rows must satisfy before enrichment. Fields marked NOT NULL are required.
REQUIRED_SCHEMAS = {
    "web_events": """
        user_id bigint, device_id bigint, referrer string,
        host string NOT NULL, url string NOT NULL, event_time timestamp_ntz NOT NULL
    """,
    "devices": """
        device_id bigint NOT NULL, browser_type string NOT NULL, os_type string NOT NULL,
        device_type string NOT NULL
    """,
}

EVENTS = Table(
    "events",
    """
    url string, referrer string, browser_family string, os_family string, device_family string,
    host string, event_time timestamp_ntz, event_date date, event_year int
    """,
    partition_by=["event_year"],
    sort_by=["event_date", "host"],
)

REJECTED_ROWS = Table(
    "rejected_rows", "table_name string, field string, reason string, row string"
)


def ingest_events_csv(
    warehouse: Warehouse,
    path: str,
    typing: str = "declared",
    overwrite: bool = False,
    table_name: str = "web_events",
) -> DataFrame:
    """Append to or overwrite a table with events from CSV files, creating the table if needed.

    `typing` selects the schema mode: `declared`, `inferred` or `text` (all columns as strings).
    """
    if typing not in SCHEMA_MODES:
        raise ValueError(f"typing must be one of {SCHEMA_MODES}, not {typing!r}")
    declared_schema = schemas.WEB_EVENTS if typing == "declared" else None
    events = read_csv(
        warehouse.spark, path, declared_schema, infer=typing == "inferred"
    )
    table = Table(table_name, declared_schema or events.schema.toDDL())
    (warehouse.overwrite if overwrite else warehouse.append)(table, events)
    return warehouse.read(table)


def load_events_table(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Rebuild `events` with device attributes, partitioned by year and sorted within files."""
    renames = {
        f"{prefix}_type": f"{prefix}_family" for prefix in ("browser", "os", "device")
    }
    devices = (
        inputs.read("devices").select("device_id", *renames).withColumnsRenamed(renames)
    )
    events = _join_devices_for_sort(
        _read_events_with_date(inputs).drop("user_id"), devices
    )
    warehouse.overwrite(EVENTS, events.withColumn("event_year", F.year("event_date")))
    return warehouse.read(EVENTS)


def compare_event_layouts(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Write enriched events with and without sorting within files, and compare storage sizes.

    Both tables are written from the same partitions, so their files differ only in row order.
    """
    events = _join_devices_for_sort(
        _read_events_with_date(inputs), inputs.read("devices")
    )
    unsorted_table = Table("events_unsorted", events.schema.toDDL())
    tables = {
        "sorted": replace(
            unsorted_table, name="events_sorted", sort_by=["event_date", "host"]
        ),
        "unsorted": unsorted_table,
    }
    run_concurrently(
        inputs.spark, [partial(warehouse.overwrite, t, events) for t in tables.values()]
    )
    return layout_report(
        inputs.spark, {name: warehouse.path(t) for name, t in tables.items()}
    )


def enrich_typed_events(
    inputs: Inputs, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Join device attributes to valid events with non-null user and device IDs.

    Overwrites `rejected_rows` with the rows from either input that violate `REQUIRED_SCHEMAS`,
    recording the invalid field for each. With `strict`, the first invalid row fails the job instead.
    """
    validation_results = {
        name: enforce_schema(inputs.read_unchecked(name), parse_schema(schema), strict)
        for name, schema in REQUIRED_SCHEMAS.items()
    }
    rejected = {name: result.rejected for name, result in validation_results.items()}
    warehouse.overwrite(REJECTED_ROWS, union_all(rejected, "table_name"))

    events = validation_results["web_events"].valid.filter(
        all_not_null("user_id", "device_id")
    )
    devices = validation_results["devices"].valid.withColumn(
        "browser_type", upper_unicode("browser_type")
    )
    return lookup_join(
        events.fillna("unknown", ["referrer"]), devices, ["device_id"]
    ).select("user_id", *devices.columns, "referrer", "host", "url", "event_time")


def export_sorted_events(inputs: Inputs, folder: str) -> DataFrame:
    """Overwrite `folder`/events_ordered with all events, globally sorted across files."""
    path = f"{folder}/events_ordered"
    write_ordered(
        _read_events_with_date(inputs).select(*EXPORT_ORDER),
        path,
        EXPORT_ORDER,
        mode="overwrite",
    )
    return read_ordered(inputs.spark, path)


def _join_devices_for_sort(hits: DataFrame, devices: DataFrame) -> DataFrame:
    return lookup_join(hits, devices, ["device_id"], "left", task_rows=SORTED_HITS)


def _read_events_with_date(inputs: Inputs) -> DataFrame:
    return inputs.read("web_events").withColumn("event_date", F.to_date("event_time"))
