"""Pipelines that load, validate and export raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import events, quality
from tallyhouse.plans.defaults import create_workspace
from tallyhouse.runtime import new_scratch_path
from tallyhouse.sources.inputs import Inputs


def events_device_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all events, enriched with device attributes, into a table partitioned by year."""
    return events.load_events_table(*create_workspace(spark, data_dir))


EVENTS_DEVICE_TABLE_LOAD_SQL = """
SELECT url, referrer, browser_type AS browser_family, os_type AS os_family,
       device_type AS device_family, host, event_time, event_time::DATE AS event_date,
       year(event_time)::INT AS event_year
FROM web_events LEFT JOIN devices USING (device_id)
"""


def events_layout_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write enriched events sorted and unsorted, and report each table's file count and byte size."""
    return events.compare_event_layouts(*create_workspace(spark, data_dir))


def typed_events_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate events and devices against their schemas, then join device attributes to each event."""
    return events.enrich_typed_events(*create_workspace(spark, data_dir))


# DuckDB's upper() maps characters one-to-one, so replace the sharp s with "ss" first.
TYPED_EVENTS_ENRICHMENT_SQL = """
SELECT * FROM (
    SELECT user_id, device_id, upper(replace(browser_type, 'ß', 'ss')) AS browser_type, os_type,
           device_type, coalesce(referrer, 'unknown') AS referrer, host, url, event_time
    FROM web_events JOIN devices USING (device_id))
WHERE COLUMNS(*) IS NOT NULL
"""


def events_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all events globally sorted across files, and return each with its row position."""
    return events.export_sorted_events(
        Inputs(spark, data_dir), new_scratch_path(spark, "export")
    )


EVENTS_SORTED_EXPORT_SQL = """
SELECT row_number() OVER (
           ORDER BY event_time::DATE NULLS FIRST, host NULLS FIRST, event_time NULLS FIRST,
                    user_id NULLS FIRST, device_id NULLS FIRST, url NULLS FIRST,
                    referrer NULLS FIRST) AS row_position,
       event_time::DATE AS event_date, host, event_time, user_id, device_id, url, referrer
FROM web_events
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and allowed-value constraint violations in the raw tables."""
    return quality.audit_inputs(Inputs(spark, data_dir))


KEY_VIOLATIONS_SELECTS = """
SELECT '{table}' AS table_name, 'key_not_null' AS rule, count(*) AS checked_rows,
       count(*) FILTER (NOT ({filled})) AS violations
FROM {table}
UNION ALL
SELECT '{table}', 'key_unique', count(*),
       count(*) FILTER ({filled}) - count(DISTINCT row({key})) FILTER ({filled})
FROM {table}
"""

KEY_VIOLATIONS_SQL = "UNION ALL".join(
    KEY_VIOLATIONS_SELECTS.format(
        table=table,
        key=", ".join(rules["key"]),
        filled=" AND ".join(f"{name} IS NOT NULL" for name in rules["key"]),
    )
    for table, rules in quality.INPUT_RULES.items()
)

CONSTRAINT_VIOLATIONS_SQL = f"""
{KEY_VIOLATIONS_SQL}
UNION ALL
SELECT 'games', 'allowed_values', count(*), count(*) FILTER (home_team_wins NOT IN (0, 1))
FROM games
UNION ALL
SELECT 'game_details', 'allowed_values', count(*),
       count(*) FILTER (start_position NOT IN ('G', 'F', 'C'))
FROM game_details
"""


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric box score values with approximate medians, and report what was imputed."""
    return quality.fill_with_medians(*create_workspace(spark, data_dir))
