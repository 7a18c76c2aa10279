"""Helpers for tables with one snapshot per period, each built from the previous one."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import ONE_DAY
from tallyhouse.sources.warehouse import Table, Warehouse

Period = int | date


class MissingPeriodError(RuntimeError):
    """Raised when a load depends on an earlier period that has not been loaded."""


def list_loaded_periods(warehouse: Warehouse, table: Table) -> list[Period]:
    """Return the loaded periods in ascending order."""
    (partition_col,) = table.partition_by
    return sorted(partition[partition_col] for partition in warehouse.partitions(table))


def read_snapshot(warehouse: Warehouse, table: Table, period: Period) -> DataFrame:
    """Read the snapshot for `period`, raising `MissingPeriodError` if it has not been loaded."""
    if period not in list_loaded_periods(warehouse, table):
        raise MissingPeriodError(f"{table.name} has no snapshot of {period}")
    return warehouse.read(table, **{table.partition_by[0]: period})


def read_previous_snapshot(
    warehouse: Warehouse,
    table: Table,
    period: Period,
    rollback: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the snapshot preceding `period`, or an empty DataFrame if the table has no snapshots.

    A seeded period has no stored predecessor. To reload it, `rollback` removes that period's data
    from its own snapshot. Any other gap is an error, since earlier history would be lost.
    """
    loaded_periods = list_loaded_periods(warehouse, table)
    previous_period = period - (ONE_DAY if isinstance(period, date) else 1)
    if not loaded_periods:
        return table.empty(warehouse.spark)
    if period in loaded_periods and previous_period not in loaded_periods:
        return rollback(read_snapshot(warehouse, table, period))
    return read_snapshot(warehouse, table, previous_period)


def publish_snapshot(
    warehouse: Warehouse, table: Table, df: DataFrame, period: Period
) -> DataFrame:
    """Validate and write one period's snapshot, then read it back. Other periods are unchanged."""
    partition = {table.partition_by[0]: period}
    warehouse.publish(table, df, **partition)
    return warehouse.read(table, **partition)
