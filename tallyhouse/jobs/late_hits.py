"""Restate the daily tables with late-arriving events from `late_web_events`, regardless of age.

Late event dates are merged into the date lists, and array elements are recomputed from all events
for their day. Both operations are idempotent, so an interrupted run can safely be retried.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.values import all_not_null
from tallyhouse.jobs.activity import (
    GROWTH_ACCOUNTING,
    HIT_COLUMNS,
    USERS_CUMULATED,
    DateListModel,
    count_visits,
    site_hits,
)
from tallyhouse.jobs.catch_up import DAILY_MODELS, get_last_loaded_date
from tallyhouse.jobs.metrics import HOST_ACTIVITY, USER_SITE_HITS, MonthArrayModel
from tallyhouse.jobs.snapshots import (
    MissingPeriodError,
    read_snapshot,
    list_loaded_periods,
)
from tallyhouse.operators.quality import ReconciliationError
from tallyhouse.operators.rows import filter_by_event_date, union_all
from tallyhouse.runtime import truncate_lineage, run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

# Each run's high-water marks: storage time (exclusive) and event date (inclusive).
RESTATEMENTS = Table.ledger("restatements", stored_before="string", through="date")


def restate_late_hits(
    inputs: Inputs,
    warehouse: Warehouse,
    stored_before: datetime | None = None,
    redo: bool = False,
) -> list[date]:
    """Apply unprocessed late events and return the affected dates.

    Only snapshots from the earliest affected date onward and the affected months are rewritten.
    The tables are then reconciled against the events, and a mismatch raises `ReconciliationError`.

    Events stored at or after `stored_before`, or dated on days not yet loaded, are deferred to a
    later run. Reloading a day ignores late events; set `redo` to reprocess all of them.
    """
    last_loaded_dates = {
        get_last_loaded_date(warehouse, model) for model in DAILY_MODELS
    }
    if len(last_loaded_dates) > 1:
        raise MissingPeriodError(
            "the daily tables stand at different days: catch up first"
        )
    (end_date,) = last_loaded_dates
    stored_at = F.col("stored_at")
    late_events = filter_by_event_date(inputs.read("late_web_events"), last=end_date)
    previous_runs = [
        (datetime.fromisoformat(run["stored_before"]), run["through"])
        for run in warehouse.partitions(RESTATEMENTS)
    ]
    prev_cutoff, prev_end_date = max(previous_runs, default=(datetime.min, date.min))
    if stored_before is None:
        max_stored_at = late_events.agg(F.max(stored_at)).first()[0]
        stored_before = (
            max_stored_at + timedelta(microseconds=1) if max_stored_at else prev_cutoff
        )
    stored_before = max(stored_before, prev_cutoff)

    late_events = late_events.filter(stored_at < _timestamp_ntz_literal(stored_before))
    is_processed = (stored_at < _timestamp_ntz_literal(prev_cutoff)) & (
        F.col("event_date") <= str(prev_end_date)
    )
    pending_events = truncate_lineage(
        (late_events if redo else late_events.filter(~is_processed)).select(
            *HIT_COLUMNS
        )
    )
    days = sorted(
        row.event_date
        for row in pending_events.select("event_date").distinct().collect()
    )
    if days:
        sources = (site_hits(inputs, days[0], days[-1]), late_events)
        all_events = union_all([source.select(*HIT_COLUMNS) for source in sources])
        visits = count_visits(all_events.filter(F.col("event_date").isin(days)))
        _restate_tables(warehouse, pending_events, visits, days)
        if mismatches := find_mismatched_totals(warehouse, visits, days).collect():
            raise ReconciliationError(
                f"the restated tables differ from the hits: {mismatches}"
            )
    warehouse.record(
        RESTATEMENTS, stored_before=stored_before.isoformat(), through=end_date
    )
    return days


def find_mismatched_totals(
    warehouse: Warehouse, visits: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return each `measure` and `date` within `days` whose `stored` and `expected` totals differ.

    `visits` must be the output of `count_visits` over all events on those days. Reconciling each
    table against the events also ensures that the tables are consistent with each other.
    """

    def read_active_users(model: DateListModel) -> DataFrame:
        date_lists = read_snapshot(
            warehouse, model.table, get_last_loaded_date(warehouse, model)
        )
        return date_lists.select(
            F.explode(model.dates).alias("date"), F.lit(1).alias("value")
        )

    def sum_hits_with_key(key_col: str) -> Column:
        return F.sum(F.when(all_not_null(key_col), F.col("num_hits")))

    user_count = F.count_distinct("user_id")
    start_date = min(days)
    checks = {
        "listed_users": (read_active_users(USERS_CUMULATED), user_count),
        "growth_users": (read_active_users(GROWTH_ACCOUNTING), user_count),
        "user_hits": (
            USER_SITE_HITS.daily_sums(warehouse, "num_hits", start_date),
            sum_hits_with_key("user_id"),
        ),
        "host_hits": (
            HOST_ACTIVITY.daily_sums(warehouse, "num_hits", start_date),
            sum_hits_with_key("host"),
        ),
        "host_visitors": (
            HOST_ACTIVITY.daily_sums(warehouse, "unique_visitors", start_date),
            F.count_if(all_not_null("host", "user_id")),
        ),
    }
    stored = union_all({name: df for name, (df, _) in checks.items()}, "measure")
    expected = (
        visits.groupBy(F.col("event_date").alias("date"))
        .agg(*(expr.alias(name) for name, (_, expr) in checks.items()))
        .unpivot("date", list(checks), "measure", "expected")
    )
    return (
        stored.filter(F.col("date").isin(list(days)))
        .unionByName(expected, allowMissingColumns=True)
        .groupBy("measure", "date")
        .agg(F.sum("value").alias("stored"), F.sum("expected").alias("expected"))
        .fillna(0)
        .filter(F.col("stored") != F.col("expected"))
    )


def totals_to_date(warehouse: Warehouse) -> DataFrame:
    """Return user counts and cumulative totals from all four tables as of each snapshot date."""
    state = F.col("daily_active_state")
    growth = warehouse.read(GROWTH_ACCOUNTING.table)
    date_lists = warehouse.read(USERS_CUMULATED.table)

    def aggregate_by_date(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        aggregated = df.groupBy("date").agg(
            *(expr.alias(name) for name, expr in measures.items())
        )
        return aggregated.unpivot("date", list(measures), "measure", "value")

    growth_measures = {
        "active_users": F.count_if(state.isin("New", "Retained", "Resurrected")),
        "new_users": F.count_if(state == "New"),
    }
    date_list_measures = {
        "known_users": F.count("*"),
        "user_days": F.sum(F.size(USERS_CUMULATED.dates)),
    }
    cumulative_measures = {
        "host_visitor_days": HOST_ACTIVITY.daily_sums(warehouse, "unique_visitors"),
        "user_hits_to_date": USER_SITE_HITS.daily_sums(warehouse, "num_hits"),
        "host_hits_to_date": HOST_ACTIVITY.daily_sums(warehouse, "num_hits"),
    }
    snapshot_totals = [
        aggregate_by_date(growth, growth_measures),
        aggregate_by_date(date_lists, date_list_measures),
    ]
    daily_totals = union_all(
        [*snapshot_totals, union_all(cumulative_measures, "measure")]
    )

    # Add a placeholder row so every snapshot appears in the output even if the tables are empty.
    daily_totals = daily_totals.unionByName(
        warehouse.spark.range(1), allowMissingColumns=True
    )
    snapshot_dates = F.lit(list_loaded_periods(warehouse, USERS_CUMULATED.table)).cast(
        "array<date>"
    )
    day = F.col("date")
    snapshot_date = F.col("snapshot")

    def sum_measure(name: str) -> Column:
        in_range = (
            day <= snapshot_date
            if name in cumulative_measures
            else day == snapshot_date
        )
        value = F.when((F.col("measure") == name) & in_range, F.col("value"))
        return F.zeroifnull(F.sum(value)).alias(name)

    by_snapshot = daily_totals.withColumn(
        "snapshot", F.explode(snapshot_dates)
    ).groupBy("snapshot")
    totals = by_snapshot.agg(
        *map(sum_measure, growth_measures | date_list_measures | cumulative_measures)
    )
    return totals.withColumnRenamed("snapshot", "date")


def _restate_tables(
    warehouse: Warehouse, pending_events: DataFrame, visits: DataFrame, days: list[date]
) -> None:
    """Restate the four tables concurrently, processing each table's partitions sequentially."""

    def restate_date_lists(model: DateListModel) -> None:
        snapshot_dates = [
            day for day in list_loaded_periods(warehouse, model.table) if day >= days[0]
        ]
        model.amend(warehouse, pending_events, *snapshot_dates)

    def restate_month_arrays(model: MonthArrayModel) -> None:
        for month in sorted({day.replace(day=1) for day in days}):
            model.recount(warehouse, visits, month)

    date_list_tasks = [
        partial(restate_date_lists, model)
        for model in (USERS_CUMULATED, GROWTH_ACCOUNTING)
    ]
    month_array_tasks = [
        partial(restate_month_arrays, model)
        for model in (USER_SITE_HITS, HOST_ACTIVITY)
    ]
    run_concurrently(warehouse.spark, date_list_tasks + month_array_tasks)


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
