"""Backfill the daily tables after missed runs and reconcile their totals."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, date_range
from tallyhouse.jobs.activity import (
    GROWTH_ACCOUNTING,
    USERS_CUMULATED,
    DateListModel,
    count_visits,
    site_hits,
)
from tallyhouse.jobs.metrics import HOST_ACTIVITY, USER_SITE_HITS, MonthArrayModel
from tallyhouse.jobs.snapshots import MissingPeriodError
from tallyhouse.operators.rows import union_all
from tallyhouse.runtime import run_concurrently
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Warehouse

DailyModel = DateListModel | MonthArrayModel

DAILY_MODELS = (USERS_CUMULATED, GROWTH_ACCOUNTING, USER_SITE_HITS, HOST_ACTIVITY)

# Limit the batch size, since each load reads the visits for every day in its shared scan.
DAYS_PER_SCAN = 7


class PendingLoad(NamedTuple):
    """A pending load of one table for one date."""

    day: date
    model: DailyModel

    def __str__(self) -> str:
        return f"{self.model.table.name} {self.day}"


def seed_daily_models(inputs: Inputs, warehouse: Warehouse, day: date) -> None:
    """Seed all daily tables as of `day` from a single scan of the full history."""
    visits = count_visits(site_hits(inputs, None, day))
    tasks = [
        partial(model.seed, inputs, warehouse, day, visits) for model in DAILY_MODELS
    ]
    run_concurrently(inputs.spark, tasks)


def find_pending_loads(
    warehouse: Warehouse, day: date, models: Sequence[DailyModel] = DAILY_MODELS
) -> list[PendingLoad]:
    """List pending loads through `day`, oldest first, based on each table's last loaded date."""
    loads = [
        PendingLoad(missing_day, model)
        for model in models
        for missing_day in date_range(
            get_last_loaded_date(warehouse, model) + ONE_DAY, day
        )
    ]
    return sorted(loads, key=attrgetter("day"))


def catch_up(
    inputs: Inputs,
    warehouse: Warehouse,
    day: date,
    max_loads: int | None = None,
    models: Sequence[DailyModel] = DAILY_MODELS,
) -> list[PendingLoad]:
    """Backfill missing days in order and return the completed loads.

    Each day's tables load concurrently. Use `max_loads` to cap the run to fit a maintenance window.
    After a capped or failed run, the next one resumes from each table's last loaded date.
    """
    return _run(
        find_pending_loads(warehouse, day, models)[:max_loads], inputs, warehouse
    )


def restate(
    inputs: Inputs,
    warehouse: Warehouse,
    since: date,
    models: Sequence[DailyModel] = DAILY_MODELS,
) -> list[PendingLoad]:
    """Reprocess all loaded days from `since` onward to pick up changes in `web_events`."""
    loads = [
        PendingLoad(day, model)
        for model in models
        for day in date_range(since, get_last_loaded_date(warehouse, model))
    ]
    return _run(sorted(loads, key=attrgetter("day")), inputs, warehouse)


def reconcile(warehouse: Warehouse, day: date, since: date | None = None) -> DataFrame:
    """Return user and hit totals per date for reconciliation across the daily tables."""
    since = since or day
    in_range = F.col("date").between(since, day)

    def to_unit_counts(df: DataFrame) -> DataFrame:
        return df.select("date", F.lit(1).cast("bigint").alias("value"))

    growth = warehouse.read(GROWTH_ACCOUNTING.table)
    state = F.col("daily_active_state")
    measures = {
        "known_users": to_unit_counts(warehouse.read(USERS_CUMULATED.table)),
        "active_users": to_unit_counts(
            growth.filter(state.isin("New", "Retained", "Resurrected"))
        ),
        "new_users": to_unit_counts(growth.filter(state == "New")),
        "user_hits": USER_SITE_HITS.daily_sums(warehouse, "num_hits", since),
        "host_hits": HOST_ACTIVITY.daily_sums(warehouse, "num_hits", since),
    }
    date_spine = warehouse.spark.range((day - since).days + 1, numPartitions=1).select(
        F.date_add(F.lit(since), F.col("id").cast("int")).alias("date")
    )
    totals = (
        F.sum(F.when(F.col("measure") == name, F.col("value")).otherwise(0)).alias(name)
        for name in measures
    )
    unioned = union_all({**measures, "calendar": to_unit_counts(date_spine)}, "measure")
    return unioned.filter(in_range).groupBy("date").agg(*totals)


def get_last_loaded_date(warehouse: Warehouse, model: DailyModel) -> date:
    """Return the model's last loaded date, or raise `MissingPeriodError` if there is none."""
    last_loaded = model.loaded_through(warehouse)
    if last_loaded is None:
        raise MissingPeriodError(
            f"{model.table.name} is empty: seed it or load its first day"
        )
    return last_loaded


def _run(
    loads: list[PendingLoad], inputs: Inputs, warehouse: Warehouse
) -> list[PendingLoad]:
    if loads:
        # Multi-day scans have no benefit when the source is already partitioned by date.
        batch_days = (
            1 if "event_date" in inputs.read("web_events").columns else DAYS_PER_SCAN
        )
        for _, batch in groupby(
            loads, key=lambda load: (load.day - loads[0].day).days // batch_days
        ):
            _run_loads_with_shared_scan(list(batch), inputs, warehouse)
    return loads


def _run_loads_with_shared_scan(
    loads: list[PendingLoad], inputs: Inputs, warehouse: Warehouse
) -> None:
    """Run loads day by day, sharing one scan if two or more accept pre-aggregated visits."""
    days = [day for day, model in loads if model.takes_visits]
    visits = (
        count_visits(site_hits(inputs, days[0], days[-1])) if len(days) > 1 else None
    )

    def run_load(day: date, model: DailyModel) -> None:
        use_shared_scan = visits is not None and model.takes_visits
        daily_visits = (
            visits.filter(F.col("event_date") == day) if use_shared_scan else None
        )
        model.load(inputs, warehouse, day, daily_visits)

    for _, daily_loads in groupby(loads, key=attrgetter("day")):
        run_concurrently(
            inputs.spark, [partial(run_load, *load) for load in daily_loads]
        )
