"""Daily activity snapshots for users, browsers, hosts and growth accounting."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.bitmaps import datelist_bitmap, week_bitmap
from tallyhouse.functions.values import all_not_null
from tallyhouse.jobs.snapshots import (
    read_previous_snapshot,
    publish_snapshot,
    read_snapshot,
    list_loaded_periods,
)
from tallyhouse.operators.cumulative import rewind_history
from tallyhouse.operators.datelists import (
    build_activity_calendar,
    merge_datelists,
    decode_activity_bitmap,
    build_datelists,
    build_datelist_map,
    advance_datelists,
)
from tallyhouse.operators.growth import backfill_growth_states, growth_states
from tallyhouse.operators.rows import filter_by_event_date
from tallyhouse.operators.skew import lookup_join
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse

LIFECYCLE_STATES = ("New", "Retained", "Resurrected", "Churned", "Stale")

HIT_COLUMNS = ("event_date", "host", "user_id")


def site_hits(
    inputs: Inputs, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Read page hits from `first` through `last`, with an `event_date` column."""
    return filter_by_event_date(inputs.read("web_events"), first, last)


def browser_hits(
    inputs: Inputs, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Join user hits to each `browser_type` listed for their device."""
    browser = F.coalesce("browser_type", F.lit("unknown")).alias("browser_type")
    browsers = inputs.read("devices").select("device_id", browser).distinct()
    hits = site_hits(inputs, first, last).filter(all_not_null("user_id", "device_id"))
    return lookup_join(
        hits.select("user_id", "device_id", "event_date"), browsers, ["device_id"]
    )


def count_visits(hits: DataFrame) -> DataFrame:
    """Count hits per day, host and user, including null keys, and materialize for reuse."""
    return truncate_lineage(
        hits.groupBy(*HIT_COLUMNS).agg(F.count("*").alias("num_hits"))
    )


@dataclass(frozen=True)
class DateListModel:
    """A daily snapshot table that stores each key's active dates in the `dates` column.

    `hits` reads activity for a date range, and `derive` adds derived columns. If `takes_visits`
    is true, callers can pass the `count_visits` output for that range to skip reading raw hits.
    """

    table: Table
    dates: str
    hits: Callable[[Inputs, date | None, date], DataFrame] = site_hits
    derive: Callable[[DataFrame, Column], DataFrame] = lambda lists, day: lists

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row within a snapshot."""
        return [name for name in self.table.key if name not in self.table.partition_by]

    @property
    def takes_visits(self) -> bool:
        """Whether this model can be built from site hits pre-aggregated by `count_visits`."""
        return self.hits is site_hits and set(self.keys) <= set(HIT_COLUMNS)

    def snapshot(
        self, inputs: Inputs, day: date, visits: DataFrame | None = None
    ) -> DataFrame:
        """Build date lists as of `day` from full history, equivalent to loading incrementally."""
        hits = self.hits(inputs, None, day) if visits is None else visits
        return build_datelists(hits, self.keys, self.dates)

    def seed(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        day: date,
        visits: DataFrame | None = None,
    ) -> DataFrame:
        """Write the snapshot for `day` from full history to bootstrap incremental loads."""
        return self._publish(warehouse, self.snapshot(inputs, day, visits), day)

    def load(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        day: date,
        visits: DataFrame | None = None,
    ) -> DataFrame:
        """Incrementally load `day` from the previous snapshot and that day's hits."""
        new_hits = self._with_stored_keys(
            self.hits(inputs, day, day) if visits is None else visits
        )
        rewind = partial(
            rewind_history, history=self.dates, stays=lambda hit_date: hit_date < day
        )
        previous = read_previous_snapshot(warehouse, self.table, day, rewind)
        datelists = advance_datelists(previous, new_hits, self.keys, day, self.dates)
        return self._publish(warehouse, datelists, day)

    def amend(self, warehouse: Warehouse, hits: DataFrame, *days: date) -> None:
        """Idempotently merge late-arriving `hits` through each day into that day's snapshot."""
        updates = truncate_lineage(
            build_datelists(self._with_stored_keys(hits), self.keys, self.dates)
        )

        def get_updates_as_of(day: date) -> DataFrame:
            return rewind_history(
                updates, self.dates, stays=lambda hit_date: hit_date <= day
            )

        for day in days:
            existing = read_snapshot(warehouse, self.table, day)
            datelists = merge_datelists(
                existing, get_updates_as_of(day), self.keys, self.dates
            )
            self._publish(warehouse, datelists, day)

    def loaded_through(self, warehouse: Warehouse) -> date | None:
        """Return the latest loaded date, or None if nothing has been loaded."""
        return max(list_loaded_periods(warehouse, self.table), default=None)

    def _with_stored_keys(self, hits: DataFrame) -> DataFrame:
        fields = self.table.fields
        return hits.withColumns(
            {key: F.col(key).cast(fields[key].dataType) for key in self.keys}
        )

    def _publish(self, warehouse: Warehouse, lists: DataFrame, day: date) -> DataFrame:
        return publish_snapshot(
            warehouse, self.table, self.derive(lists, F.lit(day)), day
        )


USERS_CUMULATED = DateListModel(
    Table(
        "users_cumulated",
        "user_id bigint, dates_active array<date>, date date",
        key=["user_id", "date"],
        partition_by=["date"],
    ),
    dates="dates_active",
)

USER_DEVICES_CUMULATED = DateListModel(
    Table(
        "user_devices_cumulated",
        "user_id bigint, browser_type string, device_activity_datelist array<date>, date date",
        key=["user_id", "browser_type", "date"],
        partition_by=["date"],
    ),
    dates="device_activity_datelist",
    hits=browser_hits,
)

HOSTS_CUMULATED = DateListModel(
    Table(
        "hosts_cumulated",
        "host string, host_activity_datelist array<date>, date date",
        key=["host", "date"],
        partition_by=["date"],
    ),
    dates="host_activity_datelist",
)

GROWTH_ACCOUNTING = DateListModel(
    Table(
        "users_growth_accounting",
        """
        user_id string, first_active_date date, last_active_date date,
        daily_active_state string, weekly_active_state string, dates_active array<date>, date date
        """,
        key=["user_id", "date"],
        domains={
            "daily_active_state": LIFECYCLE_STATES,
            "weekly_active_state": LIFECYCLE_STATES,
        },
        partition_by=["date"],
    ),
    dates="dates_active",
    derive=growth_states,
)

USER_DATELIST_INT = Table(
    "user_datelist_int",
    "user_id bigint, datelist_int bigint, date date",
    key=["user_id", "date"],
    partition_by=["date"],
)


def load_user_bitmaps(warehouse: Warehouse, day: date) -> DataFrame:
    """Store each user's date list for `day` as a 32-bit bitmap, previous day in the highest bit."""
    datelists = read_snapshot(warehouse, USERS_CUMULATED.table, day)
    bitmaps = datelists.withColumn(
        "datelist_int", datelist_bitmap("dates_active", "date")
    )
    return publish_snapshot(warehouse, USER_DATELIST_INT, bitmaps, day)


def activity_flags(lists: DataFrame, day: date) -> DataFrame:
    """Return each user's activity in the trailing month, week and prior week, excluding `day`."""
    bitmaps = lists.withColumn(
        "datelist_int", datelist_bitmap("dates_active", F.lit(day))
    )
    return decode_activity_bitmap(bitmaps, ["user_id"], "datelist_int")


def user_calendar(lists: DataFrame, day: date, days: int = 32) -> DataFrame:
    """Return one row per user and date in the lookback window, with an activity flag."""
    return build_activity_calendar(lists, ["user_id"], day, days)


def browser_week_bitmaps(browser_lists: DataFrame, day: date) -> DataFrame:
    """Return a 7-day bitmap (`day` in the lowest bit) and active day count per user and browser."""
    model = USER_DEVICES_CUMULATED
    bitmap = week_bitmap(model.dates, F.lit(day)).alias("datelist_int")
    weekly_bitmaps = browser_lists.select(*model.keys, bitmap)
    return weekly_bitmaps.withColumn(
        "days_active_last_week", F.bit_count("datelist_int")
    )


def browser_date_maps(browser_lists: DataFrame, day: date) -> DataFrame:
    """Return a map of browser type to active dates for each user."""
    maps = build_datelist_map(
        browser_lists, ["user_id"], "browser_type", USER_DEVICES_CUMULATED.dates
    )
    return maps.withColumn("date", F.lit(day))


def backfill_growth(inputs: Inputs, warehouse: Warehouse, day: date) -> DataFrame:
    """Overwrite the growth accounting table with all daily snapshots through `day`."""
    table = GROWTH_ACCOUNTING.table
    snapshots = backfill_growth_states(GROWTH_ACCOUNTING.snapshot(inputs, day), day)
    warehouse.overwrite(table, table.gather(snapshots))
    return warehouse.read(table)
