"""Reduced fact tables: one row per user or host and month, with an array of daily hit counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import ONE_DAY, month_end
from tallyhouse.jobs.activity import HIT_COLUMNS, site_hits
from tallyhouse.jobs.snapshots import (
    MissingPeriodError,
    read_previous_snapshot,
    publish_snapshot,
    list_loaded_periods,
)
from tallyhouse.operators.datelists import aggregate_daily_activity
from tallyhouse.operators.day_arrays import (
    arrays_to_daily,
    audit_array_lengths,
    upsert_day_into_arrays,
    build_monthly_arrays,
    build_month_to_date_snapshots,
    overlay_arrays,
    sum_array_slots,
)
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import PartitionValue, Table, Warehouse

MONTHLY_USER_SITE_HITS = Table(
    "monthly_user_site_hits",
    """
    user_id bigint, hit_array array<bigint>, month_start date, first_found_date date,
    date_partition date
    """,
    key=["user_id", "month_start", "date_partition"],
    partition_by=["date_partition"],
)

MONTHLY_SITE_HITS_ROLLUP = Table(
    "monthly_user_site_hits_agg",
    """
    date_partition date, month_start date,
    num_hits_first_day bigint, num_hits_second_day bigint, num_hits_third_day bigint
    """,
    key=["date_partition", "month_start"],
)

ROLLUP_SLOTS = {
    "num_hits_first_day": 1,
    "num_hits_second_day": 2,
    "num_hits_third_day": 3,
}


@dataclass(frozen=True)
class MonthArrayModel:
    """A table with one row of zero-padded day arrays per key and month, upserted daily.

    `measures` maps output columns of `aggregate_daily_activity` to array columns. `labels` holds
    static values for additional partition columns, for models that share a table. If `takes_visits`
    is true, `seed` and `load` can use the `count_visits` output for their days instead of raw hits.
    """

    table: Table
    keys: Sequence[str]
    month: str
    measures: Mapping[str, str]
    visitor: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)

    @property
    def takes_visits(self) -> bool:
        """Whether the `count_visits` output has every column this model needs."""
        return set(self.keys) <= set(HIT_COLUMNS) and self.visitor in (
            None,
            *HIT_COLUMNS,
        )

    def seed(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        day: date,
        visits: DataFrame | None = None,
    ) -> DataFrame:
        """Backfill all months through `day` as the starting point for incremental `load` calls."""
        if (last_loaded := self.loaded_through(warehouse)) and last_loaded > day:
            raise ValueError(
                f"{self.table.name} has reached {last_loaded}; seeding would cut it short"
            )
        daily = (
            self._daily(site_hits(inputs, None, day))
            if visits is None
            else self._sums(visits)
        )
        monthly_arrays = build_monthly_arrays(
            daily, self.keys, self._arrays, through=day
        )
        labelled = monthly_arrays.withColumnRenamed(
            "month_start", self.month
        ).withColumns({name: F.lit(value) for name, value in self.labels.items()})
        warehouse.replace_partitions(self.table, labelled)
        warehouse.record(self._loads, **self.labels, day=day)
        return warehouse.read(self.table)

    def load(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        day: date,
        visits: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert one day's hits into the arrays, reading and rewriting only that month's partition.

        Reloading an earlier day updates its element and preserves later ones. Skipping a day
        raises `MissingPeriodError`.
        """
        last_loaded = self.loaded_through(warehouse)
        if (
            last_loaded is None
            and not warehouse.read(self.table, **self.labels).isEmpty()
        ):
            raise MissingPeriodError(
                f"{self.table.name} has rows but no recorded load: seed it"
            )
        if last_loaded and day > last_loaded + ONE_DAY:
            raise MissingPeriodError(f"{self.table.name} lacks {last_loaded + ONE_DAY}")
        existing = warehouse.read(self.table, **self._partition(day))
        daily = (
            self._daily(site_hits(inputs, day, day))
            if visits is None
            else self._sums(visits)
        )
        array_length = min(max(last_loaded or day, day), month_end(day)).day
        merged = upsert_day_into_arrays(
            existing, daily, self.keys, self._arrays, day, array_length
        )
        warehouse.publish(self.table, merged, **self._partition(day))
        warehouse.record(self._loads, **self.labels, day=day)
        return warehouse.read(self.table)

    def recount(self, warehouse: Warehouse, visits: DataFrame, month: date) -> None:
        """Recompute one month's array elements from `count_visits` output for complete days."""
        month_visits = visits.filter(
            F.col("event_date").between(month, month_end(month))
        )
        last_loaded = self.loaded_through(warehouse)
        updates = build_monthly_arrays(
            self._sums(month_visits), self.keys, self._arrays, last_loaded, idle=None
        )
        existing = warehouse.read(self.table, **self._partition(month))
        merged = overlay_arrays(existing, updates, self.keys, self._arrays)
        warehouse.publish(self.table, merged, **self._partition(month))

    def daily_sums(
        self, warehouse: Warehouse, measure: str, since: date | None = None
    ) -> DataFrame:
        """Sum a measure across all keys into one `value` per `date`, from the month of `since`."""
        monthly_arrays = warehouse.read(self.table, **self.labels)
        if since:
            monthly_arrays = monthly_arrays.filter(
                F.col(self.month) >= since.replace(day=1)
            )
        daily = arrays_to_daily(monthly_arrays, [], self.month, self.measures[measure])
        return daily.select(
            F.col("adjusted_date").alias("date"), F.col("value").cast("bigint")
        )

    def loaded_through(self, warehouse: Warehouse) -> date | None:
        """Return the latest seeded or loaded day, even if it had no hits."""
        loads = warehouse.partitions(self._loads)
        loaded_days = (
            load["day"] for load in loads if self.labels.items() <= load.items()
        )
        return max(loaded_days, default=None)

    @property
    def _loads(self) -> Table:
        label_types = dict.fromkeys(self.labels, "string")
        return Table.ledger(f"{self.table.name}_loads", **label_types, day="date")

    @property
    def _arrays(self) -> list[str]:
        return list(self.measures.values())

    def _daily(self, hits: DataFrame, weight: str | None = None) -> DataFrame:
        daily = aggregate_daily_activity(hits, self.keys, self.visitor, weight)
        return daily.withColumnsRenamed(dict(self.measures))

    def _sums(self, visits: DataFrame) -> DataFrame:
        return self._daily(visits, weight="num_hits")

    def _partition(self, day: date) -> dict[str, PartitionValue]:
        return {self.month: day.replace(day=1), **self.labels}


USER_SITE_HITS = MonthArrayModel(
    Table(
        "array_metrics",
        "user_id bigint, month_start date, metric_name string, metric_array array<double>",
        key=["user_id", "month_start", "metric_name"],
        partition_by=["month_start", "metric_name"],
    ),
    keys=["user_id"],
    month="month_start",
    measures={"num_hits": "metric_array"},
    labels={"metric_name": "site_hits"},
)

HOST_ACTIVITY = MonthArrayModel(
    Table(
        "host_activity_reduced",
        "month date, host string, hit_array array<bigint>, unique_visitors array<bigint>",
        key=["month", "host"],
        partition_by=["month"],
    ),
    keys=["host"],
    month="month",
    measures={"num_hits": "hit_array", "unique_visitors": "unique_visitors"},
    visitor="user_id",
)


def build_monthly_hit_snapshots(inputs: Inputs, day: date) -> DataFrame:
    """Build daily snapshots of users' month-to-date hits through `day`. Inactive days are null."""
    return build_month_to_date_snapshots(
        _build_user_month_arrays(inputs, day), ["hit_array"], "date_partition"
    )


def backfill_monthly_hits(inputs: Inputs, warehouse: Warehouse, day: date) -> DataFrame:
    """Write the month-to-date snapshots for all days through `day`."""
    return _write_hit_snapshots(
        warehouse, build_monthly_hit_snapshots(inputs, day), day
    )


def seed_monthly_hits(inputs: Inputs, warehouse: Warehouse, day: date) -> DataFrame:
    """Write only the snapshots for `day` and earlier month ends, which together hold all counts."""
    snapshot_date = F.least(F.last_day("month_start"), F.lit(day))
    snapshots = _build_user_month_arrays(inputs, day).withColumn(
        "date_partition", snapshot_date
    )
    return _write_hit_snapshots(warehouse, snapshots, day)


def load_monthly_hits(inputs: Inputs, warehouse: Warehouse, day: date) -> DataFrame:
    """Build one day's snapshot incrementally from the previous one. Each month starts empty."""
    table = MONTHLY_USER_SITE_HITS
    seen_earlier_in_month = F.col("first_found_date").between(
        day.replace(day=1), day - ONE_DAY
    )
    # The day's element is overwritten, so a rollback only needs to drop users first seen that day.
    previous = read_previous_snapshot(warehouse, table, day, lambda df: df).filter(
        seen_earlier_in_month
    )
    daily_hits = _get_daily_user_hits(inputs, day, day).withColumnRenamed(
        "event_date", "first_found_date"
    )
    merge_rules = {"first_found_date": F.least}
    snapshot = upsert_day_into_arrays(
        previous,
        daily_hits,
        ["user_id"],
        ["hit_array"],
        day,
        idle=None,
        other_rules=merge_rules,
    )
    snapshot = snapshot.withColumn("month_start", F.lit(day.replace(day=1)))
    return publish_snapshot(warehouse, table, snapshot, day)


def roll_up_monthly_hits(
    warehouse: Warehouse, day: date, since: date | None = None
) -> DataFrame:
    """Sum hits for each of days 1-3 in the `day` snapshot, or each from `since` through `day`."""
    in_date_range = F.col("date_partition").between(since or day, day)
    snapshots = warehouse.read(MONTHLY_USER_SITE_HITS).filter(in_date_range)
    totals = sum_array_slots(
        snapshots, MONTHLY_SITE_HITS_ROLLUP.key, "hit_array", ROLLUP_SLOTS
    )
    warehouse.overwrite(MONTHLY_SITE_HITS_ROLLUP, totals)
    return warehouse.read(MONTHLY_SITE_HITS_ROLLUP)


def audit_monthly_hits(warehouse: Warehouse) -> DataFrame:
    """Count the stored hit arrays by length to detect days that were skipped or loaded twice."""
    snapshots = warehouse.read(MONTHLY_USER_SITE_HITS)
    return audit_array_lengths(snapshots, "hit_array", "date_partition")


def daily_metric_totals(warehouse: Warehouse) -> DataFrame:
    """Sum the stored user metric arrays element-wise into one daily series per metric."""
    user_metrics = warehouse.read(USER_SITE_HITS.table)
    return arrays_to_daily(user_metrics, ["metric_name"], "month_start", "metric_array")


def _get_daily_user_hits(
    inputs: Inputs, start_date: date | None, end_date: date
) -> DataFrame:
    daily = aggregate_daily_activity(
        site_hits(inputs, start_date, end_date), ["user_id"]
    )
    return daily.withColumnRenamed("num_hits", "hit_array")


def _build_user_month_arrays(inputs: Inputs, day: date) -> DataFrame:
    return build_monthly_arrays(
        _get_daily_user_hits(inputs, None, day),
        ["user_id"],
        ["hit_array"],
        day,
        idle=None,
    )


def _write_hit_snapshots(
    warehouse: Warehouse, snapshots: DataFrame, day: date
) -> DataFrame:
    table = MONTHLY_USER_SITE_HITS
    warehouse.replace_partitions(table, table.gather(snapshots))
    if day not in list_loaded_periods(warehouse, table):
        publish_snapshot(warehouse, table, table.empty(warehouse.spark), day)
    return warehouse.read(table)
