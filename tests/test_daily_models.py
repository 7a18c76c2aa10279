"""Tests for daily tables: month boundaries, empty days, reloads, interruptions and late data."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_range
from tallyhouse.jobs import activity, late_hits, metrics
from tallyhouse.jobs.catch_up import (
    DAILY_MODELS,
    catch_up,
    find_pending_loads,
    reconcile,
    restate,
    seed_daily_models,
)
from tallyhouse.jobs.snapshots import MissingPeriodError, list_loaded_periods
from tallyhouse.operators.quality import ReconciliationError
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.tables import make_hit

FEB_27, FEB_28, MAR_1, MAR_2, MAR_3 = DAYS = date_range(
    date(2023, 2, 27), date(2023, 3, 3)
)

HITS = [
    make_hit(1, "2023-02-27"),
    make_hit(1, "2023-02-28 23:59:59.999999"),
    make_hit(2, "2023-02-28 10:00"),
    make_hit(1, "2023-03-02"),
    make_hit(1, "2023-03-02"),
    make_hit(None, "2023-03-02 08:00"),
    make_hit(3, "2023-03-03 12:00", host=None),
]


@pytest.fixture
def inputs(raw):
    return raw(web_events=HITS)


def test_incremental_growth_load_matches_backfill(spark, inputs, warehouse):
    for day in (*DAYS, MAR_2):
        activity.GROWTH_ACCOUNTING.load(inputs, warehouse, day)
    backfilled = Warehouse.scratch(spark)
    activity.backfill_growth(inputs, backfilled, MAR_2)
    activity.GROWTH_ACCOUNTING.load(inputs, backfilled, MAR_3)
    table = activity.GROWTH_ACCOUNTING.table
    assert_rows_equal(warehouse.read(table), backfilled.read(table))


def test_load_requires_only_previous_snapshot_and_current_day(raw, inputs, warehouse):
    activity.USERS_CUMULATED.seed(inputs, warehouse, MAR_2)
    snapshot = activity.USERS_CUMULATED.load(
        raw(web_events=HITS[-1:]), warehouse, MAR_3
    )
    assert_rows_equal(
        snapshot.drop("date"),
        [(1, [FEB_27, FEB_28, MAR_2]), (2, [FEB_28]), (3, [MAR_3])],
    )


def test_load_prunes_input_partitions(spark, inputs, warehouse, tmp_path):
    partitioned = Inputs(spark, str(tmp_path))
    activity.site_hits(inputs).write.partitionBy("event_date").parquet(
        partitioned.path("web_events")
    )
    plan = get_physical_plan(activity.site_hits(partitioned, MAR_2, MAR_2))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert_rows_equal(
        activity.HOSTS_CUMULATED.load(partitioned, warehouse, MAR_2),
        [("h", [MAR_2], MAR_2)],
    )


def test_monthly_hits_reset_each_month(inputs, warehouse):
    table = metrics.MONTHLY_USER_SITE_HITS
    for day in (*DAYS, MAR_3):
        latest = metrics.load_monthly_hits(inputs, warehouse, day)
    assert list_loaded_periods(warehouse, table) == DAYS
    assert_rows_equal(
        latest.select("user_id", "hit_array", "first_found_date"),
        [(1, [None, 2, None], MAR_2), (3, [None, None, 1], MAR_3)],
    )
    assert_rows_equal(
        warehouse.read(table),
        table.conform(metrics.build_monthly_hit_snapshots(inputs, MAR_3)),
    )
    assert_rows_equal(
        metrics.roll_up_monthly_hits(warehouse, MAR_2), [(MAR_2, MAR_1, 0, 2, 0)]
    )


def test_array_upserts_preserve_other_months_metrics_and_days(
    spark, frame, inputs, warehouse
):
    model = metrics.USER_SITE_HITS
    purchases_row = (1, MAR_1, "purchases", [9.0])
    warehouse.upsert(model.table, frame(model.table.schema, [purchases_row]))
    for day in (*DAYS, MAR_3, MAR_2):
        stored = model.load(inputs, warehouse, day)
    backfilled = model.seed(inputs, Warehouse.scratch(spark), MAR_3)
    assert_rows_equal(stored.filter("metric_name = 'site_hits'"), backfilled)
    assert_rows_equal(stored.filter("metric_name = 'purchases'"), [purchases_row])


@pytest.mark.parametrize(
    ("seeded", "loaded"),
    [
        (MAR_2, date(2023, 3, 4)),
        (FEB_28, MAR_2),
        (date(2023, 2, 25), MAR_1),
        (MAR_1, MAR_3),
    ],
)
def test_array_upserts_raise_on_skipped_day(inputs, warehouse, seeded, loaded):
    metrics.HOST_ACTIVITY.seed(inputs, warehouse, seeded)
    with pytest.raises(MissingPeriodError):
        metrics.HOST_ACTIVITY.load(inputs, warehouse, loaded)


def test_catch_up_resumes_in_new_catalog(spark, inputs, warehouse):
    with pytest.raises(MissingPeriodError, match="empty"):
        find_pending_loads(warehouse, MAR_3)
    seed_daily_models(inputs, warehouse, FEB_28)
    assert len(catch_up(inputs, warehouse, MAR_3, max_loads=9)) == 9

    restarted = Warehouse(spark, warehouse.location, f"{warehouse.namespace}_restarted")
    assert [load.day for load in catch_up(inputs, restarted, MAR_3)] == [MAR_3] * 3
    assert catch_up(inputs, restarted, MAR_3) == []
    assert_rows_equal(
        reconcile(restarted, MAR_3, since=MAR_1),
        [(MAR_1, 2, 0, 0, 0, 0), (MAR_2, 2, 1, 0, 2, 3), (MAR_3, 3, 1, 1, 1, 0)],
    )


def test_restate_includes_late_hits(raw, inputs, warehouse):
    seed_daily_models(inputs, warehouse, MAR_1)
    catch_up(inputs, warehouse, MAR_3)
    restate(
        raw(web_events=[*HITS, make_hit(3, "2023-03-02 23:00")]), warehouse, since=MAR_2
    )
    assert_rows_equal(
        reconcile(warehouse, MAR_3, since=MAR_2),
        [(MAR_2, 3, 2, 1, 3, 4), (MAR_3, 3, 1, 0, 1, 0)],
    )


@pytest.mark.parametrize(
    "model",
    [
        activity.USERS_CUMULATED,
        activity.USER_DEVICES_CUMULATED,
        activity.HOSTS_CUMULATED,
        activity.GROWTH_ACCOUNTING,
    ],
    ids=lambda model: model.table.name,
)
def test_reloading_seeded_day_is_idempotent(raw, warehouse, model):
    hits = [{**hit, "device_id": 1} for hit in HITS]
    inputs = raw(web_events=hits, devices=[{"device_id": 1}])
    seeded = collect_rows(model.seed(inputs, warehouse, MAR_3))
    assert_rows_equal(model.load(inputs, warehouse, MAR_3), seeded)
    with pytest.raises(MissingPeriodError):
        model.load(inputs, warehouse, MAR_2)


def test_monthly_hits_preserve_seed_and_reject_month_end_gap(spark, inputs, warehouse):
    seeded = collect_rows(metrics.seed_monthly_hits(inputs, warehouse, MAR_3))
    metrics.load_monthly_hits(inputs, warehouse, MAR_3)
    assert_rows_equal(warehouse.read(metrics.MONTHLY_USER_SITE_HITS), seeded)
    assert_rows_equal(
        metrics.audit_monthly_hits(warehouse),
        [(FEB_28, 28, 2, True), (MAR_3, 3, 2, True)],
    )

    stale_warehouse = Warehouse.scratch(spark)
    metrics.seed_monthly_hits(inputs, stale_warehouse, FEB_27)
    with pytest.raises(MissingPeriodError):
        metrics.load_monthly_hits(inputs, stale_warehouse, MAR_1)


def test_restate_from_seeded_day_preserves_all_users(inputs, warehouse):
    seed_daily_models(inputs, warehouse, MAR_2)
    restate(inputs, warehouse, since=MAR_2)
    assert_rows_equal(reconcile(warehouse, MAR_2), [(MAR_2, 2, 1, 0, 2, 3)])


def test_late_hits_are_applied_exactly_once_after_failure(raw, warehouse, monkeypatch):
    late_events = [
        make_hit(2, "2023-03-03 01:00", stored_at=datetime(2023, 3, 5)),
        make_hit(3, "2023-01-31", stored_at=datetime(2023, 3, 6)),
        make_hit(1, "2023-03-02", stored_at=datetime(2023, 3, 6)),
        make_hit(4, "2023-03-04", stored_at=datetime(2023, 3, 5)),
    ]
    inputs = raw(web_events=HITS, late_web_events=late_events)
    seed_daily_models(inputs, warehouse, MAR_2)
    catch_up(inputs, warehouse, MAR_3)

    def list_unaffected_files():
        tables = (activity.USERS_CUMULATED.table, metrics.HOST_ACTIVITY.table)
        files = (
            path for table in tables for path in warehouse.read(table).inputFiles()
        )
        return {
            path for path in files if "=2023-03-02" in path or "=2023-02-01" in path
        }

    files_before = list_unaffected_files()
    assert late_hits.restate_late_hits(inputs, warehouse, datetime(2023, 3, 6)) == [
        MAR_3
    ]
    assert list_unaffected_files() == files_before != set()

    with monkeypatch.context() as patched, pytest.raises(
        ReconciliationError, match="host_hits"
    ):
        patched.setattr(metrics.MonthArrayModel, "recount", lambda *args: None)
        late_hits.restate_late_hits(inputs, warehouse)
    assert late_hits.restate_late_hits(inputs, warehouse) == [date(2023, 1, 31), MAR_2]
    assert late_hits.restate_late_hits(inputs, warehouse) == []
    assert_rows_equal(
        late_hits.totals_to_date(warehouse),
        [(MAR_2, 1, 0, 3, 5, 5, 7, 8), (MAR_3, 2, 0, 3, 7, 6, 9, 9)],
    )

    catch_up(inputs, warehouse, date(2023, 3, 4))
    assert late_hits.restate_late_hits(inputs, warehouse) == [date(2023, 3, 4)]


@pytest.fixture
def hits_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read from `web_events`."""
    row_count = spark.sparkContext.accumulator(0)
    original_read = Inputs.read
    count_udf = F.udf(
        lambda: row_count.add(1) or True, "boolean", useArrow=False
    ).asNondeterministic()

    def read_and_count(inputs, name):
        return original_read(inputs, name).filter(
            count_udf() if name == "web_events" else F.lit(True)
        )

    monkeypatch.setattr(Inputs, "read", read_and_count)
    return row_count


def test_scan_is_shared_across_tables_and_consecutive_days(
    inputs, warehouse, hits_read, monkeypatch
):
    monkeypatch.setattr("tallyhouse.jobs.catch_up.DAYS_PER_SCAN", 2)
    seed_daily_models(inputs, warehouse, FEB_28)
    assert hits_read.value == len(HITS)
    catch_up(inputs, warehouse, MAR_3)
    assert hits_read.value == 3 * len(HITS)
    assert_rows_equal(
        reconcile(warehouse, MAR_3, since=MAR_1),
        [(MAR_1, 2, 0, 0, 0, 0), (MAR_2, 2, 1, 0, 2, 3), (MAR_3, 3, 1, 1, 1, 0)],
    )


def test_totals_scan_each_snapshot_table_once(warehouse):
    scans = re.findall(
        r"\) Scan parquet \S+\.(\w+)",
        get_physical_plan(late_hits.totals_to_date(warehouse)),
    )
    assert scans.count("users_cumulated") == scans.count("users_growth_accounting") == 1


def test_catch_up_supports_models_with_different_input_columns(
    raw, warehouse, tmp_path
):
    hits = [{**hit, "device_id": 1} for hit in HITS]
    unpartitioned = raw(web_events=hits, devices=[{"device_id": 1}])
    partitioned = Inputs(unpartitioned.spark, str(tmp_path))
    activity.site_hits(unpartitioned).write.partitionBy("event_date").parquet(
        partitioned.path("web_events")
    )
    unpartitioned.read("devices").write.parquet(partitioned.path("devices"))
    models = [
        activity.USER_DEVICES_CUMULATED,
        activity.HOSTS_CUMULATED,
        activity.USERS_CUMULATED,
    ]
    for model in models:
        model.seed(partitioned, warehouse, MAR_1)
    catch_up(partitioned, warehouse, MAR_3, models=models)
    for model in models:
        stored = warehouse.read(model.table, date=MAR_3).drop("date")
        assert_rows_equal(stored, model.snapshot(unpartitioned, MAR_3))


def test_restated_tables_match_rebuild_with_nulls_and_duplicates(spark, raw, warehouse):
    edge_case_hits = [
        make_hit(user, time, host=host)
        for user in (1, 5, None)
        for host in ("h", "other", None)
        for time in ("2023-02-20", "2023-03-03", "2023-03-03")
    ]
    edge_case_hits += [make_hit(6, "2023-03-03"), {"user_id": 7, "host": "h"}]
    late_events = [{**hit, "stored_at": datetime(2023, 3, 5)} for hit in edge_case_hits]
    on_time_events = [
        *HITS,
        *(hit for hit in edge_case_hits if hit["user_id"] not in (5, 6)),
    ]
    inputs = raw(web_events=on_time_events, late_web_events=late_events)
    seed_daily_models(inputs, warehouse, MAR_2)
    catch_up(inputs, warehouse, MAR_3)
    late_hits.restate_late_hits(inputs, warehouse)

    full_inputs = raw(web_events=[*on_time_events, *edge_case_hits])
    rebuilt = Warehouse.scratch(spark)
    for model in DAILY_MODELS:
        model.seed(full_inputs, rebuilt, MAR_2)
        model.load(full_inputs, rebuilt, MAR_3)
        assert_rows_equal(warehouse.read(model.table), rebuilt.read(model.table))
