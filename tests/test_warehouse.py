"""Tests for warehouse tables: what each write mode changes and what it must preserve."""

from __future__ import annotations

import os
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.quality import ConstraintError
from tallyhouse.runtime import run_concurrently, get_shared_folder
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Table, Warehouse
from tests.compare import assert_rows_equal

ITEMS_TABLE = Table(
    "items",
    "kind string, id int, size string",
    key=["kind", "id"],
    domains={"size": ["S", "L"]},
    partition_by=["kind"],
)
EXISTING_ROWS = [("a/b", 1, "S"), ("it's", 1, "L")]


@pytest.fixture
def items(frame):
    return lambda *rows: frame(ITEMS_TABLE.schema, rows)


@pytest.fixture
def stocked(warehouse, items):
    warehouse.overwrite(ITEMS_TABLE, items(*EXISTING_ROWS))
    return warehouse


def test_new_table_is_empty_and_registered_in_catalog(spark, warehouse):
    assert_rows_equal(warehouse.read(ITEMS_TABLE), [])
    assert spark.catalog.tableExists(warehouse.name(ITEMS_TABLE))


def test_append_matches_columns_by_name(frame, stocked):
    stocked.append(
        ITEMS_TABLE, frame("size string, kind string, id bigint", [("L", "c", 2)])
    )
    assert_rows_equal(stocked.read(ITEMS_TABLE), [*EXISTING_ROWS, ("c", 2, "L")])


def test_sql_joins_tables_with_dataframes(frame, stocked):
    sizes_df = frame("size string", [("L",)])
    query = "SELECT kind FROM {items} JOIN {wanted} USING (size)"
    assert_rows_equal(
        stocked.sql(query, items=ITEMS_TABLE, wanted=sizes_df), [("it's",)]
    )


def test_overwritten_partitions_stay_deleted_after_restart(spark, stocked, items):
    stocked.overwrite(ITEMS_TABLE, items(("c", 3, None)))
    restarted_warehouse = Warehouse(
        spark, stocked.location, f"{stocked.namespace}_restarted"
    )
    assert_rows_equal(restarted_warehouse.read(ITEMS_TABLE), [("c", 3, None)])


def test_upsert_is_idempotent_and_rewrites_only_affected_partition(stocked, items):
    original_files = set(stocked.read(ITEMS_TABLE).inputFiles())
    for _ in range(2):
        stocked.upsert(ITEMS_TABLE, items(("a/b", 1, None), ("a/b", 2, "L")))
    assert_rows_equal(
        stocked.read(ITEMS_TABLE), [("a/b", 1, None), ("a/b", 2, "L"), EXISTING_ROWS[1]]
    )
    assert len(original_files & set(stocked.read(ITEMS_TABLE).inputFiles())) == 1


def test_empty_publish_truncates_partition_but_keeps_it_registered(stocked, items):
    stocked.publish(ITEMS_TABLE, items(), kind="it's")
    assert_rows_equal(stocked.read(ITEMS_TABLE), EXISTING_ROWS[:1])
    assert sorted(
        partition["kind"] for partition in stocked.partitions(ITEMS_TABLE)
    ) == ["a/b", "it's"]


@pytest.mark.parametrize(
    ("row", "rule"),
    [
        ((None, "S"), "key_not_null"),
        ((7, "L"), "key_unique"),
        ((8, "XL"), "allowed_values"),
    ],
)
def test_invalid_rows_are_never_published(stocked, items, row, rule):
    with pytest.raises(ConstraintError, match=rule):
        stocked.publish(ITEMS_TABLE, items(("a/b", 7, "S"), ("a/b", *row)), kind="a/b")
    assert_rows_equal(stocked.read(ITEMS_TABLE), EXISTING_ROWS)


def test_mid_write_failure_leaves_table_unchanged(spark, stocked):
    size_col = F.when(F.col("id") < 99, "S").otherwise(
        F.raise_error(F.lit("disk on fire"))
    )
    df = spark.range(100, numPartitions=20).withColumns(
        {"kind": F.lit("a/b"), "size": size_col}
    )
    with pytest.raises(Exception, match="disk on fire"):
        stocked.replace_partitions(ITEMS_TABLE, df)
    restarted_warehouse = Warehouse(
        spark, stocked.location, f"{stocked.namespace}_restarted"
    )
    assert_rows_equal(restarted_warehouse.read(ITEMS_TABLE), EXISTING_ROWS)


def test_location_accepts_relative_path_with_spaces(spark, items, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "data marts"), "nearby")
    warehouse.upsert(ITEMS_TABLE, items(*EXISTING_ROWS))
    assert_rows_equal(warehouse.read(ITEMS_TABLE), EXISTING_ROWS)
    warehouse.overwrite(ITEMS_TABLE, items(EXISTING_ROWS[0]))
    assert_rows_equal(warehouse.read(ITEMS_TABLE), EXISTING_ROWS[:1])
    assert len(list((tmp_path / "data marts" / "items").rglob("*.parquet"))) == 1


def test_namespace_must_be_valid_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_existing_namespace_rejects_different_location(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, str(tmp_path), warehouse.namespace)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


@pytest.mark.parametrize(
    ("size", "error"),
    [("raise_error('disk on fire')", "disk on fire"), ("'XL'", "allowed_values")],
)
def test_failed_overwrite_preserves_existing_rows(spark, stocked, size, error):
    df = spark.range(9).selectExpr(
        "'c' AS kind", "id", f"if(id < 8, 'S', {size}) AS size"
    )
    with pytest.raises(Exception, match=error):
        stocked.overwrite(ITEMS_TABLE, df)
    assert_rows_equal(stocked.read(ITEMS_TABLE), EXISTING_ROWS)


def test_overwrite_can_read_from_target_table(stocked):
    stocked.overwrite(ITEMS_TABLE, stocked.read(ITEMS_TABLE).where("size = 'S'"))
    assert_rows_equal(stocked.read(ITEMS_TABLE), EXISTING_ROWS[:1])


def test_bucketed_write_limits_file_count_and_splits_hot_key(spark, warehouse):
    table = Table("keyed", "k bigint", buckets=(16, "k"))
    df = spark.range(30_000, numPartitions=40).selectExpr("if(id % 3 = 0, 0, id) AS k")
    warehouse.overwrite(table, df)
    rows_per_file = (
        warehouse.read(table).groupBy(F.input_file_name()).count().toPandas()["count"]
    )
    assert (
        len(rows_per_file) < 16 + 8
        and rows_per_file.sum() == 30_000
        and rows_per_file.max() < 30_000 / 5
    )


def test_inputs_can_read_catalog_tables(spark, frame, warehouse):
    events_table = Table(
        "events", "user_id int, event_type string, value float, day int, note string"
    )
    df = frame(events_table.schema, [(1, "signup", 0.5, 7, "x"), (2, "", 1, 7, "")])
    warehouse.overwrite(replace(events_table, partition_by=["day"]), df)
    events_df = Inputs(
        spark, warehouse.namespace, "catalog", {"events": "user_id < 2"}
    ).read("events")
    assert [dtype for _, dtype in events_df.dtypes] == [
        "bigint",
        "string",
        "double",
        "int",
    ]
    assert_rows_equal(events_df, [(1, "signup", 0.5, 7)])
