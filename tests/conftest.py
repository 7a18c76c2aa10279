"""Shared fixtures: a local SparkSession and factories for test DataFrames and tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.runtime import build_session
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.warehouse import Warehouse
from tests.tables import make_arrow_table, write_edge_case_tables, write_tables

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("tallyhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small raw tables full of nulls, duplicates, ties and edge cases."""
    return str(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: spark.createDataFrame(
        make_arrow_table(schema, rows), schema
    )


@pytest.fixture
def raw(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Inputs]:
    """Return a factory that writes raw input tables from dicts. Omitted columns are null."""
    return lambda **tables: Inputs(
        spark, str(write_tables(tmp_path_factory.mktemp("raw"), tables))
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session settings for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate large-table plans."""
    for name, value in LARGE_INPUT_SETTINGS.items():
        configure(name, value)
