"""Test helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def open_tables(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting maps to dicts and aware datetimes to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        map(_normalise_value, column.to_pylist(maps_as_pydicts="strict"))
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates, with a float tolerance of 1e-9."""
    actual_rows = collect_rows(result)
    is_dataframe = isinstance(expected, DataFrame)
    expected_rows = (
        collect_rows(expected) if is_dataframe else sorted(expected, key=_sort_key)
    )
    mismatches = [
        (got, want)
        for got, want in zip(actual_rows, expected_rows)
        if not _values_equal(got, want)
    ]
    assert not mismatches[
        :1
    ], f"{len(mismatches)} of {len(expected_rows)} rows differ: {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_dtypes = [
        (
            field.name,
            from_arrow_type(field.type, prefer_timestamp_ntz=True).simpleString(),
        )
        for field in expected.schema
    ]
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(result, collect_rows(expected))
    return expected.num_rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _normalise_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so that floating-point error does not reorder rows."""
    values = (
        sorted(value.items()) if isinstance(value, dict) else value for value in row
    )
    non_floats = [value for value in values if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.6g}" for value in row if isinstance(value, float)
    ]


def _values_equal(got: object, want: object) -> bool:
    if got == want:
        return True
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(want, dict):
        return got.keys() == want.keys() and all(
            _values_equal(got[key], want[key]) for key in got
        )
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_values_equal, got, want))
    return False
