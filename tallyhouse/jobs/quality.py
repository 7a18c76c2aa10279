"""Data quality checks and cleaning for raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallyhouse.operators.cleaning import (
    clean_table,
    columns_of_type,
    fill_missing,
    normalize_headers,
    parse_numbers,
    profile_missing,
)
from tallyhouse.operators.quality import check_constraints, require_types
from tallyhouse.operators.rows import union_all
from tallyhouse.runtime import truncate_lineage
from tallyhouse.sources.csv_files import read_csv, read_header
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import parse_schema
from tallyhouse.sources.warehouse import Table, Warehouse

# Primary key and allowed-value constraints for the raw tables.
INPUT_RULES = {
    "player_seasons": {"key": ["player_name", "season"]},
    "actor_films": {"key": ["actorid", "filmid"]},
    "games": {"key": ["game_id"], "domains": {"home_team_wins": [0, 1]}},
    "game_details": {
        "key": ["game_id", "team_id", "player_id"],
        "domains": {"start_position": ["G", "F", "C"]},
    },
    "devices": {"key": ["device_id"]},
}


def audit_inputs(inputs: Inputs) -> DataFrame:
    """Count the violations of `INPUT_RULES`, with one row per table and rule."""
    reports = {
        name: check_constraints(inputs.read(name), **rules)
        for name, rules in INPUT_RULES.items()
    }
    return union_all(reports, "table_name")


def clean_csv(
    spark: SparkSession,
    path: str,
    strategy: str = "median",
    expected: str | None = None,
) -> DataFrame:
    """Read a CSV table, infer its numeric columns and apply `clean_table`. Strings are unchanged.

    `expected` is a schema that the result is validated against and upcast to. Columns it declares
    as strings remain strings even if they contain only digits.
    """
    column_names = normalize_headers(read_header(spark, path))
    expected_types = (
        {f.name: f.dataType for f in parse_schema(expected)} if expected else {}
    )
    raw = read_csv(spark, path).toDF(*column_names)
    columns_to_infer = [
        name for name in column_names if expected_types.get(name) != StringType()
    ]
    cleaned = clean_table(parse_numbers(raw, columns_to_infer), strategy)
    return require_types(cleaned, expected) if expected else cleaned


def fill_with_medians(
    inputs: Inputs, warehouse: Warehouse, table_name: str = "game_details"
) -> DataFrame:
    """Impute a raw table's missing floats with approximate medians and write `<table_name>_filled`.

    Returns each column's fill value and its missing-value counts before and after imputation.
    """
    df = inputs.read(table_name)
    float_columns = columns_of_type(df, FloatType, DoubleType)
    profile_before = truncate_lineage(
        profile_missing(df, float_columns, "approx_median")
    )
    fill_values = dict(profile_before.select("column_name", "fill_value").collect())
    table = Table(f"{table_name}_filled", df.schema.toDDL())
    warehouse.overwrite(table, fill_missing(df, fill_values))
    profile_after = profile_missing(warehouse.read(table), float_columns)
    return profile_before.join(
        profile_after.select(
            "column_name", F.col("num_missing").alias("missing_after")
        ),
        "column_name",
    )
