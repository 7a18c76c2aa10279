"""Constraint and schema validation for file-based tables, which have no database to enforce it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.values import all_of, all_not_null, first_match, named

LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
WIDER_TYPES = {"int": ("bigint", "double"), "bigint": ("double",), "float": ("double",)}


class ConstraintError(ValueError):
    """Raised when data violates a table's constraints or schema."""


class ReconciliationError(ValueError):
    """Raised when totals that should match differ."""


class ValidationResult(NamedTuple):
    """The valid and rejected rows from schema validation."""

    valid: DataFrame
    rejected: DataFrame


def check_constraints(
    df: DataFrame,
    key: Sequence[str] = (),
    not_null: Sequence[str] = (),
    domains: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Return one row of `rule`, `checked_rows` and `violations` per requested constraint type.

    - `key_not_null`: rows with a null in a key column.
    - `key_unique`: duplicates beyond the first row of each fully non-null key.
    - `not_null`: rows with a null in one of the `not_null` columns.
    - `allowed_values`: rows with a value outside its column's domain. Null is allowed.

    All rules share one scan, and duplicate keys are partially aggregated before the shuffle.
    """
    violation_conditions = {}
    if key:
        violation_conditions["key_not_null"] = ~all_not_null(*key)
    if not_null:
        violation_conditions["not_null"] = ~all_not_null(*not_null)
    if domains:
        is_allowed = all_of(
            F.col(name).isin(*values) for name, values in domains.items()
        )
        violation_conditions["allowed_values"] = ~is_allowed
    if not violation_conditions:
        raise ValueError("there is no rule to check")

    key_counts_df = df.groupBy(*key).agg(
        F.count("*").alias("_rows"),
        *(
            F.count_if(condition).alias(f"_{rule}")
            for rule, condition in violation_conditions.items()
        ),
    )
    violation_counts = {rule: F.col(f"_{rule}") for rule in violation_conditions}
    if key:
        violation_counts["key_unique"] = F.when(all_not_null(*key), F.col("_rows") - 1)
    totals_df = key_counts_df.agg(
        F.zeroifnull(F.sum("_rows")).alias("checked_rows"),
        *(
            F.zeroifnull(F.sum(count)).alias(rule)
            for rule, count in violation_counts.items()
        ),
    )
    report_df = totals_df.unpivot(
        "checked_rows", list(violation_counts), "rule", "violations"
    )
    return report_df.select("rule", "checked_rows", "violations")


def require_constraints(
    df: DataFrame,
    table_name: str,
    key: Sequence[str] = (),
    not_null: Sequence[str] = (),
    domains: Mapping[str, Sequence[object]] | None = None,
) -> int:
    """Return the row count, raising `ConstraintError` if `check_constraints` finds a violation."""
    if not (key or not_null or domains):
        return df.count()
    report = check_constraints(df, key, not_null, domains).collect()
    if failures := [
        f"{row.rule} ({row.violations} rows)" for row in report if row.violations
    ]:
        raise ConstraintError(f"{table_name} would break {', '.join(failures)}")
    return report[0].checked_rows


def enforce_schema(
    df: DataFrame, schema: StructType, strict: bool = False
) -> ValidationResult:
    """Cast rows to `schema`, rejecting those with a failed cast or a null in a required field.

    Each rejected record has the first invalid `field`, a `reason` (`missing` or `bad_type`) and the
    original `row` as JSON. With `strict`, any invalid row raises `ConstraintError` instead.
    """
    if missing_cols := [name for name in schema.names if name not in df.columns]:
        raise ConstraintError(f"the input lacks {', '.join(missing_cols)}")
    checks = []
    for field in schema:
        source_col = F.col(field.name)
        field_checks = {"missing": source_col.isNull()} if not field.nullable else {}
        if df.schema[field.name].dataType != field.dataType:
            field_checks["bad_type"] = (
                source_col.isNotNull() & source_col.try_cast(field.dataType).isNull()
            )
        checks += [
            (failed, field.name, reason) for reason, failed in field_checks.items()
        ]

    is_valid = all_of(~failed for failed, _, _ in checks)
    rejected_df = df.filter(~is_valid).select(
        first_match((failed, name) for failed, name, _ in checks)
        .cast("string")
        .alias("field"),
        first_match((failed, reason) for failed, _, reason in checks)
        .cast("string")
        .alias("reason"),
        F.to_json(F.struct("*"), LOSSLESS_JSON_OPTIONS).alias("row"),
    )
    if strict and (failure := rejected_df.select("field", "reason").first()):
        raise ConstraintError(f"invalid row: {failure.field} ({failure.reason})")
    cast_cols = (
        F.col(field.name).try_cast(field.dataType).alias(field.name) for field in schema
    )
    return ValidationResult(df.filter(is_valid).select(*cast_cols), rejected_df)


def require_types(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of `schema`, raising `ConstraintError` on a missing column or type mismatch.

    Numeric types may be widened, and an all-null column is cast to the expected type.
    """
    expected_schema = StructType.fromDDL(schema)
    dtypes = dict(df.dtypes)
    for field in expected_schema:
        target_type = field.dataType.simpleString()
        if field.name not in dtypes:
            raise ConstraintError(f"the table lacks {field.name}")
        compatible = target_type == dtypes[
            field.name
        ] or target_type in WIDER_TYPES.get(dtypes[field.name], ())
        if not compatible and not df.filter(named(field.name).isNotNull()).isEmpty():
            raise ConstraintError(
                f"{field.name} is {dtypes[field.name]}, not {target_type}"
            )
    return df.select(
        *(named(field.name).cast(field.dataType) for field in expected_schema)
    )
