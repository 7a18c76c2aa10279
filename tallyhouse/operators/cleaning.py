"""Data cleaning for tables with an arbitrary schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tallyhouse.functions.values import first_match, named, nan_to_null
from tallyhouse.operators.ordered import compute_exact_medians
from tallyhouse.runtime import truncate_lineage

FILL_STRATEGIES = ("median", "approx_median", "mean")

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000

# Numeric literal patterns, narrowest type first. Codes such as 007 or 12F are not numbers.
INTEGER_PATTERN = r"[+-]?(0|[1-9]\d*)"
FLOAT_PATTERN = r"[+-]?(((0|[1-9]\d*)(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Inf|Infinity)|NaN"
NUMERIC_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal(38, 0)": INTEGER_PATTERN,
    "double": FLOAT_PATTERN,
}


def normalize_headers(headers: Sequence[str]) -> list[str]:
    """Lowercase headers and replace spaces with underscores, raising if any names collide."""
    names = [header.lower().replace(" ", "_") for header in headers]
    if collisions := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {', '.join(collisions)}")
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename all columns using `normalize_headers`."""
    return df.toDF(*normalize_headers(df.columns))


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns that have one of the given types."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def parse_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of `columns` to the first type in `NUMERIC_TYPE_PATTERNS` that fits all its values.

    All types are inferred in a single aggregation. Empty strings count as missing, and a column
    with no values remains a string column.
    """

    def infer_numeric_type(text: Column) -> Column:
        def all_castable(dtype: str, pattern: str) -> Column:
            is_castable = (
                text.rlike(rf"\A *({pattern}) *\z") & text.try_cast(dtype).isNotNull()
            )
            return F.bool_and(F.when(text != "", is_castable))

        return first_match(
            (all_castable(*candidate), candidate[0])
            for candidate in NUMERIC_TYPE_PATTERNS.items()
        )

    if not columns:
        return df
    inferred_types = zip(
        columns, df.agg(*(infer_numeric_type(named(name)) for name in columns)).first()
    )
    return df.withColumns(
        {name: named(name).try_cast(dtype) for name, dtype in inferred_types if dtype}
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = columns_of_type(df, FloatType, DoubleType)
    return df.withColumns({name: nan_to_null(named(name)) for name in float_cols})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows across all columns. Nulls compare equal, and NaN is converted to null."""
    return nans_to_nulls(df).distinct()


def profile_missing(
    df: DataFrame, columns: Sequence[str], strategy: str | None = None
) -> DataFrame:
    """Return `num_present` and `num_missing` per `column_name`, counting NaN as missing.

    Given a strategy from `FILL_STRATEGIES`, also return the `fill_value` it would impute.
    """
    if strategy not in (None, *FILL_STRATEGIES):
        raise ValueError(f"strategy must be one of {FILL_STRATEGIES}, not {strategy!r}")
    values = {name: nan_to_null(named(name).cast("double")) for name in columns}

    def profile_column(name: str, value: Column) -> Column:
        fields = [
            F.lit(name).alias("column_name"),
            F.count(value).alias("num_present"),
            F.count_if(value.isNull()).alias("num_missing"),
        ]
        if strategy == "mean":
            fields.append(F.avg(value).alias("fill_value"))
        if strategy == "approx_median":
            fields.append(
                F.percentile_approx(value, 0.5, MEDIAN_ACCURACY).alias("fill_value")
            )
        return F.struct(*fields)

    profiles = F.array(*(profile_column(name, value) for name, value in values.items()))
    profile_df = df.agg(profiles.alias("profiles")).select(F.inline("profiles"))
    if strategy != "median":
        return profile_df
    values_df = df.select(*(value.alias(name) for name, value in values.items()))
    medians_df = compute_exact_medians(
        values_df.unpivot([], None, "column_name", "cell"), ["column_name"], "cell"
    )
    return profile_df.join(
        medians_df.withColumnRenamed("median", "fill_value"), "column_name", "left"
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN with each column's fill value, skipping columns mapped to `None`.

    Floating-point columns keep their type. Other numeric columns are cast to double, since a fill
    value may be fractional.
    """
    float_cols = columns_of_type(df, FloatType)
    fill_exprs = {}
    for name, fill_value in fill_values.items():
        if fill_value is not None:
            dtype = "float" if name in float_cols else "double"
            fill_exprs[name] = F.coalesce(
                nan_to_null(named(name).cast(dtype)), F.lit(fill_value).cast(dtype)
            )
    return df.withColumns(fill_exprs)


def impute_numeric(df: DataFrame, strategy: str = "median") -> DataFrame:
    """Impute missing values in numeric columns. Complete columns, such as IDs, are unchanged."""
    numeric_cols = columns_of_type(df, NumericType)
    if not numeric_cols:
        return df
    profile_df = profile_missing(df, numeric_cols, strategy).filter(
        F.col("num_missing") > 0
    )
    return fill_missing(
        df, dict(profile_df.select("column_name", "fill_value").collect())
    )


def parse_dates(df: DataFrame, columns: Sequence[str] = ("date",)) -> DataFrame:
    """Cast `columns` to timestamps, skipping absent columns. Malformed values raise an error."""
    existing_cols = [name for name in columns if name in df.columns]
    return df.withColumns(
        {name: named(name).cast("timestamp_ntz") for name in existing_cols}
    )


def clean_table(df: DataFrame, strategy: str = "median") -> DataFrame:
    """Normalise column names, deduplicate rows, impute missing numbers and parse `date`."""
    deduplicated_df = truncate_lineage(drop_duplicate_rows(normalize_columns(df)))
    return parse_dates(impute_numeric(deduplicated_df, strategy))
