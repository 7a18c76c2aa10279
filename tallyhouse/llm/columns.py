"""Text column expressions and helpers for joining results to documents, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    """Extract words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text produces one empty line."""
    return F.split(text, "\n")


def line_key(line: Column) -> Column:
    """Normalize a line by trimming whitespace and lowercasing ASCII letters."""
    return F.translate(
        F.btrim(line, F.lit(WHITESPACE)), ascii_uppercase, ascii_lowercase
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string maps to `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def row_key() -> dict[str, Column]:
    """Return the composite row key: `doc_id` plus a text hash to distinguish rows sharing an id."""
    return {
        "doc_id": F.col("doc_id").cast("bigint"),
        "version": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only the `row_key` columns, `text` (empty if null) and `extra_columns`."""
    columns = {**row_key(), "text": text_or_empty(), **extra_columns}
    return docs.select(*(expr.alias(name) for name, expr in columns.items()))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = _unique_column_name(df, "found")
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    df: DataFrame,
    results: DataFrame,
    on: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `results` (at most one row per key) and add the columns from `build_columns`.

    `on` maps join keys in `results` to expressions over `df`. `build_columns` receives the matching
    result as a struct (null if unmatched), so its field names never collide with columns of `df`.
    """
    result_col = _unique_column_name(df, "found")
    key_cols = {key: _unique_column_name(df, key) for key in on}
    # Compute the join keys first to avoid shuffling columns that are only needed to derive them.
    keyed = df.withColumns({key_cols[key]: expr for key, expr in on.items()})
    join_condition = [
        F.col(result_col)[key] == F.col(name) for key, name in key_cols.items()
    ]
    joined = keyed.join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        result_col, *key_cols.values()
    )


def _unique_column_name(df: DataFrame, base_name: str) -> str:
    name = f"_{base_name}"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
