"""Read and write CSV with headers, using a dialect that round-trips values losslessly.

Rows end in LF or CRLF. Quotes inside a value are doubled, and a quoted value may span lines. An
empty field is null and `""` is an empty string. Multiline CSV files are not splittable, so large
inputs must be provided as multiple files.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import parse_schema

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Each file is read by a single task, so cap the number of rows per output file.
MAX_ROWS_PER_FILE = 250_000


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names. Spark's reader renames those that differ only by case."""
    header_row = _build_reader(spark, path).option("header", False).csv(path).first()
    return [name or "" for name in header_row or ()]


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header and line ending.

    Columns in `schema` are matched by name and parsed as their declared type; a malformed row
    fails the job. All other columns are strings unless `infer` is set, which infers their types
    with an extra pass over the files.
    """
    reader = _build_reader(spark, path)
    raw_df = reader.csv(path, inferSchema=infer)
    if not schema:
        return raw_df
    declared_fields = {field.name: field for field in parse_schema(schema)}
    if missing_columns := [
        name for name in declared_fields if name not in raw_df.columns
    ]:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    fields = [declared_fields.get(field.name, field) for field in raw_df.schema]
    return reader.csv(path, StructType(fields), mode="FAILFAST")


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    rows_per_file: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write CSV files of up to `rows_per_file` rows, with headers and microsecond timestamps."""
    df.write.mode(mode).options(
        **CSV_OPTIONS,
        maxRecordsPerFile=rows_per_file,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    ).csv(path)


def _build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    # Spark reads every value equal to `nullValue` as null, quoted or not. Use a sentinel that
    # never appears in the data so that only unquoted empty fields are read as null.
    sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=sentinel
    )
    # Set `lineSep` explicitly: auto-detection also normalizes line endings inside quoted values.
    header = spark.read.text(path, lineSep="\n").first()
    unquoted_text = "".join(header.value.split('"')[::2]) if header else ""
    return reader.option("lineSep", re.search(r"\r\n?|\n", unquoted_text + "\n")[0])
