"""Read raw input tables from a directory or a catalog namespace."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.schemas import INPUT_SCHEMAS, parse_schema

INPUT_FORMATS = ("parquet", "csv", "catalog")


@dataclass(frozen=True)
class Inputs:
    """Reader for raw tables stored as `NAME.parquet` or `NAME.csv`, each a file or a directory.

    With the `catalog` format, `folder` is a namespace and the tables are `folder.NAME`. `filters`
    optionally maps table names to SQL predicates, which `read` applies.
    """

    spark: SparkSession
    folder: str
    format: str = "parquet"
    filters: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in INPUT_FORMATS:
            raise ValueError(
                f"input format must be one of {INPUT_FORMATS}, not {self.format!r}"
            )

    def path(self, name: str) -> str:
        """Return the table's storage path, or its qualified name in the catalog."""
        if self.format == "catalog":
            return f"{self.folder}.{name}"
        return f"{str(self.folder).rstrip('/')}/{name}.{self.format}"

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, plus any partition columns."""
        schema = INPUT_SCHEMAS[name]
        if self.format == "catalog":
            df = self._catalog_table(name)
        elif self.format == "csv":
            df = read_csv(self.spark, self.path(name), schema)
        else:
            df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.filter(self.filters[name]) if name in self.filters else df

    def read_unchecked(self, name: str) -> DataFrame:
        """Read the table as stored (CSV columns as strings), for jobs with row-level validation."""
        if self.format == "catalog":
            return self.spark.table(self.path(name))
        if self.format == "csv":
            return read_csv(self.spark, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def _catalog_table(self, name: str) -> DataFrame:
        schema = parse_schema(INPUT_SCHEMAS[name])
        catalog_columns = self.spark.catalog.listColumns(self.path(name))
        return self.read_unchecked(name).select(
            *(F.col(column.name).cast(column.dataType) for column in schema),
            *(
                c.name
                for c in catalog_columns
                if c.isPartition and c.name not in schema.names
            ),
        )
