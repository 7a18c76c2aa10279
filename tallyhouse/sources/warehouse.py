"""Define and manage Parquet tables in a Spark catalog namespace."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from tallyhouse.functions.values import all_of
from tallyhouse.operators.merging import upsert
from tallyhouse.operators.quality import require_constraints
from tallyhouse.runtime import cached, new_scratch_path
from tallyhouse.sources.folders import make_folder, move_folder, path_exists
from tallyhouse.sources.layout import cluster_rows
from tallyhouse.sources.schemas import parse_schema

PartitionValue = int | date | str


@dataclass(frozen=True)
class Table:
    """A table definition: schema, constraints and file layout.

    `key` is the primary key (non-null and unique). `domains` maps columns to their allowed
    values. `sort_by` orders the rows within each file, and `buckets` holds the bucket count and
    the bucketing column.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    domains: Mapping[str, Sequence[object]] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    buckets: tuple[int, str] | None = None

    @classmethod
    def ledger(cls, name: str, **partition_types: str) -> Table:
        """Define an empty table whose partitions mark completed work. See `Warehouse.record`."""
        columns_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in partition_types.items()
        )
        return cls(
            name, f"note string, {columns_ddl}", partition_by=list(partition_types)
        )

    @property
    def fields(self) -> StructType:
        """The declared schema as a `StructType`."""
        return parse_schema(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, in schema order, cast to their declared types."""
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in self.fields)
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance `df` by the partition columns before a write that spans many partitions.

        This avoids one small file per task in each partition. Spark splits oversized partitions.
        """
        return self.conform(df).hint("rebalance", *self.partition_by)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = (
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.fields
        )
        return spark.range(0).select(*nulls).limit(0)

    def validate(self, df: DataFrame) -> int:
        """Return the row count, raising `ConstraintError` on a key or domain violation."""
        return require_constraints(df, self.name, self.key, domains=self.domains)


class Warehouse:
    """Manages the tables of one namespace, each stored in its own directory under `location`.

    The files are the source of truth. A table missing from the catalog, e.g. after a restart
    without a metastore, is re-registered and its partitions are recovered from its directory.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str = "tallyhouse"
    ) -> None:
        if not re.fullmatch(r"\w+", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} is not a valid namespace")
        self.spark = spark
        self.location = make_folder(spark, str(location))
        self.namespace = namespace
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote(self.location)}"
        )
        registered_location = unquote(spark.catalog.getDatabase(namespace).locationUri)
        if registered_location != self.location:
            raise ValueError(
                f"the namespace {namespace} already lies in {registered_location}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared directory."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex}"
        )

    def name(self, table: Table) -> str:
        """Return the namespace-qualified table name."""
        return f"{self.namespace}.{table.name}"

    def path(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table.name}"

    def create(self, table: Table) -> None:
        """Create the table if it is not in the catalog, preserving any existing data files."""
        if self.spark.catalog.tableExists(self.name(table)):
            return
        layout_ddl = ""
        if table.partition_by:
            layout_ddl += f" PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.buckets:
            num_buckets, column = table.buckets
            layout_ddl += f" CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
        table_path = make_folder(self.spark, self.path(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({table.schema}) USING parquet"
            f"{layout_ddl} LOCATION {_quote(table_path)}"
        )
        if table.partition_by:
            self.spark.catalog.recoverPartitions(self.name(table))

    def read(self, table: Table, **partition: PartitionValue) -> DataFrame:
        """Read the table, optionally filtered to one partition. A new table is empty."""
        self.create(table)
        predicate = all_of(
            F.col(name) == F.lit(value) for name, value in partition.items()
        )
        return (
            self.spark.table(self.name(table))
            .filter(predicate)
            .select(*table.fields.names)
        )

    def read_files(self, table: Table) -> DataFrame:
        """Read the files directly, split by size. `read` may assign a whole bucket to one task."""
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def sql(self, query: str, **sources: Table | DataFrame) -> DataFrame:
        """Run Spark SQL, binding each `{name}` placeholder to the matching table or DataFrame."""
        source_dfs = {
            n: self.read(s) if isinstance(s, Table) else s for n, s in sources.items()
        }
        return self.spark.sql(query, **source_dfs)

    def partitions(self, table: Table) -> list[dict[str, PartitionValue | None]]:
        """List the table's partitions using only catalog metadata."""
        self.create(table)
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [_parse_partition(row.partition, table.fields) for row in partition_rows]

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table, matching columns by name."""
        self.create(table)
        target_columns = self.spark.table(self.name(table)).columns
        _apply_layout(table, df).select(*target_columns).write.insertInto(
            self.name(table)
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Recreate the table from `df` with its declared schema and layout.

        The data is staged and validated first, so a failure there leaves the table unchanged.
        The previous version is kept under `_replaced` in the warehouse directory.
        """
        version = f"{table.name}_{uuid.uuid4().hex}"
        staging_path = f"{self.location}/_staged/{version}"
        writer = _apply_layout(table, df).write.format("parquet")
        if table.partition_by:
            writer = writer.partitionBy(*table.partition_by)
        if table.buckets:
            # Bucketed writes require a catalog table. It is external, so DROP keeps the files.
            writer = writer.bucketBy(*table.buckets).sortBy(table.buckets[1])
            writer.saveAsTable(f"{self.namespace}.{version}", path=staging_path)
            self.spark.sql(f"DROP TABLE {self.namespace}.{version}")
        else:
            writer.save(staging_path)
        if table.key or table.domains:
            table.validate(self.spark.read.schema(table.schema).parquet(staging_path))
        if path_exists(self.spark, self.path(table)):
            move_folder(
                self.spark, self.path(table), f"{self.location}/_replaced/{version}"
            )
        move_folder(self.spark, staging_path, self.path(table))
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.create(table)

    def record(self, table: Table, **partition: PartitionValue) -> None:
        """Register a partition in the catalog, even if it is empty."""
        self.create(table)
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {_format_partition_spec(partition)}"
        )

    def publish(self, table: Table, df: DataFrame, **partition: PartitionValue) -> None:
        """Validate `df`, then overwrite a single partition with it.

        `df` may be derived from the table itself. The output is staged and committed only once
        complete, so readers never see partial data and a failed write changes nothing.
        Empty partitions are also registered, to distinguish an empty load from a missed one.
        """
        if set(partition) != set(table.partition_by):
            raise ValueError(
                f"{table.name} is partitioned by {', '.join(table.partition_by)}"
            )
        self.create(table)
        partition_df = df.withColumns(
            {name: F.lit(value) for name, value in partition.items()}
        )
        with cached(table.conform(partition_df)) as conformed_df:
            if table.validate(conformed_df):
                self._swap_partitions(table, conformed_df)
                self.record(table, **partition)
            else:
                nulls = ", ".join(["NULL"] * (len(table.fields) - len(partition)))
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name(table)} {_format_partition_spec(partition)} SELECT {nulls} LIMIT 0"
                )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self.create(table)
        self._swap_partitions(table, df)
        self.spark.catalog.recoverPartitions(self.name(table))

    def upsert(self, table: Table, updates_df: DataFrame) -> None:
        """Validate `updates_df`, then insert rows with new keys and replace existing ones.

        Only the affected partitions are read and rewritten, so the partition columns must be
        part of the key.
        """
        if not set(table.partition_by) <= set(table.key):
            raise ValueError(
                f"the key of {table.name} must include its partition columns"
            )
        with cached(table.conform(updates_df)) as conformed_df:
            if table.validate(conformed_df):
                existing_df = self.read_touched(table, conformed_df)
                self.replace_partitions(
                    table, upsert(existing_df, conformed_df, table.key)
                )

    def read_touched(self, table: Table, updates_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions affected by `updates_df`."""
        if not self.partitions(table):
            return table.empty(self.spark)
        affected_partitions = (
            updates_df.select(*table.partition_by).distinct().collect()
        )
        partition_values = [
            F.struct(*(F.lit(row[name]).alias(name) for name in table.partition_by))
            for row in affected_partitions
        ]
        return self.read(table).filter(
            F.struct(*table.partition_by).isin(partition_values)
        )

    def _swap_partitions(self, table: Table, df: DataFrame) -> None:
        if table.buckets or not table.partition_by:
            raise ValueError(f"{table.name} must be partitioned and not bucketed")
        writer = _apply_layout(table, df).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.path(table), mode="overwrite", partitionBy=list(table.partition_by)
        )


def _apply_layout(table: Table, df: DataFrame) -> DataFrame:
    df = table.conform(df)
    if table.buckets:
        # Each task writes one file per bucket it holds, so cluster by bucket to limit small files.
        num_buckets, column = table.buckets
        df = cluster_rows(
            df, [*table.partition_by, F.pmod(F.hash(column), F.lit(num_buckets))]
        )
    return (
        df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        if table.sort_by
        else df
    )


def _format_partition_spec(partition: Mapping[str, PartitionValue]) -> str:
    assignments = ", ".join(
        f"{name} = {_quote(value)}" for name, value in partition.items()
    )
    return f"PARTITION ({assignments})"


def _quote(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition(
    partition_path: str, schema: StructType
) -> dict[str, PartitionValue | None]:
    values = {}
    for segment in partition_path.split("/"):
        name, raw = (unquote(part) for part in segment.split("=", 1))
        if raw == "__HIVE_DEFAULT_PARTITION__":
            values[name] = None
        elif isinstance(schema[name].dataType, DateType):
            values[name] = date.fromisoformat(raw)
        else:
            values[name] = (
                int(raw) if isinstance(schema[name].dataType, IntegralType) else raw
            )
    return values
