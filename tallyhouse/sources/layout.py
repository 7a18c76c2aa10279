"""File layout utilities: range clustering, sorted writes and storage size reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.rows import union_all
from tallyhouse.operators.skew import row_salt
from tallyhouse.runtime import run_concurrently, get_shuffle_partitions

# Spark pads part-file numbers to five digits. Beyond that, names no longer sort in write order.
MAX_ORDERED_FILES = 100_000


def cluster_rows(
    rows: DataFrame,
    cluster_by: Sequence[Column | str],
    sort_by: Sequence[Column | str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Range-partition rows by `cluster_by` into evenly sized partitions.

    Salting splits skewed keys across adjacent partitions. Before a partitioned write, this keeps
    the file count per partition low without overloading any one task.
    """
    num_partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn("_salt", row_salt(rows))
    clustered_df = salted_df.repartitionByRange(
        num_partitions, *cluster_by, "_salt"
    ).drop("_salt")
    return clustered_df.sortWithinPartitions(*sort_by) if sort_by else clustered_df


def write_parquet(
    rows: DataFrame,
    path: str,
    sort_by: Sequence[Column | str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write Parquet, optionally sorted within each file so runs of equal values compress well."""
    (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.parquet(
        path, mode=mode
    )


def write_ordered(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str],
    mode: str = "errorifexists",
) -> None:
    """Write Parquet files that are globally sorted when read in file name order."""
    num_files = min(get_shuffle_partitions(rows.sparkSession), MAX_ORDERED_FILES)
    sorted_df = cluster_rows(rows, order_by, sort_by=order_by, partitions=num_files)
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path, mode=mode)


def read_ordered(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_ordered`, adding a 1-based global row number as `row_position`.

    The position is the row's index in its file offset by the row count of all preceding files.
    Only the per-file counts, at most `MAX_ORDERED_FILES`, are summed in one task and broadcast.
    """
    stored_df = spark.read.parquet(path)
    indexed_df = stored_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_index"),
    )
    row_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", row_offset.alias("_earlier"))
    )
    position = (F.col("_earlier") + F.col("_index") + 1).alias("row_position")
    return indexed_df.join(F.broadcast(offsets_df), "_file").select(
        position, *stored_df.columns
    )


def get_file_stats(
    spark: SparkSession, path: str, num_rows: int | None = None
) -> DataFrame:
    """Return one row with the `num_rows`, `num_files` and `size_bytes` of a Parquet directory.

    Only file listings and footers are read, and no file is opened if `num_rows` is provided.
    Marker and checksum files are excluded.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    sizes_df = files_df.select("length")
    row_count = F.lit(num_rows).cast("bigint")
    if num_rows is None:
        rows_df = spark.read.parquet(path).select(
            F.lit(None).cast("bigint").alias("length")
        )
        sizes_df = rows_df.unionByName(sizes_df)
        row_count = F.count_if(F.col("length").isNull())
    return sizes_df.agg(
        row_count.alias("num_rows"),
        F.count("length").alias("num_files"),
        F.sum("length").alias("size_bytes"),
    )


def layout_report(
    spark: SparkSession, paths: Mapping[str, str], num_rows: int | None = None
) -> DataFrame:
    """Union the `get_file_stats` results of several directories, labelled by `layout`."""
    stats = {
        name: get_file_stats(spark, path, num_rows) for name, path in paths.items()
    }
    return union_all(stats, "layout")


def compare_layouts(
    layouts: Mapping[str, DataFrame], output_dir: str, num_rows: int | None = None
) -> DataFrame:
    """Overwrite one subdirectory of `output_dir` per table layout and report their sizes.

    The report is saved to the `layout_report` subdirectory. Pass the table's `num_rows`, if known,
    to avoid counting the rows of each layout.
    """
    spark = next(iter(layouts.values())).sparkSession
    paths = {name: f"{output_dir}/{name}" for name in layouts}
    write = partial(write_parquet, mode="overwrite")
    run_concurrently(
        spark, [partial(write, df, paths[name]) for name, df in layouts.items()]
    )
    report_df = layout_report(spark, paths, num_rows)
    report_path = f"{output_dir}/layout_report"
    write(report_df, report_path)
    return spark.read.schema(report_df.schema).parquet(report_path)
