"""Deterministic, size-limited sampling for model training."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import text_or_empty

MAX_LABELS = 1024


def balanced_sample(
    df: DataFrame, max_rows: int, size: Column | None = None, max_size: int = 0
) -> DataFrame:
    """Sample up to `max_rows` distinct rows, capping their total `size` (if given) at `max_size`.

    Both limits are split equally across `label` values so that rare labels are represented. Null
    labels are excluded. Rows are selected by a hash of their values, so the result is independent
    of order and partitioning. They are downsampled to roughly the target count before the shuffle.
    """
    label = F.col("label")
    row_hash = F.xxhash64(*df.columns)
    df = df.where(label.isNotNull())
    label_counts = dict(
        df.groupBy(label).count().limit(MAX_LABELS + 1).toPandas().values.tolist()
    )
    if len(label_counts) > min(MAX_LABELS, max_rows):
        raise ValueError("there are more labels than a sample of this size can teach")
    if not label_counts:
        return df
    rows_per_label = max_rows // len(label_counts)
    size_per_label = max_size // len(label_counts)
    size = F.lit(0) if size is None else size
    strides = F.lit(
        [math.ceil(count / rows_per_label) for count in label_counts.values()]
    )
    stride = F.map_from_arrays(F.lit(list(label_counts)), strides)[label]
    downsampled = df.where(
        (F.pmod(row_hash, stride) == 0) & (size <= size_per_label)
    ).distinct()
    cumulative_window = Window.partitionBy(label).orderBy(row_hash)
    within_limits = (F.count("*").over(cumulative_window) <= rows_per_label) & (
        F.sum(size).over(cumulative_window) <= size_per_label
    )
    return downsampled.withColumn("_fits", within_limits).where("_fits").drop("_fits")


def sample_texts(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect a `balanced_sample` of full texts and labels, skipping uninformative empty texts."""
    non_empty = examples.select("text", "label").where(text_or_empty() != "")
    sample = balanced_sample(
        non_empty, max_rows, F.octet_length("text"), max_bytes
    ).toArrow()
    return sample.sort_by([("text", "ascending"), ("label", "ascending")])
