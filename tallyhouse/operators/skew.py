"""Joins that mitigate data skew by broadcasting the lookup or salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyhouse.runtime import cached, truncate_lineage, get_shuffle_partitions

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# A key outside the 512 most frequent has under 0.2% of the rows, and is joined without salting.
MAX_HOT_KEYS = 512

# Hot key detection samples this many leading rows per partition, then lowers the sampling rate.
SAMPLE_HEAD_ROWS = 2048

# A key with fewer occurrences than this in the sample may be sampling noise.
MIN_SAMPLE_OCCURRENCES = 8


def row_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    The hash includes the input partition ID so that large groups of identical rows also spread out.
    """
    atomic_cols = [
        df[field.name] for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(F.spark_partition_id(), *atomic_cols)


def split_partitions(df: DataFrame, task_rows: int) -> DataFrame:
    """Split every partition by the factor needed to reduce the largest to about `task_rows` rows.

    Rows from different partitions are not mixed, which preserves any clustering by date.
    Runs a count first, and skips the shuffle if no partition is too large.
    """
    sizes_df = df.groupBy(F.spark_partition_id().alias("partition")).count()
    max_id, max_size = sizes_df.agg(F.max("partition"), F.max("count")).first()
    num_splits = math.ceil((max_size or 0) / task_rows)
    if num_splits <= 1:
        return df
    target_id = F.spark_partition_id() * num_splits + F.pmod(
        row_salt(df), F.lit(num_splits)
    ).cast("int")
    return (
        df.withColumn("_task", target_id)
        .repartitionById((max_id + 1) * num_splits, "_task")
        .drop("_task")
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table so that joins are planned with its actual size."""
    with cached(df) as cached_df:
        cached_df.count()
        return truncate_lineage(cached_df.select("*"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the query plan's size estimate in bytes, which is inflated after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Whether the size is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    The size is the one that Spark plans with, unless the caller knows a bound on the rows.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if max_rows is not None:
        return max_rows * df._jdf.schema().defaultSize() <= threshold
    return estimate_size_bytes(df) <= threshold


@dataclass(frozen=True)
class HotKeys:
    """A table's skewed join keys and the number of salt buckets for each.

    Join `spread(df)` with `replicate(lookup_df)` on `join_columns`. Rows with a hot key are
    distributed across its salt buckets, and only lookup rows with hot keys are replicated.
    """

    keys: Sequence[str]
    parts_by_hash: Mapping[int, int]

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        min_share: float = 0,
        tasks: int | None = None,
    ) -> HotKeys:
        """Sample `df` to detect keys with more than half the rows of an average task.

        Sampling affects only the plan: the join result is the same whichever keys are salted. Keys
        with less than `min_share` of the rows are not salted. `tasks` defaults to the session's
        shuffle partition count.
        """
        sample_df = _weighted_sample(df.select(_key_hash(keys).alias("hash")))
        counts_df = sample_df.rollup("hash").agg(
            F.sum("weight").alias("rows"), F.count("*").alias("n")
        )
        candidates_df = counts_df.filter(F.col("n") >= MIN_SAMPLE_OCCURRENCES).select(
            "hash", "rows"
        )
        top_counts = dict(
            candidates_df.orderBy(F.desc("rows"), "hash")
            .limit(MAX_HOT_KEYS + 1)
            .collect()
        )
        total_rows = top_counts.pop(None, 0)
        bucket_size = max(
            total_rows / (2 * (tasks or get_shuffle_partitions(df.sparkSession))), 1
        )
        hot_counts = {
            key: n
            for key, n in top_counts.items()
            if n > max(bucket_size, min_share * total_rows)
        }
        return cls(
            keys,
            {key: math.ceil(count / bucket_size) for key, count in hot_counts.items()},
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        tasks: int | None = None,
    ) -> DataFrame:
        """Join `df` to `lookup_df` with hot keys salted, using `tasks` partitions if given."""
        df, lookup_df = self.spread(df), self.replicate(lookup_df)
        if tasks:
            df, lookup_df = (
                side.repartition(tasks, *self.join_columns) for side in (df, lookup_df)
            )
        return df.join(lookup_df, self.join_columns, how).drop("_part")

    @property
    def join_columns(self) -> list[str]:
        """The join keys, plus the salt column if there are any hot keys."""
        return [*self.keys, "_part"] if self.parts_by_hash else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if not self.parts_by_hash:
            return df
        return df.withColumn("_part", F.pmod(row_salt(df), self._parts()).cast("int"))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        if not self.parts_by_hash:
            return lookup_df
        return lookup_df.withColumn(
            "_part", F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )

    def _parts(self) -> Column:
        key_hash = _key_hash(self.keys)
        map_entries = ", ".join(
            f"{key}L, {count}" for key, count in self.parts_by_hash.items()
        )
        num_buckets = F.try_element_at(F.expr(f"map({map_entries})"), key_hash)
        return F.when(key_hash.isin(*self.parts_by_hash), num_buckets).otherwise(1)


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    hot_as_in: DataFrame | None = None,
    task_rows: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, using one of the `LOOKUP_JOIN_TYPES`.

    A lookup that passes `fits_broadcast` is broadcast to avoid shuffling the facts. A larger one
    uses a shuffle join with the facts' hot keys salted. If the facts are expensive to compute,
    pass a cheaper table with the same hot keys as `hot_as_in`; skew detection then reads only
    that table's key columns.

    With `task_rows`, both strategies use enough tasks to limit each to about that many fact rows,
    regardless of session settings. This bounds the memory used by a downstream sort.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup join must be one of {LOOKUP_JOIN_TYPES}, not {how!r}"
        )
    if fits_broadcast(lookup_df, max_rows):
        facts_df = split_partitions(facts_df, task_rows) if task_rows else facts_df
        return facts_df.join(F.broadcast(lookup_df), list(keys), how)
    num_tasks = None
    if task_rows:
        num_tasks = max(
            math.ceil(facts_df.count() / task_rows),
            get_shuffle_partitions(facts_df.sparkSession),
        )
    hot_keys = HotKeys.find(
        facts_df if hot_as_in is None else hot_as_in, keys, tasks=num_tasks
    )
    return hot_keys.join(facts_df, lookup_df, how, num_tasks)


def _weighted_sample(df: DataFrame) -> DataFrame:
    """Sample a few thousand rows per partition of any size, with an inverse-probability `weight`."""
    # The low 33 bits of this ID are the row's index within its partition.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    weighted_df = df.withColumn("weight", F.floor(row_index / SAMPLE_HEAD_ROWS) + 1)
    return weighted_df.filter(F.rand(seed=0) * F.col("weight") < 1)


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal int and bigint keys hash the same on both sides of the join.
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
