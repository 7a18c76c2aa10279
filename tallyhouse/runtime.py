"""Spark session setup, shared scratch storage, checkpointing, caching and concurrency helpers."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The defaults tune performance and do not affect results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    A single-machine session without that setting gets a temporary folder. A cluster gets an
    error instead, because files on one machine would be invisible to the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/tallyhouse/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so executor loss cannot change the result."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` with `truncate_lineage` and delete upstream shuffle files immediately.

    Shuffle files otherwise fill executor disks until a later garbage collection. Do not use this
    on a DataFrame derived from a cached table, which needs them to recompute lost partitions.
    """
    conf = rows.sparkSession.conf
    # A DataFrame captures this setting at creation, so it can be restored right afterwards.
    with _settings_lock:
        previous_value = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            cleanup_enabled_df = rows.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP, previous_value)
    return truncate_lineage(cleanup_enabled_df)


def settle_by(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Like `settle`, but repartition into `tasks` partitions and sort by the int column `key`.

    A later cogroup with a co-partitioned DataFrame does not shuffle or sort the result again.
    """
    conf = rows.sparkSession.conf
    # Plan with AQE disabled, because checkpointing an adaptive plan loses its output partitioning.
    overrides = {SHUFFLE_CLEANUP: "true", "spark.sql.adaptive.enabled": "false"}
    with _settings_lock, ExitStack() as stack:
        for name, value in overrides.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        partitioned_df = rows.repartitionById(tasks, key).sortWithinPartitions(key)
        partitioned_df._jdf.queryExecution().executedPlan()
    return truncate_lineage(partitioned_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
