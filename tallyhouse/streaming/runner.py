"""Run streaming jobs with checkpointing, so offsets and window state survive restarts."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.folders import path_exists
from tallyhouse.streaming.messages import timed_messages
from tallyhouse.streaming.sinks import Sink
from tallyhouse.streaming.sources import Source, as_pattern
from tallyhouse.streaming.windows import as_interval

# Keep state on disk in RocksDB instead of on the heap, and merge session windows before the shuffle
# so that a hot IP address does not overload a task. Explicit session settings take precedence.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Spark's watermark starts at the Unix epoch and would drop pre-1970 events from the first batch.
# Windows are therefore shifted 2,000 calendar years ahead; progress reports show the shifted times.
CLOCK_SHIFT_MICROS = timedelta(days=730_485) // timedelta(microseconds=1)

# Sentinel timestamp, later than any event time with a four-digit year, even after the shift.
END_OF_TIME_MICROS = 10**18

_settings_lock = threading.Lock()


class RunMode(StrEnum):
    """Trigger and termination behaviour of a streaming job.

    - `LIVE` runs until stopped, triggering a micro-batch every `interval`.
    - `AVAILABLE` processes the available data and stops. Open windows carry over to the next run.
    - `FINAL` treats the available data as the end of the stream and permanently closes all windows.
      A windowed job fails if it receives another message afterwards.
    """

    LIVE = "live"
    AVAILABLE = "available"
    FINAL = "final"


@dataclass(frozen=True)
class StreamConfig:
    """Source, sink, shared checkpoint directory and trigger settings for a streaming job."""

    source: Source
    sink: Sink
    checkpoints: str
    mode: RunMode = RunMode.LIVE
    interval: timedelta = timedelta(seconds=10)


def start_stream(
    stream_df: DataFrame,
    config: StreamConfig,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes `write_batch` each micro-batch and an ID stable across retries."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{epoch_id}")

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if config.mode == RunMode.LIVE:
        writer = writer.trigger(processingTime=as_interval(config.interval))
    else:
        writer = writer.trigger(availableNow=True)
    with _apply_stream_defaults(stream_df.sparkSession):
        return writer.option(
            "checkpointLocation", f"{config.checkpoints}/{name}"
        ).start()


def aggregate_closed_windows(
    spark: SparkSession,
    config: StreamConfig,
    name: str,
    fields: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    watermark_delay: timedelta,
) -> DataFrame:
    """Aggregate messages, emitting each window once event time is `watermark_delay` past its end.

    Spark has no end-of-stream signal, so a `FINAL` run adds a far-future sentinel row to the same
    micro-batch as all pending messages. The sentinel advances the watermark past every window
    without being counted. Any subsequent message fails the job instead of being dropped as late.
    """
    is_final = config.mode == RunMode.FINAL
    sentinel_path = f"{config.checkpoints}/{name}-end"
    has_ended = path_exists(spark, sentinel_path) and _has_ended(
        spark, f"{config.checkpoints}/{name}"
    )
    if is_final and not has_ended:
        spark.range(1, numPartitions=1).write.parquet(sentinel_path, mode="append")
    sentinel_time = F.timestamp_micros(F.lit(END_OF_TIME_MICROS))
    sentinel_df = spark.readStream.schema("id bigint").parquet(
        as_pattern(sentinel_path)
    )
    source_df = config.source.read(spark, paced=not is_final)
    if has_ended:
        error_message = f"{name} was ended by a final run; new messages need a new checkpoints folder"
        error_expr = F.when(
            F.col("payload").isNotNull(),
            F.raise_error(F.lit(error_message)).cast("string"),
        )
        source_df = source_df.withColumn("payload", error_expr)
    messages = timed_messages(source_df, fields)
    windows = aggregate(
        messages.select(
            *fields, _shift_timestamp("event_timestamp", CLOCK_SHIFT_MICROS)
        )
        .unionByName(
            sentinel_df.select(sentinel_time.alias("event_timestamp")),
            allowMissingColumns=True,
        )
        .withWatermark("event_timestamp", as_interval(watermark_delay))
        .filter(F.col("event_timestamp") < sentinel_time)
    )
    timestamp_columns = [
        column for column, dtype in windows.dtypes if dtype == "timestamp"
    ]
    return windows.withColumns(
        {
            column: _shift_timestamp(column, -CLOCK_SHIFT_MICROS)
            for column in timestamp_columns
        }
    )


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def _has_ended(spark: SparkSession, checkpoint_path: str) -> bool:
    """Return whether the sentinel's batch has committed. Until then, a restart must replay it."""
    commits_path = f"{checkpoint_path}/commits"
    if not path_exists(spark, commits_path):
        return False
    # Each commit records the watermark that the next batch starts from.
    watermarks = spark.read.schema("nextBatchWatermarkMs bigint").json(commits_path)
    is_past_all_events = F.col("nextBatchWatermarkMs") * 1000 > END_OF_TIME_MICROS // 2
    return not watermarks.filter(is_past_all_events).isEmpty()


def _shift_timestamp(column: str, offset_micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(column) + offset_micros).alias(column)


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys. Queries copy the session config at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STREAM_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
