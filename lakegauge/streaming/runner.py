"""Helpers for reading file streams and processing their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakegauge.sources import files
from lakegauge.sources.scratch import new_scratch_folder, scratch_scope
from lakegauge.sources.tables import ParquetTable

# RocksDB keeps state on executor disks; changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Each micro-batch reads at most ``max_files`` files. With an ``interval`` such as ``"1 minute"``
    the query keeps running; without one it processes the available data and stops.
    """

    max_files: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` callable that returns its current result."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    source = files.literal(str(path))
    if files.exists(spark, str(path)) and not files.is_folder(spark, str(path)):
        # The file source accepts only directories and globs, so use a glob that matches this file.
        parent_dir, _, file_name = source.rpartition("/")
        source = f"{parent_dir}/{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", trigger_config.max_files
    )
    return reader.parquet(source)


def start(
    stream_df: DataFrame,
    table: ParquetTable,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: Pace,
) -> StreamingQuery:
    """Start a query that writes to ``table`` in update mode, so aggregations emit only changed groups.

    The checkpoint is stored in the table directory because their batch IDs must stay in sync.
    """
    spark = stream_df.sparkSession
    table.mark()

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_in_scratch_scope)
        .trigger(**trigger)
    )
    with _stream_start_lock, _apply_state_defaults(spark):
        return writer.start(checkpointLocation=f"{table.path}/_checkpoint")


def aggregate_with_new_flag(
    stream_df: DataFrame, group_keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by ``group_keys``; ``is_new`` flags groups first seen in the current batch.

    This deduplicates like ``dropDuplicates``, but partial aggregation before the shuffle prevents
    skew from heavily duplicated keys. In a stream, ``current_timestamp`` is the batch timestamp.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(group_keys).agg(is_new, *agg_exprs)


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Materialize a batch to Parquet and read it back in ``spark``, where AQE is enabled."""
    scratch_dir = new_scratch_folder(spark)
    batch_df.write.parquet(scratch_dir)
    return spark.read.schema(batch_df.schema).parquet(files.literal(scratch_dir))


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily default any unset state store configs while a starting query copies the session."""
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
