"""Shared streaming utilities: the file source, exact deduplication and restart-safe sinks.

Each job stores its checkpoint in ``_progress`` inside its output folder, so the tables and their
checkpoint cannot be accidentally separated.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from songlab.sources import storage
from songlab.sources.tables import (
    has_success_marker,
    create_local_df,
    read_table,
    write_table,
)

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: available-now by default, or a processing-time interval like '1 minute'.

    Each micro-batch reads up to ``bytes_per_batch`` in total, but always at least one file.
    """

    interval: str | None = None
    bytes_per_batch: int = 16 * 1024**3


AVAILABLE_NOW = TriggerConfig()


def read_stream(
    spark: SparkSession, path: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream."""
    if storage.is_file(spark, path):
        # The file source accepts only folders and globs, so use a glob matching just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", trigger.bytes_per_batch
    )
    return reader.parquet(path)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    State must never expire, so there is no watermark. The state store holds only the keys.
    Streaming deduplication has no map-side aggregation, so each task first drops duplicates
    within its Arrow batches to keep a hot key from skewing the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def start_append_stream(
    stream_df: DataFrame, path: str, output: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Append a stream to a Parquet table using Spark's exactly-once file sink."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start_query(stream_df.sparkSession, writer, output, trigger)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. A restart may replay the last one."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.cached(batch_df):
            # The state store commits only if the batch is fully consumed, so read it even on a
            # replay where every table has already been written.
            n_rows = batch_df.count()
            process_batch(batch_df, batch_id)
            _log.info("added batch %d with %d rows to %s", batch_id, n_rows, output)

    return _start_query(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_cached_batch),
        output,
        trigger,
    )


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch as one table partition unless already committed, and return that partition."""
    partition_path = f"{path}/batch={batch_id}"
    if has_success_marker(batch_df.sparkSession, partition_path):
        return read_table(batch_df.sparkSession, partition_path, batch_df.schema)
    return write_table(batch_df, partition_path, replace=True)


def read_sink_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a streaming sink table, returning an empty DataFrame before the first batch."""
    if storage.exists(spark, path):
        return read_table(spark, path, schema).drop("batch")
    return create_local_df(spark, [], schema)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, trigger: TriggerConfig
) -> StreamingQuery:
    """Start the query, defaulting to the RocksDB state store because state can outgrow the heap."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{output}/_progress").trigger(
        **trigger_options
    )
    if spark.conf.get(STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
