"""Arrow UDF helpers that keep Python worker memory small relative to the executor heap.

Each batch has several off-heap copies: Arrow vectors, serialised bytes in transit to the worker,
and the worker's own copy. Workers are also reused across tasks, along with any memory that their
allocators have not released.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000


def map_batches(
    rows: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over size-limited batches, then release the worker's unused memory."""
    _set_default_batch_limit(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from step(batches)
        # NumPy allocates from the system memory pool.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return rows.mapInArrow(process_partition, schema)


def make_arrow_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable:
    """Create an Arrow UDF with the given return type that receives size-limited batches."""
    _set_default_batch_limit(spark)
    return arrow_udf(function, return_type)


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit if unset. An oversized row is still sent whole."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
