"""Spark session setup for command-line runs, performance tuning settings and partition sizing."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results. They clean up unreferenced checkpoints and stop PySpark
# from recording a call site for every column expression.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Scheduling overhead dominates below the minimum; tasks above the maximum risk memory pressure.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 500_000

# Maximum number of tasks that build quantile sketches, which bounds the cost of merging them.
MAX_SKETCHES = 4_096


@dataclass(frozen=True)
class TuningSetting:
    """An integer setting that affects execution but never results. Set it with ``--conf``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value from the session config, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Tables and models up to this measured size are broadcast; larger ones use a regular join.
BROADCAST_BYTES = TuningSetting("spark.songlab.broadcastBytes", 64 * 1024 * 1024)

# A join key that yields more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = TuningSetting("spark.songlab.hotKeyRows", 100_000)

# Maximum size of the Bloom filter used when a key set is too large to broadcast.
FILTER_BYTES = TuningSetting("spark.songlab.filterBytes", 512 * 1024 * 1024)

# Versioned tables up to this size are rewritten on every update; larger ones only append deltas.
REWRITE_BYTES = TuningSetting("spark.songlab.rewriteBytes", 4 * 1024 * 1024)


def start_session(app_name: str) -> SparkSession:
    """Return a session for a job. Master, memory and scratch space are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def task_count(n_rows: int) -> int:
    """Return the number of partitions for the training data of an iterative algorithm.

    Spark ML samples per partition. The partition count depends only on the row count, so the same
    data and seed produce the same model on any cluster.
    """
    return max(math.isqrt(n_rows // MIN_ROWS_PER_TASK), min_partition_count(n_rows))


def min_partition_count(n_rows: int) -> int:
    """Return the number of partitions for workloads with high per-task overhead."""
    return max(1, math.ceil(n_rows / MAX_ROWS_PER_TASK))


def get_driver_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where Spark ML keeps its models."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    parallelism: int | None = None,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(parallelism or max(1, len(actions))) as pool:
        return list(pool.map(lambda action: action(), actions))
