"""File system utilities and shared scratch space under the checkpoint directory.

All operations use the Hadoop FileSystem API, so paths may be local, on HDFS or in an object
store. Data written by earlier runs or other applications is never deleted.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Spark's readers skip names that begin with an underscore.
REPLACED_FOLDER = "_replaced"

_log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without scheme or host."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def generate_unique_name() -> str:
    """Return a unique name that sorts by its UTC timestamp prefix."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def archive_path(spark: SparkSession, path: str) -> None:
    """Move a file or folder, if it exists, into the sibling ``_replaced`` archive folder."""
    if exists(spark, path):
        target = _make_sibling_path(spark, path, f"{REPLACED_FOLDER}/")
        move(spark, path, target)
        _log.info("moved %s to %s", path, target)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused path to write to. Existing data is archived and replaced only on success."""
    if not exists(spark, path):
        yield path
        return
    staging_path = _make_sibling_path(spark, path, "_draft-")
    yield staging_path
    archive_path(spark, path)
    move(spark, staging_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder."""
    (fs, src_path), (_, dst_path) = _get_fs_and_path(spark, source), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the shared scratch space that is deleted on application exit."""
    folder = f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    return _delete_on_exit(spark, folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared scratch space so it survives executor loss."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _delete_on_exit(spark, tempfile.mkdtemp(prefix="songlab-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _delete_on_exit(spark: SparkSession, new_folder: str) -> str:
    """Register a newly created folder for deletion on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, new_folder)
    fs.deleteOnExit(hadoop_path)
    return new_folder


def _make_sibling_path(spark: SparkSession, path: str, prefix: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")
    return f"{parent}/{prefix}{generate_unique_name()}-{hadoop_path.getName()}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
