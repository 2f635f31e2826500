"""Distributed reading and decoding of per-song container files.

A container is an HDF5 file of named datasets: a one-row table ``<group>/songs`` for each record
group, plus the six arrays. Decoding requires the h5py package on the executors.
Onset times are downcast to single precision to match the ``song_files`` schema.
"""

import io
import sys
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from songlab import schemas
from songlab.sources.song_files import SONG_FILE_EXTENSION

# Pickle this module by value so it ships with task closures and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"

# Maps each song record column to its HDF5 dataset path.
ARRAY_NAMES = {
    **{group: f"{group}/songs" for group in schemas.RECORD_GROUPS},
    "artist_terms": "metadata/artist_terms",
    **{name: f"analysis/{name}" for name in schemas.ONSET_COLUMNS},
}


def read_containers(
    spark: SparkSession, root: str, pattern: str = f"*{SONG_FILE_EXTENSION}"
) -> DataFrame:
    """Recursively read matching files under ``root`` as file_id, path, modified_at and content.

    The ID is a hash of the path and modification time, so it is stable across reads.
    """
    files = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        "path",
        col("modificationTime").alias("modified_at"),
        "content",
    )


def decode_containers(files: DataFrame) -> DataFrame:
    """Replace ``content`` with the three record groups, the six array columns and ``error``.

    A corrupt file yields nulls with the reason in ``error``, and the import later quarantines it.
    Missing datasets or fields are null. A missing h5py package fails the job, since that is an
    environment problem rather than bad data.
    """
    record_fields = [schemas.SONG_FILES[name] for name in ARRAY_NAMES]
    decoded_schema = StructType(record_fields).add("error", "string")
    passthrough_fields = [field for field in files.schema if field.name != "content"]
    decode = partial(_decode_batches, to_arrow_schema(decoded_schema))
    return files.mapInArrow(decode, StructType([*passthrough_fields, *decoded_schema]))


def _decode_batches(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = [
            _decode_container(content.as_py() or b"", schema)
            for content in batch["content"]
        ]
        passthrough = batch.drop_columns("content")
        columns = [*passthrough.columns, *pa.concat_arrays(records).flatten()]
        yield pa.record_batch(columns, names=[*passthrough.schema.names, *schema.names])


def _decode_container(content: bytes, schema: pa.Schema) -> pa.StructArray:
    try:
        with _open_container(content) as container:
            record = {
                column: _read_array(
                    container[dataset_path][...], schema.field(column).type
                )
                for column, dataset_path in ARRAY_NAMES.items()
                if dataset_path in container
            }
        return pa.array([record], pa.struct(schema))
    except (ImportError, MemoryError):
        raise
    except Exception as error:
        return pa.array([{"error": repr(error)}], pa.struct(schema))


def _open_container(content: bytes) -> Mapping:
    if not content.startswith(HDF5_SIGNATURE):
        raise ValueError("not an HDF5 file")
    try:
        import h5py
    except ImportError as error:
        raise ImportError("HDF5 song files need h5py on every executor") from error
    return h5py.File(io.BytesIO(content), "r")


def _read_array(array: np.ndarray, data_type: pa.DataType) -> list | dict:
    if pa.types.is_list(data_type):
        return array.tolist()
    if array.shape != (1,):
        raise ValueError(f"expected one song, found {array.size}")
    available_fields = [
        field.name for field in data_type if field.name in array.dtype.names
    ]
    return {name: array[name].item() for name in available_fields}
