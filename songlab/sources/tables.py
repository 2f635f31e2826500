"""Read Parquet tables with explicit schemas and write them without losing existing data."""

import logging
from collections.abc import Iterable, Sequence
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from songlab import schemas
from songlab.operators.columns import require_columns
from songlab.session import run_concurrently
from songlab.sources import storage

Schema = StructType | str

# A job's input: a DataFrame or the path to a Parquet table.
Source = DataFrame | str

CATALOG_TABLES = {
    "songs": schemas.SONGS,
    "song_files": schemas.SONG_FILES,
    "song_genres": schemas.SONG_GENRES,
    "label_lines": schemas.LABEL_LINES,
    "topic_terms": schemas.TOPIC_TERMS,
}

_log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data or output folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet table with the given schema, or infer the schema from its footers."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_input(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an input table with the given schema, raising an error if any columns are missing.

    Spark fills missing columns with nulls, so a job given the wrong table would otherwise
    silently write no rows.
    """
    require_columns(read_table(spark, path), schema.names)
    return read_table(spark, path, schema)


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read the table if ``source`` is a path; otherwise return the DataFrame unchanged."""
    return read_table(spark, source) if isinstance(source, str) else source


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a catalog table from a data folder with its declared schema."""
    return read_table(spark, table_path(data_dir, name), CATALOG_TABLES[name])


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, truncating its lineage.

    Fails if the table exists, unless ``replace`` is set. In that case the existing table stays in
    place until the write completes and is then archived.
    """
    spark = rows.sparkSession
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    with storage.replacing(spark, path) if replace else nullcontext(path) as target:
        writer.parquet(
            target, mode="errorifexists", partitionBy=list(partition_by) or None
        )
    return read_table(spark, path, rows.schema)


def write_scratch_table(rows: DataFrame) -> str:
    """Write an intermediate table to the shared scratch space and return its path."""
    path = table_path(storage.scratch_folder(rows.sparkSession, "staged"), "rows")
    write_table(rows, path)
    return path


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Unlike a checkpoint, this allows column pruning."""
    return read_table(rows.sparkSession, write_scratch_table(rows), rows.schema)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Check for the ``_SUCCESS`` marker, which Spark creates only after a write completes."""
    return storage.exists(spark, f"{path}/_SUCCESS")


class OutputFolder:
    """The output folder for a job's tables.

    It must be new or empty unless ``replace`` is set. This is checked on construction, so a job
    fails before using any cluster time.
    """

    def __init__(self, spark: SparkSession, folder: str, *, replace: bool = False):
        if not replace and storage.list_names(spark, folder):
            raise FileExistsError(
                f"{folder} already holds output; replace it or choose another"
            )
        self.spark = spark
        self.folder = folder
        self.replace = replace

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table to the folder and return a DataFrame backed by the written files."""
        path = table_path(self.folder, name)
        written_df = write_table(rows, path, replace=self.replace)
        _log.info("wrote %s", path)
        return written_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the written tables by name."""
        write_tasks = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))
