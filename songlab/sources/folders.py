"""Read song records from a directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, substr, url_decode
from pyspark.sql.types import StructType

from songlab import schemas
from songlab.sources import storage

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_FILE_NAME = r"/?[^/]*\z"


def read_folder_tree(
    spark: SparkSession,
    root: str,
    file_format: str = "json",
    pattern: str | None = None,
    schema: StructType = schemas.SONG_FILES,
) -> DataFrame:
    """Recursively read records from all matching files under ``root``.

    ``pattern`` is a file name glob that defaults to the format's extension; other files and empty
    directories are skipped. Adds a ``folder`` column with each file's directory relative to the root.
    """
    records = (
        spark.read.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, pathGlobFilter=pattern or f"*.{file_format}")
        .load(root)
    )
    # File paths are URIs, where "+" is literal. Escape it so it is not decoded as a space.
    uri_path = regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
    prefix = storage.absolute_path(spark, root).rstrip("/") + "/"
    relative_path = substr(path, lit(len(prefix) + 1))
    return records.withColumn("folder", regexp_replace(relative_path, _FILE_NAME, ""))
