"""The merged catalogue: the latest raw row for each track, updated by batch or streaming jobs."""

from pyspark.sql import SparkSession

from songlab import schemas
from songlab.operators.versions import settle_versions
from songlab.sources.versioned import VersionedTable


def open_catalog(spark: SparkSession, path: str) -> VersionedTable:
    """Return the catalogue table at ``path``, which need not exist yet."""
    return VersionedTable(spark, path, schemas.CATALOG, settle_versions)
