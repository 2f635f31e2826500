"""Versioned Parquet tables with atomic commits."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from songlab.session import REWRITE_BYTES
from songlab.sources import storage
from songlab.sources.tables import has_success_marker, create_local_df, write_table

_VERSION_NAME_PATTERN = re.compile(r"(\d{12})-(whole|changes)\.parquet")


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions, each a full snapshot or a delta from the previous one.

    Versions are immutable and visible only once committed, so a job can safely stop at any time.
    ``merge`` combines a snapshot and later deltas into the current table. Its result must not
    depend on how rows are split across versions, as with sums or keeping the latest row per key.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]

    def last_step(self) -> int | None:
        """Return the latest committed version number, or None if there are no commits."""
        versions = self._live_steps()
        return versions[-1][0] if versions else None

    def read(self) -> DataFrame:
        """Return the current table, which is empty before the first commit."""
        versions = self._live_steps()
        return (
            self.merge(self._rows(versions))
            if len(versions) > 1
            else self._rows(versions)
        )

    def read_unmerged(self) -> DataFrame:
        """Return all rows in the latest snapshot and later deltas, including superseded rows."""
        return self._rows(self._live_steps())

    def apply(self, version: int, changes_df: DataFrame) -> None:
        """Commit changes as the given version. Reapplying a committed version is a no-op.

        A large table is compacted only once its deltas reach the size of its snapshot, so the
        amortized cost of a commit scales with the size of the changes rather than the table.
        """
        versions = self._live_steps()
        if versions and version <= versions[-1][0]:
            return
        snapshot_size, *delta_sizes = [
            storage.size_in_bytes(self.spark, path) for _, path in versions
        ] or [0]
        kind = (
            "changes"
            if snapshot_size > max(REWRITE_BYTES.of(self.spark), sum(delta_sizes))
            else "whole"
        )
        changes_df = changes_df.select(self.schema.names)
        if versions and kind == "whole":
            changes_df = self._rows(versions).unionByName(changes_df)
        path = f"{self.folder}/{version:012d}-{kind}.parquet"
        write_table(self.merge(changes_df).to(self.schema), path, replace=True)

    def _rows(self, versions: list[tuple[int, str]]) -> DataFrame:
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[path for _, path in versions]
        )

    def _live_steps(self) -> list[tuple[int, str]]:
        """Return (version, path) for the latest snapshot and later committed deltas, in order."""
        versions = []
        for name in reversed(storage.list_names(self.spark, self.folder)):
            match = _VERSION_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if match and has_success_marker(self.spark, path):
                versions.append((int(match[1]), path))
                if match[2] == "whole":
                    break
        return versions[::-1]


def open_counter_table(
    spark: SparkSession, folder: str, key_ddl: str, counter_cols: Sequence[str]
) -> VersionedTable:
    """Open a versioned table that sums ``counter_cols`` by the columns declared in ``key_ddl``."""
    schema = StructType.fromDDL(
        ", ".join([key_ddl, *[f"{name} long" for name in counter_cols]])
    )
    key_cols = [name for name in schema.names if name not in counter_cols]

    def sum_counters(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *[F.sum(name).alias(name) for name in counter_cols]
        )

    return VersionedTable(spark, folder, schema, sum_counters)


def open_distinct_table(
    spark: SparkSession, folder: str, schema_ddl: str
) -> VersionedTable:
    """Open a versioned table that deduplicates rows within and across versions."""
    return VersionedTable(
        spark, folder, StructType.fromDDL(schema_ddl), lambda df: df.distinct()
    )
