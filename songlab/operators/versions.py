"""Choosing among the versions of a track."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, max_by, struct, when

from songlab.operators.bloom import split_by_keys
from songlab.operators.joins import Lookup


def newest_versions(songs: DataFrame) -> DataFrame:
    """One row per track: the one written last, then the one delivered last, nulls included.

    Each task keeps only its own newest row of a track before the shuffle. Every column has its own
    aggregate, so that columns which nobody selects are not even read.
    """
    age = struct("modified_at", "file_id")
    newest = [
        max_by(name, age).alias(name) for name in songs.columns if name != "track_id"
    ]
    return songs.groupBy("track_id").agg(*newest)


def settle_versions(rows: DataFrame) -> DataFrame:
    """Like ``newest_versions``, for a large table in which most tracks have a single row."""
    return _resolve_duplicates(rows, newest_versions)


def deduplicate_tracks(rows: DataFrame) -> DataFrame:
    """Each track once, from a large table in which a few tracks have copies of their row."""
    return _resolve_duplicates(
        rows, lambda contested: contested.dropDuplicates(["track_id"])
    )


def get_upsert_actions(catalog: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each delivered track_id with its action: 'updated' if the catalogue has it, or 'inserted'."""
    return (
        catalog.select("track_id", lit(False).alias("delivered"))
        .union(deliveries.select("track_id", lit(True)))
        .groupBy("track_id")
        .agg(
            bool_or("delivered").alias("delivered"),
            bool_and("delivered").alias("is_new"),
        )
        .filter("delivered")
        .withColumn("action", when(col("is_new"), "inserted").otherwise("updated"))
        .select("track_id", "action")
    )


def _resolve_duplicates(
    rows: DataFrame, decide: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Only tracks with several rows need a decision. The rest pass by without a shuffle."""
    repeated = (
        rows.groupBy("track_id").count().filter(col("count") > 1).select("track_id")
    )
    contested, single = split_by_keys(rows, Lookup.build(repeated, "track_id"))
    return single.unionByName(decide(contested)).select(rows.columns)
