"""Validate incoming song files and flatten them to the raw songs schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    when,
)

from songlab import schemas

SONG_FILE_EXTENSION = ".h5"


def is_song_file() -> Column:
    """Return true where the path has the song file extension (case-sensitive)."""
    return col("path").endswith(SONG_FILE_EXTENSION)


def rejection_reason() -> Column:
    """Return the first reason a file cannot be imported, or null if it is readable."""
    all_groups_null = isnull("metadata") & isnull("analysis") & isnull("musicbrainz")
    return (
        when(~is_song_file(), "foreign_file")
        .when(all_groups_null, "unreadable")
        .when(isnull("analysis.track_id"), "no_track_id")
        .when(_has_undecodable_term(), "bad_utf8")
    )


def is_readable() -> Column:
    """Return true where ``rejection_reason`` is null, in a form that allows predicate pushdown."""
    return is_song_file() & isnotnull("analysis.track_id") & ~_has_undecodable_term()


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return the records that cannot be imported, with an added reason column."""
    return files_df.withColumn("reason", rejection_reason()).filter(isnotnull("reason"))


def flatten_files(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten nested file records to the raw songs schema, followed by ``extra_cols``."""
    group_by_field = {
        name: group
        for group, fields in schemas.RECORD_GROUPS.items()
        for name in fields.names
    }
    columns = [
        (
            f"{group_by_field[field.name]}.{field.name}"
            if field.name in group_by_field
            else col(field.name).cast(field.dataType)
        )
        for field in schemas.SONGS
    ]
    return files_df.select(*columns, *extra_cols)


def extract_readable_songs(files_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten readable records to the raw songs schema plus ``extra_cols``. Supports streaming."""
    return flatten_files(files_df.filter(is_readable()), *extra_cols)


def _has_undecodable_term() -> Column:
    has_invalid_utf8 = exists(
        "artist_terms", lambda term: ~is_valid_utf8(term.cast("string"))
    )
    return coalesce(has_invalid_utf8, lit(False))
