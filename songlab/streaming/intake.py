"""Streaming ingestion and preparation of songs."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, count
from pyspark.sql.streaming import StreamingQuery

from songlab import schemas
from songlab.functions.music import DERIVED_COLUMNS
from songlab.operators.cleaning import prepare_songs
from songlab.session import run_concurrently
from songlab.sources.catalog import open_catalog
from songlab.sources.song_files import extract_readable_songs, rejected_files
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import load, table_path
from songlab.sources.versioned import VersionedTable, open_distinct_table
from songlab.streaming import runner
from songlab.streaming.runner import AVAILABLE_NOW, TriggerConfig


def start_import(
    spark: SparkSession,
    files_path: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest version of each track into the catalog and record rejected files.

    Writes ``catalog``, ``versions`` and ``rejected_files``. Read them with
    ``read_imported_catalog`` and ``read_rejected_files``. The writes are idempotent for
    redelivered files, so the stream is stateless.
    """
    catalog_table, versions_table, rejected_table = _open_import_tables(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        songs_df = extract_readable_songs(batch_df, *schemas.PROVENANCE_COLUMNS)
        write_tasks = [
            partial(catalog_table.apply, batch_id, songs_df),
            partial(versions_table.apply, batch_id, songs_df),
            partial(rejected_table.apply, batch_id, rejected_files(batch_df)),
        ]
        run_concurrently(spark, write_tasks)

    files_df = runner.read_stream(spark, files_path, schemas.SONG_FILES, pace)
    return runner.start_foreach_batch(files_df, process_batch, output, pace)


def read_imported_catalog(
    spark: SparkSession, output: str, *columns: Column | str
) -> DataFrame:
    """Return the latest record for each track, with its version count as n_versions.

    If ``columns`` are given, return only track_id, those columns and n_versions.
    """
    catalog_table, versions_table, _ = _open_import_tables(spark, output)
    latest_df = (
        catalog_table.read().select("track_id", *columns)
        if columns
        else catalog_table.read()
    )
    counts_df = (
        versions_table.read().groupBy("track_id").agg(count("*").alias("n_versions"))
    )
    return latest_df.join(counts_df, "track_id", "left")


def read_rejected_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the file_id, path and reason for each file the stream could not import."""
    _, _, rejected_table = _open_import_tables(spark, output)
    return rejected_table.read()


def start_preparation(
    spark: SparkSession,
    songs_path: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean incoming raw songs, deduplicate by track_id and append to ``prepared_with_year``."""
    prepared_df = prepare_songs(
        runner.read_stream(spark, songs_path, schemas.SONGS, pace)
    )
    tracks_df = runner.deduplicate_stream(prepared_df, "track_id")
    return runner.start_append_stream(
        tracks_df, table_path(output, "prepared_with_year"), output, pace
    )


def stream_import_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import stream on all available files and return the latest record for each track."""
    output = scratch_folder(spark, "stream-import")
    start_import(spark, table_path(data_dir, "song_files"), output).awaitTermination()
    columns = [
        *schemas.PROVENANCE_COLUMNS,
        "title",
        "artist_id",
        "tempo",
        "year",
        "artist_terms",
    ]
    n_beats = array_size("beats_start").alias("n_beats")
    return read_imported_catalog(spark, output, *columns, n_beats)


def stream_prepare_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare all available songs as a stream and return each complete track's derived columns."""
    output = scratch_folder(spark, "stream-prepare")
    start_preparation(spark, table_path(data_dir, "songs"), output).awaitTermination()
    schema = prepare_songs(load(spark, data_dir, "songs")).schema
    prepared_df = runner.read_sink_table(
        spark, table_path(output, "prepared_with_year"), schema
    )
    return prepared_df.select("track_id", "year", *DERIVED_COLUMNS)


def _open_import_tables(spark: SparkSession, output: str) -> tuple[VersionedTable, ...]:
    rejected_schema = "file_id long, path string, reason string"
    return (
        open_catalog(spark, f"{output}/catalog"),
        open_distinct_table(
            spark, f"{output}/versions", "track_id string, file_id long"
        ),
        open_distinct_table(spark, f"{output}/rejected_files", rejected_schema),
    )
