"""Data ingestion: song file imports, catalogue upserts and external label files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from songlab import schemas
from songlab.errors import InvalidInputError
from songlab.functions.music import leading_terms
from songlab.operators.joins import Lookup, balanced_join, merge_with_suffixes
from songlab.operators.ranking import top_n_distinct
from songlab.operators.versions import get_upsert_actions
from songlab.sources.catalog import open_catalog
from songlab.sources.containers import decode_containers, read_containers
from songlab.sources.label_files import malformed_lines, read_lines, parse_typed_labels
from songlab.sources.song_files import extract_readable_songs, rejected_files
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    load,
    read_input,
    read_table,
    table_path,
)

PAGE_SIZE = 20


def run_unpacking(
    spark: SparkSession, root: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Decode the per-song containers under ``root`` and write their records as ``song_files``.

    This lists and reads the millions of small files only once; downstream jobs read Parquet.
    """
    folder = OutputFolder(spark, output, replace=replace)
    return folder.write("song_files", decode_containers(read_containers(spark, root)))


def run_import(
    spark: SparkSession, files_path: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Flatten song files into the raw table, rejecting unreadable files.

    Writes ``songs`` and ``rejected_files``; every input record is in exactly one of them.
    """
    folder = OutputFolder(spark, output, replace=replace)
    return write_import_tables(
        read_input(spark, files_path, schemas.SONG_FILES), folder
    )


def write_import_tables(
    files: DataFrame, folder: OutputFolder, *extra_columns: str
) -> DataFrame:
    """Write the ``run_import`` tables and return ``songs``, passing ``extra_columns`` through."""
    outputs = folder.write_all(
        songs=extract_readable_songs(files, *extra_columns),
        rejected_files=rejected_files(files).select("file_id", "path", "reason"),
    )
    return outputs["songs"]


def run_quarantine(
    spark: SparkSession, files_path: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Copy rejected file records to a quarantine table with all fields and the rejection reason.

    The records are read with their stored schema to preserve fields that the import drops.
    """
    folder = OutputFolder(spark, output, replace=replace)
    rejected = rejected_files(read_table(spark, files_path)).dropDuplicates(["file_id"])
    return folder.write("quarantine", rejected)


def run_upsert(
    spark: SparkSession, songs_path: str, files_path: str, catalog: str
) -> DataFrame:
    """Upsert delivered files into the catalogue and return each track with its upsert action.

    The first run initialises the catalogue from the raw table at ``songs_path``. Later runs on a
    large catalogue write only the delivered tracks. Rows carry provenance columns, so the upsert
    is idempotent and a late-arriving older file never overwrites a newer one.
    """
    table = open_catalog(spark, catalog)
    files = read_input(spark, files_path, schemas.SONG_FILES)
    deliveries = extract_readable_songs(files, *schemas.PROVENANCE_COLUMNS)
    last_step = table.last_step()
    if last_step is None:
        existing_songs = read_input(spark, songs_path, schemas.SONGS)
        table.apply(0, existing_songs.unionByName(deliveries, allowMissingColumns=True))
    else:
        existing_songs = table.read_unmerged()
        table.apply(last_step + 1, deliveries)
    actions = Lookup.build(get_upsert_actions(existing_songs, deliveries), "track_id")
    return actions.attach(table.read()).fillna({"action": "kept"})


def run_catalog_export(
    spark: SparkSession, catalog: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Export the current snapshot of a batch or streaming catalogue as the raw ``songs`` table."""
    folder = OutputFolder(spark, output, replace=replace)
    table = open_catalog(spark, catalog)
    if table.last_step() is None:
        raise InvalidInputError(f"{catalog} holds no catalogue")
    return folder.write("songs", table.read().select(schemas.SONGS.names))


def run_label_import(
    spark: SparkSession, text_path: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Parse tab-separated label files into a typed table, quarantining malformed lines.

    Writes ``label_lines``, ``labels`` and ``malformed_lines``.
    """
    folder = OutputFolder(spark, output, replace=replace)
    return _write_labels(
        folder.write("label_lines", read_lines(spark, text_path)), folder
    )


def import_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the import job on the delivered files and return the raw 28-column table."""
    return run_import(
        spark, table_path(data_dir, "song_files"), scratch_folder(spark, "import")
    )


def rejected_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, path and rejection reason of each file that cannot be imported."""
    output = scratch_folder(spark, "quarantine")
    rejected = run_quarantine(spark, table_path(data_dir, "song_files"), output)
    return rejected.select("file_id", "path", "reason")


def upsert_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the upsert and return each track's action (kept, updated or inserted) and main fields."""
    merged = run_upsert(
        spark,
        table_path(data_dir, "songs"),
        table_path(data_dir, "song_files"),
        scratch_folder(spark, "catalog"),
    )
    columns = [
        "track_id",
        "action",
        "file_id",
        "artist_id",
        "title",
        "tempo",
        "year",
        "artist_terms",
    ]
    return merged.select(*columns, array_size("beats_start").alias("n_beats"))


def preview_songs(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a deterministic first page of tracks by ID, with their leading terms."""
    columns = [
        "track_id",
        "artist_name",
        "title",
        "year",
        leading_terms().alias("leading_terms"),
    ]
    songs = load(spark, data_dir, "songs").select(*columns)
    return top_n_distinct(songs, "track_id", page_size, "position")


def read_label_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external labels as a typed table, one row per well-formed line."""
    folder = OutputFolder(spark, scratch_folder(spark, "labels"))
    return _write_labels(load(spark, data_dir, "label_lines"), folder)


def external_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join songs to external labels on track_id, including each label's source file and line."""
    songs = load(spark, data_dir, "songs").select("track_id", "artist_name", "title")
    labels = parse_typed_labels(load(spark, data_dir, "label_lines")).select(
        "track_id", col("genre").alias("external_genre"), "file_name", "line_no"
    )
    return balanced_join(songs, labels, "track_id")


def merge_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join existing catalogue values (_x) to newly delivered values (_y) on track_id."""
    measures = ["duration", "loudness", "tempo"]
    existing_songs = load(spark, data_dir, "songs").select(
        "track_id", "artist_name", "title", *measures
    )
    deliveries = load(spark, data_dir, "song_files").select(
        "file_id",
        "metadata.title",
        *[f"analysis.{name}" for name in ["track_id", *measures]],
    )
    return merge_with_suffixes(existing_songs, deliveries, "track_id")


def _write_labels(lines: DataFrame, folder: OutputFolder) -> DataFrame:
    outputs = folder.write_all(
        labels=parse_typed_labels(lines), malformed_lines=malformed_lines(lines)
    )
    return outputs["labels"]
