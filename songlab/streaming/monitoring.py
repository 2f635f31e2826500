"""Streaming metrics for incoming songs: daily missing-value counts and term frequencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from songlab import schemas
from songlab.functions.values import is_missing, to_utc_date
from songlab.operators import terms
from songlab.sources.song_files import flatten_files, is_song_file
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import table_path
from songlab.sources.versioned import VersionedTable, open_counter_table
from songlab.streaming import runner
from songlab.streaming.runner import AVAILABLE_NOW, TriggerConfig

MONITORED_FIELDS = (
    "artist_location",
    "title",
    "song_hotttnesss",
    "year",
    "artist_terms",
    "beats_start",
)


def start_missing_monitor(
    spark: SparkSession,
    files_path: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count missing values in incoming song files by modification date, including late data.

    Writes the ``daily_missing`` table. Read it with ``daily_missing()``.
    """
    files_df = runner.read_stream(spark, files_path, schemas.SONG_FILES, pace).filter(
        is_song_file()
    )
    flags_df = flatten_files(files_df, "file_id", "modified_at").select(
        "file_id",
        to_utc_date("modified_at").alias("day"),
        *[
            is_missing(schemas.SONGS[name], positive=name == "year")
            .cast("long")
            .alias(name)
            for name in MONITORED_FIELDS
        ],
    )
    counts_table = _open_daily_missing(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unpivoted_df = batch_df.unpivot(
            "day", list(MONITORED_FIELDS), "field", "n_missing"
        )
        counts_table.apply(batch_id, unpivoted_df.withColumn("n_files", lit(1)))

    return runner.start_foreach_batch(
        runner.deduplicate_stream(flags_df, "file_id"), process_batch, output, pace
    )


def daily_missing(spark: SparkSession, output: str) -> DataFrame:
    """Return n_files, n_missing and the missing fraction for each day and monitored field."""
    counts_df = _open_daily_missing(spark, output).read()
    return counts_df.withColumn("fraction", col("n_missing") / col("n_files"))


def start_term_monitor(
    spark: SparkSession,
    songs_path: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Count the leading terms of incoming songs, deduplicated by track_id.

    Writes the ``term_counts`` table. Read it with ``read_term_frequencies``.
    """
    songs_df = runner.read_stream(spark, songs_path, schemas.SONGS, pace)
    documents_df = songs_df.select("track_id", terms.leading_terms_document())
    counts_table = _open_term_counts(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.apply(batch_id, terms.compute_term_totals(batch_df))

    return runner.start_foreach_batch(
        runner.deduplicate_stream(documents_df, "track_id"), process_batch, output, pace
    )


def read_term_frequencies(spark: SparkSession, output: str) -> DataFrame:
    """Return term counts and IDF. IDF is computed on read because every new track changes it."""
    return terms.with_idf(_open_term_counts(spark, output).read())


def stream_daily_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on all available files and return the daily missing-value counts."""
    output = scratch_folder(spark, "stream-missing")
    start_missing_monitor(
        spark, table_path(data_dir, "song_files"), output
    ).awaitTermination()
    return daily_missing(spark, output)


def stream_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor on all available songs and return counts and IDF for the leading terms."""
    output = scratch_folder(spark, "stream-terms")
    start_term_monitor(spark, table_path(data_dir, "songs"), output).awaitTermination()
    return read_term_frequencies(spark, output)


def _open_daily_missing(spark: SparkSession, output: str) -> VersionedTable:
    key_ddl = "day date, field string"
    return open_counter_table(
        spark, f"{output}/daily_missing", key_ddl, ["n_files", "n_missing"]
    )


def _open_term_counts(spark: SparkSession, output: str) -> VersionedTable:
    return open_counter_table(
        spark, f"{output}/term_counts", "term string", ["n_occurrences", "df"]
    )
