"""Check that streaming jobs match batch results regardless of micro-batch size and across restarts."""

from pathlib import Path
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array_size

from songlab.operators.cleaning import prepare_songs
from songlab.plans import importing_sql, preparation_sql, training
from songlab.plans.shared_sql import READABLE_FILES
from songlab.sources.song_files import extract_readable_songs
from songlab.sources.tables import load, table_path
from songlab.sources.versioned import VersionedTable
from songlab.streaming import genres, intake, monitoring, results_sql
from songlab.streaming.runner import TriggerConfig
from tests import catalogs
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    settings,
    fetch_sql_rows,
    stored,
    get_most_common_genres,
)

ONE_FILE_PER_BATCH = TriggerConfig(bytes_per_batch=1)


class StreamFeeder:
    """Feeds an edge-case table to a streaming job as three files, with a restart in between."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.inbox = str(base_dir / "inbox")
        self.output = str(base_dir / "output")

    def deliver(self, table: str, *parts: int) -> None:
        for part in parts:
            catalogs.append_part_file(
                self.inbox, table, catalogs.make_edge_case_tables()[table][part::3]
            )

    def catch_up(self, start_query, table: str, *args: str) -> None:
        input_path = table_path(self.inbox, table)
        start_query(
            self.spark, input_path, *args, self.output, pace=ONE_FILE_PER_BATCH
        ).awaitTermination()

    def run_with_stop(self, start_query, table: str, *args: str) -> None:
        """Simulate a crash between the second batch's write and its checkpoint commit, then restart."""
        self.deliver(table, 0, 1)
        self.catch_up(start_query, table, *args)
        for name in ("1", ".1.crc"):
            (Path(self.output) / "_progress" / "commits" / name).unlink()
        self.deliver(table, 2)
        self.catch_up(start_query, table, *args)


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": 3}):
        yield StreamFeeder(spark, tmp_path)


def test_import_keeps_latest_version(spark, odd_catalog, feed):
    feed.run_with_stop(intake.start_import, "song_files")
    expected = run_sql(odd_catalog, results_sql.LATEST_DELIVERIES)
    catalog = intake.read_imported_catalog(spark, feed.output)
    catalog = catalog.withColumn("n_beats", array_size("beats_start"))
    assert_same_rows(catalog.select(expected.column_names), expected)
    rejected = intake.read_rejected_files(spark, feed.output)
    assert_same_rows(rejected, run_sql(odd_catalog, importing_sql.REJECTED_FILES))


def test_preparation_appends_each_track_once(spark, odd_catalog, feed):
    feed.run_with_stop(intake.start_preparation, "songs")
    expected_sql = (
        f"SELECT DISTINCT ON (track_id) * FROM ({preparation_sql.PREPARED_SONGS})"
    )
    prepared = spark.read.parquet(table_path(feed.output, "prepared_with_year"))
    assert_same_rows(prepared, run_sql(odd_catalog, expected_sql))


def test_late_files_are_counted_by_event_date(spark, odd_catalog, feed):
    feed.run_with_stop(monitoring.start_missing_monitor, "song_files")
    expected = run_sql(odd_catalog, results_sql.DAILY_MISSING)
    assert_same_rows(monitoring.daily_missing(spark, feed.output), expected)


def test_term_frequencies_count_each_track_once(spark, odd_catalog, feed):
    feed.run_with_stop(monitoring.start_term_monitor, "songs")
    expected = run_sql(odd_catalog, results_sql.TERM_FREQUENCIES)
    assert_same_rows(monitoring.read_term_frequencies(spark, feed.output), expected)


def test_labelling_recovers_from_failure_between_table_writes(
    spark, odd_catalog, feed, monkeypatch
):
    def simulate_failure(*args):
        raise InterruptedError

    model_path = table_path(odd_catalog, "topic_terms")
    feed.deliver("song_files", 0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "apply", simulate_failure)
        feed.catch_up(genres.start_labelling, "song_files", model_path)
    assert stored(feed.output, "file_genres").num_rows > 0

    feed.catch_up(genres.start_labelling, "song_files", model_path)
    expected = run_sql(odd_catalog, results_sql.DAILY_GENRES)
    assert_same_rows(genres.daily_genres(spark, feed.output), expected)
    files = fetch_sql_rows(
        odd_catalog, f"SELECT DISTINCT file_id, track_id FROM {READABLE_FILES}"
    )
    assert_same_rows(
        stored(feed.output, "file_genres").select(["file_id", "track_id"]), files
    )


def test_prediction_fits_one_model_and_scores_each_file_once(
    spark, odd_catalog, feed, monkeypatch
):
    fit_results = []

    def fit_and_record(*args, **kwargs):
        fit_results.append(training.run_fitting(*args, **kwargs))

    monkeypatch.setattr(genres, "run_fitting", fit_and_record)
    labelled = training.load_labelled_tracks(spark, odd_catalog)
    feed.run_with_stop(genres.start_prediction, "song_files", labelled)
    assert len(fit_results) == 1

    files = load(spark, odd_catalog, "song_files").dropDuplicates(["file_id"])
    classifier = genres.GenreClassifier.load(spark, f"{feed.output}/model")
    expected = classifier.predict(
        prepare_songs(extract_readable_songs(files, "file_id"))
    )
    predictions = stored(feed.output, "predictions").drop_columns("batch")
    assert_same_rows(predictions, expected.select(predictions.column_names))


def test_predictions_meet_minimum_agreement_with_artist_genres(spark, small_catalog):
    artist_by_file = dict(
        fetch_sql_rows(
            small_catalog, f"SELECT file_id, artist_id FROM {READABLE_FILES}"
        )
    )
    top_genres_by_artist = get_most_common_genres(small_catalog)
    matches = [
        genre in top_genres_by_artist[artist_by_file[file_id]]
        for file_id, _, genre in to_sorted_rows(
            genres.stream_genre_predictions(spark, small_catalog)
        )
        if artist_by_file[file_id] in top_genres_by_artist
    ]
    assert fmean(matches) >= 0.35


def test_running_stream_picks_up_new_files(spark, odd_catalog, feed):
    feed.deliver("songs", 0)
    input_path = table_path(feed.inbox, "songs")
    trigger = TriggerConfig(interval="100 milliseconds")
    query = monitoring.start_term_monitor(spark, input_path, feed.output, pace=trigger)
    try:
        query.processAllAvailable()
        feed.deliver("songs", 1, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(odd_catalog, results_sql.TERM_FREQUENCIES)
    assert_same_rows(monitoring.read_term_frequencies(spark, feed.output), expected)
