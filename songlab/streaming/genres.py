"""Assign genres to incoming song files using a saved topic model or a classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from songlab import schemas
from songlab.functions.music import leading_terms
from songlab.functions.values import to_utc_date
from songlab.models.classifier import GenreClassifier
from songlab.models.encoding import FEATURE_COLUMNS
from songlab.models.families import Logistic
from songlab.operators.cleaning import prepare_songs
from songlab.plans.training import load_labelled_tracks, run_fitting
from songlab.sources.song_files import extract_readable_songs
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import Source, table_path
from songlab.sources.versioned import VersionedTable, open_counter_table
from songlab.streaming import runner
from songlab.streaming.runner import AVAILABLE_NOW, TriggerConfig
from songlab.topics.model import TopicModel
from songlab.topics.stored import VotingLabeller


def start_labelling(
    spark: SparkSession,
    files_path: str,
    topics_path: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Label incoming song files with a saved topic model and count genres by day.

    Appends to ``file_genres`` and updates ``daily_genres``. Read counts with ``daily_genres()``.
    """
    labeller = VotingLabeller(TopicModel.load(spark, topics_path))
    counts_table = _open_daily_genres(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = labeller.label(batch_df).select(
            "file_id", "track_id", "day", "genre"
        )
        written_df = runner.append_batch(
            labelled_df, table_path(output, "file_genres"), batch_id
        )
        counts_table.apply(
            batch_id, written_df.select("day", "genre", lit(1).alias("n_files"))
        )

    files_df = runner.read_stream(spark, files_path, schemas.SONG_FILES, pace)
    songs_df = extract_readable_songs(files_df, "file_id", "modified_at").select(
        "file_id",
        "track_id",
        to_utc_date("modified_at").alias("day"),
        leading_terms().alias("artist_terms"),
    )
    return runner.start_foreach_batch(
        runner.deduplicate_stream(songs_df, "file_id"), process_batch, output, pace
    )


def daily_genres(spark: SparkSession, output: str) -> DataFrame:
    """Return the number of labelled files per day and genre, including nulls."""
    return _open_daily_genres(spark, output).read()


def start_prediction(
    spark: SparkSession,
    files_path: str,
    labelled: Source,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Predict genres for incoming song files and append them to ``predictions``.

    The first run fits a logistic regression to the labelled table and saves it as ``model``.
    Later runs load it, so all files are scored by the same model.
    """
    if not GenreClassifier.is_saved(spark, f"{output}/model"):
        run_fitting(spark, labelled, output, Logistic(), replace=True)
    classifier = GenreClassifier.load(spark, f"{output}/model")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = classifier.predict(batch_df).select(
            "file_id", "track_id", "predicted_genre"
        )
        runner.append_batch(predictions_df, table_path(output, "predictions"), batch_id)

    files_df = runner.read_stream(spark, files_path, schemas.SONG_FILES, pace)
    prepared_df = prepare_songs(extract_readable_songs(files_df, "file_id"))
    songs_df = prepared_df.select("file_id", "track_id", *FEATURE_COLUMNS)
    return runner.start_foreach_batch(
        runner.deduplicate_stream(songs_df, "file_id"), process_batch, output, pace
    )


def stream_label_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the labelling stream on all available files and return the daily genre counts."""
    output = scratch_folder(spark, "stream-labels")
    files_path = table_path(data_dir, "song_files")
    topics_path = table_path(data_dir, "topic_terms")
    start_labelling(spark, files_path, topics_path, output).awaitTermination()
    return daily_genres(spark, output)


def stream_genre_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prediction stream on all available files and return a genre for each valid file."""
    output = scratch_folder(spark, "stream-predictions")
    files_path = table_path(data_dir, "song_files")
    start_prediction(
        spark, files_path, load_labelled_tracks(spark, data_dir), output
    ).awaitTermination()
    schema = "file_id long, track_id string, predicted_genre string"
    return runner.read_sink_table(spark, table_path(output, "predictions"), schema)


def _open_daily_genres(spark: SparkSession, output: str) -> VersionedTable:
    return open_counter_table(
        spark, f"{output}/daily_genres", "day date, genre string", ["n_files"]
    )
