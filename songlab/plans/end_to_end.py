"""Resumable end-to-end pipeline that trains a genre classifier from raw song files."""

from pyspark.sql import DataFrame, SparkSession

from songlab import schemas
from songlab.functions.draws import DEFAULT_SEED
from songlab.models.families import Logistic
from songlab.plans.importing import write_import_tables
from songlab.plans.labelling import run_labelling
from songlab.plans.preparation import write_prepared_tables
from songlab.plans.training import run_training
from songlab.sources.resume import ResumableFolder
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import OutputFolder, read_input, read_table, table_path


def run_all_stages(
    spark: SparkSession, files_path: str, output: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run import, preparation, labelling and training, and return the per-file predictions.

    Each stage reads the previous stage's tables and writes to its own folder. When rerun with the
    same arguments, the job resumes after the last completed stage.
    """
    job = ResumableFolder(spark, output, files=files_path, seed=seed)

    def import_files(folder: str) -> None:
        files = read_input(spark, files_path, schemas.SONG_FILES)
        write_import_tables(files, OutputFolder(spark, folder), "file_id")

    raw_path = table_path(job.stage("import", import_files), "songs")

    def prepare_songs(folder: str) -> None:
        write_prepared_tables(read_table(spark, raw_path), OutputFolder(spark, folder))

    prepared_path = table_path(job.stage("prepare", prepare_songs), "prepared")

    def label_songs(folder: str) -> None:
        run_labelling(spark, prepared_path, folder, key="file_id")

    labelled_path = table_path(job.stage("label", label_songs), "labelled")

    def train_model(folder: str) -> None:
        run_training(
            spark,
            labelled_path,
            folder,
            Logistic(),
            tune=False,
            key="file_id",
            seed=seed,
        )

    return read_table(spark, table_path(job.stage("train", train_model), "predictions"))


def files_to_genre_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated genre, split assignment and predicted genre for each usable file."""
    output = scratch_folder(spark, "all-stages")
    predictions = run_all_stages(spark, table_path(data_dir, "song_files"), output)
    return predictions.select(
        "file_id", "track_id", "genre", "split", "predicted_genre"
    )
