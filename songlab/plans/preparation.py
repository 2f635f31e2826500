"""Data preparation: cleaning of the raw songs table and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
)

from songlab import schemas
from songlab.functions.lists import finite_mean, has_null_or_non_finite
from songlab.functions.music import MODE_NAMES, NOTE_NAMES
from songlab.functions.values import finite, is_infinite
from songlab.operators import cleaning, profiling, statistics
from songlab.operators.columns import reshape
from songlab.operators.labels import with_genre
from songlab.sources.storage import scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    load,
    read_input,
    stage_table,
    table_path,
)

SUMMARISED_COLUMNS = (*schemas.NUMERIC_FEATURES, *cleaning.UNANALYSED_COLUMNS, "year")


def run_preparation(
    spark: SparkSession, songs_path: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Profile and clean the raw table and derive the audio features.

    Writes ``prepared_with_year``, ``prepared`` (the same rows without year) and the reports
    ``missing_values``, ``empty_lists`` and ``summary``.
    """
    folder = OutputFolder(spark, output, replace=replace)
    return write_prepared_tables(read_input(spark, songs_path, schemas.SONGS), folder)


def write_prepared_tables(songs: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write the ``run_preparation`` tables from raw songs and return ``prepared_with_year``.

    The large raw table is scanned only once; all five tables derive from a compact staging table.
    """
    staged = stage_table(cleaning.condense_songs(songs))
    cleaned = cleaning.clean_songs(staged)
    prepared = reshape(cleaned, drop=cleaning.UNANALYSED_COLUMNS)
    outputs = folder.write_all(
        prepared_with_year=prepared,
        prepared=reshape(prepared, drop=["year"]),
        missing_values=_profile_missing_values(staged),
        empty_lists=_profile_empty_lists(staged),
        summary=_summarise_columns(cleaned),
    )
    return outputs["prepared_with_year"]


def run_column_pruning(
    spark: SparkSession, songs_path: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Profile the raw table and drop columns that are sparse or mostly zero.

    Writes the pruned ``songs`` table and ``column_decisions``. Returns ``column_decisions``.
    """
    folder = OutputFolder(spark, output, replace=replace)
    songs = read_input(spark, songs_path, schemas.SONGS)
    decisions = folder.write("column_decisions", profiling.column_decisions(songs))
    folder.write("songs", profiling.apply_column_decisions(songs, decisions))
    return decisions


def prepare_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the prepared table, including year."""
    return run_preparation(
        spark, table_path(data_dir, "songs"), scratch_folder(spark, "prepare")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, however they are encoded, in each scalar column of the raw table."""
    return _profile_missing_values(load(spark, data_dir, "songs"))


def empty_list_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs with missing or empty values for terms, each onset list and year."""
    return _profile_empty_lists(load(spark, data_dir, "songs"))


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scalar column's missing and zero fractions and whether pruning retains it."""
    return run_column_pruning(
        spark, table_path(data_dir, "songs"), scratch_folder(spark, "prune")
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs dropped by each cleaning rule, applied independently and in sequence."""
    return cleaning.count_dropped_by_rule(load(spark, data_dir, "songs"))


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and quartiles of the cleaned songs' numeric columns.

    The raw arrays are scanned at full parallelism. Quantile sketching runs in fewer tasks and
    reads only the staged numeric columns.
    """
    cleaned = cleaning.clean_songs(
        cleaning.with_derived_columns(load(spark, data_dir, "songs"))
    )
    return _summarise_columns(stage_table(cleaned.select(*SUMMARISED_COLUMNS)))


def validate_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per complete track and issue that passes cleaning but may affect training."""
    double_columns = [
        name
        for name in schemas.RAW_FEATURES
        if schemas.SONGS[name].dataType.typeName() == "double"
    ]
    checks = {
        "bad_key": ~col("key").between(0, len(NOTE_NAMES) - 1),
        "bad_mode": ~col("mode").between(0, len(MODE_NAMES) - 1),
        "zero_duration": col("duration") == 0,
        "infinite_value": greatest(*map(is_infinite, double_columns)),
        "bad_onset": has_null_or_non_finite("bars_start")
        | has_null_or_non_finite("beats_start"),
    }
    complete_songs = cleaning.filter_complete_songs(load(spark, data_dir, "songs"))
    flags = complete_songs.withColumns(checks).select("track_id", *checks)
    return (
        with_genre(flags, load(spark, data_dir, "song_genres"), "left")
        .withColumn("no_label", isnull("genre"))
        .unpivot("track_id", [*checks, "no_label"], "problem", "applies")
        .filter("applies")
        .select("track_id", "problem")
    )


def onset_list_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, mean and rate per second of each uncleaned track's five onset lists."""
    onset_stats = {}
    for name in schemas.ONSET_COLUMNS:
        onset_stats[f"{name}_items"] = array_size(name)
        onset_stats[f"{name}_mean"] = finite_mean(name)
    onset_structs = [
        struct(
            lit(name).alias("list_name"),
            col(f"{name}_items").alias("n_items"),
            col(f"{name}_mean").alias("mean_onset"),
        )
        for name in schemas.ONSET_COLUMNS
    ]
    return (
        load(spark, data_dir, "songs")
        .withColumns(onset_stats)
        .select("track_id", "duration", *onset_stats)
        .dropDuplicates(["track_id"])
        .select("track_id", "duration", inline(array(*onset_structs)))
        .withColumn("per_second", try_divide("n_items", finite("duration")))
        .drop("duration")
    )


def distinct_tonalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs per distinct note name, mode and tonality, including nulls."""
    key_mode_counts = load(spark, data_dir, "songs").groupBy("key", "mode").count()
    return (
        cleaning.select_measures(key_mode_counts, "count", *schemas.TONAL_COLUMNS)
        .unpivot("count", list(schemas.TONAL_COLUMNS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.sum("count").alias("n"))
    )


def _profile_missing_values(songs: DataFrame) -> DataFrame:
    return profiling.profile_missing_values(songs, schemas.SCALAR_COLUMNS).drop(
        "n_null", "n_zero"
    )


def _profile_empty_lists(songs: DataFrame) -> DataFrame:
    columns = [*schemas.LIST_COLUMNS, "year"]
    return profiling.profile_missing_values(songs, columns, positive=["year"]).drop(
        "n_zero"
    )


def _summarise_columns(cleaned: DataFrame) -> DataFrame:
    summary = statistics.summarise(cleaned, SUMMARISED_COLUMNS)
    return reshape(summary, rename={"measure": "column_name"})
