"""Summary tables for the catalogue's charts. Each stays small regardless of catalogue size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit

from songlab import schemas
from songlab.functions.draws import DEFAULT_SEED, seeded_hash
from songlab.functions.music import has_valid_year
from songlab.operators import statistics
from songlab.operators.cleaning import (
    filter_complete_songs,
    prepare_songs,
    select_measures,
)
from songlab.operators.clouds import word_weights
from songlab.operators.labels import artist_profiles, with_genre
from songlab.operators.ranking import top_per_group
from songlab.sources.storage import checkpoint, scratch_folder
from songlab.sources.tables import (
    OutputFolder,
    Source,
    load,
    open_source,
    read_input,
    read_table,
    table_path,
)
from songlab.topics.description import top_terms

# Measures used in the pair plot, the charts by year and the charts by genre, respectively.
PLOTTED_MEASURES = (
    "duration",
    "loudness",
    "tempo",
    "year",
    "density",
    "fadedness",
    "variability",
    "artist_hotttnesss",
    "artist_familiarity",
)
YEAR_MEASURES = ("tempo", "duration", "loudness", "artist_hotttnesss")
GENRE_MEASURES = (
    "year",
    "loudness",
    "tempo",
    "artist_hotttnesss",
    "artist_familiarity",
    "density",
    "time_signature",
    "duration",
)
SAMPLE_SIZE = 100


def run_exploration(
    spark: SparkSession,
    prepared: Source,
    genres_path: str,
    topics_path: str,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Build chart tables from prepared songs with a valid year, their genres and a topic model.

    ``genres_path`` can be any table with track_id and genre, such as the labelled table.
    Writes ``series`` (trends by year and by genre), ``histograms``, ``pair_densities``,
    ``correlations`` and ``topic_clouds``, and returns ``series``. Tracks are deduplicated first.
    """
    folder = OutputFolder(spark, output, replace=replace)
    measures = open_source(spark, prepared).select(
        "track_id", "year", *schemas.SONG_MEASURES
    )
    genres = read_table(spark, genres_path)
    dated_tracks = checkpoint(
        with_genre(measures.filter(has_valid_year()), genres, "left")
    )
    extremes = statistics.extremes_of(dated_tracks, PLOTTED_MEASURES)
    output_tables = folder.write_all(
        series=_build_chart_series(dated_tracks, "year", YEAR_MEASURES).union(
            _build_chart_series(dated_tracks, "genre", GENRE_MEASURES)
        ),
        histograms=statistics.histograms(dated_tracks, extremes),
        pair_densities=statistics.pair_densities(dated_tracks, extremes),
        correlations=statistics.correlations(dated_tracks, schemas.SONG_MEASURES),
        topic_clouds=_build_topic_clouds(
            read_input(spark, topics_path, schemas.TOPIC_TERMS)
        ),
    )
    return output_tables["series"]


def explore_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job and return each measure's range and mean by year and by genre."""
    return run_exploration(
        spark,
        prepare_songs(load(spark, data_dir, "songs")),
        table_path(data_dir, "song_genres"),
        table_path(data_dir, "topic_terms"),
        scratch_folder(spark, "explore"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for each pair of song measures (the heat map's lower triangle)."""
    complete_songs = filter_complete_songs(load(spark, data_dir, "songs"))
    measures = select_measures(complete_songs, *schemas.SONG_MEASURES)
    return statistics.correlations(measures, schemas.SONG_MEASURES)


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of each plotted measure for the pair plot's diagonal."""
    return statistics.histograms(*_stage_plotted_measures(spark, data_dir))


def pair_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20 by 20 histogram of each measure pair for the pair plot's off-diagonal panels."""
    return statistics.pair_densities(*_stage_plotted_measures(spark, data_dir))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class balance: tracks, artists and track share per genre (null if unlabelled)."""
    songs = load(spark, data_dir, "songs").select("track_id", "artist_id")
    counts = checkpoint(
        with_genre(songs, load(spark, data_dir, "song_genres"), "left")
        .groupBy("genre")
        .agg(
            count("*").alias("n_tracks"), count_distinct("artist_id").alias("n_artists")
        )
    )
    return counts.withColumn(
        "share", col("n_tracks") / counts.agg(F.sum("n_tracks")).scalar()
    )


def artist_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most common name and genre, and the genre's share of labelled tracks."""
    songs = load(spark, data_dir, "songs").select(
        "track_id", "artist_id", "artist_name"
    )
    return artist_profiles(
        with_genre(songs, load(spark, data_dir, "song_genres"), "left")
    )


def genre_feature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles, range and mean of eight measures per genre, for box plots."""
    tracks = _load_dated_tracks_with_genre(spark, data_dir, GENRE_MEASURES)
    return statistics.group_distribution(tracks, "genre", GENRE_MEASURES)


def genre_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-genre histograms of eight measures over 20 shared bins, for strip charts."""
    tracks = checkpoint(
        _load_dated_tracks_with_genre(spark, data_dir, GENRE_MEASURES).drop("track_id")
    )
    extremes = statistics.extremes_of(tracks, GENRE_MEASURES)
    return statistics.histograms(tracks, extremes, by=["genre"])


def genre_year_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracks per release year and genre, with their share of the year and genre totals."""
    tracks = _load_dated_tracks_with_genre(spark, data_dir, ["year"])
    counts = tracks.groupBy("year", "genre").agg(count("*").alias("n_tracks"))
    return counts.withColumns(
        {
            f"share_of_{dimension}": col("n_tracks")
            / F.sum("n_tracks").over(Window.partitionBy(dimension))
            for dimension in ("year", "genre")
        }
    )


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Uniformly sample each genre's tracks with a valid year, taking the lowest seeded hashes."""
    measures = ["year", "tempo", "loudness", "duration"]
    tracks = checkpoint(_load_dated_tracks_with_genre(spark, data_dir, measures))
    order_by = [seeded_hash("track_id", seed, "sample"), "track_id"]
    sample = top_per_group(tracks, ["genre"], order_by, size, "slot")
    eligible_counts = tracks.groupBy("genre").agg(count("*").alias("n_eligible"))
    return sample.join(eligible_counts, "genre").select(
        "genre", "slot", "n_eligible", "track_id", *measures
    )


def genre_term_clouds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-cloud weights for each genre from all artist terms of its tracks."""
    songs = load(spark, data_dir, "songs").select("track_id", "artist_terms")
    tracks = with_genre(songs, load(spark, data_dir, "song_genres"))
    return word_weights(
        tracks.select("genre", explode("artist_terms").alias("term")), "genre"
    )


def topic_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-cloud weights for each stored topic from its five highest-weighted terms."""
    return _build_topic_clouds(load(spark, data_dir, "topic_terms"))


def _build_topic_clouds(topic_terms: DataFrame) -> DataFrame:
    return word_weights(top_terms(topic_terms), "topic", max_words=None).drop("rank")


def _build_chart_series(
    tracks: DataFrame, by: str, measures: Sequence[str]
) -> DataFrame:
    tracks_with_group = tracks.dropna(subset=by).withColumn(
        "group_name", col(by).cast("string")
    )
    return statistics.group_ranges(tracks_with_group, "group_name", measures).select(
        lit(f"by_{by}").alias("chart"),
        *["measure", "group_name", "n", "min_value", "mean_value", "max_value"],
    )


def _load_dated_tracks_with_genre(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    dated_tracks = select_measures(
        load(spark, data_dir, "songs").filter(has_valid_year()), "track_id", *measures
    )
    return with_genre(dated_tracks, load(spark, data_dir, "song_genres"))


def _stage_plotted_measures(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, statistics.Extremes]:
    """Checkpoint the nine measures so that two-pass binning reads the raw arrays only once."""
    dated_tracks = filter_complete_songs(load(spark, data_dir, "songs")).filter(
        has_valid_year()
    )
    measures = checkpoint(select_measures(dated_tracks, *PLOTTED_MEASURES))
    return measures, statistics.extremes_of(measures, PLOTTED_MEASURES)
