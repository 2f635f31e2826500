"""Feature engineering: vocabularies, TF-IDF, string indexing, feature vectors, drift and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, isnotnull, lit, when

from songlab import schemas
from songlab.functions.draws import DEFAULT_SEED, assign_fold, assign_split
from songlab.functions.lists import has_null_or_non_finite
from songlab.operators import sketches, terms
from songlab.operators.cleaning import prepare_songs, select_measures
from songlab.operators.columns import cast_numeric, reshape
from songlab.operators.drift import distribution_distances
from songlab.operators.indexing import apply_indices, learn_indices
from songlab.operators.labels import get_track_genres, with_genre
from songlab.sources.song_files import extract_readable_songs
from songlab.sources.storage import checkpoint
from songlab.sources.tables import load, stage_table

TEXT_COLUMNS = (*schemas.TONAL_COLUMNS, *schemas.NAME_COLUMNS)
FREQUENT_TERM_COUNT = 100

# Maximum size of the output vocabularies and term vectors. Models are trained on all terms.
VOCABULARY_SIZE = 262_144


def approx_category_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the name columns and artist terms, for sizing encodings."""
    songs = load(spark, data_dir, "songs")
    return sketches.estimate_distinct_counts(
        songs, [*schemas.NAME_COLUMNS, "artist_terms"]
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, k: int = FREQUENT_TERM_COUNT
) -> DataFrame:
    """Return the top artist terms with approximate counts, without counting the long tail."""
    frequent_terms = sketches.frequent_items(
        load(spark, data_dir, "songs"), "artist_terms", k
    )
    return reshape(frequent_terms, rename={"item": "term"})


def leading_term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leading artist terms and their IDF, indexed by descending frequency."""
    documents = terms.build_leading_term_documents(load(spark, data_dir, "songs"))
    return terms.vocabulary(documents, VOCABULARY_SIZE)


def leading_term_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weights of each track's leading terms, used to fit the topic models."""
    documents = terms.build_leading_term_documents(load(spark, data_dir, "songs"))
    vocabulary = terms.fit_vocabulary(documents, VOCABULARY_SIZE)
    return terms.compute_term_weights(documents, vocabulary, ["track_id"])


def all_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each track's full term list as a sparse TF-IDF vector."""
    documents = stage_table(terms.build_full_documents(load(spark, data_dir, "songs")))
    vocabulary = terms.fit_vocabulary(documents, VOCABULARY_SIZE)
    vectors = terms.build_term_vectors(documents, vocabulary, ["track_id"])
    vector_size = lit(vocabulary.n_rows).alias("vector_size")
    return vectors.select("track_id", vector_size, "term_ids", "weights")


def category_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the nine string columns by descending track count."""
    songs = select_measures(load(spark, data_dir, "songs"), *TEXT_COLUMNS)
    tracks = with_genre(songs, load(spark, data_dir, "song_genres"), "left")
    return learn_indices(tracks, [*TEXT_COLUMNS, "genre"])


def index_new_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the catalogue's artist and release indices to each delivery and count unseen values."""
    columns = ["artist_id", "artist_name", "release"]
    tracks = load(spark, data_dir, "songs").select("track_id", *columns).distinct()
    deliveries = checkpoint(
        load(spark, data_dir, "song_files")
        .filter(isnotnull("metadata"))
        .select("file_id", *[f"metadata.{name}" for name in columns])
        .dropDuplicates(["file_id"])
    )
    return apply_indices(deliveries, learn_indices(tracks, columns), columns).drop(
        *columns
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble 15 numeric features, 8 string indices and a label for each valid track."""
    songs = prepare_songs(load(spark, data_dir, "songs"))
    return build_feature_matrix(with_genre(songs, load(spark, data_dir, "song_genres")))


def delivery_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric feature's drift between deliveries and the catalogue, from 0 to 1.

    A large distance means that incoming songs differ from the classifiers' training data.
    """
    deliveries = extract_readable_songs(load(spark, data_dir, "song_files"), "file_id")

    def prepare_features(songs: DataFrame, key: str) -> DataFrame:
        return (
            prepare_songs(songs)
            .select(key, *schemas.NUMERIC_FEATURES)
            .dropDuplicates([key])
        )

    return distribution_distances(
        schemas.NUMERIC_FEATURES,
        catalog=prepare_features(load(spark, data_dir, "songs"), "track_id"),
        delivered=prepare_features(deliveries, "file_id"),
    ).withColumnRenamed("measure", "feature")


def stage_usable_tracks(labelled_songs: DataFrame) -> DataFrame:
    """Deduplicate and stage tracks that have a genre, a tonality and only finite features."""
    numeric_features = array(*schemas.NUMERIC_FEATURES).cast("array<double>")
    return stage_table(
        cast_numeric(labelled_songs, schemas.NUMERIC_FEATURES)
        .select(*TEXT_COLUMNS, *schemas.NUMERIC_FEATURES, "genre")
        .dropna(subset=["tonality", "genre"])
        .filter(~has_null_or_non_finite(numeric_features))
        .dropDuplicates(["track_id"])
    )


def build_feature_matrix(labelled_songs: DataFrame) -> DataFrame:
    """Convert prepared, labelled songs to (track_id, features, label) rows."""
    tracks = stage_usable_tracks(labelled_songs)
    string_columns = [*TEXT_COLUMNS, "genre"]
    features = array(
        *schemas.NUMERIC_FEATURES, *[f"{name}_index" for name in TEXT_COLUMNS]
    )
    return apply_indices(
        tracks, learn_indices(tracks, string_columns), string_columns
    ).select(
        "track_id",
        features.cast("array<double>").alias("features"),
        col("genre_index").cast("double").alias("label"),
    )


def train_test_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each labelled track's 80:20 split and fold assignment, as used in training."""
    tracks = get_track_genres(load(spark, data_dir, "song_genres"))
    fold = when(col("split") == "train", assign_fold("track_id", seed))
    return tracks.withColumn("split", assign_split("track_id", seed)).withColumn(
        "fold", fold
    )
