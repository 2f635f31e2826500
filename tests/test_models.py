"""Test feature encoding, target leakage prevention and fitted model coefficients."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, explode, expr, lit, sequence

from songlab import schemas
from songlab.models.encoding import FeatureEncoder
from songlab.operators.cleaning import prepare_songs
from songlab.plans import training
from songlab.plans.shared_sql import GENRES, TRACKS
from songlab.sources.storage import checkpoint
from songlab.sources.tables import create_local_df
from tests import brute_force
from tests.catalogs import to_arrow_table, song
from tests.checks import to_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def tracks(spark, small_catalog):
    labelled = training.load_labelled_tracks(spark, small_catalog)
    return checkpoint(training.select_model_inputs(labelled, ["artist_terms"]))


@pytest.fixture(scope="module")
def four_tracks(spark):
    label_rows = [("a", "rock", 0), ("b", "rock", 1), ("c", "pop", 2), ("d", "rock", 0)]
    other_song = song(
        "d", artist_name="Other", key=0, artist_terms=["rock", "ska", None, "ska"]
    )
    labels = create_local_df(
        spark, label_rows, "track_id string, genre string, fold int"
    )
    df = checkpoint(
        prepared(spark, *map(song, "abc"), other_song).join(labels, "track_id")
    )
    return FeatureEncoder.fit(df), df


def prepared(spark, *songs):
    return prepare_songs(spark.createDataFrame(to_arrow_table("songs", list(songs))))


def vectors(encoder, df, held_out_fold=None) -> dict[str, list[float]]:
    encoded = encoder.encode(df, held_out_fold)
    return dict(encoded.select("track_id", vector_to_array("features")).collect())


def get_column_features(vector: list[float], encoder, column: str) -> list[float]:
    return [value for name, value in zip(encoder.sources, vector) if name == column]


def test_target_encoding_excludes_held_out_fold(four_tracks):
    encoder, df = four_tracks
    assert encoder.genres == ["rock", "pop"]
    feature_index = encoder.sources.index("artist_name") + 1

    def expected_rock_encoding(n_rock: int, n_tracks: int):
        return pytest.approx(math.sqrt(2) * ((n_rock + 0.75) / (n_tracks + 1) - 0.75))

    assert vectors(encoder, df)["a"][feature_index] == expected_rock_encoding(2, 3)
    out_of_fold = vectors(encoder, df, col("fold"))
    assert out_of_fold["a"][feature_index] == expected_rock_encoding(1, 2)
    assert out_of_fold["c"][feature_index] == expected_rock_encoding(2, 2)
    assert out_of_fold["d"][feature_index] == 0


def test_string_columns_are_indexed_and_tonal_columns_are_categorical(four_tracks):
    encoder, df = four_tracks
    actual = vectors(encoder, df)
    assert [
        get_column_features(actual[track], encoder, "key_string") for track in "ad"
    ] == [[1, 0], [0, 1]]
    assert [
        get_column_features(actual[track], encoder, "artist_name")[0] for track in "ad"
    ] == [-0.5, 0]

    tree_encoder = replace(encoder, nominal=True)
    actual = vectors(tree_encoder, df)
    assert [
        get_column_features(actual[track], tree_encoder, "tonality") for track in "ad"
    ] == [[0], [1]]
    nominal_attrs = (
        tree_encoder.encode(df)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]["nominal"]
    )
    cardinalities = {
        tree_encoder.sources[attr["idx"]]: attr["num_vals"] for attr in nominal_attrs
    }
    assert cardinalities == {"key_string": 3, "mode_string": 2, "tonality": 3}


def test_tf_idf_uses_training_document_frequencies(spark, four_tracks):
    encoder, _ = four_tracks
    new_song = song("x", artist_terms=["ska", None, "unseen", "pop", "ska", "rock"])
    (vector,) = vectors(encoder, prepared(spark, new_song)).values()
    expected = [math.log(5 / 5), math.log(5 / 4), 2 * math.log(5 / 2)]
    assert vector[len(encoder.sources) :] == pytest.approx(expected)


def test_large_vocabulary_is_not_truncated(four_tracks):
    _, df = four_tracks
    large_df = df.withColumn(
        "track_id", explode(sequence(lit(1), lit(530)))
    ).withColumn(
        "artist_terms",
        expr("transform(sequence(1, 500), n -> concat(track_id, '-', n))"),
    )
    encoder = FeatureEncoder.fit(large_df)
    assert encoder.n_features - len(encoder.sources) == 265_000 > 2**18
    tail_vector = encoder.encode(large_df.filter("track_id = 99")).first().features
    assert np.count_nonzero(tail_vector.indices >= 2**18) == 500


@pytest.mark.parametrize("catalog", ["small_catalog", "odd_catalog"])
def test_logistic_coefficients_match_newtons_method(spark, request, catalog):
    data_dir = request.getfixturevalue(catalog)
    columns = ", ".join(f"{name}::DOUBLE" for name in schemas.RAW_FEATURES)
    labelled = f"{TRACKS} JOIN {GENRES} USING (track_id)"
    rows = fetch_sql_rows(data_dir, f"SELECT genre, {columns} FROM {labelled}")
    features = np.array([row[1:] for row in rows], dtype=float)
    is_finite = np.isfinite(features).all(axis=1)
    genres, classes = np.unique(
        np.array([row[0] for row in rows])[is_finite], return_inverse=True
    )
    coefficients = brute_force.ridge_softmax(features[is_finite], classes, 0.05)
    expected = {
        (genre, feature): value
        for genre, values in zip(genres.tolist(), coefficients)
        for feature, value in zip([*schemas.RAW_FEATURES, "intercept"], values)
    }
    actual = {
        row[:2]: row[2]
        for row in to_sorted_rows(training.logistic_coefficients(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-3)
