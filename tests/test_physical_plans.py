"""Tests for physical plan properties that affect performance on a large catalog."""

import re

import pytest

from songlab import schemas
from songlab.operators import terms
from songlab.operators.bloom import split_by_keys
from songlab.operators.cleaning import prepare_songs
from songlab.operators.joins import Lookup
from songlab.plans import exploration, importing, preparation
from songlab.session import FILTER_BYTES
from songlab.sources.catalog import open_catalog
from songlab.sources.song_files import extract_readable_songs
from songlab.sources.tables import load, table_path
from songlab.topics.model import TopicModel
from songlab.topics.stored import VotingLabeller
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
    settings,
)


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_import_and_preparation_avoid_shuffles_and_python_udfs(spark, tiny_catalog):
    plan = get_query_plan(
        prepare_songs(extract_readable_songs(load(spark, tiny_catalog, "song_files")))
    )
    assert set(steps(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Generate",
        "Project",
    }
    assert "StringEndsWith(path,.h5)" in plan and "audio_md5" not in plan
    assert "IsNotNull(analysis.tempo)" in plan and "atleastnnonnulls" not in plan


@pytest.mark.parametrize(
    "query",
    [
        preparation.missing_value_profile,
        preparation.empty_list_profile,
        preparation.cleaning_losses,
        preparation.summary_statistics,
        exploration.correlation_matrix,
    ],
)
def test_profile_uses_one_scan_and_one_shuffle_of_partial_aggregates(
    spark, tiny_catalog, query
):
    operators = steps(get_query_plan(query(spark, tiny_catalog)))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


@pytest.mark.parametrize(
    "query",
    [
        preparation.missing_value_profile,
        exploration.genre_term_clouds,
        importing.merge_song_versions,
        importing.preview_songs,
    ],
)
def test_unused_onset_columns_are_pruned(spark, tiny_catalog, query):
    assert "beats_start" not in get_query_plan(query(spark, tiny_catalog))


def test_genre_join_pushes_down_filter_and_shuffles_each_side_once(spark, tiny_catalog):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_query_plan(exploration.genre_year_grid(spark, tiny_catalog))
    assert "GreaterThan(year,1920)" in plan
    assert plan.count("hashpartitioning(track_id") == 2


def test_small_stored_model_labels_songs_without_shuffle(spark, tiny_catalog):
    labeller = VotingLabeller(
        TopicModel.load(spark, table_path(tiny_catalog, "topic_terms"))
    )
    assert "Exchange" not in steps(
        get_query_plan(labeller.label(load(spark, tiny_catalog, "songs")))
    )


def test_large_catalog_shuffles_only_updated_tracks(spark, tiny_catalog, tmp_path):
    songs = extract_readable_songs(
        load(spark, tiny_catalog, "song_files"), *schemas.PROVENANCE_COLUMNS
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        catalog = open_catalog(spark, str(tmp_path))
        catalog.apply(0, songs)
        catalog.apply(1, songs.limit(5))
        plan = get_query_plan(catalog.read().select("track_id", "title"))
    operators = steps(plan)
    assert "tatums_start" not in plan and "SortMergeJoin" not in operators
    second_branch = plan.split("Scan parquet")[-1]
    assert operators.count("Exchange") == steps(second_branch).count("Exchange") == 1


@pytest.mark.parametrize(
    ("n_bytes", "most_others"), [(FILTER_BYTES.default, 2_000), (1, 95_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, n_bytes, most_others
):
    df = spark.range(100_000)
    with settings(spark, {**LARGE_DATA_SETTINGS, FILTER_BYTES.key: n_bytes}):
        candidates, unmatched = split_by_keys(
            df, Lookup.measure(df.filter("id < 5000"), "id")
        )
    assert (
        "Exchange" not in steps(get_query_plan(unmatched))
        and unmatched.filter("id < 5000").isEmpty()
    )
    assert candidates.count() == 100_000 - unmatched.count() <= 5_000 + most_others


def test_term_vectorization_limits_terms_per_task(spark, monkeypatch):
    terms_expr = "transform(sequence(1, 20), n -> string(id * n % 50)) AS artist_terms"
    documents = terms.build_full_documents(
        spark.range(2_000).selectExpr("id AS track_id", terms_expr)
    )
    vocabulary = terms.fit_vocabulary(documents)
    expected = to_sorted_rows(
        terms.build_term_vectors(documents, vocabulary, ["track_id"])
    )
    monkeypatch.setattr("songlab.session.MAX_ROWS_PER_TASK", 2_000)
    vectors = terms.build_term_vectors(documents, vocabulary, ["track_id"])
    partition_counts = (
        vectors.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert 20 * max(n_documents for _, n_documents in partition_counts) < 3_000
    assert_same_rows(vectors, expected)
