"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from songlab.plans import (
    agreement,
    agreement_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    importing,
    importing_sql,
    labelling,
    labelling_sql,
    preparation,
    preparation_sql,
)
from songlab.streaming import genres, intake, monitoring, results_sql
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, run_sql, settings

SQL_BY_QUERY = {
    importing.import_song_files: importing_sql.IMPORTED_SONGS,
    importing.rejected_song_files: importing_sql.REJECTED_FILES,
    importing.upsert_song_catalog: importing_sql.MERGED_CATALOG,
    importing.preview_songs: importing_sql.FIRST_PAGE,
    importing.read_label_file: importing_sql.TYPED_LABELS,
    importing.external_label_join: importing_sql.SONGS_WITH_EXTERNAL_LABELS,
    importing.merge_song_versions: importing_sql.VERSIONS_SIDE_BY_SIDE,
    preparation.prepare_songs: preparation_sql.PREPARED_SONGS,
    preparation.missing_value_profile: preparation_sql.MISSING_VALUES,
    preparation.empty_list_profile: preparation_sql.EMPTY_LISTS,
    preparation.drop_sparse_columns: preparation_sql.COLUMN_DECISIONS,
    preparation.cleaning_losses: preparation_sql.DROPPED_ROWS_BY_RULE,
    preparation.validate_model_inputs: preparation_sql.MODEL_INPUT_PROBLEMS,
    preparation.onset_list_means: preparation_sql.ONSET_MEANS,
    preparation.distinct_tonalities: preparation_sql.TONALITY_COUNTS,
    exploration.explore_catalog: exploration_sql.CHART_SERIES,
    exploration.correlation_matrix: exploration_sql.CORRELATIONS,
    exploration.feature_histograms: exploration_sql.HISTOGRAMS,
    exploration.pair_density_grid: exploration_sql.PAIR_DENSITIES,
    exploration.genre_counts: exploration_sql.GENRE_BALANCE,
    exploration.artist_genre_profiles: exploration_sql.ARTIST_PROFILES,
    exploration.genre_feature_spread: exploration_sql.GENRE_SPREAD,
    exploration.genre_feature_histograms: exploration_sql.GENRE_HISTOGRAMS,
    exploration.genre_year_grid: exploration_sql.GENRES_BY_YEAR,
    exploration.genre_term_clouds: exploration_sql.GENRE_CLOUDS,
    exploration.topic_cloud_weights: exploration_sql.TOPIC_CLOUDS,
    features.leading_term_vocabulary: features_sql.LEADING_VOCABULARY,
    features.leading_term_tfidf: features_sql.LEADING_TFIDF,
    features.all_term_vectors: features_sql.TERM_VECTORS,
    features.category_indices: features_sql.TEXT_INDICES,
    features.index_new_songs: features_sql.INDEXED_DELIVERIES,
    features.assemble_feature_vectors: features_sql.MODEL_MATRIX,
    features.delivery_feature_drift: features_sql.FEATURE_DRIFT,
    labelling.stored_topic_top_terms: labelling_sql.TOP_TERMS_IN_USE,
    labelling.label_by_stored_topics: labelling_sql.VOTED_GENRES,
    labelling.topic_coherence: labelling_sql.COHERENCE,
    agreement.label_agreement_metrics: agreement_sql.AGREEMENT_SCORES,
    agreement.label_confusion_matrix: agreement_sql.CONFUSION_MATRIX,
    intake.stream_import_song_files: results_sql.LATEST_DELIVERIES,
    intake.stream_prepare_songs: results_sql.PREPARED_TRACKS,
    monitoring.stream_daily_missing_profile: results_sql.DAILY_MISSING,
    monitoring.stream_term_frequencies: results_sql.TERM_FREQUENCIES,
    genres.stream_label_songs: results_sql.DAILY_GENRES,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
@pytest.mark.parametrize("catalog", ["small_catalog", "odd_catalog", "empty_catalog"])
def test_query_matches_reference_sql(spark, request, query, catalog):
    data_dir = request.getfixturevalue(catalog)
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]))


@parametrize_queries
def test_query_matches_reference_sql_with_large_data_settings(
    spark, odd_catalog, query
):
    expected = run_sql(odd_catalog, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(query(spark, odd_catalog), expected)
