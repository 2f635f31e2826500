"""Tests for training jobs: accuracy on held-out tracks, outputs, and resume behaviour."""

import itertools
import json
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from songlab.functions.draws import DEFAULT_SEED
from songlab.models.encoding import FEATURE_COLUMNS
from songlab.plans import end_to_end, features_sql, training, tuning
from songlab.plans.shared_sql import COMPLETE_TRACKS, GENRES
from songlab.sources.tables import read_table, write_scratch_table
from tests import brute_force, catalogs
from tests.checks import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    fetch_sql_rows,
    stored,
    get_most_common_genres,
)

LABELLED_TRACKS = (
    f"SELECT track_id, genre FROM {COMPLETE_TRACKS} JOIN {GENRES} USING (track_id)"
)

# Model selection metric and hyperparameter grid for each tuned job.
GRID_SEARCHES = {
    training.train_decision_tree: (
        "weighted_f1",
        {"max_depth": (10, 15, 20), "min_leaf_rows": (25, 50, 75)},
    ),
    training.train_random_forest: (
        "accuracy",
        {"max_depth": (10, 15, 20), "n_trees": (10, 20, 30)},
    ),
    training.train_logistic_regression: (
        "weighted_f1",
        {"max_iterations": (50, 100), "l2_penalty": (0.5, 0.05, 0.005, 0.0005)},
    ),
    training.train_perceptron: (
        "weighted_f1",
        {
            "hidden_layers": ("15-16-16-16", "15-16", "10-10", "5-5"),
            "max_iterations": (50, 100, 150),
        },
    ),
}


@pytest.fixture(scope="module")
def labelled(spark, small_catalog):
    return write_scratch_table(training.load_labelled_tracks(spark, small_catalog))


@pytest.fixture(scope="module")
def odd_labelled(spark, odd_catalog):
    return write_scratch_table(training.load_labelled_tracks(spark, odd_catalog))


def get_label_pairs(predictions: list[dict], split: str) -> list[tuple[str, str]]:
    return [
        (row["genre"], row["predicted_genre"])
        for row in predictions
        if row["split"] == split
    ]


def accuracy(pairs: list[tuple[str, str]]) -> float:
    return fmean(label == prediction for label, prediction in pairs)


def majority_share(pairs: list[tuple[str, str]]) -> float:
    return max(Counter(label for label, _ in pairs).values()) / len(pairs)


@pytest.mark.parametrize("query", GRID_SEARCHES, ids=lambda query: query.__name__)
def test_tuned_classifier_beats_baseline_and_writes_report(
    spark, small_catalog, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(
        training, "scratch_folder", lambda spark, purpose: str(tmp_path)
    )
    (score_column, grid), predictions = (
        GRID_SEARCHES[query],
        query(spark, small_catalog).toArrow(),
    )
    expected = fetch_sql_rows(small_catalog, LABELLED_TRACKS)
    assert_same_rows(predictions.select(["track_id", "genre"]), expected)
    rows = predictions.to_pylist()
    test_pairs = get_label_pairs(rows, "test")
    assert 0.15 < len(test_pairs) / len(rows) < 0.25
    assert accuracy(test_pairs) >= majority_share(test_pairs) + 0.2

    scores = defaultdict(list)
    for row in stored(tmp_path, "search").to_pylist():
        scores[tuple(row[name] for name in grid)].append(row[score_column])
    n_scores = {params: len(fold_scores) for params, fold_scores in scores.items()}
    assert n_scores == dict.fromkeys(itertools.product(*grid.values()), 10)
    (best_params,) = set(to_sorted_rows(predictions.select(list(grid))))
    assert fmean(scores[best_params]) == max(map(fmean, scores.values()))

    report = stored(tmp_path, "report").to_pylist()
    assert sorted(report_row["split"] for report_row in report) == ["test", "train"]
    for report_row in report:
        pairs = get_label_pairs(rows, report_row["split"])
        assert tuple(json.loads(report_row["parameters"]).values()) == best_params
        assert report_row["accuracy"] == pytest.approx(accuracy(pairs))
        assert report_row["weighted_f1"] == pytest.approx(
            brute_force.weighted_f1(pairs)
        )


def test_artist_term_model_meets_accuracy_threshold(spark, small_catalog):
    rows = training.train_with_term_features(spark, small_catalog).toArrow().to_pylist()
    assert accuracy(get_label_pairs(rows, "test")) >= 0.7


def test_external_label_model_beats_majority_baseline(spark, small_catalog):
    rows = training.train_on_external_labels(spark, small_catalog).toArrow().to_pylist()
    genres = {row["genre"] for row in rows}
    assert "jazz" in genres and all(genre == genre.strip().lower() for genre in genres)
    test_pairs = get_label_pairs(rows, "test")
    assert accuracy(test_pairs) >= majority_share(test_pairs) + 0.05


def test_training_supports_over_1000_free_text_genres(spark, tmp_path):
    songs = [catalogs.song(f"T{i}", tempo=float(i)) for i in range(1_400)]
    lines = [
        {"file_name": "a.txt", "line_no": i + 2, "line": f"T{i}\tgenre {i}\t1"}
        for i in range(len(songs))
    ]
    data_dir = catalogs.write(tmp_path, songs=songs, label_lines=lines)
    rows = training.train_on_external_labels(spark, data_dir).toArrow().to_pylist()
    train_genres = {genre for genre, _ in get_label_pairs(rows, "train")}
    assert len(rows) == len(songs) and len(train_genres) > 1_000
    assert {row["predicted_genre"] for row in rows} <= train_genres


def test_user_candidates_are_cross_validated_on_same_folds(spark, small_catalog):
    rows = tuning.tune_on_feature_matrix(spark, small_catalog).collect()
    labels = fetch_sql_rows(
        small_catalog, f"SELECT track_id, label FROM ({features_sql.MODEL_MATRIX})"
    )
    assert sorted((row.track_id, row.label) for row in rows if row.is_best) == sorted(
        labels
    )
    pairs = defaultdict(list)
    for row in rows:
        pairs[row.candidate, row.fold].append((row.label, row.prediction))
    prediction_counts = Counter((row.track_id, row.fold) for row in rows)
    assert all(
        n == (1 if fold is None else 5) for (_, fold), n in prediction_counts.items()
    )

    results = sorted({(row.candidate, row.mean_f1, row.is_best) for row in rows})
    mean_f1 = {
        candidate: fmean(
            brute_force.weighted_f1(pairs[candidate, fold]) for fold in range(10)
        )
        for candidate in range(1, 6)
    }
    best = max(mean_f1, key=mean_f1.get)
    assert results == [
        (candidate, pytest.approx(mean_f1[candidate]), candidate == best)
        for candidate in mean_f1
    ]
    assert accuracy(pairs[best, None]) >= majority_share(pairs[best, None]) + 0.2


@pytest.mark.parametrize("catalog", ["small_catalog", "odd_catalog"])
def test_decision_tree_rules_reproduce_reported_node_counts(spark, request, catalog):
    data_dir = request.getfixturevalue(catalog)
    rules = {
        row.node: row for row in training.decision_tree_rules(spark, data_dir).collect()
    }
    eligible_tracks_sql = f"""SELECT * FROM {COMPLETE_TRACKS} JOIN {GENRES} USING (track_id)
                 SEMI JOIN ({features_sql.MODEL_MATRIX}) USING (track_id)"""
    counts_by_node = defaultdict(Counter)
    for track in run_sql(data_dir, eligible_tracks_sql).to_pylist():
        counts_by_node[node := 1][track["genre"]] += 1
        while (rule := rules[node]).feature:
            assert (rule.threshold is None) != (rule.left_values is None)
            value = track[rule.feature]
            is_left = (
                value in rule.left_values
                if rule.left_values
                else value <= rule.threshold
            )
            counts_by_node[node := 2 * node + (not is_left)][track["genre"]] += 1

    assert counts_by_node.keys() == rules.keys() and 1 < max(rules) < 2**11
    for node, counts in counts_by_node.items():
        majority_genre = min(counts, key=lambda genre: (-counts[genre], genre))
        assert rules[node][-3:] == (
            counts.total(),
            majority_genre,
            counts[majority_genre],
        )
        assert counts.total() >= 25
    gain = (
        sum(rule.n_genre for rule in rules.values() if not rule.feature)
        - rules[1].n_genre
    )
    assert gain >= (0.3 * rules[1].n_tracks if rules[1].n_tracks >= 1_000 else 0)


def test_compared_classifiers_use_same_split_and_beat_baseline(spark, small_catalog):
    rows = training.compare_classifiers(spark, small_catalog).collect()
    assert len({(row.model, row.split) for row in rows}) == len(rows) == 8
    assert len({(row.split, row.n_tracks, row.majority_share) for row in rows}) == 2
    assert all(row.accuracy >= row.majority_share + 0.2 for row in rows)


def test_grid_search_returns_all_scores_and_flags_one_best_candidate(
    spark, small_catalog
):
    rows = training.grid_search_scores(spark, small_catalog).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 80
    fold_sizes = {(row.fold, row.n_tracks) for row in rows}
    n_tracks = len(fetch_sql_rows(small_catalog, LABELLED_TRACKS))
    assert len(fold_sizes) == 10 and sum(size for _, size in fold_sizes) == n_tracks
    assert all(0.06 <= size / n_tracks <= 0.14 for _, size in fold_sizes)
    best_rows = [row for row in rows if row.is_best]
    assert len(best_rows) == 10 and len({row[:2] for row in best_rows}) == 1
    assert best_rows[0].mean_f1 == pytest.approx(
        fmean(row.weighted_f1 for row in best_rows)
    )
    assert best_rows[0].mean_f1 == max(row.mean_f1 for row in rows) >= 0.5


def test_unlabelled_track_predictions_tend_to_match_artist_genre(spark, small_catalog):
    rows = to_sorted_rows(training.score_unlabelled_songs(spark, small_catalog))
    unlabelled = f"{COMPLETE_TRACKS} ANTI JOIN {GENRES} USING (track_id)"
    artists = dict(
        fetch_sql_rows(small_catalog, f"SELECT track_id, artist_id FROM {unlabelled}")
    )
    assert [row[0] for row in rows] == list(artists)
    assert all(0.1 <= probability <= 1 for _, _, probability in rows)
    top_genres = get_most_common_genres(small_catalog)
    matches = [
        genre in top_genres[artists[track]]
        for track, genre, _ in rows
        if artists[track] in top_genres
    ]
    assert fmean(matches) >= 0.4


def test_accuracy_is_lower_on_unseen_artists_than_unseen_tracks(spark, small_catalog):
    rows = (
        training.unseen_artist_accuracy(spark, small_catalog)
        .filter("split = 'test'")
        .collect()
    )
    scores = {row.split_by: row.accuracy for row in rows}
    assert scores["track_id"] > scores["artist_id"] > 0.2


def test_genre_scores_on_test_tracks_are_consistent(spark, small_catalog):
    rows = training.held_out_genre_scores(spark, small_catalog).collect()
    n_tracks = sum(row.n_true for row in rows)
    assert sum(row.n_predicted for row in rows) == n_tracks
    assert (
        sum(row.n_correct for row in rows)
        > max(row.n_true for row in rows) + 0.2 * n_tracks
    )
    for row in rows:
        assert row.f1 == pytest.approx(2 / (1 / row.precision + 1 / row.recall))


def test_forest_feature_importance_ranks_artist_above_key(spark, small_catalog):
    rows = (
        training.forest_feature_importances(spark, small_catalog)
        .orderBy("rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in rows}
    assert set(importances) == set(FEATURE_COLUMNS) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert list(importances.values()) == sorted(importances.values(), reverse=True)
    assert importances["artist_name"] > 5 * importances["key"]


def test_training_handles_single_genre_with_constant_features(spark, tmp_path):
    songs = [catalogs.song(f"T{i}", artist_terms=[None]) for i in range(12)]
    genres = [{"track_id": song["track_id"], "genre": "rock"} for song in songs]
    data_dir = catalogs.write(tmp_path, songs=songs, song_genres=genres)
    assert {
        row.accuracy for row in training.compare_classifiers(spark, data_dir).collect()
    } == {1}
    assert training.train_with_term_features(spark, data_dir).count() == len(songs)
    coefficients = training.logistic_coefficients(spark, data_dir).collect()
    assert [row.coefficient for row in coefficients] == [0] * 11


@pytest.mark.parametrize(
    "query",
    [
        training.train_decision_tree,
        training.train_with_term_features,
        training.compare_classifiers,
        training.score_unlabelled_songs,
        training.logistic_coefficients,
        training.forest_feature_importances,
        training.decision_tree_rules,
        tuning.tune_on_feature_matrix,
        end_to_end.files_to_genre_model,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_catalog, query):
    assert query(spark, empty_catalog).collect() == []
