"""Tests for topic models: agreement with a brute-force reference and quality of fitted topics."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, format_string

from songlab.functions.music import GENRES
from songlab.operators.cleaning import prepare_songs
from songlab.operators.terms import build_leading_term_documents
from songlab.plans import labelling
from songlab.plans.shared_sql import COMPLETE_TRACKS, READABLE_FILES
from songlab.session import TuningSetting
from songlab.sources.tables import (
    load,
    create_local_df,
    write_scratch_table,
    table_path,
)
from songlab.topics import em
from songlab.topics.lda import FITTING_PRIOR, Corpus, evaluate_held_out
from songlab.topics.matching import (
    solve_assignment,
    match_genres,
    match_topics,
    renumber_topics,
)
from songlab.topics.model import TopicModel
from songlab.topics.stored import VotingLabeller, adapt_model
from tests import brute_force, catalogs
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_query_plan,
    to_sorted_rows,
    settings,
    fetch_sql_rows,
    stored,
)


@pytest.fixture(scope="module")
def odd_corpus(spark, odd_catalog):
    return Corpus.of(build_leading_term_documents(load(spark, odd_catalog, "songs")))


@pytest.fixture(scope="module")
def lopsided_catalog(small_catalog, tmp_path_factory):
    """Build a skewed catalog from the small catalog's terms plus one artist with a third of all tracks."""
    corpus = brute_force.documents(small_catalog)
    terms = next(terms for terms in corpus.values() if len(set(terms)) == 5)
    corpus |= {f"more {i}": terms for i in range(len(corpus) // 2)}
    return catalogs.write(
        tmp_path_factory.mktemp("lopsided"),
        songs=[
            catalogs.song(track, artist_terms=terms) for track, terms in corpus.items()
        ],
        topic_terms=stored(small_catalog, "topic_terms").to_pylist(),
    )


def collect_topic_weights(model: TopicModel) -> dict[str, np.ndarray]:
    return {row.term: np.array(row.topic_weights) for row in model.terms.collect()}


def assert_same_weights(model: TopicModel, expected: dict[str, np.ndarray]) -> None:
    rows = [(term, topic_weights.tolist()) for term, topic_weights in expected.items()]
    assert_same_rows(model.terms.select("term", "topic_weights"), rows, tolerance=1e-7)


def assert_topics_follow_terms(
    topic_by_track: dict[str, int], corpus: dict[str, list[str]]
) -> None:
    assert max(Counter(topic_by_track.values()).values()) <= len(topic_by_track) / 2
    topic_counts_by_term = defaultdict(Counter)
    topics_by_document = defaultdict(set)
    for track, topic in topic_by_track.items():
        topics_by_document[tuple(sorted(corpus[track]))].add(topic)
        for term in set(corpus[track]):
            topic_counts_by_term[term][topic] += 1
    assert all(len(topics) == 1 for topics in topics_by_document.values())
    n_agreeing = sum(max(counts.values()) for counts in topic_counts_by_term.values())
    assert n_agreeing >= 0.65 * sum(
        counts.total() for counts in topic_counts_by_term.values()
    )


def test_inferred_mixtures_match_brute_force(spark, odd_catalog):
    topics, weights = brute_force.load_stored_model(odd_catalog)
    phi = brute_force.probabilities(weights)
    expected = [
        (track, topic, probability)
        for track, terms in brute_force.documents(odd_catalog).items()
        for topic, probability in zip(topics, brute_force.mixture(terms, phi).tolist())
    ]
    assert_same_rows(labelling.infer_topic_mixtures(spark, odd_catalog), expected)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(labelling.infer_topic_mixtures(spark, odd_catalog), expected)


def test_updated_topics_match_brute_force(spark, odd_catalog):
    topics, weights = brute_force.load_stored_model(odd_catalog)
    init_weights = {
        term: topic_weights + 0.1 for term, topic_weights in weights.items()
    }
    phi = brute_force.probabilities(
        brute_force.estimate(brute_force.documents(odd_catalog), init_weights)
    )
    expected = [
        (topic, term, p) for term in phi for topic, p in zip(topics, phi[term].tolist())
    ]
    assert_same_rows(
        labelling.update_stored_topics(spark, odd_catalog), expected, tolerance=1e-7
    )


def test_model_update_without_broadcast_matches_brute_force(spark, odd_catalog):
    _, weights = brute_force.load_stored_model(odd_catalog)
    init_weights = {
        term: topic_weights + 0.1 for term, topic_weights in weights.items()
    }
    expected = brute_force.estimate(
        brute_force.documents(odd_catalog), init_weights, iterations=3
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        model = TopicModel.load(spark, table_path(odd_catalog, "topic_terms"))
        documents = build_leading_term_documents(load(spark, odd_catalog, "songs"))
        adapted = adapt_model(model, documents, iterations=3)
    assert_same_weights(adapted, expected)
    assert "E+" not in get_query_plan(
        adapted.terms, "cost"
    ), "size estimates grow with the iterations"


@pytest.mark.parametrize("n_tasks", [3, em.UNCOMBINED_TASKS + 3])
def test_models_fitted_together_match_brute_force(
    odd_catalog, odd_corpus, monkeypatch, n_tasks
):
    monkeypatch.setattr(em, "task_count", lambda n_rows: n_tasks)
    corpus = brute_force.documents(odd_catalog)
    idf = brute_force.idf(corpus)
    iterations = 2 * em.CHECKPOINT_INTERVAL + 1
    for k, model in odd_corpus.fit([2, 3], iterations).items():
        init_weights = collect_topic_weights(odd_corpus.fit([k], iterations=0)[k])
        expected = brute_force.estimate(
            corpus, init_weights, FITTING_PRIOR, idf, iterations
        )
        assert_same_weights(model, expected)


def test_fitted_weights_match_with_and_without_broadcast(spark, odd_corpus):
    expected = odd_corpus.fit([2, 3], iterations=2)
    with settings(spark, LARGE_DATA_SETTINGS):
        for k, model in odd_corpus.fit([2, 3], iterations=2).items():
            assert_same_weights(model, collect_topic_weights(expected[k]))


def test_held_out_metrics_match_brute_force(spark, odd_catalog, odd_corpus):
    models = odd_corpus.fit([3], iterations=4)
    phi = brute_force.probabilities(collect_topic_weights(models[3]))
    idf = brute_force.idf(brute_force.documents(odd_catalog))
    held_out = [
        [],
        ["never seen"],
        ["rock"],
        *[["", "never seen", "rock", "rock", "tag 3"]] * 2,
    ]
    likelihoods = [
        brute_force.mixture(
            [other for other in terms if other != term], phi, FITTING_PRIOR, idf
        )
        @ phi[term]
        for terms in held_out
        for term in terms
        if term in phi
    ]
    log_likelihood = sum(map(math.log, likelihoods))
    documents = create_local_df(
        spark, [[terms] for terms in held_out], "terms array<string>"
    )
    expected = [
        (
            3,
            len(likelihoods),
            log_likelihood,
            math.exp(-log_likelihood / len(likelihoods)),
        )
    ]
    assert_same_rows(evaluate_held_out(odd_corpus, models, documents), expected)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(evaluate_held_out(odd_corpus, models, documents), expected)


def test_topic_join_assigns_most_probable_topic(
    spark, odd_catalog, tmp_path, monkeypatch
):
    # Simulate a large catalog: broadcast the model but not the table of distinct documents.
    monkeypatch.setattr(
        em, "BROADCAST_BYTES", TuningSetting("spark.songlab.unset", 1_000_000)
    )
    prepared_path = write_scratch_table(
        prepare_songs(load(spark, odd_catalog, "songs"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        rows = to_sorted_rows(
            labelling.run_labelling(spark, prepared_path, str(tmp_path))
        )
    complete_tracks = fetch_sql_rows(
        odd_catalog, f"SELECT track_id FROM {COMPLETE_TRACKS}"
    )
    assert [row[:1] for row in rows] == complete_tracks
    labelled = stored(tmp_path, "labelled").select(["track_id", "genre"])
    assert_same_rows(labelled, [(track, GENRES[topic]) for track, topic, _ in rows])

    corpus = brute_force.documents(odd_catalog)
    idf = brute_force.idf({track: corpus[track] for (track,) in complete_tracks})
    phi = brute_force.probabilities(brute_force.load_stored_model(tmp_path)[1])
    for track, topic, _ in rows:
        mixture = brute_force.mixture(corpus[track], phi, FITTING_PRIOR, idf)
        assert mixture[topic] == pytest.approx(mixture.max())


def test_generated_labels_are_consistent_with_terms(spark, small_catalog):
    rows = to_sorted_rows(labelling.generate_genre_labels(spark, small_catalog))
    complete_tracks = fetch_sql_rows(
        small_catalog, f"SELECT track_id FROM {COMPLETE_TRACKS}"
    )
    assert [row[:1] for row in rows] == complete_tracks
    assert all(genre == GENRES[topic] for _, topic, genre in rows)
    topic_by_track = {track: topic for track, topic, _ in rows}
    assert_topics_follow_terms(topic_by_track, brute_force.documents(small_catalog))


def test_fitted_mixtures_are_valid_distributions_consistent_with_terms(
    spark, small_catalog
):
    corpus = brute_force.documents(small_catalog)
    mixtures = defaultdict(list)
    for track, _, probability in to_sorted_rows(
        labelling.song_topic_mixtures(spark, small_catalog)
    ):
        mixtures[track].append(probability)
    assert set(mixtures) == {track for track, terms in corpus.items() if terms}
    doc_topic_matrix = np.array(list(mixtures.values()))
    assert doc_topic_matrix.shape[1] == 10 and doc_topic_matrix.min() >= 0
    assert doc_topic_matrix.sum(axis=1) == pytest.approx(1)
    assert_topics_follow_terms(
        dict(zip(mixtures, doc_topic_matrix.argmax(axis=1))), corpus
    )


def test_top_terms_of_fitted_topics_cooccur(spark, small_catalog):
    topics = defaultdict(dict)
    for k, topic, _, term, weight in to_sorted_rows(
        labelling.fit_topic_models(spark, small_catalog)
    ):
        topics[k, topic][term] = weight
    assert set(topics) == {(k, topic) for k in (3, 5, 8, 10) for topic in range(k)}
    for top_terms in topics.values():
        weights = list(top_terms.values())
        assert len(top_terms) == 5 and weights == sorted(weights, reverse=True)
        assert min(weights) > 0 and sum(weights) <= 1

    corpus = brute_force.documents(small_catalog)
    k10_topics = [topics[10, topic] for topic in range(10)]
    tracks = {
        term: {t for t in corpus if term in corpus[t]}
        for terms in k10_topics
        for term in terms
    }
    has_positive_pmi = [
        len(tracks[a] & tracks[b]) > len(tracks[a]) * len(tracks[b]) / len(corpus)
        for terms in k10_topics
        for a, b in itertools.combinations(terms, 2)
    ]
    assert len(tracks) >= 30 and np.mean(has_positive_pmi) >= 0.5


@pytest.mark.parametrize(
    "catalog", ["small_catalog", "large_catalog", "lopsided_catalog"]
)
def test_refitted_topics_map_to_stored_genres(spark, request, tmp_path, catalog):
    data_dir = request.getfixturevalue(catalog)
    paths = [table_path(data_dir, name) for name in ("songs", "topic_terms")]
    rows = to_sorted_rows(labelling.run_topic_refit(spark, *paths, str(tmp_path)))
    corpus = brute_force.documents(data_dir)
    topics, weights = brute_force.load_stored_model(data_dir)
    assert_topics_follow_terms(
        {track: new_topic for track, new_topic, _, _ in rows}, corpus
    )
    assert sorted(row[0] for row in rows) == sorted(
        track for track in corpus if corpus[track]
    )
    matches = {row[1:] for row in rows}
    assert all(len(set(column)) == len(matches) for column in zip(*matches))
    assert all(genre == GENRES[old_topic] for _, old_topic, genre in matches)
    is_topic_preserved = [
        old_topic == topics[weights[corpus[track][0]].argmax()]
        for track, _, old_topic, _ in rows
        if corpus[track][0] in weights
    ]
    assert np.mean(is_topic_preserved) >= 0.4

    saved_topics, saved_weights = brute_force.load_stored_model(tmp_path)
    phi = brute_force.probabilities(saved_weights)
    idf = brute_force.idf(corpus)
    assert saved_topics == topics
    for terms, old_topic in {
        (tuple(corpus[track]), old_topic) for track, _, old_topic, _ in rows
    }:
        assert (
            old_topic
            == topics[brute_force.mixture(terms, phi, FITTING_PRIOR, idf).argmax()]
        )


def test_saved_model_labels_tracks_and_files_with_topic_names(spark, small_catalog):
    rows = to_sorted_rows(labelling.label_with_named_topics(spark, small_catalog))
    corpus = brute_force.documents(small_catalog)
    files_sql = (
        f"SELECT DISTINCT track_id, file_id, artist_terms[1:5] FROM {READABLE_FILES}"
    )
    terms_by_item = {(track, None): terms for track, terms in corpus.items()}
    terms_by_item |= {
        row[:2]: row[2] or [] for row in fetch_sql_rows(small_catalog, files_sql)
    }
    assert Counter(row[:2] for row in rows) == Counter(terms_by_item.keys())

    topic_names = dict(
        enumerate("roots club heavy mellow street rural chart world".split())
    )
    vocabulary = brute_force.idf(corpus)
    topics_by_document = defaultdict(set)
    for track, file_id, topic, genre in rows:
        document = tuple(
            sorted(term for term in terms_by_item[track, file_id] if term in vocabulary)
        )
        assert genre == topic_names.get(topic) and (genre is None) == (not document)
        topics_by_document[document].add(topic)
    assert all(len(topics) == 1 for topics in topics_by_document.values())
    topic_by_track = {
        row[0]: row[2] for row in rows if row[1] is None and row[2] is not None
    }
    assert_topics_follow_terms(topic_by_track, corpus)


def test_model_round_trip_preserves_names_weights_and_prior(odd_corpus):
    model = odd_corpus.fit([2], iterations=1)[2].named(["loud", "soft"])
    loaded = TopicModel.load(
        model.terms.sparkSession, write_scratch_table(model.to_table())
    )
    assert (loaded.genres, loaded.document_prior) == (
        {0: "loud", 1: "soft"},
        FITTING_PRIOR,
    )
    assert_same_rows(loaded.terms, model.terms)


def test_large_vocabulary_is_not_truncated(spark):
    unique_terms = array(*[format_string(f"%d-{n}", "id") for n in range(5)]).alias(
        "terms"
    )
    corpus = Corpus.of(spark.range(53_000).select(unique_terms))
    model = corpus.fit([2], iterations=1)[2]
    assert model.terms.count() == 265_000 > 2**18
    assert corpus.mixtures(model).filter("mixture[0] = 0.5").isEmpty()


def test_stored_model_supports_large_topic_count(spark):
    topic_terms = spark.range(10_001).selectExpr(
        "id AS topic", "'rock' AS term", "id + 1D AS weight"
    )
    songs = create_local_df(spark, [[["rock"]]], "artist_terms array<string>")
    assert (
        VotingLabeller(TopicModel.from_table(topic_terms)).label(songs).first().topic
        == 10_000
    )


def test_selects_topic_count_with_lowest_perplexity(spark, small_catalog):
    rows = labelling.choose_topic_count(spark, small_catalog).collect()
    assert sorted(row.k for row in rows) == [3, 5, 8, 10]
    assert len({row.n_items for row in rows}) == 1
    (best,) = [row for row in rows if row.is_best]
    assert best.perplexity == min(row.perplexity for row in rows)
    assert best.k > 3


def test_named_topics_agree_with_most_known_genres(spark, small_catalog):
    topics, genres, n_labelled, n_agreeing = zip(
        *to_sorted_rows(labelling.name_topics_by_known_genres(spark, small_catalog))
    )
    assigned_genres = [genre for genre in genres if genre is not None]
    assert topics == tuple(range(10)) and len(set(assigned_genres)) == len(
        assigned_genres
    )
    assert sum(n_agreeing) > sum(n_labelled) / 2


def test_genre_matching_maximizes_total_agreement(spark):
    tracks = (
        [(0, "rock")] * 5
        + [(0, "pop")] * 4
        + [(1, "rock")] * 4
        + [(2, "rock"), (0, "jazz")]
    )
    matching = match_genres(
        create_local_df(spark, tracks, "topic int, genre string"), range(4)
    )
    expected = [(0, "pop", 10, 4), (1, "rock", 4, 4), (2, None, 1, 0), (3, None, 0, 0)]
    assert_same_rows(matching, expected)


def test_matched_topics_reuse_old_ids_and_unmatched_topic_gets_new_id(spark):
    schema = "topic long, term string, weight double"
    new_rows = [(0, "a", 3.0), (0, "b", 4.0), (1, "c", 1.0), (2, "d", 1.0)]
    old_rows = [(7, "c", 9.0), (8, "b", 2.0)]
    models = [
        TopicModel.from_table(create_local_df(spark, rows, schema))
        for rows in (new_rows, old_rows)
    ]
    matching = match_topics(*models)
    assert_same_rows(matching, [(0, 8, 0.8), (1, 7, 1.0), (2, None, None)])
    assert renumber_topics(models[0], matching, first_free=10).topics == [8, 7, 10]


@pytest.mark.parametrize("shape", [(4, 4), (7, 7), (3, 6), (6, 3), (2, 0)])
def test_assignment_matches_brute_force_optimum(shape):
    scores = np.random.default_rng(1).random(shape)
    assignment = solve_assignment(scores)
    assert len(set(assignment.values())) == len(assignment) == min(shape)
    wide_scores = scores if shape[0] <= shape[1] else scores.T
    totals = [
        sum(wide_scores[row, column] for row, column in enumerate(columns))
        for columns in itertools.permutations(range(max(shape)), min(shape))
    ]
    assert sum(scores[pair] for pair in assignment.items()) == pytest.approx(
        max(totals)
    )


def test_large_assignment_is_optimal_where_greedy_matching_fails():
    # Every row has its highest score in the same column. The optimum pairs rows and columns by rank.
    rng = np.random.default_rng(2)
    row_weights = rng.permutation(200) + 1
    column_weights = rng.permutation(200) + 1
    assignment = solve_assignment(np.outer(row_weights, column_weights))
    assert [
        column_weights[assignment[row]] for row in range(200)
    ] == row_weights.tolist()


@pytest.mark.parametrize(
    "query",
    [
        labelling.generate_genre_labels,
        labelling.fit_topic_models,
        labelling.song_topic_mixtures,
        labelling.refit_topics_keep_labels,
        labelling.label_with_named_topics,
        labelling.infer_topic_mixtures,
        labelling.update_stored_topics,
    ],
)
def test_empty_catalog_returns_no_rows(spark, empty_catalog, query):
    assert query(spark, empty_catalog).collect() == []
