"""Tests for the quality and toxicity classifiers, including held-out accuracy and data leakage."""

import random
import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from songlab.llm import queries, toxicity
from songlab.llm.examples import sample_labelled_documents
from songlab.llm.fuzzy import Trie, max_edit_distance
from songlab.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from songlab.llm.tokens import Words
from tests.checks import assert_same_rows, to_sorted_rows, stored
from tests.llm import brute_force, corpora

LABEL_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 4, 2, 0.7),
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
    ],
)
def test_predicts_held_out_labels(
    spark, large_catalog, query, column, folds, fold, threshold
):
    rows = query(spark, large_catalog).collect()
    assert len(rows) == stored(large_catalog, "documents").num_rows
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    true_labels = dict(
        to_sorted_rows(stored(large_catalog, "labels").select(["doc_id", column]))
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert fmean(row.predicted == label for row in class_rows) >= 0.9


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 5, 0)],
)
def test_scores_ignore_held_out_labels_and_metadata(
    spark, tmp_path_factory, query, folds, fold
):
    rng = random.Random(1)
    texts = [corpora.generate_text(rng, 40) for _ in range(150)]
    texts[::3] = [corpora.insert_insults(rng, text).upper() for text in texts[::3]]

    def compute_scores(name: str, flip_held_out: bool):
        is_flipped = [
            flip_held_out and zlib.crc32(str(n).encode()) % folds == fold
            for n in range(150)
        ]
        label_values = [int((n % 3 == 0) != flip) for n, flip in enumerate(is_flipped)]
        documents = [
            (n, text, name, name, n)
            for n, text in enumerate(texts + corpora.EDGE_CASE_TEXTS)
        ]
        labels = [(n, label, label) for n, label in enumerate(label_values)]
        data_dir = tmp_path_factory.mktemp(name)
        return query(
            spark, corpora.write(data_dir, documents=documents, labels=labels)
        ).toArrow()

    baseline = compute_scores("plain", flip_held_out=False)
    assert set(baseline["predicted"].to_pylist()) == {0, 1}
    assert_same_rows(compute_scores("altered", flip_held_out=True), baseline)


def test_sample_respects_size_limit_and_skips_invalid_labels(spark):
    documents_df = corpora.table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (4, None), (5, "e")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 0),
        (6, 1),
        (None, 1),
    ]
    labels_df = corpora.table(spark, label_rows, LABEL_SCHEMA)
    assert_same_rows(
        sample_labelled_documents(documents_df, labels_df, 10, seed=0),
        [("a", 1), ("e", 0)],
    )
    assert sample_labelled_documents(documents_df, labels_df, 1, seed=0).count() <= 1


def test_vote_uses_nearest_neighbours_including_ties():
    rng = np.random.default_rng(1)
    train_vectors, query_vectors = (
        rng.integers(-2, 3, (2, 60, 4)).astype(np.float32) / 4
    )
    labels = rng.integers(0, 2, 60).astype(float)
    scores = QualityModel(np.empty(0), train_vectors, labels, neighbours=5).vote(
        query_vectors
    )
    for score, query_vector in zip(scores, query_vectors, strict=True):
        cosines = [float(query_vector @ vector) for vector in train_vectors]
        votes = [
            (c, y)
            for c, y in zip(cosines, labels)
            if c >= sorted(cosines)[-5] and c > 0
        ]
        weights, vote_labels = zip(*votes, (0.01, labels.mean()))
        assert score == pytest.approx(
            np.average(vote_labels, weights=weights), abs=1e-6
        )


def test_more_word_slots_resolve_hash_collision(spark):
    words = [f"w{i}" for i in range(1_000, 9_000)]
    hashes = dict(zip(words, Words.of(pa.array(words)).hashes().tolist()))
    hash_diffs = {word: value - hashes[words[0]] for word, value in hashes.items()}
    colliding_word = next(
        word for word, diff in hash_diffs.items() if diff % 512 == 0 and diff % 700
    )
    documents_df = corpora.table(spark, {0: words[0], 1: colliding_word})
    labels_df = corpora.table(spark, [(0, 0), (1, 1)], LABEL_SCHEMA)

    def compute_scores(word_slots: int) -> list[float]:
        model = fit_quality_model(
            documents_df, labels_df, neighbours=1, word_slots=word_slots
        )
        return [
            row.score for row in sorted(score_quality(documents_df, model).collect())
        ]

    assert compute_scores(512) == [0.5, 0.5]
    assert compute_scores(700) == pytest.approx([0, 1], abs=0.01)


def test_edge_case_rows_get_neutral_score_without_labels(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, "a " * 600_000), (0, None)]
    documents_df = corpora.with_conflicting_columns(corpora.table(spark, rows))
    labels_df = corpora.table(spark, [], LABEL_SCHEMA)
    for scored_df, neutral_score in [
        (score_quality(documents_df, fit_quality_model(documents_df, labels_df)), 0.5),
        (
            toxicity.score_toxicity(
                documents_df, toxicity.learn_lexicon(documents_df, labels_df)
            ),
            0.0,
        ),
    ]:
        corpora.assert_conflicting_columns_preserved(scored_df, "score")
        assert_same_rows(scored_df.select("score"), [(neutral_score,)] * len(rows))


@settings(deadline=None, database=None, max_examples=60)
@given(
    terms=st.sets(st.text("abé", min_size=1, max_size=11), max_size=8),
    words=st.lists(st.text("abé𝄞", min_size=1, max_size=12), max_size=30),
)
def test_trie_matches_exactly_the_words_within_max_edit_distance(terms, words):
    words += [
        word for term in terms for word in (term, f"b{term[2:]}", f"{term}a", term * 40)
    ]
    pairs = [
        (n, t, brute_force.edit_distance(w, t))
        for n, w in enumerate(words)
        for t in terms
    ]
    expected = [
        (n, term, distance)
        for n, term, distance in pairs
        if distance <= max_edit_distance(term)
    ]
    assert sorted(Trie.of(terms).matches(pa.array(words, pa.string()))) == sorted(
        expected
    )


def test_drops_misspelt_insults_and_keeps_quotations(spark):
    # These sentences are synthetic test data.
    abusive = [
        "What a NUMBSKULL.",
        "you numbskul",
        "Go away, nincomp00p…",
        'First "fine" and then, dolt that he is, "done".',
        "I said you are a dolt",
        "fine " * 300_000 + "dunderhed",
    ]
    harmless = [
        'The mayor was heckled with "what a numbskull he is" on Friday.',
        "«Dolt» ist englisch.",
        "She was called a dunderhead by the press.",
        "A colt is no bolt.",
        "A thunderhead rose.",
        *corpora.EDGE_CASE_TEXTS,
    ]
    lexicon = toxicity.Lexicon(
        dict.fromkeys(corpora.INSULTS, 0.9), frozenset({"thunderhead"})
    )
    documents_df = corpora.with_conflicting_columns(
        corpora.table(spark, enumerate(harmless + abusive))
    )
    filtered_df = toxicity.drop_toxic(documents_df, lexicon)
    corpora.assert_conflicting_columns_preserved(filtered_df)
    assert_same_rows(filtered_df.select("doc_id", "text"), enumerate(harmless))


def test_learns_lexicon_despite_near_duplicates_and_similar_harmless_words(spark):
    rng = random.Random(2)
    clean = [f"{corpora.generate_text(rng, 50)} thunderhead" for _ in range(400)]
    toxic = [
        corpora.insert_insults(rng, corpora.generate_text(rng, 50)) for _ in range(80)
    ]
    toxic += [f"dolt bystander {i}" for i in range(8)]
    labels = [(n, int(n >= len(clean))) for n in range(len(clean + toxic))]
    lexicon = toxicity.learn_lexicon(
        corpora.table(spark, enumerate(clean + toxic)),
        corpora.table(spark, labels, LABEL_SCHEMA),
    )
    assert set(lexicon.weights) == set(corpora.INSULTS)
    assert lexicon.harmless == {"thunderhead"} and set(lexicon.trust) == {"dunderhead"}
