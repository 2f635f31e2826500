"""Tests that near-duplicate groups and connected components match the brute-force results."""

import random

import pytest

from songlab.errors import InvalidInputError
from songlab.llm import queries
from songlab.llm.components import connected_components
from songlab.llm.near_dedup import (
    ChosenPathConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.checks import (
    LARGE_DATA_SETTINGS,
    NO_BROADCAST_SETTINGS,
    assert_same_rows,
    to_sorted_rows,
    settings,
    stored,
)
from tests.llm import brute_force, corpora


def test_sample_corpus_matches_brute_force(spark, small_catalog):
    texts = dict(
        to_sorted_rows(stored(small_catalog, "documents").select(["doc_id", "text"]))
    )
    expected = brute_force.find_near_duplicates(texts, 3, 0.85)
    assert_same_rows(queries.near_duplicates(spark, small_catalog), expected)


def test_clusters_chains_and_edge_cases_match_brute_force_with_large_data_settings(
    spark,
):
    rng = random.Random(1)
    base_text = corpora.generate_text(rng, 90)
    chain = [corpora.generate_text(rng, 80)]
    cluster = [
        corpora.apply_random_edits(rng, base_text, rng.randint(0, 4))
        for _ in range(150)
    ]
    for _ in range(30):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 1))
    long_text = corpora.generate_text(rng, 40_000)
    all_texts = [
        *cluster,
        *chain,
        *corpora.EDGE_CASE_TEXTS * 2,
        long_text,
        corpora.apply_random_edits(rng, long_text, 50),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))
    config = ChosenPathConfig(3, 0.85, recall=0.999_999, leaf_size=8, max_depth=2)
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.songlab.hotKeyRows": 200}):
        groups_df = near_duplicate_groups(corpora.table(spark, texts), config)
        assert_same_rows(groups_df, brute_force.find_near_duplicates(texts, 3, 0.85))


def test_meets_recall_at_threshold_and_never_matches_pairs_below_it(spark):
    def make_pair(pair_id: int, n_shared: int) -> list[str]:
        shared_words = [f"{pair_id}-{n}" for n in range(n_shared)]
        return [
            " ".join([*shared_words, *[f"{pair_id}{side}{n}" for n in range(5)]])
            for side in "ab"
        ]

    at_threshold = [text for pair_id in range(1_000) for text in make_pair(pair_id, 40)]
    below_threshold = [
        text for pair_id in range(1_000, 1_200) for text in make_pair(pair_id, 39)
    ]
    documents_df = corpora.table(spark, dict(enumerate(at_threshold + below_threshold)))
    groups_df = near_duplicate_groups(
        documents_df, ChosenPathConfig(1, 0.8, recall=0.99, max_depth=1)
    )
    removed = to_sorted_rows(
        groups_df.filter("NOT kept").select("doc_id", "component_id")
    )
    assert all(
        doc_id < len(at_threshold) and component_id == doc_id - 1
        for doc_id, component_id in removed
    )
    assert len(removed) >= 990


@pytest.mark.parametrize("tuning", [{}, NO_BROADCAST_SETTINGS], ids=["small", "large"])
def test_keeps_one_row_per_group_and_preserves_all_columns(spark, tuning):
    rows = [
        *[(2, "a b c")] * 3,
        (3, "A  b\nc"),
        *[(4, None)] * 2,
        (5, None),
        (None, "a b c"),
    ]
    documents_df = corpora.with_conflicting_columns(
        corpora.table(spark, rows, "doc_id int, text string")
    )
    with settings(spark, tuning):
        deduped_df = drop_near_duplicates(documents_df)
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert deduped_df.dtypes == documents_df.dtypes
    expected = [(2, "a b c"), (4, None), (5, None), (None, "a b c")]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_finds_components_of_path_and_star_graphs_across_partitions(spark):
    rng = random.Random(2)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *[(999, n) for n in range(400, 500)],
        (7, 7),
        (600, 601),
    ] * 2
    with settings(spark, {"spark.songlab.hotKeyRows": 100}):
        components_df = connected_components(
            corpora.table(spark, edges, "a long, b long")
        )
    component_ids = brute_force.components(
        list({node for edge in edges for node in edge}), edges
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )


@pytest.mark.parametrize(
    "mistake", [{"similarity": 1.5}, {"recall": 1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(mistake):
    with pytest.raises(InvalidInputError):
        ChosenPathConfig(**mistake)
