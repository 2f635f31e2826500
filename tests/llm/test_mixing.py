"""Tests that source targets respect weights and caps, and sampling follows inclusion probabilities."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from songlab.llm import mixing, queries
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, to_sorted_rows, settings
from tests.llm import brute_force, corpora

WEIGHT_SCHEMA = "source string, weight double"


def expected_allocation(sizes: dict, weights: dict) -> dict:
    """Allocate all words by weight, cap sources at three times their size, and redistribute the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_source_mix_approximates_redistributed_targets_deterministically(
    spark, tmp_path
):
    rng = random.Random(1)
    counts = {"": 3, "B": 400, "a": 2, "b": 45, "c": 0, "ﬁ": 150, "𝄞": 30, None: 60}
    texts = [
        (source, corpora.generate_text(rng, rng.randint(1, 60)))
        for source in Counter(counts).elements()
    ]
    texts += [
        ("c", None),
        ("c", " "),
        *[("B", text) for text in corpora.EDGE_CASE_TEXTS],
    ]
    documents = [(n, text, "en", source, 0) for n, (source, text) in enumerate(texts)]
    documents += [documents[10], (None, "no id", None, "B", None)]
    data_dir = corpora.write(tmp_path, documents=documents)
    rows = queries.source_mix(spark, data_dir).collect()

    doc_sizes = [(row[0], len(brute_force.words(row[1])), row[3]) for row in documents]
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == Counter(
        doc_sizes
    )
    source_sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for source in counts
    }
    targets = expected_allocation(
        source_sizes, {source: n % 3 + 1 for n, source in enumerate(counts)}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row[2:4] == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        copy_counts = {row.taken / row.size for row in source_rows if row.size}
        assert copy_counts <= {0, 1, 2, 3} and all(
            abs(n - target / source_sizes[source]) < 1 for n in copy_counts
        )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(queries.source_mix(spark, data_dir), map(tuple, rows))


def test_sampling_rates_follow_unequal_inclusion_probabilities(spark):
    size_expr = "CASE WHEN id < 5 THEN 100 WHEN id % 2 = 0 THEN 1 ELSE 3 END"
    sizes_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'web' AS source", f"{size_expr} AS size"
    )
    config = mixing.MixConfig(share=0.5, size_exponent=1)
    plan = mixing.plan_mix(
        sizes_df, corpora.table(spark, {"web": 1.0}, WEIGHT_SCHEMA), config
    )
    rates = dict(plan.allocate(sizes_df).groupBy("size").avg("copies").collect())
    total_words, sum_of_squares = sizes_df.agg(
        F.sum("size"), F.sum(col("size") ** 2)
    ).first()
    scale = 0.5 * total_words / sum_of_squares
    assert rates[100] == 1 and scale < rates[1] < rates[3] < 1
    odds_ratio = rates[3] / (1 - rates[3]) / (rates[1] / (1 - rates[1]))
    assert odds_ratio == pytest.approx(3 * (1 - scale) / (1 - 3 * scale), rel=0.1)


def test_mix_upsamples_whole_rows_and_skips_unweighted_sources(spark):
    rows = [
        (1, "a " * 100_000, "long"),
        (2, "b c", "short"),
        (3, None, "short"),
        (4, "d", None),
    ]
    documents_df = corpora.table(spark, rows, "doc_id long, text string, source string")
    weights = [
        ("short", 1.0),
        ("short", 1.0),
        ("long", float("nan")),
        ("absent", 9.0),
        (None, 1.0),
    ]
    weights_df = corpora.table(spark, weights, WEIGHT_SCHEMA)
    mixed_df = mixing.mix_sources(
        corpora.with_conflicting_columns(documents_df), weights_df
    )
    corpora.assert_conflicting_columns_preserved(mixed_df, "copy")
    assert to_sorted_rows(mixed_df.select("doc_id", "copy")) == list(
        product((2, 4), (1, 2, 3))
    )
