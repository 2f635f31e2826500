"""Tests for row numbering, quantiles, top-k and indexing over groups that span many partitions."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import IDF, CountVectorizer, StringIndexer
from pyspark.sql.functions import col, desc

from songlab.operators import terms
from songlab.operators.indexing import apply_indices, learn_indices
from songlab.operators.ranking import (
    top_n_distinct,
    with_row_number,
    with_running_total,
    top_per_group,
    exact_quantiles,
)
from songlab.sources.tables import load, create_local_df
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, settings

GROUP_SIZES = {"hot": 3_000, "pair": 2, "single": 1, None: 50}
GROUP_VALUES = {
    group: random.Random(size).sample(range(10_000), size)
    for group, size in GROUP_SIZES.items()
}


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def rows(spark):
    data = [
        (group, value) for group, values in GROUP_VALUES.items() for value in values
    ]
    return create_local_df(spark, data, "grp string, value int")


def test_row_numbers_are_consecutive_within_each_group(rows):
    expected = [
        (group, value, row_number)
        for group, values in GROUP_VALUES.items()
        for row_number, value in enumerate(sorted(values, reverse=True))
    ]
    assert_same_rows(with_row_number(rows, ["grp"], [desc("value")], "place"), expected)


@pytest.mark.parametrize("k", [2, 1_500])
def test_top_per_group_is_exact_for_small_and_large_k(rows, k):
    expected = [
        (group, value, rank)
        for group, values in GROUP_VALUES.items()
        for rank, value in enumerate(sorted(values)[:k], start=1)
    ]
    assert_same_rows(top_per_group(rows, ["grp"], ["value"], k), expected)


@pytest.mark.parametrize("copies", [2, 500])
def test_top_n_distinct_ignores_duplicate_keys(spark, copies):
    keys = create_local_df(spark, [*"edcb", *"a" * copies], "key string")
    assert_same_rows(
        top_n_distinct(keys, "key", 3, "place"), [(1, "a"), (2, "b"), (3, "c")]
    )


def test_quantiles_are_exact_with_repeated_values(rows):
    quantiles = {"low": 0.0, "q25": 0.25, "q50": 0.5, "high": 1.0}
    value_counts = rows.groupBy("grp", (col("value") % 97).alias("value")).count()
    expected = []
    for group, values in GROUP_VALUES.items():
        sorted_values = sorted(value % 97 for value in values)
        ranks = [
            max(math.ceil(quantile * len(values)), 1) for quantile in quantiles.values()
        ]
        expected.append((group, *[sorted_values[rank - 1] for rank in ranks]))
    assert_same_rows(
        exact_quantiles(value_counts, ["grp"], "value", "count", quantiles), expected
    )


def test_running_totals_accumulate_across_partitions(rows):
    expected = [
        (group, value, total)
        for group, values in GROUP_VALUES.items()
        for value, total in zip(sorted(values), accumulate(sorted(values)))
    ]
    assert_same_rows(
        with_running_total(rows, ["grp"], ["value"], "value", "total"), expected
    )


def test_indices_match_string_indexer(rows):
    texts = rows.select((col("value") % 400).cast("string").alias("text"))
    labels = StringIndexer(inputCol="text", outputCol="index").fit(texts).labels
    indices = learn_indices(texts, ["text"])
    assert_same_rows(indices.select("value_index", "value"), list(enumerate(labels)))


def test_unseen_values_follow_keep_skip_and_error_modes(spark):
    indices = learn_indices(
        create_local_df(spark, ["b", "a", "b"], "text string"), ["text"]
    )
    new_df = create_local_df(spark, [["a"], ["c"], [None]], "text string")
    expected = [("a", 1, 0), ("c", 2, 1), (None, 2, 1)]
    assert_same_rows(apply_indices(new_df, indices, ["text"]), expected)
    assert_same_rows(apply_indices(new_df, indices, ["text"], "skip"), expected[:1])
    with pytest.raises(PySparkException, match="unseen value in"):
        apply_indices(new_df, indices, ["text"], "error").collect()


def test_capped_vocabulary_keeps_most_frequent_terms_and_matches_spark_ml_idf(
    spark, tiny_catalog
):
    documents = terms.build_full_documents(load(spark, tiny_catalog, "songs"))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="tf").fit(documents)
    weights = (
        IDF(inputCol="tf", outputCol="tfidf").fit(vectorizer.transform(documents)).idf
    )
    idf = dict(zip(vectorizer.vocabulary, weights.toArray().tolist()))
    term_counts = Counter(term for row in documents.collect() for term in row.terms)
    top_terms = sorted(term_counts, key=lambda term: (-term_counts[term], term))[:60]
    expected = [(term, term_id, idf[term]) for term_id, term in enumerate(top_terms)]
    assert_same_rows(
        terms.vocabulary(documents, 60).select("term", "term_id", "idf"), expected
    )
