"""Tests for joining findings to documents with either join strategy, and for deterministic sampling."""

import pytest
from pyspark.sql.functions import col

from songlab.functions import draws
from songlab.llm.columns import add_findings
from songlab.llm.examples import sample_labelled_documents
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, settings
from tests.llm import corpora


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_add_findings_handles_duplicate_and_null_ids_and_preserves_other_columns(
    spark, tuning
):
    rows = [
        *[(1, "copied")] * 30,
        *[(None, "no id")] * 30,
        *[(n, None) for n in range(2, 40)],
    ]
    scores_by_id = {1: 0.5, 3: 0.25, 99: 1.0}
    documents_df = corpora.with_conflicting_columns(
        corpora.table(spark, rows, "doc_id int, text string")
    )
    findings_df = corpora.table(spark, scores_by_id, "key long, score double")
    with settings(spark, tuning):
        joined_df = add_findings(documents_df, findings_df, col("doc_id"))
        corpora.assert_conflicting_columns_preserved(joined_df, "score")
        expected = [(doc_id, text, scores_by_id.get(doc_id)) for doc_id, text in rows]
        assert_same_rows(joined_df.select("doc_id", "text", "score"), expected)


def test_sample_selects_lowest_hashes_among_valid_labels(spark):
    documents_df = corpora.table(spark, {n: str(n) for n in range(203)})
    valid_labels = [(n, n % 2) for n in range(200)]
    invalid_labels = [(200, 0), (200, 1), (201, None), (202, 2), (999, 1), (None, 1)]
    labels_df = corpora.table(
        spark, valid_labels * 2 + invalid_labels, "doc_id long, label int"
    )
    lowest_hash_rows = (
        spark.range(200).orderBy(draws.seeded_hash("id", 3, "examples")).take(50)
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        sample_df = sample_labelled_documents(documents_df, labels_df, 50, seed=3)
        assert_same_rows(sample_df, [(str(n), n % 2) for (n,) in lowest_hash_rows])
