"""Tests for exact benchmark n-gram matching and removal of contaminated spans or documents."""

import random

import duckdb
import pytest

from songlab.llm import decontamination, queries
from songlab.llm.queries_sql import BENCHMARK_OVERLAP
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, settings, stored
from tests.llm import corpora

ITEM_SCHEMA = "item_id long, text string"


def run_reference_sql(data_dir: str):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.from_arrow(stored(data_dir, name)).create(name)
        return conn.sql(BENCHMARK_OVERLAP).to_arrow_table()


def test_sample_corpus_matches_reference_sql(spark, tiny_catalog):
    assert_same_rows(
        queries.benchmark_overlap(spark, tiny_catalog), run_reference_sql(tiny_catalog)
    )


@pytest.mark.parametrize("tuning", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"])
def test_short_duplicate_and_edge_case_items_match_reference_sql(
    spark, tmp_path, tuning
):
    rng = random.Random(1)
    item = " ".join(f"q{i}" for i in range(14))
    benchmark = [
        (9, item),
        *[(10, item)] * 2,
        (2, "É, é!"),
        (3, None),
        (4, "?!"),
        (None, "one"),
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        item.upper().replace(" ", "-_\n"),
        item[:26],
        f"{item[:29]} x {item}",
        *[
            f"{corpora.generate_text(rng, word_offset)} {item}"
            for word_offset in (502, 503, 511, 512, 1_020)
        ],
    ]
    documents = [(doc_id, text, "en", "web", 0) for doc_id, text in enumerate(texts)]
    data_dir = corpora.write(tmp_path, documents=documents, benchmark=benchmark)
    with settings(spark, tuning):
        assert_same_rows(
            queries.benchmark_overlap(spark, data_dir), run_reference_sql(data_dir)
        )


def test_removes_contaminated_spans_or_documents_and_preserves_other_columns(spark):
    benchmark_df = corpora.table(
        spark, {1: "what is the answer", 2: "x y"}, ITEM_SCHEMA
    )
    contaminated = "> So: WHAT is, the answer? Nobody knows."
    rows = [
        (1, contaminated),
        (1, contaminated),
        (None, "x y " * 20_000),
        (None, "x z y"),
        (3, None),
    ]
    documents_df = corpora.with_conflicting_columns(corpora.table(spark, rows))

    cleaned_df = decontamination.remove_contaminated_spans(
        documents_df, benchmark_df, window_words=3
    )
    expected = [*[(1, "> So: Nobody knows.")] * 2, (None, ""), *rows[3:]]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)
    filtered_df = decontamination.drop_contaminated(
        documents_df, benchmark_df, window_words=3
    )
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[3:])
    assert cleaned_df.columns == filtered_df.columns == documents_df.columns
    marked_df = decontamination.mark_contamination(
        documents_df, corpora.table(spark, {}, ITEM_SCHEMA)
    )
    corpora.assert_conflicting_columns_preserved(marked_df, "hit_words", "item_ids")
    assert marked_df.filter("size(hit_words) = 0").count() == len(rows)


def test_hash_collision_is_not_treated_as_contamination(spark, monkeypatch):
    original_windows = decontamination._windows

    def make_colliding_windows(*args):
        return original_windows(*args).replace("a b", "c d", "words")

    monkeypatch.setattr(decontamination, "_windows", make_colliding_windows)
    texts = {1: "a b"}
    filtered_df = decontamination.drop_contaminated(
        corpora.table(spark, texts), corpora.table(spark, texts, ITEM_SCHEMA)
    )
    assert filtered_df.count() == 1
