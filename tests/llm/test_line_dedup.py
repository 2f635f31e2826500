"""Tests that line deduplication exactly matches a brute-force comparison of all line pairs."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from songlab.errors import InvalidInputError
from songlab.llm import columns, line_dedup, line_search, queries
from songlab.llm.line_dedup import remove_repeated_lines
from tests.checks import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_sorted_rows,
    settings,
    stored,
)
from tests.llm import brute_force, corpora

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "removed_lines"]


def expected_rows(texts: dict, similarity: float = 0.8) -> list[tuple]:
    rows = []
    for doc_id, removed in brute_force.removed_lines(texts, similarity).items():
        lines = [] if texts[doc_id] is None else texts[doc_id].split("\n")
        remaining_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        rows.append(
            (doc_id, "\n".join(remaining_lines) if lines else None, len(lines), removed)
        )
    return rows


def make_line_variants(seed: int) -> dict:
    """Generate texts with lines of every bitmap width and variants on both sides of the threshold."""
    rng, lines = random.Random(seed), []
    for n_words, n_variants in [
        (3, 20),
        (9, 40),
        (40, 150),
        (72, 25),
        (145, 12),
        (600, 8),
    ]:
        base_line = " ".join(
            f"w{word_id}" for word_id in rng.sample(range(900), n_words)
        )
        max_edits = n_words // 6 + 1
        lines += [
            corpora.apply_random_edits(rng, base_line, rng.randint(0, max_edits))
            for _ in range(n_variants)
        ]
    lines += [corpora.generate_text(rng, rng.randint(1, 12), 15) for _ in range(150)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return dict(enumerate([*texts, *corpora.EDGE_CASE_TEXTS], start=-20))


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1.0])
def test_lines_near_threshold_match_brute_force(spark, similarity):
    texts = make_line_variants(1)
    deduped_df = remove_repeated_lines(corpora.table(spark, texts), similarity)
    assert_same_rows(
        deduped_df.select(RESULT_COLUMNS), expected_rows(texts, similarity)
    )


def test_finds_all_matches_with_hot_keys_small_quotas_and_large_data_settings(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FIRST_QUOTA", 1)
    monkeypatch.setattr(line_dedup, "_QUOTA_GROWTH", 4)
    texts = make_line_variants(2)
    with settings(spark, LARGE_DATA_SETTINGS):
        deduped_df = remove_repeated_lines(corpora.table(spark, texts))
        assert_same_rows(deduped_df.select(RESULT_COLUMNS), expected_rows(texts))


def test_sample_corpus_matches_brute_force(spark, tiny_catalog):
    texts = dict(
        to_sorted_rows(stored(tiny_catalog, "documents").select(["doc_id", "text"]))
    )
    deduped_df = queries.deduplicated_lines(spark, tiny_catalog)
    assert_same_rows(deduped_df.select(RESULT_COLUMNS), expected_rows(texts))


def test_handles_ties_duplicates_null_ids_long_texts_and_conflicting_columns(spark):
    long_line = " ".join(map(str, range(30_000)))
    rows = [
        (1, "a b c d\nA B C D e\na b c x"),
        *[(2, "own line\n\nd c b a a")] * 2,
        (None, "a b c d"),
        (3, f"{long_line}\n{long_line} more"),
        (4, "again\n" * 20_000),
    ]
    deduped_df = remove_repeated_lines(
        corpora.with_conflicting_columns(corpora.table(spark, rows))
    )
    corpora.assert_conflicting_columns_preserved(deduped_df, "n_lines", "removed_lines")
    expected = [
        (1, "a b c d\na b c x", 3, [1]),
        *[(2, "own line\n", 3, [2])] * 2,
        (None, "a b c d", 1, []),
        (3, long_line, 2, [1]),
        (4, "again\n", 20_001, list(range(1, 20_000))),
    ]
    assert_same_rows(deduped_df.select(RESULT_COLUMNS), expected)


def test_fully_deduplicates_document_with_many_short_lines(spark):
    lines = ["a b c d", "", *map(str, range(70_000))]
    duplicate_lines = ["a b c d e", "7", "69999"]
    texts = {
        1: "\n".join(lines + duplicate_lines),
        2: "again\n" * 70_000,
        3: "69000\nz",
    }
    expected = [
        (1, "\n".join(lines), 70_005, [70_002, 70_003, 70_004]),
        (2, "again\n", 70_001, list(range(1, 70_000))),
        (3, "z", 2, [0]),
    ]
    assert_same_rows(
        remove_repeated_lines(corpora.table(spark, texts)).select(RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    ("n_documents", "n_lines"), [(1, 65_535), (1, 65_536), (140, 1_000)]
)
def test_describe_lines_handles_batches_with_many_lines(spark, n_documents, n_lines):
    classes = spark.sparkContext.broadcast(np.zeros(line_search.COUNT_SLOTS, np.uint8))
    documents = [{"doc_id": n, "text": "a b\n\n" * n_lines} for n in range(n_documents)]
    batches = [pa.RecordBatch.from_pylist(documents)]
    lines = pa.Table.from_batches(
        line_search.describe_lines(Fraction(4, 5), classes, 9, batches)
    )
    position_columns = ["doc_id", "line_no", "n_worded"]
    expected = [(n, 2 * i, n_lines) for n in range(n_documents) for i in range(n_lines)]
    assert list(zip(*lines.select(position_columns).to_pydict().values())) == expected
    first_row, *other_rows = lines.drop_columns(position_columns).to_pylist()
    assert first_row["size"] == 2 and all(row == first_row for row in other_rows)


def test_only_documents_with_removed_lines_have_findings(spark, monkeypatch):
    captured_findings = []
    original_add_findings = columns.add_findings

    def capture_findings(documents, findings, key):
        captured_findings.extend(to_sorted_rows(findings))
        return original_add_findings(documents, findings, key)

    monkeypatch.setattr(columns, "add_findings", capture_findings)
    remove_repeated_lines(
        corpora.table(spark, {1: "a b\n\nc d", 2: "e\nb a", 3: "c d", 4: "f\n"})
    )
    assert captured_findings == [(2, [0]), (3, [])]


def test_retried_task_finds_same_candidates_regardless_of_row_order():
    def get_candidates(seed: int) -> list[tuple]:
        common_fields = dict(
            cells=[1], line_no=0, size=10, position=0, bitmap=bytes(8), asks=True
        )
        rows = [
            {"doc_id": n, **common_fields}
            for n in random.Random(seed).sample(range(300), 300)
        ]
        bundles = line_search.bundle_postings(1, [pa.RecordBatch.from_pylist(rows)])
        candidate_batches = line_search.find_candidates(Fraction(4, 5), 2, bundles)
        return to_sorted_rows(pa.Table.from_batches(candidate_batches))

    assert get_candidates(1) == get_candidates(2) and len(get_candidates(1)) <= 2 * 300


def test_rejects_out_of_range_similarity(spark):
    with pytest.raises(InvalidInputError, match="similarity"):
        remove_repeated_lines(corpora.table(spark, {}), 0.2)
