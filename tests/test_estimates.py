"""Test error bounds and reproducibility of approximate and randomised results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, format_string

from songlab.operators import sketches
from songlab.plans import exploration, features, preparation
from songlab.plans.shared_sql import COMPLETE_SONGS, GENRES, TRACKS
from tests import catalogs
from tests.checks import (
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    fetch_sql_rows,
    stored,
)


@pytest.fixture(params=["small_catalog", "odd_catalog", "empty_catalog"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(data_dir: str, column: str) -> list[str]:
    values = stored(data_dir, "songs")[column].to_pylist()
    if column == "artist_terms":
        values = [term for terms in values for term in terms or []]
    return [value for value in values if value is not None]


def test_summary_statistics_are_exact_except_quartiles(spark, data_dir):
    songs = run_sql(data_dir, f"SELECT * FROM {COMPLETE_SONGS}")
    rows = preparation.summary_statistics(spark, data_dir).collect()
    assert len({row.column_name for row in rows}) == len(rows) == 18
    for row in rows:
        values = np.array(songs[row.column_name].to_pylist(), dtype=float)
        values = np.sort(values[np.isfinite(values)])
        assert row.n == len(values)
        if row.n == 0:
            assert set(row[2:]) == {None}
            continue
        exact = [values.mean(), values.std(ddof=1), values[0], values[-1]]
        assert [
            row.mean_value,
            row.stddev,
            row.min_value,
            row.max_value,
        ] == pytest.approx(exact)
        for quantile, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = np.flatnonzero(np.isclose(values, estimate, rtol=1e-12, atol=0)) + 1
            assert np.abs(ranks - quantile * row.n).min() <= 0.0001 * row.n + 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = to_sorted_rows(features.approx_category_cardinalities(spark, data_dir))
    assert len(rows) == 6
    for column, n_values, estimate in rows:
        values = get_non_null_values(data_dir, column)
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_terms_match_exact_top_k_within_error_bound(spark, data_dir):
    counts = Counter(get_non_null_values(data_dir, "artist_terms"))
    total = counts.total()
    rows = sorted(to_sorted_rows(features.approx_frequent_terms(spark, data_dir)))
    assert [row[0] for row in rows] == list(range(1, min(100, len(counts)) + 1))
    assert [row[2] for row in rows] == sorted((row[2] for row in rows), reverse=True)
    exact_counts = [counts.pop(term) for _, term, _, _ in rows]
    for (_, _, estimate, n_total), count in zip(rows, exact_counts):
        assert n_total == total and abs(estimate - count) <= 0.0005 * total
        assert max(counts.values(), default=0) <= count + 0.001 * total


@pytest.mark.parametrize("k", [5, 20], ids=["only common items", "also rare items"])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, k):
    size = 5 * sketches.TRACKED_ITEMS
    items = array(format_string("common %d", col("id") % 5), col("id").cast("string"))
    items_df = spark.range(size, numPartitions=2).select(items.alias("items"))
    rows = sorted(to_sorted_rows(sketches.frequent_items(items_df, "items", k)))
    assert len(rows) == k and all(
        item.startswith("common") for _, item, _, _ in rows[:5]
    )
    assert all(
        abs(count - size / 5) <= 0.0005 * total for _, _, count, total in rows[:5]
    )


def test_uniform_distribution_returns_k_items_within_error_bound(spark):
    size = 3 * sketches.TRACKED_ITEMS
    ids_df = spark.range(2 * size, numPartitions=1)
    items_df = ids_df.selectExpr(f"array(string(id % {size})) AS items")
    _, items, counts, totals = zip(
        *to_sorted_rows(sketches.frequent_items(items_df, "items", 100))
    )
    assert (
        len(set(items)) == 100 and set(counts) <= {1, 2} and set(totals) == {2 * size}
    )


def test_sample_contains_distinct_eligible_tracks_with_original_values(spark, data_dir):
    eligible = fetch_sql_rows(
        data_dir,
        f"""SELECT genre, count(*) OVER (PARTITION BY genre), track_id, year, tempo, loudness,
                   duration
            FROM {TRACKS} JOIN {GENRES} USING (track_id) WHERE year > 1920""",
    )
    sample = exploration.scatter_sample(spark, data_dir).toArrow()
    sampled_ids = set(sample["track_id"].to_pylist())
    assert_same_rows(
        sample.drop_columns("slot"), [row for row in eligible if row[2] in sampled_ids]
    )
    slots = {
        (genre, slot + 1) for genre, n, *_ in eligible for slot in range(min(n, 100))
    }
    assert_same_rows(sample.select(["genre", "slot"]), slots)


def test_sample_is_not_biased_by_row_order_or_duplicates(spark, tmp_path):
    songs = [catalogs.song(f"T{i:04}", tempo=float(i // 500)) for i in range(1_000)]
    genres = [{"track_id": song["track_id"], "genre": "rock"} for song in songs]
    unique_dir = catalogs.write(tmp_path / "a", songs=songs, song_genres=genres)
    with_duplicates = songs[::-1] + songs[:500] * 5
    duplicates_dir = catalogs.write(
        tmp_path / "b", songs=with_duplicates, song_genres=genres
    )
    sample = exploration.scatter_sample(spark, unique_dir).toArrow()
    assert 35 <= sample["tempo"].to_pylist().count(0) <= 65
    assert_same_rows(exploration.scatter_sample(spark, duplicates_dir), sample)
    assert to_sorted_rows(
        exploration.scatter_sample(spark, unique_dir, seed=1)
    ) != to_sorted_rows(sample)


def test_split_and_fold_proportions_hold_per_genre(spark, data_dir):
    rows = to_sorted_rows(features.train_test_split(spark, data_dir))
    assert [row[:2] for row in rows] == fetch_sql_rows(
        data_dir, f"SELECT * FROM {GENRES}"
    )
    fold_counts = defaultdict(Counter)
    for _, genre, split, fold in rows:
        assert (split, fold is None) in {("test", True), ("train", False)}
        fold_counts[genre][fold] += 1
        fold_counts[None][fold] += 1
    for counts in fold_counts.values():
        n = counts.total()
        for fold, p in {None: 0.2, **dict.fromkeys(range(10), 0.08)}.items():
            assert abs(counts[fold] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1


def test_split_assignment_depends_only_on_track_id(spark, tmp_path):
    def get_assignments(genre: str, ids: range) -> set:
        genres = [{"track_id": f"T{i}", "genre": genre} for i in ids]
        data_dir = catalogs.write(tmp_path / genre, song_genres=genres)
        return set(
            to_sorted_rows(features.train_test_split(spark, data_dir).drop("genre"))
        )

    assert get_assignments("pop", range(150, 50, -1)) < get_assignments(
        "rock", range(200)
    )
