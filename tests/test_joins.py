"""Test that optimised joins match a standard join and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from songlab.operators import joins
from songlab.operators.bloom import attach_with_bloom_filter
from songlab.operators.joins import Lookup, balanced_join, merge_with_suffixes
from songlab.session import BROADCAST_BYTES
from songlab.sources.tables import create_local_df
from tests.checks import LARGE_DATA_SETTINGS, assert_same_rows, get_query_plan, settings


def make_keyed_df(spark, value_col: str, keys: list):
    return create_local_df(
        spark, [(key, i) for i, key in enumerate(keys)], f"id string, {value_col} int"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("split_keys", [1, joins.MAX_SPLIT_KEYS])
def test_balanced_join_matches_standard_join(spark, monkeypatch, how, split_keys):
    monkeypatch.setattr(joins, "MAX_SPLIT_KEYS", split_keys)
    left = make_keyed_df(
        spark,
        "a",
        ["x"] * 40 + ["y"] * 2 + ["both"] * 15 + [None, "lonely"] * 20 + ["z"],
    )
    right = make_keyed_df(
        spark, "b", ["x"] + ["y"] * 40 + ["both"] * 12 + [None, "spare"] * 20 + ["z"]
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(
            balanced_join(left, right, "id", how), left.join(right, "id", how)
        )


@pytest.mark.parametrize("payload", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_is_spread_across_partitions(spark, payload):
    left = spark.range(4_000, numPartitions=32).selectExpr(
        "'hot' AS id", f"{payload} AS a"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        joined = balanced_join(left, make_keyed_df(spark, "b", ["hot", "cold"]), "id")
        partition_sizes = [
            n for _, n in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < 4_000 / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_balanced_and_bloom_filter_joins_match_int_and_long_keys(spark, how):
    df = create_local_df(
        spark, enumerate([7] * 40 + [None, *range(30)]), "a int, id int"
    )
    lookup_df = create_local_df(
        spark, [(7, 1), (9, 2), (None, 3), (2**40, 4)], "id long, b int"
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        expected = df.join(lookup_df, "id", how).toArrow()
        assert_same_rows(balanced_join(df, lookup_df, "id", how), expected)
        assert_same_rows(
            attach_with_bloom_filter(df, Lookup.measure(lookup_df, "id"), how), expected
        )


def test_bloom_filter_join_shuffles_few_unmatched_rows(spark, monkeypatch):
    shuffled_counts = []

    def balanced_join_spy(left, *args):
        shuffled_counts.append(left.count())
        return balanced_join(left, *args)

    monkeypatch.setattr(joins, "balanced_join", balanced_join_spy)
    lookup_df = spark.range(0, 20_000, 20).withColumn("found", lit(True))
    with settings(spark, LARGE_DATA_SETTINGS):
        joined = attach_with_bloom_filter(
            spark.range(20_000), Lookup.measure(lookup_df, "id")
        )
        assert joined.agg(count("*"), count("found")).first() == (20_000, 1_000)
    assert 1_000 <= sum(shuffled_counts) < 1_400


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    def make_df(length: int):
        return create_local_df(
            spark, [("x", ["a" * length, None])], "id string, tags array<string>"
        )

    df = make_keyed_df(spark, "a", ["x", "y"])
    with settings(spark, {**LARGE_DATA_SETTINGS, BROADCAST_BYTES.key: 1_000}):
        small = Lookup.build(make_df(10), "id")
        large = Lookup.build(make_df(2_000), "id")
        assert "BroadcastHashJoin" in get_query_plan(small.attach(df))
        assert "Broadcast" not in get_query_plan(large.attach(df))


def test_suffixes_apply_only_to_conflicting_columns(spark):
    left = create_local_df(spark, [("x", 1, 2)], "id string, both int, own int")
    right = create_local_df(spark, [("x", 3)], "id string, both int")
    assert merge_with_suffixes(left, right, "id").columns == [
        "id",
        "both_x",
        "own",
        "both_y",
    ]
    with pytest.raises(ValueError, match="ambiguous"):
        merge_with_suffixes(left.withColumnRenamed("own", "both_y"), right, "id")
